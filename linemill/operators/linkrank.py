"""Damped link rank (PageRank) over page link lists.

Ranks follow ``r_i(v) = teleport / N + damping * sum over links (u, v) of
r_{i-1}(u) / d(u)``, where V holds every page with a line and every link
target, N = |V|, links form a multiset (repeats and self-links count) and a
page without links passes nothing on. The default run starts every rank at
1.0 and stops after the first iteration whose truncated mean change
``sum |trunc(1000 (r_i - r_{i-1}))| / (1000 N)`` is below 0.001, or after
``max_iter`` iterations.

Execution plan per iteration: edges never move. They lie hash-partitioned by
``(src, part)``, where a page with many links has one part for every
``LINKS_PER_PART`` of them and any other page has one. Two shuffles carry
rows in proportion to pages, not links: each page's share goes to its parts, and
the partial sums go to their targets, where the rank state already lies. The
state is checkpointed every iteration to cut lineage.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.plan import stored
from linemill.session import work_root

DAMPING = 0.85
TELEPORT = 0.15
TOLERANCE = 0.001
MAX_ITER = 100
#: Links of one page that one task takes.
LINKS_PER_PART = 50_000


@dataclass
class LinkGraph:
    """A link graph prepared for repeated rank updates."""

    nodes: DataFrame  # node, d (out-degree, 0 when none); hash-partitioned by node
    edges: DataFrame  # src, part, dst, m; hash-partitioned by src and part
    n: int
    partitions: int
    links_per_part: int


def link_multiset(links: DataFrame) -> DataFrame:
    """Links with a target: ``src, dst`` (one row per link)."""
    return links.filter(F.col("dst").isNotNull()).select("src", "dst")


def graph_nodes(links: DataFrame) -> DataFrame:
    """V: every declared page and every link target, as ``node``."""
    return (
        links.select(F.col("src").alias("node"))
        .unionByName(links.filter(F.col("dst").isNotNull()).select(F.col("dst").alias("node")))
        .distinct()
    )


def numbered(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``src, dst`` with numbers for pages, and their names (``node, id``). Numbers follow the order of names.

    States of many iterations hold numbers in a fraction of the room of addresses.
    """
    names = stored(graph_nodes(links).orderBy("node").withColumn("id", F.monotonically_increasing_id()), "pages")
    ids = lambda end: names.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id"))
    ends = links.select("src", "dst").join(ids("src"), "src").join(ids("dst"), "dst", "left")
    return stored(ends.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")), "numbered-links"), names


def named(ranks: DataFrame, names: DataFrame) -> DataFrame:
    """Put the names of pages back: ``node, rank``."""
    return ranks.withColumnRenamed("node", "id").join(names, "id").select("node", "rank")


def build_graph(
    spark: SparkSession,
    links: DataFrame,
    partitions: int | None = None,
    links_per_part: int = LINKS_PER_PART,
) -> LinkGraph:
    """Prepare nodes, out-degrees and weighted edges once, checkpointed."""
    work_root(spark)
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = link_multiset(links)
    deg = e.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("d"))
    nodes = (
        graph_nodes(links)
        .join(deg, "node", "left")
        .select("node", F.coalesce("d", F.lit(0)).cast("long").alias("d"))
        .repartition(p, "node")
    )
    nodes = materialize(nodes)
    n = nodes.count()
    parts = _parts(F.col("d"), links_per_part)
    edges = (
        e.groupBy("src", "dst").agg(F.count("*").alias("m"))
        .join(deg.withColumnRenamed("node", "src"), "src")
        .select("src", F.pmod(F.xxhash64("dst"), parts).cast("int").alias("part"), "dst", "m")
        .repartition(p, "src", "part")
    )
    return LinkGraph(nodes, materialize(edges), n, p, links_per_part)


def _parts(links: Column, links_per_part: int) -> Column:
    return F.ceil(links / links_per_part).cast("int")


def link_parts(links: Column, links_per_part: int) -> Column:
    """Numbers of all parts that the links of a page are split into."""
    return F.sequence(F.lit(0), _parts(links, links_per_part) - 1)


def initial_state(graph: LinkGraph, start: float | None = 1.0) -> DataFrame:
    """``node, d, rank`` with every rank at ``start`` (``None`` means 1/N)."""
    r0 = 1.0 / graph.n if start is None else float(start)
    return graph.nodes.select("node", "d", F.lit(r0).alias("rank"))


def rank_step(graph: LinkGraph, state: DataFrame, damping: float = DAMPING, teleport: float = TELEPORT) -> DataFrame:
    """One update: ``node, d, old_rank, rank``."""
    parts = link_parts(F.col("d"), graph.links_per_part)
    shares = state.filter(F.col("d") > 0).select(
        F.col("node").alias("src"), F.explode(parts).alias("part"), (F.col("rank") / F.col("d")).alias("share")
    )
    flows = graph.edges.join(shares.hint("shuffle_hash"), ["src", "part"]).select("dst", (F.col("share") * F.col("m")).alias("x"))
    inflow = flows.groupBy(F.col("dst").alias("node")).agg(F.sum("x").alias("inflow"))
    base = teleport / graph.n
    return state.join(inflow.hint("shuffle_hash"), "node", "left").select(
        "node",
        "d",
        F.col("rank").alias("old_rank"),
        (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"),
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, computing it once and remembering how it is partitioned.

    The frame is cached first so that the checkpoint's count and its file
    write both read the cache; the cache is dropped once the files exist.
    Adaptive execution is off meanwhile, as the partitioning of its plans is
    unknown until they have run, and later joins would shuffle again.
    """
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = df.persist()
        saved = df.checkpoint()
        df.unpersist()
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)
    return saved


def truncated_delta(step: DataFrame) -> DataFrame:
    """One row: ``delta_sum = sum |trunc(1000 (rank - old_rank))|``."""
    per_node = F.abs((F.lit(1000.0) * (F.col("rank") - F.col("old_rank"))).cast("long"))
    return step.agg(F.coalesce(F.sum(per_node), F.lit(0)).cast("long").alias("delta_sum"))


@dataclass
class RankRun:
    """Outcome of a rank run: final state, iteration trace and stop status."""

    ranks: DataFrame  # node, rank
    trace: list[tuple[int, int, float]]  # (iteration, delta_sum, mean_delta)
    iterations: int
    converged: bool


def iterate_truncated(
    graph: LinkGraph,
    state: DataFrame,
    first_iteration: int = 1,
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
    on_iteration=None,
) -> RankRun:
    """Iterate until the truncated mean change is below ``tol`` or ``max_iter``.

    ``on_iteration(i, step)`` sees every new state (for saving snapshots).
    """
    trace: list[tuple[int, int, float]] = []
    i = first_iteration - 1
    converged = False
    while i < max_iter:
        i += 1
        step = materialize(rank_step(graph, state))
        delta_sum = truncated_delta(step).first()["delta_sum"]
        mean = delta_sum / (1000.0 * graph.n)
        trace.append((i, int(delta_sum), mean))
        if on_iteration is not None:
            on_iteration(i, step)
        state = step.select("node", "d", "rank")
        if mean < tol:
            converged = True
            break
    return RankRun(state.select("node", "rank"), trace, i, converged)


def pagerank(spark: SparkSession, links: DataFrame, max_iter: int = MAX_ITER, tol: float = TOLERANCE,
             links_per_part: int = LINKS_PER_PART) -> RankRun:
    """The default run: start at 1.0, truncated stopping rule."""
    links, names = numbered(links)
    graph = build_graph(spark, links, links_per_part=links_per_part)
    run = iterate_truncated(graph, initial_state(graph), max_iter=max_iter, tol=tol)
    return replace(run, ranks=named(run.ranks, names))


def run_result(run: RankRun) -> DataFrame:
    """``node, rank, iterations, converged``."""
    return run.ranks.select(
        "node", "rank", F.lit(run.iterations).cast("int").alias("iterations"), F.lit(run.converged).alias("converged")
    )


def trace_frame(spark: SparkSession, run: RankRun) -> DataFrame:
    """``iteration, delta_sum, mean_delta`` of a run (one row per iteration)."""
    return spark.createDataFrame(run.trace, "iteration int, delta_sum bigint, mean_delta double")


def pagerank_step(spark: SparkSession, links: DataFrame) -> DataFrame:
    """One update from ranks of 1.0: ``node, old_rank, rank``."""
    graph = build_graph(spark, links)
    return rank_step(graph, initial_state(graph)).select("node", "old_rank", "rank")


def pagerank_fixed_point(
    spark: SparkSession,
    links: DataFrame,
    rel_tol: float = 1e-7,
    steps_per_save: int = 5,
) -> DataFrame:
    """Ranks solved to the fixed point: ``node, rank``.

    Starts from the smallest possible rank, ``teleport / N``, so ranks only grow.
    If from one saved state to the next no rank grows by more than ``q`` times its growth
    before, all that is still missing is below ``q / (1 - q)`` times the last growth;
    the run ends once that is within ``rel_tol`` of every rank. It takes no more steps than the
    damping factor alone calls for. Pages without links pass nothing on and are
    ranked once, at the end.
    """
    links, names = numbered(links)
    graph = build_graph(spark, links)
    linking = graph.nodes.filter(F.col("d") > 0)
    edges = graph.edges.join(linking.select(F.col("node").alias("dst")), "dst", "left_semi").select("src", "part", "dst", "m")
    inner = replace(graph, nodes=linking, edges=materialize(edges.repartition(graph.partitions, "src", "part")))
    saved = initial_state(inner, start=TELEPORT / max(graph.n, 1)).withColumn("growth", F.lit(None).cast("double"))
    steps = math.ceil(math.log(2 * max(graph.n, 1) / (TELEPORT * rel_tol)) / math.log(1 / DAMPING))
    for _ in range(0, steps, steps_per_save):
        state = saved.select("node", "d", "rank")
        for _ in range(steps_per_save):
            state = rank_step(inner, state).select("node", "d", "rank")
        before = saved.select("node", F.col("rank").alias("old"), F.col("growth").alias("last"))
        saved = materialize(state.join(before.hint("shuffle_hash"), "node").select(
            "node", "d", "rank", (F.col("rank") - F.col("old")).alias("growth"), "last"))
        if _missing(saved) <= rel_tol:
            break
    ranks = graph.nodes.join(saved.select("node", "rank"), "node", "left").select("node", "d", F.coalesce("rank", F.lit(0.0)).alias("rank"))
    return named(rank_step(graph, ranks).select("node", "rank"), names)


def _missing(saved: DataFrame) -> float:
    """Bound of what any rank still lacks, relative to it; infinite while growth does not fall everywhere."""
    # Smaller growth is rounding.
    grown = saved.filter(F.col("growth") > 1e-12 * F.col("rank"))
    ratio = F.when(F.col("last") > 0, F.col("growth") / F.col("last")).otherwise(F.lit(math.inf))
    worst = grown.agg(F.max(ratio).alias("q"), F.max(F.col("growth") / F.col("rank")).alias("growth")).first()
    if worst["q"] is None:
        return 0.0
    return worst["growth"] * worst["q"] / (1 - worst["q"]) if worst["q"] < 1 else math.inf


def link_degrees(links: DataFrame) -> DataFrame:
    """``node, out_links, distinct_out, in_links`` for every node of V."""
    e = link_multiset(links)
    out = e.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("out_links"), F.count_distinct("dst").alias("distinct_out")
    )
    inn = e.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("in_links"))
    return graph_nodes(links).join(out, "node", "left").join(inn, "node", "left").select(
        "node",
        F.coalesce("out_links", F.lit(0)).cast("long").alias("out_links"),
        F.coalesce("distinct_out", F.lit(0)).cast("long").alias("distinct_out"),
        F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links"),
    )


def dangling_pages(links: DataFrame) -> DataFrame:
    """``node, declared`` for nodes without an outgoing link."""
    with_links = link_multiset(links).select(F.col("src").alias("node")).distinct()
    declared = links.select(F.col("src").alias("node"), F.lit(True).alias("declared")).distinct()
    return graph_nodes(links).join(with_links, "node", "left_anti").join(declared, "node", "left").select(
        "node", F.coalesce("declared", F.lit(False)).alias("declared")
    )


def top_ranked(ranks: DataFrame, k: int = 100) -> DataFrame:
    """``pos, node, rank`` for the ``k`` highest ranks (rank desc, node asc)."""
    from pyspark.sql import Window

    top = ranks.orderBy(F.desc("rank"), F.asc("node")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("rank"), F.asc("node"))).alias("pos"), "node", "rank")


def host_of(node):
    """Lower-cased text after the first ``://`` up to the next ``/``; null without ``://``."""
    rest = F.substring(node, F.instr(node, "://") + 3, F.lit(1 << 30))
    return F.when(F.instr(node, "://") > 0, F.lower(F.substring_index(rest, "/", 1)))


def rank_by_host(ranks: DataFrame) -> DataFrame:
    """``host, pages, rank_sum``; nodes without a scheme form the null host."""
    return ranks.groupBy(host_of(F.col("node")).alias("host")).agg(
        F.count("*").alias("pages"), F.sum("rank").alias("rank_sum")
    )


def section_of(node):
    """First part of the path after the host; null without ``://``, without a path or with an empty part."""
    rest = F.substring(node, F.instr(node, "://") + 3, F.lit(1 << 30))
    path = F.substring(rest, F.instr(rest, "/") + 1, F.lit(1 << 30))
    return F.when((F.instr(node, "://") > 0) & (F.instr(rest, "/") > 0), F.nullif(F.substring_index(path, "/", 1), F.lit("")))


def rank_by_section(ranks: DataFrame) -> DataFrame:
    """``section, pages, rank_sum`` over all hosts; nodes without a section form the null group."""
    return ranks.groupBy(section_of(F.col("node")).alias("section")).agg(
        F.count("*").alias("pages"), F.sum("rank").alias("rank_sum")
    )


# Expected-result SQL (DuckDB) over ``link_lines``.
LINKS_SQL = """
WITH f AS (
  SELECT line_id, string_split(line, chr(9)) AS fields FROM link_lines
  WHERE line IS NOT NULL AND split_part(line, chr(9), 1) <> ''
), l AS (
  SELECT line_id, fields[1] AS src, list_filter(fields[2:], lambda x: x <> '') AS targets FROM f
), links AS (
  SELECT line_id, CAST(unnest(generate_series(1, len(targets))) AS INTEGER) AS pos, src, unnest(targets) AS dst
  FROM l WHERE len(targets) > 0
  UNION ALL
  SELECT line_id, 0 AS pos, src, NULL AS dst FROM l WHERE len(targets) = 0
), e AS (
  SELECT src, dst FROM links WHERE dst IS NOT NULL
), v AS (
  SELECT src AS node FROM links UNION SELECT dst FROM e
)
"""

INGEST_LINK_LISTS_SQL = LINKS_SQL + "SELECT line_id, pos, src, dst FROM links"

LINK_DEGREES_SQL = LINKS_SQL + """
SELECT v.node,
       coalesce(o.out_links, 0) AS out_links, coalesce(o.distinct_out, 0) AS distinct_out,
       coalesce(i.in_links, 0) AS in_links
FROM v
LEFT JOIN (SELECT src, count(*) AS out_links, count(DISTINCT dst) AS distinct_out FROM e GROUP BY src) o ON o.src = v.node
LEFT JOIN (SELECT dst, count(*) AS in_links FROM e GROUP BY dst) i ON i.dst = v.node
"""

DANGLING_PAGES_SQL = LINKS_SQL + """
SELECT node, node IN (SELECT src FROM links) AS declared
FROM v WHERE node NOT IN (SELECT src FROM e)
"""

PAGERANK_STEP_SQL = LINKS_SQL + """
, d AS (SELECT src, count(*) AS d FROM e GROUP BY src)
, n AS (SELECT count(*) AS n FROM v)
SELECT v.node, 1.0::DOUBLE AS old_rank,
       0.15 / (SELECT n FROM n) + 0.85::DOUBLE * coalesce(sum(1.0 / d.d), 0) AS rank
FROM v LEFT JOIN e ON e.dst = v.node LEFT JOIN d ON d.src = e.src
GROUP BY v.node
"""

CO_CITED_PAGES_SQL = LINKS_SQL + """
, t AS (SELECT DISTINCT src AS p, dst AS q FROM e WHERE dst <> src)
SELECT x.q AS a, y.q AS b, count(*) AS n
FROM t x JOIN t y ON x.p = y.p AND x.q < y.q
GROUP BY 1, 2 HAVING count(*) >= 2
"""
