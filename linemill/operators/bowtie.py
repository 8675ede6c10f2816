"""The bow tie of a link graph: its core, what leads there, what it leads to, and the rest.

Pages that reach each other are found by colouring. Every page passes its mark on
along its links, and the smallest mark that arrives stays. Pages that can also be
reached backwards from the owner of their mark, within its colour, form one component with
it. They leave the graph, as do links between colours, and the others go on with
new marks. Well-linked pages have the smallest marks, so the core usually falls in
the first turn; the order of other pages is drawn anew each turn, so a long chain
breaks into pieces instead of losing one page at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.plan import stored
from linemill.operators.linkrank import LINKS_PER_PART, graph_nodes, link_multiset, link_parts, materialize


def spread(links: DataFrame, marks: DataFrame, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """``node, mark``: the smallest mark among a node and all that reach it; null where none does.

    Only nodes whose mark has just changed pass it on. Links stay in place,
    those of a page with very many split over several tasks.
    """
    p = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    degrees = links.groupBy("src").agg(F.count("*").alias("d"))
    part = F.pmod(F.xxhash64("dst"), F.ceil(F.col("d") / links_per_part)).cast("int").alias("part")
    ways = materialize(links.join(degrees, "src").select("src", part, "dst").repartition(p, "src", "part"))
    state = materialize(marks.join(degrees.withColumnRenamed("src", "node"), "node", "left").select(
        "node", "d", "mark", F.col("mark").isNotNull().alias("new")).repartition(p, "node"))
    while not (newest := state.filter("new")).isEmpty():
        opened = newest.filter(F.col("d") > 0).select(
            F.col("node").alias("src"), F.explode(link_parts(F.col("d"), links_per_part)).alias("part"), "mark")
        arrived = ways.join(opened.hint("shuffle_hash"), ["src", "part"]).groupBy(F.col("dst").alias("node")).agg(F.min("mark").alias("other"))
        better = F.col("other").isNotNull() & (F.col("mark").isNull() | (F.col("other") < F.col("mark")))
        state = materialize(state.join(arrived.hint("shuffle_hash"), "node", "left").select(
            "node", "d", F.when(better, F.col("other")).otherwise(F.col("mark")).alias("mark"), better.alias("new")))
    return state.select("node", "mark")


def _backwards(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _on_cycles(links: DataFrame) -> DataFrame:
    """Drop links that start at a page nothing leads to or end at one without links, while that removes many."""
    left = links.count()
    while left:
        entered = links.select(F.col("dst").alias("src")).distinct()
        leaving = links.select(F.col("src").alias("dst")).distinct()
        links = stored(links.join(entered, "src", "left_semi").join(leaving, "dst", "left_semi").select("src", "dst"), "links")
        before, left = left, links.count()
        if left > 0.9 * before:
            break
    return links


def link_components(links: DataFrame, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """``node, root``: the members of each component, under one of its nodes.

    ``links`` holds distinct ``src, dst`` without self-links. Nodes that are missing from
    the result are components of their own; some others of that kind have a row.
    """
    found = [links.select(F.col("src").alias("node"), F.col("src").alias("root")).limit(0)]
    rest = _on_cycles(links)
    while not rest.isEmpty():
        ends = rest.select(F.explode(F.array(
            F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
            F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("e")).select("e.*")
        order = F.struct((-F.least(F.sum("o"), F.sum("i"))).alias("links"), F.xxhash64("node", F.lit(len(found))).alias("draw"), F.col("node").alias("root"))
        colours = spread(rest, ends.groupBy("node").agg(order.alias("mark")), links_per_part).select("node", "mark.root")
        inside = stored(
            rest.join(colours.withColumnRenamed("node", "src"), "src")
            .join(colours.select(F.col("node").alias("dst"), F.col("root").alias("other")), "dst")
            .filter(F.col("root") == F.col("other")).select("src", "dst"), "coloured-links")
        owners = colours.select("node", F.when(F.col("node") == F.col("root"), F.col("root")).alias("mark"))
        members = spread(_backwards(inside), owners, links_per_part).filter(F.col("mark").isNotNull()).select("node", F.col("mark").alias("root"))
        found.append(members)
        rest = _on_cycles(
            inside.join(members.select(F.col("node").alias("src")), "src", "left_anti")
            .join(members.select(F.col("node").alias("dst")), "dst", "left_anti"))
    return reduce(DataFrame.unionByName, found)


def link_bow_tie(spark: SparkSession, links: DataFrame, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """``node, component, size, region`` of every page and link target.

    ``component`` is the first node, by code point, of all that reach each other, and
    ``size`` their number. The largest component is the ``core`` (of equals the one with the
    first node); ``upstream`` nodes lead to it, ``downstream`` ones are reached from it, and
    the rest is ``apart``. Repeated links and self-links change nothing.
    """
    nodes = graph_nodes(links)
    ways = stored(link_multiset(links).filter(F.col("src") != F.col("dst")).distinct(), "links")
    members = link_components(ways, links_per_part)
    sizes = members.groupBy("root").agg(F.min("node").alias("component"), F.count("*").alias("size"))
    placed = stored(
        nodes.join(members.join(sizes, "root"), "node", "left").select(
            "node", F.coalesce("component", "node").alias("component"), F.coalesce("size", F.lit(1)).cast("long").alias("size")),
        "components")
    core = placed.orderBy(F.desc("size"), "component").select("component").first()
    in_core = F.col("component") == F.lit(core["component"] if core else None)
    start = placed.select("node", F.when(in_core, F.lit(1)).alias("mark"))
    after = spread(ways, start, links_per_part).withColumnRenamed("mark", "after")
    before = spread(_backwards(ways), start, links_per_part).withColumnRenamed("mark", "before")
    region = (F.when(in_core, "core").when(F.col("before").isNotNull(), "upstream")
              .when(F.col("after").isNotNull(), "downstream").otherwise("apart"))
    return placed.join(after, "node").join(before, "node").select("node", "component", "size", region.alias("region"))
