"""Click depth: how many links a visitor must follow to reach each page.

Breadth-first search as Spark jobs. Each round follows only the links of the
pages reached in the round before. The links stay where they are, those of a page
with very many split over several tasks; only the newest pages and their targets
move. The search ends by itself when a round reaches nothing new.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.linkrank import LINKS_PER_PART, build_graph, link_parts, materialize

HOME = ("http://portal.example/",)


def click_depth(spark: SparkSession, links: DataFrame, start: Sequence[str] = HOME, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """``node, depth, via``: fewest links from any start page to each node.

    ``via`` is the page before it on such a path, the first by code point if
    there are several. Both are null for nodes out of reach; start pages have
    depth 0 and no ``via``. Start pages that are no node are ignored.
    """
    graph = build_graph(spark, links, links_per_part=links_per_part)
    at_start = F.when(F.col("node").isin(list(start)), F.lit(0))
    state = materialize(graph.nodes.select("node", "d", at_start.alias("depth"), F.lit(None).cast("string").alias("via")))
    depth = 0
    while not (newest := state.filter(F.col("depth") == depth)).isEmpty():
        depth += 1
        opened = newest.filter(F.col("d") > 0).select(
            F.col("node").alias("src"), F.explode(link_parts(F.col("d"), links_per_part)).alias("part"))
        followed = graph.edges.join(opened.hint("shuffle_hash"), ["src", "part"])
        reached = followed.groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("before"))
        new = F.col("depth").isNull() & F.col("before").isNotNull()
        state = materialize(state.join(reached.hint("shuffle_hash"), "node", "left").select(
            "node", "d", F.when(new, F.lit(depth)).otherwise(F.col("depth")).alias("depth"),
            F.when(new, F.col("before")).otherwise(F.col("via")).alias("via")))
    return state.select("node", "depth", "via")
