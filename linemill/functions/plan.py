"""Plan helpers: stored intermediate tables and skew-safe pair generation."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared work folder and read it back, so that it is computed once."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Pairs that one task takes on average.
PAIRS_PER_BLOCK = 2_000_000


def _salt_count(n: Column, chunk: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(n / F.lit(chunk)).cast("int"))


def pairs_within_groups(
    members: DataFrame,
    group: str,
    item: str,
    chunk: int = 1_000,
    extra: list[str] | None = None,
) -> DataFrame:
    """Every unordered pair ``a < b`` of distinct items that share a group.

    ``members`` holds one row per (group, item), without repeats. A group of d
    items gives d(d - 1)/2 rows. Groups larger than ``chunk`` are split into a
    grid of ``s x s`` cells (``s = ceil(d / chunk)``): each item lands in one
    slot by hash and is copied to the s cells of its row and column, so every
    pair meets in exactly one cell and no task handles more than about
    ``chunk**2`` pairs, however hot the group. ``extra`` columns travel with
    each item as ``<name>_a`` and ``<name>_b``.

    The table of large groups has at most ``rows / chunk`` rows; adaptive
    execution broadcasts it once its real size is known.
    """
    extra = extra or []
    sizes = members.groupBy(group).agg(F.count("*").alias("_d")).filter(F.col("_d") > chunk)
    heavy = sizes.select(group, _salt_count(F.col("_d"), chunk).alias("_s"))
    tagged = (
        members.join(heavy, group, "left")
        .withColumn("_s", F.coalesce(F.col("_s"), F.lit(1)))
        .withColumn("_slot", F.pmod(F.xxhash64(F.col(item)), F.col("_s")).cast("int"))
        .withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_s") - 1)))
        .withColumn("_lo", F.least("_slot", "_k"))
        .withColumn("_hi", F.greatest("_slot", "_k"))
    )
    cols_a = [F.col(item).alias("a"), F.col("_slot").alias("_slot_a")] + [
        F.col(c).alias(f"{c}_a") for c in extra
    ]
    cols_b = [F.col(item).alias("b"), F.col("_slot").alias("_slot_b")] + [
        F.col(c).alias(f"{c}_b") for c in extra
    ]
    left = tagged.select(group, "_lo", "_hi", *cols_a)
    right = tagged.select(group, "_lo", "_hi", *cols_b)
    joined = left.join(right, [group, "_lo", "_hi"]).filter(
        (F.col("a") < F.col("b"))
        & (F.col("_lo") == F.least("_slot_a", "_slot_b"))
        & (F.col("_hi") == F.greatest("_slot_a", "_slot_b"))
    )
    return joined.select(
        group, "a", "b", *[f"{c}_a" for c in extra], *[f"{c}_b" for c in extra]
    )


def lists_in_blocks(
    members: DataFrame,
    group: str,
    item: str,
    marks: DataFrame | None = None,
    both: bool = False,
    chunk: int = 1_000,
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> DataFrame:
    """``block, <group>, a, bs, mark``: every item with what it meets in each group, all rows of one ``a`` in one task.

    ``bs`` is a text with a tab between items; it may hold ``a`` itself. See :func:`pairs_in_blocks`.
    """
    members = stored(members.select(group, item), "members")
    sizes = members.groupBy(group).agg(F.count("*").alias("_d"))
    pairs = sizes.agg(F.sum(F.col("_d").cast("double") * F.col("_d"))).first()[0] or 0
    least = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(least, math.ceil(pairs / (1 if both else 2) / pairs_per_block))
    block = lambda name: F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int")
    heavy = sizes.filter(F.col("_d") > chunk).select(group, _salt_count(F.col("_d"), chunk).alias("_s"))
    tagged = members.join(heavy, group, "left").withColumn("_s", F.coalesce("_s", F.lit(1)))
    # Salted apart from the blocks, which use the plain hash.
    slot = F.pmod(F.xxhash64(item, F.lit(1)), F.col("_s")).cast("int")
    listed = tagged.groupBy(group, slot.alias("_slot")).agg(F.sort_array(F.collect_list(item)).alias("_ys"))
    own = tagged.select(group, item, F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_slot"), block(item).alias("block"))
    own = own.groupBy(group, "_slot", "block").agg(F.collect_list(item).alias("_xs"))
    met = own.join(listed.hint("shuffle_hash"), [group, "_slot"])
    others = F.col("_ys") if both else F.filter("_ys", lambda y: y > F.array_min("_xs"))
    # One text takes less room in a shuffle than an array of texts.
    rows = met.select("block", group, F.array_join("_xs", "\t").alias("as"), F.array_join(others, "\t").alias("bs"), F.lit(None).cast("int").alias("mark"))
    if marks is not None:
        rows = rows.unionByName(marks.select(
            block("a").alias("block"), F.lit(None).cast(members.schema[group].dataType).alias(group), F.col("a").alias("as"), F.col("b").alias("bs"), "mark"))
    return rows.repartitionById(blocks, F.col("block")).select("block", group, "mark", "bs", F.explode(F.split("as", "\t")).alias("a"))


def pairs_in_blocks(
    members: DataFrame,
    group: str,
    item: str,
    marks: DataFrame | None = None,
    both: bool = False,
    chunk: int = 1_000,
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> DataFrame:
    """``block, a, b, <group>, mark``: the pairs of :func:`pairs_within_groups`, all of one ``a`` in one task.

    Grouping by ``block, a`` and more needs no further shuffle. Pairs are formed
    after the only one: a block gets the list of a group once, however many of its own
    items are in that group. The number of blocks follows the number of pairs.
    With ``both``, each pair comes in both orders. Rows of ``marks`` (``a, b, mark``) are
    added as they are, without a group; all others have no mark. Items are texts without tabs.
    """
    lists = lists_in_blocks(members, group, item, marks, both, chunk, pairs_per_block)
    formed = lists.select("block", group, "mark", "a", F.explode(F.split("bs", "\t")).alias("b"))
    return formed.filter((F.col("a") != F.col("b")) if both else (F.col("a") < F.col("b")))
