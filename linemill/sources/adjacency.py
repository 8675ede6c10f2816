"""Adjacency lines: ``head<TAB>entry<TAB>entry...`` for friend lists and page links.

Lines are cut at every tab with empty fields kept. Lines with an empty first
field declare nothing. Names compare exactly; nothing is trimmed or folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.sources.lines import head_and_entries


def declared_heads(lines: DataFrame) -> DataFrame:
    """Distinct non-empty first fields: ``node`` for every name with a line."""
    return (
        head_and_entries(lines.filter(F.col("line").isNotNull()))
        .filter(F.col("head") != "")
        .select(F.col("head").alias("node"))
        .distinct()
    )


def friend_edges(lines: DataFrame) -> DataFrame:
    """Listed friendships as a set: ``node, friend`` with ``friend`` in F(node).

    F(node) holds the non-empty names of all the node's lines, without the node
    itself; repeats count once. Lists are not symmetrised.
    """
    parsed = head_and_entries(lines.filter(F.col("line").isNotNull())).filter(F.col("head") != "")
    return (
        parsed.select(F.col("head").alias("node"), F.explode("entries").alias("friend"))
        .filter((F.col("friend") != "") & (F.col("friend") != F.col("node")))
        .distinct()
    )


def ingest_friend_lists(lines: DataFrame) -> DataFrame:
    """One row per user with a line: ``node, neighbors`` (sorted, possibly empty)."""
    sets = friend_edges(lines).groupBy("node").agg(F.array_sort(F.collect_list("friend")).alias("neighbors"))
    return declared_heads(lines).join(sets, "node", "left").select(
        "node", F.coalesce("neighbors", F.array().cast("array<string>")).alias("neighbors")
    )


def ingest_link_lists(lines: DataFrame) -> DataFrame:
    """Page links: ``line_id, pos, src, dst``.

    Each non-empty later field is a link, numbered from 1 among them; repeats
    and self-links stay. A line without links gives one row with ``pos`` 0 and
    a null ``dst``, which only declares ``src``.
    """
    parsed = head_and_entries(lines.filter(F.col("line").isNotNull())).filter(F.col("head") != "")
    links = F.filter("entries", lambda e: e != "")
    exploded = parsed.select("line_id", F.col("head").alias("src"), F.posexplode_outer(links).alias("p", "dst"))
    return exploded.select(
        "line_id",
        F.coalesce(F.col("p") + 1, F.lit(0)).cast("int").alias("pos"),
        "src",
        "dst",
    )


def _issue_counts(lines: DataFrame, source: str) -> DataFrame:
    parsed = head_and_entries(lines)
    entries = F.col("entries")
    non_empty = F.filter(entries, lambda e: e != "")
    per_line = parsed.select(
        F.col("line"),
        F.col("head"),
        F.size(F.filter(entries, lambda e: e == "")).alias("empty_entry"),
        F.size(F.filter(entries, lambda e: e == F.col("head"))).alias("self_entry"),
        (F.size(non_empty) - F.size(F.array_distinct(non_empty))).alias("repeated_entry"),
        F.size(non_empty).alias("n_links"),
    )
    not_null = F.col("line").isNotNull()
    has_head = not_null & (F.col("head") != "")
    totals = per_line.agg(
        F.sum(F.when(~not_null, 1).otherwise(0)).alias("null_line"),
        F.sum(F.when(not_null & (F.col("head") == ""), 1).otherwise(0)).alias("empty_head"),
        F.sum(F.when(not_null, F.col("empty_entry")).otherwise(0)).alias("empty_entry"),
        F.sum(F.when(not_null, F.col("self_entry")).otherwise(0)).alias("self_entry"),
        F.sum(F.when(not_null, F.col("repeated_entry")).otherwise(0)).alias("repeated_entry"),
        F.sum(F.when(has_head & (F.col("n_links") == 0), 1).otherwise(0)).alias("no_entries"),
        (F.sum(F.when(has_head, 1).otherwise(0)) - F.count_distinct(F.when(has_head, F.col("head")))).alias(
            "repeated_head"
        ),
        (F.count("line") - F.count_distinct("line")).alias("repeated_line"),
    )
    issues = [
        "null_line", "empty_head", "empty_entry", "self_entry",
        "repeated_entry", "no_entries", "repeated_head", "repeated_line",
    ]
    stacked = F.inline(F.array(*[F.struct(F.lit(i).alias("issue"), F.coalesce(F.col(i).cast("long"), F.lit(0).cast("long")).alias("n")) for i in issues]))
    return totals.select(F.lit(source).alias("source"), stacked)


def adjacency_quality_report(friend_lines: DataFrame, link_lines: DataFrame) -> DataFrame:
    """Counts of each kind of damage in the friend-list and link-list files."""
    return _issue_counts(friend_lines, "friend_lines").unionByName(_issue_counts(link_lines, "link_lines"))
