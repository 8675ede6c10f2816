"""Subjects of the posts: clusters of TF-IDF vectors around shared centres.

Every post belongs to one cluster, whose centre is the mean of its members'
vectors, each scaled to length 1. In turn, centres are computed from all posts
and posts move to the nearest centre, until hardly any would still move.

Vectors are rows of (post, term, weight) kept together by post, and the centres
one row per term with its weight in each cluster. While the centres are small they
go to every task and the vectors stay in place; larger ones are joined by term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.plan import stored
from linemill.operators.linkrank import materialize

#: Centres of up to so many numbers (about 80 MB) are sent to every task.
SHARED = 10_000_000


def unit_vectors(scores: DataFrame) -> DataFrame:
    """``doc_id, term, w``: scaled to length 1 per post; posts whose scores are all zero are left out."""
    norm = F.sqrt(F.sum(F.col("score") * F.col("score")).over(Window.partitionBy("doc_id")))
    return scores.filter(F.col("score") != 0).select("doc_id", "term", (F.col("score") / norm).alias("w"))


def _centres(vectors: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """``term, v``: for each term its weight in the centre of each cluster, all centres scaled to length 1."""
    own = vectors.join(members.hint("shuffle_hash"), "doc_id")
    sums = stored(own.groupBy("term").agg(F.array(*[
        F.coalesce(F.sum(F.when(F.col("cluster") == j, F.col("w"))), F.lit(0.0)) for j in range(k)]).alias("v")), "centres")
    norms = sums.agg(*[F.sqrt(F.sum(F.col("v")[j] * F.col("v")[j])) for j in range(k)]).first()
    scaled = F.zip_with("v", F.array(*[F.lit(n or 1.0) for n in norms]), lambda x, n: x / n)
    return sums.select("term", scaled.alias("v"))


def _nearest(vectors: DataFrame, members: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """``doc_id, kind, cluster, cosine`` with its own centre, and ``best, best_cosine`` with the nearest."""
    cosines = F.array(*[F.sum(F.col("w") * F.col("v")[j]) for j in range(k)])
    near = vectors.join(centres, "term").groupBy("doc_id").agg(cosines.alias("c"))
    own = F.get("c", F.col("cluster"))
    best = F.array_max("c")
    moves = best > own + 1e-9
    return members.join(near.hint("shuffle_hash"), "doc_id").select(
        "doc_id", "kind", "cluster", own.alias("cosine"),
        F.when(moves, F.array_position("c", best).cast("int") - 1).otherwise(F.col("cluster")).alias("best"), best.alias("best_cosine"))


def _refill(state: DataFrame, k: int, kinds: int) -> Column | None:
    """The next cluster of every post, with empty clusters given to the posts that fit worst where they are."""
    filled = {r["best"] for r in state.select("best").distinct().collect()}
    missing = [j for j in range(k) if j not in filled][:max(0, min(k, kinds) - len(filled))]
    if not missing:
        return None
    worst = state.groupBy("kind").agg(F.min("best_cosine").alias("c")).orderBy("c", "kind").limit(len(missing)).collect()
    moved = F.col("best")
    for j, r in zip(missing, worst):
        moved = F.when(F.col("kind") == r["kind"], F.lit(j)).otherwise(moved)
    return moved


def post_clusters(scores: DataFrame, k: int = 20, unsettled: float = 0.01) -> DataFrame:
    """``doc_id, cluster, cosine``: each post's cluster (0 to k - 1) and its cosine with the centre of that cluster.

    Ends when at most a share ``unsettled`` of the posts lies nearer to another
    centre. No cluster is empty if there are ``k`` different vectors. Posts begin
    grouped by their weightiest term.
    """
    vectors = materialize(unit_vectors(scores).repartition("doc_id"))
    kind = F.xxhash64(F.array_sort(F.collect_list(F.struct("term", F.round("w", 9)))))
    first = F.pmod(F.xxhash64(F.max_by("term", F.struct("w", "term"))), F.lit(k)).cast("int")
    members = materialize(vectors.groupBy("doc_id").agg(kind.alias("kind"), first.alias("cluster")))
    posts, kinds = members.agg(F.count("*"), F.count_distinct("kind")).first()
    small = vectors.select("term").distinct().count() * k <= SHARED
    while True:
        centres = _centres(vectors, members.select("doc_id", "cluster"), k)
        state = materialize(_nearest(vectors, members, F.broadcast(centres) if small else centres, k))
        refilled = _refill(state, k, kinds)
        if refilled is None and state.filter(F.col("best") != F.col("cluster")).count() <= unsettled * posts:
            if state.select("cluster").distinct().count() >= min(k, kinds):
                return state.select("doc_id", "cluster", "cosine")
        members = state.select("doc_id", "kind", (F.col("best") if refilled is None else refilled).alias("cluster"))
