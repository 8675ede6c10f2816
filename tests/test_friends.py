from helpers import lines_df
from pyspark.sql import functions as F

from linemill.functions.plan import pairs_in_blocks, pairs_within_groups
from linemill.sources import adjacency

SAMPLE = ["m1\tk1\tk2\tk3", "m2\tk1\tk2", "m3\tk2\tk3\tm1", "k1\tm1"]

EXPECTED = {"k1": "k1\tk2:2,k3:1,", "k2": "k2\tk1:2,k3:2,", "k3": "k3\tk2:2,k1:1,"}


def test_friend_sets_as_written(spark):
    lines = ["a\tb\t\tb\ta", "a\tc", "\tz", "d"]
    got = {r["node"]: r["neighbors"] for r in adjacency.ingest_friend_lists(lines_df(spark, lines)).collect()}
    assert got == {"a": ["b", "c"], "d": []}


def test_salted_pairs_equal_brute_force(spark):
    rows = [(g, f"m{i}") for g in range(3) for i in range(g * 7 + 2)]
    members = spark.createDataFrame(rows, "g int, item string")
    expected = sorted(
        (g, a, b) for g in range(3) for a in [m for gg, m in rows if gg == g]
        for b in [m for gg, m in rows if gg == g] if a < b
    )
    for chunk in (1, 3, 100):
        got = sorted(tuple(r) for r in pairs_within_groups(members, "g", "item", chunk=chunk).collect())
        assert got == expected


def test_lists_follow_ranked_candidates(spark):
    from compare import data_dir

    from linemill import catalog

    folder = data_dir("sf0.001")
    ranked = {}
    for r in sorted(catalog.ranked_candidates(spark, folder).collect(), key=lambda r: (r["node"], r["pos"])):
        ranked.setdefault(r["node"], []).append((r["candidate"], r["mutual"]))
    lists = {r["node"]: [(c["candidate"], c["mutual"]) for c in r["recommendations"]]
             for r in catalog.recommendation_lists(spark, folder).collect()}
    assert lists == ranked


def test_blocks_hold_the_pairs_of_the_groups(spark):
    rows = [("g", f"i{i:02d}") for i in range(23)] + [("h", "i01"), ("h", "i02"), ("k", "i05")]
    members = spark.createDataFrame(rows, "g string, item string")
    want = sorted((g, a, b) for g, a in rows for h, b in rows if g == h and a < b)
    for chunk, size in ((1000, 1000), (4, 10), (1, 1)):
        got = pairs_in_blocks(members, "g", "item", chunk=chunk, pairs_per_block=size)
        assert sorted(map(tuple, got.select("g", "a", "b").collect())) == want
        both = pairs_in_blocks(members, "g", "item", both=True, chunk=chunk, pairs_per_block=size)
        assert sorted(map(tuple, both.select("g", "a", "b").collect())) == sorted(want + [(g, b, a) for g, a, b in want])
        assert both.groupBy("a").agg(F.count_distinct("block").alias("n")).filter("n > 1").isEmpty()
