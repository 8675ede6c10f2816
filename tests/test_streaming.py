"""Streams and the versioned store over small tables written by the tests."""

from helpers import lines_df

from linemill.sinks.store import WHOLE_EVERY, VersionLog
from linemill.streaming import jobs


def arrive(spark, landing, lines, month):
    lines_df(spark, lines, f"weather/delivered={month}/a.txt").coalesce(1).write.mode("append").parquet(landing)


def test_monthly_stream_keeps_its_rejects(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    arrive(spark, landing, ["2020-01-01 00:00:00\t5c", "no reading", None, "2020-01-02 00:00:00\t7c"], "2020-01")
    jobs.monthly_top3(spark, landing, out, ckpt)
    arrive(spark, landing, ["2020-01-03 00:00:00\t6c", "2020-01-04 00:00:00\t7c", "2020-13-01 00:00:00\t1c"], "2020-02")
    for _ in range(2):  # the second run finds nothing new
        jobs.monthly_top3(spark, landing, out, ckpt)
    assert sorted(r["value"] for r in jobs.current_monthly_top3(spark, out).collect()) == [6, 7, 7]
    assert sorted(r["reason"] for r in jobs.quarantined(spark, out).collect()) == ["bad_time", "no_tab", "null_line"]


def test_late_cutoff_keeps_punctual_months(spark, tmp_path):
    """A reading dated years ahead closes no month; one that is late by more than the cut-off is dropped."""
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    for m in range(1, 10):
        lines = [f"1960-{m:02d}-05 00:00:00\t{m}c"]
        lines += ["1999-01-01 00:00:00\t50c"] if m == 2 else ["1960-01-01 00:00:00\t99c"] if m == 8 else []
        arrive(spark, landing, lines, f"1960-{m:02d}")
        jobs.monthly_top3_late_cutoff(spark, landing, out, ckpt)
    got = sorted((r["year"], r["month"], r["pos"], r["value"]) for r in jobs.finalised_monthly_top3(spark, out).collect())
    assert got == [(1960, m, 1, float(m)) for m in range(1, 6)]


def test_current_table_needs_few_versions(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path / "log"))
    for v in range(1, WHOLE_EVERY + 3):
        rows = spark.createDataFrame([(f"k{v % 4}", v), (f"only{v}", v)], "k string, v int")
        assert log.write(v, {"t": rows}, {"t": ["k"]})
    want = {f"only{v}": v for v in range(1, WHOLE_EVERY + 3)} | {f"k{v % 4}": v for v in range(1, WHOLE_EVERY + 3)}
    latest = log.latest("t", "k string, v int", ["k"])
    assert {r["k"]: r["v"] for r in latest.collect()} == want
    assert latest.count() == len(want)
    assert not any(f"version={v:08d}" in f for f in latest.inputFiles() for v in range(1, WHOLE_EVERY))
