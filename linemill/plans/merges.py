"""Incremental merges: fold newly arrived line files into stored results.

The store records which files each merge took in, so a file merged twice
changes nothing, and each merge rewrites only the keys its files touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import monthly, words
from linemill.sinks.store import VersionLog
from linemill.sources import readings

FILES = "file_name string"
COUNTS = "word string, n long"
TOP = "year int, month int, pos int, value double"
REJECTS = "line_id long, line string, reason string"
TOP_KEYS = {"top": ["year", "month"]}


def _new_lines(log: VersionLog, lines: DataFrame) -> DataFrame:
    seen = log.read("files", FILES).select("file_name")
    return lines.join(seen, "file_name", "left_anti")


def merge_word_counts(spark: SparkSession, store_path: str, lines: DataFrame) -> bool:
    """Add the counts of the not yet merged files among ``lines`` to the store."""
    log = VersionLog(spark, store_path)
    fresh = _new_lines(log, lines).persist()
    files = fresh.select("file_name").distinct()
    if files.limit(1).count() == 0:
        fresh.unpersist()
        return False
    delta = words.word_count(fresh)
    old = log.latest("counts", COUNTS, ["word"])
    touched = delta.join(old, "word", "left").select(
        "word", (delta["n"] + F.coalesce(old["n"], F.lit(0))).alias("n")
    )
    done = log.write(log.next_version(), {"counts": touched, "files": files}, {"counts": ["word"]})
    fresh.unpersist()
    return done


def word_counts(spark: SparkSession, store_path: str) -> DataFrame:
    """The current stored counts: ``word, n``."""
    return VersionLog(spark, store_path).latest("counts", COUNTS, ["word"])


def top3_parts(log: VersionLog, parsed: DataFrame, k: int) -> dict[str, DataFrame]:
    """What parsed reading lines change: new ``top`` rows of the months they touch, and the ``quarantine`` of rejects."""
    rejects = parsed.filter(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    valid = parsed.filter(F.col("reason").isNull()).select("line_id", "ts", "value")
    fresh = monthly.monthly_top_k(monthly.calendar_keys(valid), k)
    months = fresh.select("year", "month").distinct()
    old = log.latest("top", TOP, ["year", "month"]).join(months, ["year", "month"], "left_semi")
    return {"top": monthly.monthly_top_k(fresh.unionByName(old), k), "quarantine": rejects}


def merge_monthly_top3(spark: SparkSession, store_path: str, lines: DataFrame, k: int = 3) -> bool:
    """Merge reading files into the stored monthly top-k; rejects are quarantined per batch."""
    log = VersionLog(spark, store_path)
    fresh = _new_lines(log, lines).persist()
    files = fresh.select("file_name").distinct()
    if files.limit(1).count() == 0:
        fresh.unpersist()
        return False
    parsed = readings.parse_readings(fresh)
    done = log.write(log.next_version(), {**top3_parts(log, parsed, k), "files": files}, TOP_KEYS)
    fresh.unpersist()
    return done


def monthly_top3(spark: SparkSession, store_path: str) -> DataFrame:
    """The current stored monthly top-k: ``year, month, pos, value``."""
    return VersionLog(spark, store_path).latest("top", TOP, ["year", "month"])
