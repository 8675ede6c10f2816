"""Heat waves: unbroken runs of hot days in the readings of all stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.sources.readings import PARSED_READINGS_SQL


def heat_waves(readings: DataFrame, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    """``start_day, end_day, days, peak, peak_day`` of each run of at least ``min_days`` days.

    A day is hot when its highest reading is at least ``threshold``; one without
    valid readings ends a run. Readings shrink to one row per hot day before the
    days are put in order, which one task does: a calendar has few days.
    """
    hot = readings.groupBy(F.to_date("ts").alias("day")).agg(F.max("value").alias("value")).filter(F.col("value") >= threshold)
    run = F.date_sub("day", F.row_number().over(Window.orderBy("day")))  # the same for days in a row
    highest = F.max(F.struct("value", (-F.unix_date("day")).alias("early")))
    waves = hot.withColumn("run", run).groupBy("run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count("*").cast("int").alias("days"), highest.alias("top"))
    return waves.filter(F.col("days") >= min_days).select(
        "start_day", "end_day", "days", F.col("top.value").alias("peak"), F.date_from_unix_date(-F.col("top.early")).alias("peak_day"))


# Expected-result SQL (DuckDB) over ``reading_lines``.
HEAT_WAVES_SQL = PARSED_READINGS_SQL + """
, hot AS (
  SELECT CAST(ts AS DATE) AS day, max(value) AS value FROM parsed WHERE reason IS NULL GROUP BY 1 HAVING max(value) >= 30
), runs AS (
  SELECT *, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS run FROM hot
)
SELECT min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS days, max(value) AS peak,
       min(day) FILTER (value = top) AS peak_day
FROM (SELECT *, max(value) OVER (PARTITION BY run) AS top FROM runs) GROUP BY run HAVING count(*) >= 3
"""
