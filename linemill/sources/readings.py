"""Temperature reading logs: ``yyyy-MM-dd HH:mm:ss<TAB><number>c``.

A line is valid when it has a tab, the text before the first tab is a real
zero-padded wall-clock time, and the text after it holds a lower-case ``c``
whose prefix (up to the last ``c``) is a plain decimal number. Text after that
``c`` is ignored. Every other line is kept in the reject table with the first
reason that applies, so that ingest plus rejects always covers every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
NUMBER_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

REJECT_REASONS = ("null_line", "no_tab", "bad_time", "no_unit", "bad_number")


def _part(s, start: int, length: int):
    return F.substring(s, start, length).try_cast("int")


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse reading lines into ``line_id, line, ts, value, reason``.

    ``reason`` is null for valid lines. ``ts`` is the time as written
    (timestamp without time zone); no zone conversion happens.
    """
    line = F.col("line")
    tab = F.instr(line, "\t")
    time_text = F.substring_index(line, "\t", 1)
    rest = F.expr("substr(line, instr(line, '\t') + 1)")
    shaped = time_text.rlike(TIME_SHAPE)
    ts = F.when(
        shaped & (_part(time_text, 18, 2) <= 59),
        F.try_make_timestamp_ntz(
            _part(time_text, 1, 4),
            _part(time_text, 6, 2),
            _part(time_text, 9, 2),
            _part(time_text, 12, 2),
            _part(time_text, 15, 2),
            _part(time_text, 18, 2),
        ),
    )
    number_text = F.regexp_extract(rest, r"(?s)^(.*)c", 1)
    value = F.when(number_text.rlike(NUMBER_SHAPE), number_text.try_cast("double"))
    parsed = lines.select("line_id", "file_name", "line", ts.alias("ts"), value.alias("value"),
                          tab.alias("_tab"), F.instr(rest, "c").alias("_c"))
    reason = (
        F.when(F.col("line").isNull(), "null_line")
        .when(F.col("_tab") == 0, "no_tab")
        .when(F.col("ts").isNull(), "bad_time")
        .when(F.col("_c") == 0, "no_unit")
        .when(F.col("value").isNull(), "bad_number")
    )
    return parsed.select("line_id", "file_name", "line", "ts", "value", reason.alias("reason"))


def delivery_month(file_name) -> Column:
    """The ``delivered=YYYY-MM`` month of a reading file name; empty where there is none."""
    return F.regexp_extract(file_name, r"delivered=([0-9]{4}-[0-9]{2})", 1)


def ingest_readings(lines: DataFrame) -> DataFrame:
    """Valid readings: ``line_id, ts, value``; repeated lines stay repeated."""
    return parse_readings(lines).filter(F.col("reason").isNull()).select("line_id", "ts", "value")


def rejected_readings(lines: DataFrame) -> DataFrame:
    """Refused reading lines with the first reason that applies."""
    return parse_readings(lines).filter(F.col("reason").isNotNull()).select(
        "line_id", "line", "reason"
    )


def reading_validation_report(lines: DataFrame) -> DataFrame:
    """Line counts per outcome: ``valid`` or one of the reject reasons."""
    outcome = F.coalesce(F.col("reason"), F.lit("valid")).alias("outcome")
    return parse_readings(lines).groupBy(outcome).agg(F.count("*").alias("n_lines"))


def reading_station_summary(lines: DataFrame) -> DataFrame:
    """``station, year, month, readings, rejects, late``: what each station delivered in a month.

    The month is that of the delivery, null where the file name has none. A
    valid reading is late when it arrives two or more calendar months after its time.
    """
    station = F.regexp_replace(F.substring_index("file_name", "/", -1), r"\.txt\z", "")
    month = delivery_month(F.col("file_name"))
    rows = parse_readings(lines).select(
        station.alias("station"), F.substring(month, 1, 4).try_cast("int").alias("year"),
        F.substring(month, 6, 2).try_cast("int").alias("month"), "ts", F.col("reason").isNull().alias("valid"))
    age = (F.col("year") - F.year("ts")) * 12 + F.col("month") - F.month("ts")
    return rows.groupBy("station", "year", "month").agg(
        F.count_if("valid").alias("readings"), F.count_if(~F.col("valid")).alias("rejects"),
        F.count_if(F.col("valid") & (age >= 2)).alias("late"))


# Expected-result SQL (DuckDB) over the ``reading_lines`` table: every line with its
# parse outcome. The queries below select from it.
PARSED_READINGS_SQL = r"""
WITH cut AS (
  SELECT line_id, line,
         split_part(line, chr(9), 1) AS time_text,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS rest
  FROM reading_lines
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND substr(time_text, 18, 2) <= '59'
              THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS ts,
         regexp_extract(rest, '(?s)^(.*)c', 1) AS num
  FROM cut
), parsed AS (
  SELECT line_id, line, ts,
         CASE WHEN regexp_full_match(num, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(num AS DOUBLE) END AS value,
         CASE WHEN line IS NULL THEN 'null_line'
              WHEN rest IS NULL THEN 'no_tab'
              WHEN ts IS NULL THEN 'bad_time'
              WHEN strpos(rest, 'c') = 0 THEN 'no_unit'
              WHEN NOT regexp_full_match(num, '[+-]?[0-9]+([.][0-9]+)?') THEN 'bad_number' END AS reason
  FROM typed
)
"""

INGEST_READINGS_SQL = PARSED_READINGS_SQL + "SELECT line_id, ts, value FROM parsed WHERE reason IS NULL"

REJECTED_READINGS_SQL = PARSED_READINGS_SQL + "SELECT line_id, line, reason FROM parsed WHERE reason IS NOT NULL"

READING_VALIDATION_REPORT_SQL = PARSED_READINGS_SQL + (
    "SELECT coalesce(reason, 'valid') AS outcome, count(*) AS n_lines FROM parsed GROUP BY 1"
)

READING_STATION_SUMMARY_SQL = PARSED_READINGS_SQL + """
, delivered AS (
  SELECT line_id, regexp_replace(regexp_extract(file_name, '[^/]*$'), '[.]txt$', '') AS station,
         TRY_CAST(regexp_extract(file_name, 'delivered=([0-9]{4})-[0-9]{2}', 1) AS INTEGER) AS year,
         TRY_CAST(regexp_extract(file_name, 'delivered=[0-9]{4}-([0-9]{2})', 1) AS INTEGER) AS month
  FROM reading_lines
)
SELECT station, d.year, d.month, count(*) FILTER (reason IS NULL) AS readings, count(*) FILTER (reason IS NOT NULL) AS rejects,
       count(*) FILTER (reason IS NULL AND 12 * d.year + d.month - 12 * year(ts) - month(ts) >= 2) AS late
FROM parsed JOIN delivered d USING (line_id) GROUP BY station, d.year, d.month
"""
