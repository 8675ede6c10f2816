import datetime

from helpers import lines_df
from linemill.sources import readings

SAMPLE = [
    "1949-10-01 14:21:02\t34c",
    "1949-10-02 14:01:02\t36c",
    "1950-01-01 11:21:02\t32c",
    "1950-10-01 12:21:02\t37c",
    "1951-12-01 12:21:02\t23c",
    "1950-10-02 12:21:02\t41c",
    "1950-10-03 12:21:02\t27c",
    "1951-07-01 12:21:02\t45c",
    "1951-07-02 12:21:02\t46c",
    "1951-07-03 12:21:03\t47c",
]


def test_values_and_rejects(spark):
    lines = [
        "2000-01-01 00:00:00\t-3.5c",
        "2000-01-01 00:00:00\t34cx",
        "2000-01-01 00:00:00\t31c\tok",
        "2000-01-01 00:00:00\t34",
        "2000-01-01 00:00:00\t34C",
        "2000-01-01 00:00:00\t34cc",
        "2000-01-01 00:00:00\tc",
        "2000-01-01 00:00:00\tNaNc",
        "bad\t1c",
        "1950-13-01 00:00:00\t1c",
        "1950-1-1 1:2:3\t1c",
        "2019-02-30 00:00:00\t1c",
        "2019-02-03 00:00:60\t1c",
        "2019-02-03T00:00:00\t1c",
        "no tab here",
        None,
    ]
    df = lines_df(spark, lines)
    valid = [r["value"] for r in readings.ingest_readings(df).orderBy("line_id").collect()]
    assert valid == [-3.5, 34.0, 31.0]
    reasons = {r["line_id"]: r["reason"] for r in readings.rejected_readings(df).collect()}
    assert reasons == {
        3: "no_unit", 4: "no_unit", 5: "bad_number", 6: "bad_number", 7: "bad_number",
        8: "bad_time", 9: "bad_time", 10: "bad_time", 11: "bad_time", 12: "bad_time", 13: "bad_time",
        14: "no_tab", 15: "null_line",
    }
    report = {r["outcome"]: r["n_lines"] for r in readings.reading_validation_report(df).collect()}
    assert sum(report.values()) == len(lines)


def test_time_is_wall_clock(spark):
    row = readings.ingest_readings(lines_df(spark, ["1946-01-30 02:00:11\t-7c"])).first()
    assert row["ts"] == datetime.datetime(1946, 1, 30, 2, 0, 11)
