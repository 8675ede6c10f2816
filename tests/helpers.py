"""Builders for small line tables written inside the tests."""

from linemill.sources.lines import LINE_SCHEMA


def lines_df(spark, lines, file_name="part-00000"):
    """A line table: one row per given line, ids in order."""
    return spark.createDataFrame([(i, file_name, s) for i, s in enumerate(lines)], LINE_SCHEMA)
