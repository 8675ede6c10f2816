"""Line sources: stored line tables and plain text files.

A line table has one row per text line: ``line_id`` (load order), the
``file_name`` it came from and the ``line`` itself (null where the bytes could
not be decoded). Plain text folders are read into the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linemill.functions.text import tab_fields

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored line table (Parquet) with the fixed line schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under ``path`` line by line, as a line table.

    ``file_name`` is the file's full path. ``line_id`` orders lines by file and
    position within the read; it is unique but not dense. Only a line feed ends
    a line, so carriage returns stay in it.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )


def read_lines(spark: SparkSession, path: str, fmt: str = "table") -> DataFrame:
    """Read lines from a line table (``fmt='table'``) or a text folder (``'text'``)."""
    if fmt == "table":
        return read_line_table(spark, path)
    if fmt == "text":
        return read_text_files(spark, path)
    raise ValueError(f"unknown line format {fmt!r}")


def key_value(lines: DataFrame) -> DataFrame:
    """``line_id, key, value``: each line cut at its first tab.

    Without a tab the whole line is the key and the value is empty. Further tabs
    stay in the value. Null lines give no row.
    """
    parts = F.split(F.col("line"), "\t", 2)
    return lines.filter(F.col("line").isNotNull()).select(
        "line_id",
        F.get(parts, 0).alias("key"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("value"),
    )


def head_and_entries(lines: DataFrame) -> DataFrame:
    """Split adjacency lines: ``head`` is the first tab field, ``entries`` the rest."""
    fields = tab_fields(F.col("line"))
    return lines.select(
        "line_id",
        "file_name",
        "line",
        F.get(fields, 0).alias("head"),
        F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))).alias("entries"),
    )


# Expected-result SQL (DuckDB) over the three keyed line tables.
KEY_VALUE_SQL = """
SELECT source, line_id, split_part(line, chr(9), 1) AS key,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
FROM (SELECT 'reading_lines' AS source, line_id, line FROM reading_lines
      UNION ALL SELECT 'friend_lines', line_id, line FROM friend_lines
      UNION ALL SELECT 'link_lines', line_id, line FROM link_lines)
WHERE line IS NOT NULL
"""
