"""Short-post lines: ``post_id<TAB>content[<TAB>extra...]``.

The line is stripped of characters up to U+0020 at both ends and accepted when
a tab remains. The id is the first field and the text the second, both
stripped the same way; later fields are ignored. Ids stay text as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.text import strip_control, tab_fields

REJECT_REASONS = ("null_line", "blank", "no_tab")


def parse_posts(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, line, doc_id, text, reason`` (reason null when accepted)."""
    stripped = strip_control(F.col("line"))
    fields = tab_fields(stripped)
    reason = (
        F.when(F.col("line").isNull(), "null_line")
        .when(stripped == "", "blank")
        .when(F.instr(stripped, "\t") == 0, "no_tab")
    )
    return lines.select(
        "line_id",
        "file_name",
        "line",
        strip_control(F.get(fields, 0)).alias("doc_id"),
        strip_control(F.get(fields, 1)).alias("text"),
        reason.alias("reason"),
    )


def ingest_posts(lines: DataFrame) -> DataFrame:
    """Accepted post lines: ``line_id, file_name, doc_id, text``."""
    return parse_posts(lines).filter(F.col("reason").isNull()).select(
        "line_id", "file_name", "doc_id", "text"
    )


def rejected_posts(lines: DataFrame) -> DataFrame:
    """Refused post lines: ``line_id, line, reason``."""
    return parse_posts(lines).filter(F.col("reason").isNotNull()).select(
        "line_id", "line", "reason"
    )


def post_validation_report(lines: DataFrame) -> DataFrame:
    """Line counts per outcome: ``accepted`` or one of the reject reasons."""
    outcome = F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome")
    return parse_posts(lines).groupBy(outcome).agg(F.count("*").alias("n_lines"))


def filter_by_source_file(posts: DataFrame, fragment: str = "part-r-00003") -> DataFrame:
    """Accepted posts whose file name does not contain ``fragment`` (case-sensitive)."""
    return posts.filter(~F.col("file_name").contains(fragment))


# Expected-result SQL (DuckDB) over ``post_lines``: every line with its outcome.
PARSED_POSTS_SQL = r"""
WITH s AS (
  SELECT line_id, file_name, line,
         regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stripped
  FROM post_lines
), parsed AS (
  SELECT line_id, file_name, line,
         regexp_replace(split_part(stripped, chr(9), 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS doc_id,
         regexp_replace(split_part(stripped, chr(9), 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text,
         CASE WHEN line IS NULL THEN 'null_line'
              WHEN stripped = '' THEN 'blank'
              WHEN strpos(stripped, chr(9)) = 0 THEN 'no_tab' END AS reason
  FROM s
)
"""

INGEST_POSTS_SQL = PARSED_POSTS_SQL + "SELECT line_id, file_name, doc_id, text FROM parsed WHERE reason IS NULL"

REJECTED_POSTS_SQL = PARSED_POSTS_SQL + "SELECT line_id, line, reason FROM parsed WHERE reason IS NOT NULL"

POST_VALIDATION_REPORT_SQL = PARSED_POSTS_SQL + (
    "SELECT coalesce(reason, 'accepted') AS outcome, count(*) AS n_lines FROM parsed GROUP BY 1"
)

FILTER_BY_SOURCE_FILE_SQL = PARSED_POSTS_SQL + (
    "SELECT line_id, file_name, doc_id, text FROM parsed "
    "WHERE reason IS NULL AND strpos(file_name, 'part-r-00003') = 0"
)
