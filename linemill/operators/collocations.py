"""Collocations: neighbouring words that stand together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.plan import stored
from linemill.functions.text import space_tokens


def neighbour_counts(lines: DataFrame) -> DataFrame:
    """``first, second, n``: how often each non-empty token is followed by another in the same line."""
    words = lines.select(F.filter(space_tokens(F.col("line")), lambda w: w != "").alias("words")).filter(F.size("words") > 1)
    pairs = F.arrays_zip(F.expr("slice(words, 1, size(words) - 1)").alias("first"), F.expr("slice(words, 2, size(words) - 1)").alias("second"))
    return words.select(F.inline(pairs).alias("first", "second")).groupBy("first", "second").agg(F.count("*").alias("n"))


def collocations(lines: DataFrame, min_count: int = 5, top: int = 100) -> DataFrame:
    """``pos, first, second, n, score``: the ``top`` pairs by log-likelihood ratio.

    Pairs occur at least ``min_count`` times and more often than expected. They are
    counted once and stored; what is joined afterwards is one row per different
    pair, so a very common token weighs no more than its different neighbours.
    """
    pairs = stored(neighbour_counts(lines), "neighbours")
    often = pairs.filter(F.col("n") >= min_count)
    scored = often.join(pairs.groupBy("first").agg(F.sum("n").alias("a")), "first").join(pairs.groupBy("second").agg(F.sum("n").alias("b")), "second")
    scored = scored.withColumn("all", pairs.agg(F.sum("n").alias("all")).scalar())
    n, a, b, all_ = (F.col(c).cast("double") for c in ("n", "a", "b", "all"))
    cells = [(n, a * b), (a - n, a * (all_ - b)), (b - n, (all_ - a) * b), (all_ - a - b + n, (all_ - a) * (all_ - b))]
    score = 2 * sum((F.when(o > 0, o * F.ln(o * all_ / e)).otherwise(0.0) for o, e in cells), F.lit(0.0))
    best = scored.filter(n * all_ > a * b).select("first", "second", "n", score.alias("score"))
    order = [F.desc(F.round("score", 6)), F.asc("first"), F.asc("second")]
    best = best.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("pos"), "first", "second", "n", "score")


# Expected-result SQL (DuckDB) over ``text_lines``.
COLLOCATIONS_SQL = """
WITH lines AS (
  SELECT list_filter(string_split(line, ' '), lambda w: w <> '') AS w FROM text_lines WHERE line IS NOT NULL
), pairs AS (
  SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM lines WHERE len(w) > 1
), counted AS (
  SELECT first, second, count(*) AS n FROM pairs GROUP BY ALL
), sums AS (
  SELECT *, sum(n) OVER (PARTITION BY first)::DOUBLE AS a, sum(n) OVER (PARTITION BY second)::DOUBLE AS b, sum(n) OVER ()::DOUBLE AS t
  FROM counted
), scored AS (
  SELECT first, second, n,
         2 * (n * ln(n / (a * b / t))
              + CASE WHEN a > n THEN (a - n) * ln((a - n) / (a * (t - b) / t)) ELSE 0 END
              + CASE WHEN b > n THEN (b - n) * ln((b - n) / ((t - a) * b / t)) ELSE 0 END
              + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) / ((t - a) * (t - b) / t)) ELSE 0 END) AS score
  FROM sums WHERE n >= 5 AND n * t > a * b
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, first, second) AS INTEGER) AS pos, first, second, n, score
FROM scored ORDER BY pos LIMIT 100
"""
