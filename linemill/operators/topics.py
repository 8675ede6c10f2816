"""Trending topics: ``#topics#`` of the posts whose daily use rises against the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.operators.monthly import top_k_per_group
from linemill.sources.posts import PARSED_POSTS_SQL


def topic_days(posts: DataFrame) -> DataFrame:
    """``day, topic, posts``: different post ids that use a topic on the day their file is dated (``dt=``)."""
    day = F.regexp_extract("file_name", "dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
    topics = F.array_distinct(F.regexp_extract_all("text", F.lit("#([^#]+)#"), 1))
    used = posts.select(day.alias("day"), "doc_id", F.explode(topics).alias("topic")).filter(F.col("day").isNotNull())
    return used.distinct().groupBy("day", "topic").agg(F.count("*").alias("posts"))


def trending_topics(posts: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """``day, pos, topic, posts, before``: each day's ``k`` topics with the greatest rise.

    ``before`` adds up the ``days`` calendar days before, where days without the
    topic count as zero. Topics are ordered by ``days * posts - before``.
    """
    week = Window.partitionBy("topic").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    counted = topic_days(posts).withColumn("before", F.coalesce(F.sum("posts").over(week), F.lit(0)))
    rise = F.desc(F.lit(days) * F.col("posts") - F.col("before"))
    return top_k_per_group(counted, ["day"], [rise, F.asc("topic")], k).select("day", "pos", "topic", "posts", "before")


# Expected-result SQL (DuckDB) over ``post_lines``.
TRENDING_TOPICS_SQL = PARSED_POSTS_SQL + """
, used AS (
  SELECT DISTINCT try_cast(regexp_extract(file_name, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day, doc_id,
         unnest(regexp_extract_all(text, '#([^#]+)#', 1)) AS topic
  FROM parsed WHERE reason IS NULL
), days AS (
  SELECT day, topic, count(*) AS posts FROM used WHERE day IS NOT NULL GROUP BY ALL
), risen AS (
  SELECT d.day, d.topic, d.posts, coalesce(sum(e.posts), 0)::BIGINT AS before
  FROM days d LEFT JOIN days e ON e.topic = d.topic AND e.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY ALL
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY 7 * posts - before DESC, topic) AS INTEGER) AS pos, topic, posts, before
FROM risen QUALIFY pos <= 10
"""
