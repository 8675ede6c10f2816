"""Streaming jobs over line tables arriving as Parquet files in a folder.

Each job reads the folder with the fixed line schema, keeps its offsets (and,
where it aggregates, its state) in a checkpoint folder, and writes every
micro-batch to a :class:`~linemill.sinks.store.VersionLog` under the batch
id. A batch that is replayed after a restart finds its version committed and
is skipped, so no line is lost or counted twice. ``run`` processes what is
available and returns; calling it again later continues from the checkpoint.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from linemill.operators import terms, words
from linemill.plans import merges
from linemill.sinks.store import VersionLog
from linemill.sources import posts, readings
from linemill.sources.lines import LINE_SCHEMA

REJECTS = "line_id long, line string, reason string"
TOP = "year int, month int, pos int, value double"

# Event times are shifted by this interval so that readings before 1970 (negative
# epoch milliseconds) still lie after the stream's initial watermark of zero.
EVENT_CLOCK_SHIFT = "INTERVAL 100 YEARS"


def _frame_maker():
    """Builds ``year, month, pos, value`` frames; kept local so workers need only pandas."""

    def top_frame(key, values):
        n = len(values)
        return pd.DataFrame({
            "year": pd.Series([key[0]] * n, dtype="int32"),
            "month": pd.Series([key[1]] * n, dtype="int32"),
            "pos": pd.Series(range(1, n + 1), dtype="int32"),
            "value": pd.Series(values, dtype="float64"),
        })

    return top_frame


def line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ---- quarantine -------------------------------------------------------------

def reading_quarantine(spark: SparkSession, source: str, out: str, checkpoint: str,
                       files_per_batch: int | None = None) -> None:
    """Route rejected reading lines to ``out/quarantine`` and valid ones to ``out/valid``."""
    log = VersionLog(spark, out)

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = readings.parse_readings(df)
        log.write(batch_id + 1, {
            "quarantine": parsed.filter(F.col("reason").isNotNull()).select("line_id", "line", "reason"),
            "valid": parsed.filter(F.col("reason").isNull()).select("line_id", "ts", "value"),
        })

    _run(line_stream(spark, source, files_per_batch).writeStream.foreachBatch(batch), checkpoint)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    return VersionLog(spark, out).read("quarantine", REJECTS).drop("_version")


# ---- word count -------------------------------------------------------------

def word_count(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Running word counts; each batch upserts the words it touched."""
    log = VersionLog(spark, out)
    counts = words.count_words(words.explode_words(line_stream(spark, source, files_per_batch), keep=()))

    def batch(df: DataFrame, batch_id: int) -> None:
        log.write(batch_id + 1, {"counts": df.select("word", "n")}, {"counts": ["word"]})

    _run(counts.writeStream.outputMode("update").foreachBatch(batch), checkpoint)


def current_word_counts(spark: SparkSession, out: str) -> DataFrame:
    return VersionLog(spark, out).latest("counts", "word string, n long", ["word"])


# ---- monthly top 3 ----------------------------------------------------------

def monthly_top3(spark: SparkSession, source: str, out: str, checkpoint: str, k: int = 3,
                 files_per_batch: int | None = None) -> None:
    """Running monthly top-k; each batch upserts the months it touched and quarantines its rejected lines.

    No reading is dropped for lateness. :func:`quarantined` reads the rejects.
    """
    log = VersionLog(spark, out)

    def batch(df: DataFrame, batch_id: int) -> None:
        if log.committed_attempt(batch_id + 1):
            return
        parsed = readings.parse_readings(df).persist()
        log.write(batch_id + 1, merges.top3_parts(log, parsed, k), merges.TOP_KEYS)
        parsed.unpersist()

    _run(line_stream(spark, source, files_per_batch).writeStream.foreachBatch(batch), checkpoint)


def current_monthly_top3(spark: SparkSession, out: str) -> DataFrame:
    return VersionLog(spark, out).latest("top", TOP, ["year", "month"])


def _final_top_k(k: int):
    _top_frame = _frame_maker()

    def update(key, batches, state):
        if state.hasTimedOut:
            values = list(state.get[0])
            state.remove()
            yield _top_frame(key, values)
            return
        mark = state.getCurrentWatermarkMs()
        values = list(state.get[0]) if state.exists else []
        end_ms = None
        for pdf in batches:
            on_time = pdf[pdf["event_ms"] >= mark]
            values.extend(on_time["value"].tolist())
            if len(pdf):
                end_ms = int(pdf["month_end_ms"].iloc[0])
        if not values:
            return
        values = sorted(values, reverse=True)[:k]
        if end_ms is not None and end_ms <= mark:
            state.remove()
            yield _top_frame(key, values)
            return
        state.update((values,))
        if end_ms is not None:
            state.setTimeoutTimestamp(end_ms)
        yield from ()

    return update


def monthly_top3_late_cutoff(spark: SparkSession, source: str, out: str, checkpoint: str,
                             lateness: str = "90 days", k: int = 3, files_per_batch: int | None = None) -> None:
    """Monthly top-k finalised by event time.

    The watermark trails the latest reading time by ``lateness``. A month is
    written once, when the watermark passes its end; readings older than the
    watermark when they arrive are dropped. A reading dated after the month in
    which its file was delivered counts as of that month's end here, so a wrong
    date doesn't close the months before it.
    """
    log = VersionLog(spark, out)
    parsed = readings.parse_readings(line_stream(spark, source, files_per_batch))
    delivered = F.try_to_timestamp(F.concat(readings.delivery_month("file_name"), F.lit("-01")), F.lit("yyyy-MM-dd"))
    delivery_end = F.add_months(delivered, 1).cast("timestamp")
    valid = parsed.filter(F.col("reason").isNull()).withColumn("delivery_end", delivery_end)
    shift = F.expr(EVENT_CLOCK_SHIFT)
    ts = F.col("ts").cast("timestamp") + shift
    month_end = F.add_months(F.trunc("ts", "month"), 1).cast("timestamp") + shift
    keyed = valid.select(
        F.year("ts").alias("year"), F.month("ts").alias("month"), "value",
        F.least(ts, F.col("delivery_end") + shift).alias("event_time"),
        (F.unix_millis(ts)).alias("event_ms"), F.unix_millis(month_end).alias("month_end_ms"),
    ).withWatermark("event_time", lateness)
    final = keyed.groupBy("year", "month").applyInPandasWithState(
        _final_top_k(k), TOP, "top array<double>", "append", GroupStateTimeout.EventTimeTimeout
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        log.write(batch_id + 1, {"top": df})

    _run(final.writeStream.outputMode("append").foreachBatch(batch), checkpoint)


def finalised_monthly_top3(spark: SparkSession, out: str) -> DataFrame:
    return VersionLog(spark, out).read("top", TOP).drop("_version")


# ---- document frequency -----------------------------------------------------

def document_frequency(spark: SparkSession, source: str, dictionary: DataFrame, out: str, checkpoint: str,
                       files_per_batch: int | None = None) -> None:
    """Running document frequency and corpus size.

    Each batch quarantines rejected lines, adds its accepted lines to the
    corpus size, records the (term, post id) pairs not seen before and
    upserts the df of the terms they touch, so an id seen again does not
    raise df again.
    """
    log = VersionLog(spark, out)

    def batch(df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if log.committed_attempt(version):
            return
        parsed = posts.parse_posts(df).persist()
        accepted = parsed.filter(F.col("reason").isNull()).select("line_id", "file_name", "doc_id", "text")
        pairs = terms.tokenize_terms(accepted, dictionary).select("term", "doc_id").distinct()
        seen = log.read("pairs", "term string, doc_id string").drop("_version")
        new_pairs = pairs.join(seen, ["term", "doc_id"], "left_anti").persist()
        inc = new_pairs.groupBy("term").agg(F.count("*").alias("inc"))
        old = log.latest("df", "term string, df long", ["term"])
        df_rows = inc.join(old, "term", "left").select("term", (F.col("inc") + F.coalesce("df", F.lit(0))).alias("df"))
        log.write(version, {
            "quarantine": parsed.filter(F.col("reason").isNotNull()).select("line_id", "line", "reason"),
            "pairs": new_pairs,
            "df": df_rows,
            "docs": terms.corpus_size(accepted),
        }, {"df": ["term"]})
        new_pairs.unpersist()
        parsed.unpersist()

    _run(line_stream(spark, source, files_per_batch).writeStream.foreachBatch(batch), checkpoint)


def current_document_frequency(spark: SparkSession, out: str) -> DataFrame:
    log = VersionLog(spark, out)
    n_docs = log.read("docs", "n_docs long").agg(F.coalesce(F.sum("n_docs"), F.lit(0)).cast("long").alias("n_docs"))
    return log.latest("df", "term string, df long", ["term"]).withColumn("n_docs", n_docs.scalar())
