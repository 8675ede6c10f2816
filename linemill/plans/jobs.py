"""File-to-file jobs for the five workloads.

Every job takes its input and output paths as parameters and returns a
DataFrame over what it wrote, so callers can check or chain the result.
Input is a line table (``fmt='table'``) or a folder of text files
(``fmt='text'``).
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.plan import stored
from linemill.operators import friends, linkrank, monthly, terms, words
from linemill.sinks import fs
from linemill.sinks.text import tsv_line, write_tsv, write_year_buckets
from linemill.sources import adjacency, posts, readings
from linemill.sources.lines import read_lines


def _quarantine(rejects: DataFrame, path: str) -> None:
    rejects.write.mode("overwrite").parquet(path)


# ---- word count -------------------------------------------------------------

def word_count_job(spark: SparkSession, input_path: str, output_path: str, fmt: str = "table") -> DataFrame:
    """Count space-separated tokens; write ``word<TAB>count`` lines (replacing old output)."""
    counts = words.word_count(read_lines(spark, input_path, fmt))
    write_tsv(counts, tsv_line(F.col("word"), F.col("n").cast("string")), output_path)
    return read_word_counts(spark, output_path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back text this library wrote: lines end at ``\\n`` only, so a
    carriage return inside a field survives the round trip."""
    return spark.read.option("lineSep", "\n").text(path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """``word, n`` from ``word<TAB>count`` lines (a word may itself hold tabs)."""
    count_text = F.substring_index("value", "\t", -1)
    word = F.expr("substr(value, 1, length(value) - length(substring_index(value, '\t', -1)) - 1)")
    return read_text(spark, path).select(word.alias("word"), count_text.cast("long").alias("n"))


# ---- monthly top 3 ----------------------------------------------------------

def monthly_top3_job(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str,
                     k: int = 3, fmt: str = "table") -> DataFrame:
    """Top-k readings per month into three year buckets; rejected lines quarantined."""
    parsed = readings.parse_readings(read_lines(spark, input_path, fmt)).persist()
    _quarantine(parsed.filter(F.col("reason").isNotNull()).select("line_id", "line", "reason"), quarantine_path)
    valid = parsed.filter(F.col("reason").isNull()).select("line_id", "ts", "value")
    top = stored(monthly.monthly_top_k(monthly.calendar_keys(valid), k), "monthly-top")
    write_year_buckets(top, output_path)
    parsed.unpersist()
    return read_year_buckets(spark, output_path)


def read_year_buckets(spark: SparkSession, path: str) -> DataFrame:
    """``bucket, year, month, pos, value`` from bucketed ``year<TAB>month<TAB>value`` files."""
    raw = read_text(spark, path)
    f = F.split("value", "\t")
    rows = raw.select(
        F.col("bucket").cast("int").alias("bucket"),
        F.get(f, 0).cast("int").alias("year"),
        F.get(f, 1).cast("int").alias("month"),
        F.get(f, 2).cast("double").alias("value"),
    )
    w = Window.partitionBy("year", "month").orderBy(F.desc("value"))
    return rows.select("bucket", "year", "month", F.row_number().over(w).alias("pos"), "value")


def year_bucket_files(spark: SparkSession, path: str, n: int = monthly.N_BUCKETS) -> DataFrame:
    """``bucket, n_lines, first_line, last_line`` of the files in each of the ``n`` bucket folders.

    Always ``n`` rows; an empty bucket has no lines and two nulls. First and last
    follow year, month, then value descending.
    """
    f = F.split("value", "\t")
    place = F.struct(F.get(f, 0).cast("int"), F.get(f, 1).cast("int"), -F.get(f, 2).cast("double"))
    checks = [
        read_text(spark, f"{path}/bucket={bucket}")
        .agg(F.count("*").alias("n_lines"), F.min_by("value", place).alias("first_line"), F.max_by("value", place).alias("last_line"))
        .select(F.lit(bucket).alias("bucket"), "n_lines", "first_line", "last_line")
        for bucket in range(n)
    ]
    return reduce(DataFrame.unionByName, checks)


# ---- friend recommendation --------------------------------------------------

def friend_recommendation_job(spark: SparkSession, input_path: str, pairs_path: str, output_path: str,
                              fmt: str = "table", chunk: int = 1_000) -> DataFrame:
    """Two stages: non-direct pairs with mutual counts, then one text list per user.

    Stage two starts only after stage one's output committed; both replace
    earlier output. The pairs are compressed, as they are far more than the users.
    """
    edges = adjacency.friend_edges(read_lines(spark, input_path, fmt))
    pairs = friends.shared_pairs(edges, friends.canonical_edges(edges), chunk=chunk)
    scored = friends.exclude_direct_pairs(friends.mutual_counts(pairs))
    write_tsv(scored, tsv_line(F.col("a"), F.col("b"), F.col("mutual").cast("string")), pairs_path, compression="gzip")
    if not fs.is_complete(spark, pairs_path):
        raise RuntimeError(f"first stage did not complete: {pairs_path}")
    f = F.split("value", "\t")
    scored = read_text(spark, pairs_path).select(
        F.get(f, 0).alias("a"), F.get(f, 1).alias("b"), F.get(f, 2).cast("long").alias("mutual")
    )
    lists = friends.recommendation_text(stored(friends.recommendation_lists(friends.mirror_pairs(scored)), "recommendation-lists"))
    lists.select(F.col("line").alias("value")).write.mode("overwrite").text(output_path)
    return lists


# ---- link rank with saved states --------------------------------------------

def _iteration_dir(state_path: str, i: int) -> str:
    return f"{state_path}/iteration={i:05d}"


def _complete_attempt(spark: SparkSession, state_path: str, i: int) -> str | None:
    base = _iteration_dir(state_path, i)
    for attempt in fs.list_dirs(spark, base):
        if fs.is_complete(spark, f"{base}/{attempt}"):
            return f"{base}/{attempt}"
    return None


def last_complete_iteration(spark: SparkSession, state_path: str) -> int:
    """The highest iteration whose saved state committed (0 when none)."""
    done = 0
    for name in fs.list_dirs(spark, state_path):
        if name.startswith("iteration="):
            i = int(name.split("=", 1)[1])
            if i > done and _complete_attempt(spark, state_path, i):
                done = i
    return done


def read_rank_state(spark: SparkSession, path: str) -> DataFrame:
    """``node, rank`` from ``node<TAB>rank<TAB>targets...`` lines."""
    f = F.split("value", "\t")
    return read_text(spark, path).select(F.get(f, 0).alias("node"), F.get(f, 1).cast("double").alias("rank"))


def _targets(links: DataFrame, nodes: DataFrame) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct("line_id", "pos", "dst")))
    per_src = links.filter(F.col("dst").isNotNull()).groupBy(F.col("src").alias("node")).agg(ordered.alias("t"))
    return nodes.select("node").join(per_src, "node", "left").select(
        "node", F.coalesce(F.transform("t", lambda x: x["dst"]), F.array().cast("array<string>")).alias("targets")
    )


def pagerank_job(spark: SparkSession, input_path: str, state_path: str, output_path: str,
                 max_iter: int = linkrank.MAX_ITER, tol: float = linkrank.TOLERANCE,
                 fmt: str = "table", stop_after: int | None = None) -> DataFrame:
    """Iterate link rank, saving ``node<TAB>rank<TAB>targets`` (compressed) after every iteration.

    Each iteration's state goes to its own ``iteration=N/<attempt>`` folder; an
    attempt counts only once its write committed. A run that finds committed
    states resumes from the highest one, numbering on from it; partly written
    iterations are ignored and redone in a new attempt folder. ``stop_after``
    ends this run after that many new iterations without writing the result
    (a planned stop; the next run resumes).
    """
    import uuid

    links = adjacency.ingest_link_lists(read_lines(spark, input_path, fmt))
    numbers, names = linkrank.numbered(links)
    graph = linkrank.build_graph(spark, numbers)
    texts = _targets(links, names).join(names, "node").select(F.col("id").alias("node"), F.col("node").alias("name"), "targets")
    texts = linkrank.materialize(texts.repartition(graph.partitions, "node"))
    start = last_complete_iteration(spark, state_path)
    state = linkrank.initial_state(graph)
    run = None
    if start > 0:
        def read_state(i):
            ranks = read_rank_state(spark, _complete_attempt(spark, state_path, i))
            return ranks.join(names, "node").select(F.col("id").alias("node"), "rank")

        saved = read_state(start)
        prev = (read_state(start - 1)
                if start > 1 else graph.nodes.select("node", F.lit(1.0).alias("rank")))
        state = linkrank.materialize(graph.nodes.join(saved, "node").select("node", "d", "rank").repartition(graph.partitions, "node"))
        step = state.join(prev.withColumnRenamed("rank", "old_rank"), "node")
        delta = linkrank.truncated_delta(step).first()["delta_sum"]
        mean = delta / (1000.0 * graph.n)
        if mean < tol or start >= max_iter:
            run = linkrank.RankRun(state.select("node", "rank"), [(start, int(delta), mean)], start, mean < tol)

    def save(i, step):
        line = tsv_line(F.col("name"), F.col("rank").cast("string"), F.col("targets"))
        out = step.select("node", "rank").join(texts.hint("shuffle_hash"), "node").select(line.alias("value"))
        out.write.text(f"{_iteration_dir(state_path, i)}/{uuid.uuid4().hex[:12]}", compression="gzip")

    if run is None:
        last = max_iter if stop_after is None else min(max_iter, start + stop_after)
        run = linkrank.iterate_truncated(graph, state, first_iteration=start + 1, max_iter=last, tol=tol, on_iteration=save)
    run = replace(run, ranks=linkrank.named(run.ranks, names))
    if not run.converged and run.iterations < max_iter:
        return linkrank.run_result(run)
    linkrank.run_result(run).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# ---- TF-IDF -----------------------------------------------------------------

def count_terms_stage(spark: SparkSession, input_path: str, dictionary_path: str, output_path: str,
                      fmt: str = "table") -> None:
    """Term counts and the corpus total as separate ``kind`` parts of ``counts``; rejected lines in ``quarantine``."""
    count_terms(read_lines(spark, input_path, fmt), spark.read.schema("word string").parquet(dictionary_path), output_path)


def count_terms(lines: DataFrame, dictionary: DataFrame, output_path: str) -> None:
    """The work of :func:`count_terms_stage` for lines at hand."""
    parsed = posts.parse_posts(lines).persist()
    _quarantine(parsed.filter(F.col("reason").isNotNull()).select("line_id", "line", "reason"), f"{output_path}/quarantine")
    accepted = parsed.filter(F.col("reason").isNull()).select("line_id", "file_name", "doc_id", "text")
    tf = terms.term_frequency(terms.tokenize_terms(accepted, dictionary))
    total = terms.corpus_size(accepted)
    counts = tf.select(F.lit("tf").alias("kind"), tsv_line("doc_id", "term", F.col("tf").cast("string")).alias("value"))
    counts = counts.unionByName(total.select(F.lit("total").alias("kind"), F.col("n_docs").cast("string").alias("value")))
    counts.write.mode("overwrite").partitionBy("kind").text(f"{output_path}/counts")
    parsed.unpersist()


def _stored_counts(spark: SparkSession, output_path: str) -> tuple[DataFrame, DataFrame]:
    counts = read_text(spark, f"{output_path}/counts")
    f = F.split("value", "\t")
    tf = counts.filter(F.col("kind") == "tf").select(
        F.get(f, 0).alias("doc_id"), F.get(f, 1).alias("term"), F.get(f, 2).cast("long").alias("tf")
    )
    return tf, counts.filter(F.col("kind") == "total").select(F.col("value").cast("long").alias("n_docs"))


def document_frequency_stage(spark: SparkSession, output_path: str) -> None:
    """Posts per term in ``df``, from the stored counts. Never replaces earlier output."""
    tf, _ = _stored_counts(spark, output_path)
    lines = terms.document_frequency(tf).select(tsv_line("term", F.col("df").cast("string")).alias("value"))
    lines.write.mode("errorifexists").text(f"{output_path}/df")


def _stored_df(spark: SparkSession, output_path: str) -> DataFrame:
    g = F.split("value", "\t")
    return read_text(spark, f"{output_path}/df").select(F.get(g, 0).alias("term"), F.get(g, 1).cast("long").alias("df"))


def scores_stage(spark: SparkSession, output_path: str) -> DataFrame:
    """One ``doc_id<TAB>term:score<TAB>...`` line per post in ``scores``, replaced on a rerun."""
    tf, n_docs = _stored_counts(spark, output_path)
    vectors = stored(terms.vector_text(terms.tfidf_scores(tf, _stored_df(spark, output_path), n_docs)), "vectors")
    vectors.select(F.col("line").alias("value")).write.mode("overwrite").text(f"{output_path}/scores")
    return vectors


def score_new_posts_stage(spark: SparkSession, corpus_path: str, new_path: str) -> DataFrame:
    """Weigh the terms counted in ``new_path`` by the total and document frequencies stored in ``corpus_path``.

    Writes ``scores`` in ``new_path``, replaced on a rerun: ``doc_id``, its
    ``vector`` and how many of its terms the corpus lacks. The corpus stays as it is.
    """
    tf, _ = _stored_counts(spark, new_path)
    _, n_docs = _stored_counts(spark, corpus_path)
    vectors = terms.vectors_of_known_terms(tf, _stored_df(spark, corpus_path), n_docs)
    vectors.write.mode("overwrite").parquet(f"{new_path}/scores")
    return spark.read.parquet(f"{new_path}/scores")


def tfidf_job(spark: SparkSession, input_path: str, dictionary_path: str, output_path: str,
              fmt: str = "table") -> DataFrame:
    """All three stages in turn. With document frequencies stored already it is refused before anything is written."""
    if fs.exists(spark, f"{output_path}/df"):
        raise FileExistsError(f"document frequencies exist already: {output_path}/df")
    count_terms_stage(spark, input_path, dictionary_path, output_path, fmt)
    document_frequency_stage(spark, output_path)
    return scores_stage(spark, output_path)
