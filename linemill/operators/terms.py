"""Term extraction, dictionary segmentation and TF-IDF over short posts.

Text is lower-cased and cut into maximal runs of Han characters and maximal
runs of other letters or digits. Han runs are cut further by forward maximum
matching against a dictionary table: from the start of the run take the
longest dictionary word beginning there (one character when none does) and
continue after it.

Segmentation is a join, not a per-row library call: the distinct runs are
exploded into their (position, length) substrings, joined with the
dictionary, reduced to matches per run and walked left to right with a
higher-order ``aggregate``. The walk result is joined back to every
occurrence of the run.

TF-IDF: ``tf`` is the raw count of a term over all lines with a post id,
``df`` the number of post ids having the term, N the number of accepted lines
and ``score = tf * ln(N div df)`` with integer division by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.text import HAN_RUN, lower_terms
from linemill.operators.monthly import top_k_per_group


def term_runs(posts: DataFrame) -> DataFrame:
    """``line_id, doc_id, run_idx, run``: the term runs of each accepted line."""
    return posts.select("line_id", "doc_id", F.posexplode(lower_terms(F.col("text"))).alias("run_idx", "run"))


def _walk(run, matches):
    """Forward maximum matching over ``matches`` sorted by position, longest first."""
    n = F.length(run)
    empty = F.array().cast("array<string>")

    def singles(start, stop):
        return F.transform(F.sequence(start, stop), lambda i: F.substring(run, i, 1))

    def step(acc, m):
        nxt, pieces = acc["next"], acc["pieces"]
        take = m["p"] >= nxt
        gap = F.when(m["p"] > nxt, singles(nxt, m["p"] - 1)).otherwise(empty)
        grown = F.concat(pieces, gap, F.array(F.substring(run, m["p"], m["len"])))
        return F.struct(
            F.when(take, m["p"] + m["len"]).otherwise(nxt).alias("next"),
            F.when(take, grown).otherwise(pieces).alias("pieces"),
        )

    start = F.struct(F.lit(1).alias("next"), empty.alias("pieces"))
    done = F.aggregate(matches, start, step)
    tail = F.when(done["next"] <= n, singles(done["next"], n)).otherwise(empty)
    return F.concat(done["pieces"], tail)


def segment_runs(runs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``run, terms``: each distinct Han run cut into dictionary words.

    ``runs`` has a ``run`` column (repeats allowed); ``dictionary`` a ``word``
    column (repeats change nothing).
    """
    words = dictionary.select("word").filter(F.length("word") >= 2).distinct()
    max_len = words.agg(F.max(F.length("word")).alias("m")).first()["m"] or 1
    distinct_runs = runs.select("run").distinct()
    lengths = F.sequence(F.lit(2), F.lit(max(max_len, 2)))
    subs = (
        distinct_runs.filter(F.length("run") >= 2)
        .select(
            "run",
            F.explode(
                F.flatten(
                    F.transform(
                        F.sequence(F.lit(1), F.length("run") - 1),
                        lambda p: F.transform(
                            F.filter(lengths, lambda k: p + k - 1 <= F.length("run")),
                            lambda k: F.struct(p.alias("p"), k.alias("len"), F.substring("run", p, k).alias("word")),
                        ),
                    )
                )
            ).alias("s"),
        )
        .select("run", "s.*")
    )
    if max_len < 2:
        subs = subs.limit(0)
    matched = subs.join(words, "word").select("run", "p", "len")
    keyed = F.struct(F.col("p"), (-F.col("len")).alias("neg"), F.col("len"))
    per_run = matched.groupBy("run").agg(F.array_sort(F.collect_list(keyed)).alias("matches"))
    cut = distinct_runs.join(per_run, "run", "left").select(
        "run", _walk(F.col("run"), F.coalesce("matches", F.array().cast("array<struct<p:int,neg:int,len:int>>"))).alias("terms")
    )
    return cut


def segment_dictionary(posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``run, terms`` for every distinct Han run in the posts."""
    runs = term_runs(posts).filter(F.col("run").rlike(HAN_RUN))
    return segment_runs(runs, dictionary)


def tokenize_terms(posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``line_id, doc_id, pos, term``: one row per term occurrence, in line order."""
    runs = term_runs(posts)
    is_han = F.col("run").rlike(HAN_RUN)
    han = runs.filter(is_han)
    cut = segment_runs(han, dictionary)
    han_terms = han.join(cut, "run").select(
        "line_id", "doc_id", "run_idx", F.posexplode("terms").alias("piece", "term")
    )
    other = runs.filter(~is_han).select("line_id", "doc_id", "run_idx", F.lit(0).alias("piece"), F.col("run").alias("term"))
    pieces = han_terms.unionByName(other)
    w = Window.partitionBy("line_id").orderBy("run_idx", "piece")
    return pieces.select("line_id", "doc_id", F.row_number().over(w).alias("pos"), "term")


def term_frequency(terms: DataFrame) -> DataFrame:
    """``doc_id, term, tf``: raw counts over all lines with the id."""
    return terms.groupBy("doc_id", "term").agg(F.count("*").alias("tf"))


def corpus_size(posts: DataFrame) -> DataFrame:
    """One row ``n_docs``: the number of accepted lines."""
    return posts.agg(F.count("*").alias("n_docs"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """``term, df``: the number of post ids with the term."""
    return tf.groupBy("term").agg(F.count("*").alias("df"))


def tfidf_scores(tf: DataFrame, df: DataFrame, n_docs: DataFrame, real_division: bool = False) -> DataFrame:
    """``doc_id, term, tf, df, score``.

    ``score = tf * ln(N div df)`` (integer division), or ``tf * ln(N / df)``
    with ``real_division``. ``n_docs`` is the one-row corpus size, used as a
    scalar subquery (computed once, then a constant in every task).
    """
    joined = tf.join(df, "term").withColumn("n_docs", n_docs.select("n_docs").scalar())
    ratio = F.expr("n_docs / df") if real_division else F.expr("n_docs div df")
    return joined.select("doc_id", "term", "tf", "df", (F.col("tf") * F.ln(ratio)).alias("score"))


def tfidf_vectors(scores: DataFrame) -> DataFrame:
    """``doc_id, vector``: each post id's terms mapped to their scores."""
    entries = F.array_sort(F.collect_list(F.struct("term", "score")))
    return scores.groupBy("doc_id").agg(F.map_from_entries(entries).alias("vector"))


def vectors_of_known_terms(tf: DataFrame, df: DataFrame, n_docs: DataFrame) -> DataFrame:
    """``doc_id, vector, unknown_terms``: posts weighed by the statistics of another corpus.

    Terms without a document frequency there get no weight and are counted.
    """
    weighed = tf.join(df, "term", "left").withColumn("n_docs", n_docs.select("n_docs").scalar())
    score = F.col("tf") * F.ln(F.expr("n_docs div df"))
    known = F.when(F.col("df").isNotNull(), F.struct("term", score.alias("score")))
    return weighed.groupBy("doc_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(known))).alias("vector"), F.count_if(F.col("df").isNull()).alias("unknown_terms"))


def score_text(x):
    """English-form number: thousands commas, at most five decimals, half-even."""
    return F.call_function("format_number", x, F.lit("#,##0.#####"))


def vector_text(scores: DataFrame) -> DataFrame:
    """``doc_id, vector, line`` where line is ``doc_id<TAB>term:score<TAB>...``."""
    entries = F.array_sort(F.collect_list(F.struct("term", "score")))
    grouped = scores.groupBy("doc_id").agg(entries.alias("e"))
    items = F.transform("e", lambda x: F.concat(x["term"], F.lit(":"), score_text(x["score"]), F.lit("\t")))
    return grouped.select(
        "doc_id",
        F.map_from_entries("e").alias("vector"),
        F.concat(F.col("doc_id"), F.lit("\t"), F.array_join(items, "")).alias("line"),
    )


def tfidf_top_terms(scores: DataFrame, k: int = 10) -> DataFrame:
    """``doc_id, pos, term, score``: the ``k`` best terms per post id."""
    top = top_k_per_group(scores, ["doc_id"], [F.desc("score"), F.asc("term")], k)
    return top.select("doc_id", "pos", "term", "score")


def vocabulary_stats(tf: DataFrame) -> DataFrame:
    """``term, df, cf``: post ids with the term and its total count."""
    return tf.groupBy("term").agg(F.count("*").alias("df"), F.sum("tf").cast("long").alias("cf"))


def zero_score_terms(df: DataFrame, n_docs: DataFrame) -> DataFrame:
    """``term, df`` for terms in more than half the posts (``N div df = 1``)."""
    with_n = df.withColumn("n_docs", n_docs.select("n_docs").scalar())
    return with_n.filter(F.expr("n_docs div df = 1")).select("term", "df")


def duplicate_post_ids(posts: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_texts`` for ids on two or more accepted lines."""
    return (
        posts.groupBy("doc_id")
        .agg(F.count("*").alias("n_lines"), F.count_distinct("text").alias("n_texts"))
        .filter(F.col("n_lines") >= 2)
    )


# Expected-result SQL (DuckDB) over ``post_lines`` and ``seg_words``. Forward maximum
# matching is a leftmost-first alternation of the dictionary words, longest
# first, with any single character as the last alternative.
def _terms_sql() -> str:
    from linemill.sources.posts import PARSED_POSTS_SQL

    return PARSED_POSTS_SQL + r"""
, posts AS (SELECT line_id, file_name, doc_id, text FROM parsed WHERE reason IS NULL)
, pat AS (
  SELECT coalesce(string_agg(word, '|' ORDER BY length(word) DESC, word), '') || CASE WHEN count(*) > 0 THEN '|.' ELSE '.' END AS p
  FROM (SELECT DISTINCT word FROM seg_words WHERE length(word) >= 2)
)
, lists AS (
  SELECT line_id, doc_id,
         flatten(list_transform(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'),
           lambda r: flatten(list_transform(regexp_extract_all(r, '\p{Han}+|[^\p{Han}]+'),
             lambda s: CASE WHEN regexp_matches(s, '^\p{Han}') THEN regexp_extract_all(s, pat.p) ELSE [s] END)))) AS t
  FROM posts, pat
)
, terms AS (
  SELECT line_id, doc_id, CAST(unnest(generate_series(1, len(t))) AS INTEGER) AS pos, unnest(t) AS term
  FROM lists WHERE len(t) > 0
)
, tf AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY doc_id, term)
, df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
, n AS (SELECT count(*) AS n_docs FROM posts)
, scores AS (
  SELECT tf.doc_id, tf.term, tf.tf, df.df, tf.tf * ln(n.n_docs // df.df) AS score,
         tf.tf * ln(n.n_docs / df.df) AS real_score
  FROM tf JOIN df USING (term), n
)
"""


TOKENIZE_TERMS_SQL = _terms_sql() + "SELECT line_id, doc_id, pos, term FROM terms"
TERM_FREQUENCY_SQL = _terms_sql() + "SELECT doc_id, term, tf FROM tf"
CORPUS_SIZE_SQL = _terms_sql() + "SELECT n_docs FROM n"
DOCUMENT_FREQUENCY_SQL = _terms_sql() + "SELECT term, df FROM df"
TFIDF_SCORES_SQL = _terms_sql() + "SELECT doc_id, term, tf, df, score FROM scores"
TFIDF_SCORES_REAL_DIVISION_SQL = _terms_sql() + "SELECT doc_id, term, tf, df, real_score AS score FROM scores"
TFIDF_TOP_TERMS_SQL = _terms_sql() + """
SELECT doc_id, pos, term, score FROM (
  SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, term) AS INTEGER) AS pos, term, score
  FROM scores) WHERE pos <= 10
"""
VOCABULARY_STATS_SQL = _terms_sql() + "SELECT term, count(*) AS df, sum(tf)::BIGINT AS cf FROM tf GROUP BY term"
ZERO_SCORE_TERMS_SQL = _terms_sql() + "SELECT term, df FROM df, n WHERE n.n_docs // df.df = 1"
DUPLICATE_POST_IDS_SQL = _terms_sql() + """
SELECT doc_id, count(*) AS n_lines, count(DISTINCT text) AS n_texts FROM posts GROUP BY doc_id HAVING count(*) >= 2
"""
SEGMENT_DICTIONARY_SQL = _terms_sql() + r"""
, runs AS (
  SELECT DISTINCT unnest(regexp_extract_all(lower(text), '\p{Han}+')) AS run FROM posts
)
SELECT run, regexp_extract_all(run, pat.p) AS terms FROM runs, pat
"""
TFIDF_NEW_POSTS_SQL = _terms_sql() + """
, dated AS (SELECT t.doc_id, t.term, p.file_name < 'posts/dt=2024-07-01' AS old FROM terms t JOIN posts p USING (line_id))
, known AS (SELECT term, count(DISTINCT doc_id) AS df FROM dated WHERE old GROUP BY term)
, total AS (SELECT count(*) AS n FROM posts WHERE file_name < 'posts/dt=2024-07-01')
, fresh AS (SELECT doc_id, term, count(*) AS tf FROM dated WHERE NOT old GROUP BY ALL)
SELECT doc_id, map_from_entries(coalesce(list((term, tf * ln(n // df))) FILTER (df IS NOT NULL), [])) AS vector,
       count(*) FILTER (df IS NULL) AS unknown_terms
FROM fresh LEFT JOIN known USING (term), total GROUP BY doc_id
"""
