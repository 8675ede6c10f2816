"""Named queries over a folder of tables.

Each function takes a session and a folder holding the line tables
(``reading_lines``, ``friend_lines``, ``link_lines``, ``post_lines``,
``text_lines`` and the ``seg_words`` dictionary, one Parquet file each) and
returns the query's result as a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from linemill.functions.plan import stored
from linemill.operators import friends, linkrank, monthly, terms, words
from linemill.sources import adjacency, posts, readings
from linemill.session import new_run_dir
from linemill.sources.lines import key_value, read_line_table


log = logging.getLogger(__name__)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A line table of the folder, read with the fixed line schema."""
    return read_line_table(spark, f"{folder}/{name}.parquet")


def dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The segmentation dictionary: one ``word`` per row."""
    return spark.read.schema("word string").parquet(f"{folder}/seg_words.parquet")


# ---- plain text -------------------------------------------------------------

def explode_words(spark, folder):
    return words.explode_words(table(spark, folder, "text_lines"))


def collocations(spark, folder, min_count: int = 5):
    from linemill.operators.collocations import collocations

    return collocations(table(spark, folder, "text_lines"), min_count)


def spelling_suggestions(spark, folder, min_length: int = 4, ratio: float = 10):
    from linemill.operators.spelling import spelling_suggestions

    return spelling_suggestions(table(spark, folder, "text_lines"), min_length, ratio)


def word_count(spark, folder):
    return words.word_count(table(spark, folder, "text_lines"))


def word_count_drop_empty(spark, folder):
    return words.word_count(table(spark, folder, "text_lines"), drop_empty=True)


def top_words(spark, folder):
    return words.top_words(words.word_count(table(spark, folder, "text_lines")))


def word_count_by_file(spark, folder):
    return words.word_count_by_file(table(spark, folder, "text_lines"))


def approx_distinct_words(spark, folder):
    return words.approx_distinct_words(table(spark, folder, "text_lines"))


# ---- readings ---------------------------------------------------------------

def ingest_readings(spark, folder):
    return readings.ingest_readings(table(spark, folder, "reading_lines"))


def rejected_readings(spark, folder):
    return readings.rejected_readings(table(spark, folder, "reading_lines"))


def reading_validation_report(spark, folder):
    return readings.reading_validation_report(table(spark, folder, "reading_lines"))


def reading_station_summary(spark, folder):
    return readings.reading_station_summary(table(spark, folder, "reading_lines"))


def heat_waves(spark, folder, threshold: float = 30.0, min_days: int = 3):
    from linemill.operators.heat import heat_waves

    return heat_waves(readings.ingest_readings(table(spark, folder, "reading_lines")), threshold, min_days)


# ---- posts ------------------------------------------------------------------

def ingest_posts(spark, folder):
    return posts.ingest_posts(table(spark, folder, "post_lines"))


def rejected_posts(spark, folder):
    return posts.rejected_posts(table(spark, folder, "post_lines"))


def post_validation_report(spark, folder):
    return posts.post_validation_report(table(spark, folder, "post_lines"))


def filter_by_source_file(spark, folder):
    return posts.filter_by_source_file(posts.ingest_posts(table(spark, folder, "post_lines")))


def trending_topics(spark, folder):
    from linemill.operators.topics import trending_topics

    return trending_topics(_posts(spark, folder))


# ---- adjacency --------------------------------------------------------------

def scan_key_value(spark, folder):
    """Key and value of every line of the three keyed tables, with the name of its table."""
    parts = [key_value(table(spark, folder, t)).select(F.lit(t).alias("source"), "line_id", "key", "value")
             for t in ("reading_lines", "friend_lines", "link_lines")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def ingest_friend_lists(spark, folder):
    return adjacency.ingest_friend_lists(table(spark, folder, "friend_lines"))


def ingest_link_lists(spark, folder):
    return adjacency.ingest_link_lists(table(spark, folder, "link_lines"))


def adjacency_quality_report(spark, folder):
    return adjacency.adjacency_quality_report(
        table(spark, folder, "friend_lines"), table(spark, folder, "link_lines")
    )


# ---- monthly readings -------------------------------------------------------

def _keys(spark, folder):
    return monthly.calendar_keys(readings.ingest_readings(table(spark, folder, "reading_lines")))


def calendar_keys(spark, folder):
    return _keys(spark, folder)


def monthly_top_k(spark, folder, k: int = 3):
    return monthly.monthly_top_k(_keys(spark, folder), k)


def monthly_reading_summary(spark, folder):
    return monthly.monthly_reading_summary(_keys(spark, folder))


def temperature_anomalies(spark, folder, first_year: int = 1991, last_year: int = 2020):
    return monthly.temperature_anomalies(monthly_reading_summary(spark, folder), first_year, last_year)


def approx_monthly_percentiles(spark, folder):
    return monthly.approx_monthly_percentiles(_keys(spark, folder))


# ---- friend recommendation --------------------------------------------------

def _friend_edges(spark, folder):
    return adjacency.friend_edges(table(spark, folder, "friend_lines"))


def canonical_edges(spark, folder):
    return friends.canonical_edges(_friend_edges(spark, folder))


def neighbor_pairs(spark, folder):
    return friends.neighbor_pairs(_friend_edges(spark, folder))


def mutual_counts(spark, folder):
    return friends.mutual_counts(friends.shared_pairs(_friend_edges(spark, folder))).select("a", "b", "mutual")


def exclude_direct_pairs(spark, folder):
    e = _friend_edges(spark, folder)
    pairs = friends.shared_pairs(e, friends.canonical_edges(e))
    return friends.exclude_direct_pairs(friends.mutual_counts(pairs)).select("a", "b", "mutual")


def ranked_candidates(spark, folder):
    return friends.ranked_candidates(friends.recommend(_friend_edges(spark, folder), lists=True))


def recommendation_lists(spark, folder):
    return friends.recommendation_lists(friends.recommend(_friend_edges(spark, folder), lists=True))


def recommendation_top_n(spark, folder, n: int = 10):
    return friends.top_candidates(friends.recommend(_friend_edges(spark, folder), best=n), n)


def friend_recommendation_backtest(spark, folder):
    """Places of the hidden friends; the share found among the first ten candidates goes to the log."""
    tested = stored(friends.backtest(_friend_edges(spark, folder)), "backtest")
    users, hits, share = friends.hit_rate(tested).first()
    log.info("%d of %d hidden friends (%.1f %%) are among the first ten candidates", hits, users, 100 * (share or 0))
    return tested


def mutual_friend_names(spark, folder):
    return friends.mutual_friend_names(_friend_edges(spark, folder))


def one_way_friendships(spark, folder):
    lines = table(spark, folder, "friend_lines")
    return friends.one_way_friendships(adjacency.friend_edges(lines), adjacency.declared_heads(lines))


def user_degrees(spark, folder):
    lines = table(spark, folder, "friend_lines")
    return friends.user_degrees(adjacency.friend_edges(lines), adjacency.declared_heads(lines))


# ---- link graph -------------------------------------------------------------

def _links(spark, folder):
    return adjacency.ingest_link_lists(table(spark, folder, "link_lines"))


def _target_sets(spark, folder):
    """T(p): distinct non-empty targets of each page with a line, without p."""
    return (
        _links(spark, folder)
        .filter(F.col("dst").isNotNull() & (F.col("dst") != F.col("src")))
        .select(F.col("src").alias("node"), F.col("dst").alias("friend"))
        .distinct()
    )


def pagerank(spark, folder):
    return linkrank.run_result(linkrank.pagerank(spark, _links(spark, folder)))


def pagerank_step(spark, folder):
    return linkrank.pagerank_step(spark, _links(spark, folder))


def rank_delta(spark, folder):
    return linkrank.trace_frame(spark, linkrank.pagerank(spark, _links(spark, folder)))


def pagerank_fixed_point(spark, folder):
    return linkrank.pagerank_fixed_point(spark, _links(spark, folder))


def link_degrees(spark, folder):
    return linkrank.link_degrees(_links(spark, folder))


def dangling_pages(spark, folder):
    return linkrank.dangling_pages(_links(spark, folder))


def top_ranked_pages(spark, folder):
    return linkrank.top_ranked(linkrank.pagerank(spark, _links(spark, folder)).ranks)


def rank_by_host(spark, folder):
    return linkrank.rank_by_host(linkrank.pagerank(spark, _links(spark, folder)).ranks)


def rank_by_section(spark, folder):
    return linkrank.rank_by_section(linkrank.pagerank(spark, _links(spark, folder)).ranks)


def link_bow_tie(spark, folder):
    from linemill.operators.bowtie import link_bow_tie

    return link_bow_tie(spark, _links(spark, folder))


def click_depth(spark, folder, start=None):
    from linemill.operators import clicks

    return clicks.click_depth(spark, _links(spark, folder), start or clicks.HOME)


def co_cited_pages(spark, folder):
    pairs = friends.neighbor_pairs(_target_sets(spark, folder))
    return friends.mutual_counts(pairs).withColumnRenamed("mutual", "n").filter(F.col("n") >= 2)


def page_recommendations(spark, folder, n: int = 10):
    t = _target_sets(spark, folder)
    both = t.unionByName(t.select(F.col("friend").alias("node"), F.col("node").alias("friend"))).distinct()
    return friends.top_candidates(friends.recommend(both, best=n), n)


# ---- posts and TF-IDF -------------------------------------------------------

def _posts(spark, folder):
    return posts.ingest_posts(table(spark, folder, "post_lines"))


def _terms(spark, folder):
    return terms.tokenize_terms(_posts(spark, folder), dictionary(spark, folder))


def _tf(spark, folder):
    return terms.term_frequency(_terms(spark, folder))


def _scores(spark, folder, real_division: bool = False):
    """Scores from stored term counts, so that posts are not parsed again for every use."""
    tf = stored(_tf(spark, folder), "term-counts")
    return terms.tfidf_scores(tf, terms.document_frequency(tf), terms.corpus_size(_posts(spark, folder)), real_division)


def tokenize_terms(spark, folder):
    return _terms(spark, folder)


def segment_dictionary(spark, folder):
    return terms.segment_dictionary(_posts(spark, folder), dictionary(spark, folder))


def term_frequency(spark, folder):
    return _tf(spark, folder)


def corpus_size(spark, folder):
    return terms.corpus_size(_posts(spark, folder))


def document_frequency(spark, folder):
    return terms.document_frequency(_tf(spark, folder))


def tfidf_scores(spark, folder):
    return _scores(spark, folder)


def tfidf_scores_real_division(spark, folder):
    return _scores(spark, folder, real_division=True)


def tfidf_vectors(spark, folder):
    return terms.tfidf_vectors(_scores(spark, folder))


def post_clusters(spark, folder, k: int = 20):
    from linemill.operators.clusters import post_clusters

    return post_clusters(_scores(spark, folder), k)


def tfidf_top_terms(spark, folder):
    return terms.tfidf_top_terms(_scores(spark, folder))


def vocabulary_stats(spark, folder):
    return terms.vocabulary_stats(_tf(spark, folder))


def zero_score_terms(spark, folder):
    return terms.zero_score_terms(terms.document_frequency(_tf(spark, folder)), terms.corpus_size(_posts(spark, folder)))


def duplicate_post_ids(spark, folder):
    return terms.duplicate_post_ids(_posts(spark, folder))


# ---- whole jobs (outputs go to fresh folders under the shared work root) ----

def word_count_job(spark, folder):
    from linemill.plans import jobs

    out = new_run_dir(spark, "word_count_job")
    return jobs.word_count_job(spark, f"{folder}/text_lines.parquet", f"{out}/counts")


def monthly_top3_job(spark, folder):
    from linemill.plans import jobs

    out = new_run_dir(spark, "monthly_top3_job")
    return jobs.monthly_top3_job(spark, f"{folder}/reading_lines.parquet", f"{out}/top3", f"{out}/quarantine")


def monthly_top3_bucket_files(spark, folder):
    """Run the monthly top-3 job and look at the files that it delivered."""
    from linemill.plans import jobs

    out = new_run_dir(spark, "monthly_top3_bucket_files")
    jobs.monthly_top3_job(spark, f"{folder}/reading_lines.parquet", f"{out}/top3", f"{out}/quarantine")
    return jobs.year_bucket_files(spark, f"{out}/top3")


def friend_recommendation_job(spark, folder):
    from linemill.plans import jobs

    out = new_run_dir(spark, "friend_recommendation_job")
    return jobs.friend_recommendation_job(spark, f"{folder}/friend_lines.parquet", f"{out}/pairs", f"{out}/lists")


def pagerank_job(spark, folder):
    from linemill.plans import jobs

    out = new_run_dir(spark, "pagerank_job")
    return jobs.pagerank_job(spark, f"{folder}/link_lines.parquet", f"{out}/state", f"{out}/ranks")


def tfidf_job(spark, folder):
    from linemill.plans import jobs

    out = new_run_dir(spark, "tfidf_job")
    return jobs.tfidf_job(spark, f"{folder}/post_lines.parquet", f"{folder}/seg_words.parquet", out)


def tfidf_score_new_posts(spark, folder, cutoff: str = "posts/dt=2024-07-01"):
    """Posts from ``cutoff`` on, by file name, weighed with the statistics of the earlier ones.

    Three programs that share nothing but stored files: count terms, count posts
    per term, score.
    """
    from linemill.plans import jobs

    out = new_run_dir(spark, "tfidf_new_posts")
    lines = table(spark, folder, "post_lines")
    jobs.count_terms(lines.filter(F.col("file_name") < cutoff), dictionary(spark, folder), f"{out}/corpus")
    jobs.count_terms(lines.filter(F.col("file_name") >= cutoff), dictionary(spark, folder), f"{out}/new")
    jobs.document_frequency_stage(spark, f"{out}/corpus")
    return jobs.score_new_posts_stage(spark, f"{out}/corpus", f"{out}/new")


# ---- incremental merges -----------------------------------------------------

def word_count_merge(spark, folder, groups: int = 4):
    """Counts of one file group stored first, the other groups merged in, one merged twice."""
    from linemill.plans import merges

    store = new_run_dir(spark, "word_count_merge")
    lines = table(spark, folder, "text_lines")
    group = F.pmod(F.xxhash64("file_name"), F.lit(groups))
    for g in list(range(groups)) + [1]:
        merges.merge_word_counts(spark, store, lines.filter(group == g))
    return merges.word_counts(spark, store)


def monthly_top3_merge(spark, folder, cutoff: str = "2025-06"):
    """Top 3 stored from deliveries up to ``cutoff``, later months merged one at a time."""
    from linemill.plans import merges

    store = new_run_dir(spark, "monthly_top3_merge")
    lines = table(spark, folder, "reading_lines")
    month = readings.delivery_month(F.col("file_name"))
    # A prefix of the file name reaches the scan, which skips the other months.
    delivered = lambda m: lines.filter(F.col("file_name").startswith(f"weather/delivered={m}/"))
    merges.merge_monthly_top3(spark, store, lines.filter(month <= cutoff))
    last = lines.filter(month > cutoff).agg(F.max(month).alias("m")).first()["m"]
    y, m = int(cutoff[:4]), int(cutoff[5:7])
    while last:
        m += 1
        if m > 12:
            y, m = y + 1, 1
        current = f"{y:04d}-{m:02d}"
        if current > last:
            break
        merges.merge_monthly_top3(spark, store, delivered(current))
    merges.merge_monthly_top3(spark, store, delivered(cutoff))
    return merges.monthly_top3(spark, store)


# ---- sketches and retrieval -------------------------------------------------

# Query words for the keyword search query: terms that occur in the posts.
SEARCH_WORDS = ["spark", "bug", "vlog", "update", "幩夃"]


def heavy_hitter_words(spark, folder):
    return words.heavy_hitter_words(table(spark, folder, "text_lines"))


def post_keyword_search(spark, folder, query: list[str] | None = None):
    from linemill.operators import similarity

    wanted = similarity.query_terms(spark, SEARCH_WORDS if query is None else query, dictionary(spark, folder))
    return similarity.keyword_search(_scores(spark, folder), wanted)


def similar_posts(spark, folder):
    from linemill.operators import similarity

    return similarity.similar_posts(_scores(spark, folder))


def approx_similar_posts(spark, folder):
    from linemill.operators import similarity

    return similarity.approx_similar_posts(_scores(spark, folder))
