"""Topics, heat waves, collocations, key and value, ranked candidates and new posts on small made-up tables."""

import datetime

import pytest
from helpers import lines_df
from linemill.operators.collocations import collocations
from linemill.operators.heat import heat_waves
from linemill.operators.topics import trending_topics
from linemill.plans import jobs
from linemill.session import new_run_dir
from linemill.sources.lines import key_value
from linemill.sources.posts import ingest_posts
from linemill.sources.readings import ingest_readings


def day(text):
    return datetime.date.fromisoformat(text)


def test_key_ends_at_first_tab(spark):
    lines = lines_df(spark, ["k\tv", "no tab ", "k\ta\tb\t", "\tv", "", None, "k\t", "k\r\tv\r"])
    assert [tuple(r)[1:] for r in key_value(lines).orderBy("line_id").collect()] == [
        ("k", "v"), ("no tab ", ""), ("k", "a\tb\t"), ("", "v"), ("", ""), ("k", ""), ("k\r", "v\r")]


def test_days_without_posts_count_as_zero(spark):
    def posts(date, *lines):
        return ingest_posts(lines_df(spark, lines, f"posts/dt={date}/part-r-00000"))

    table = posts("2024-02-28", "1\t#a#b#c#", "2\t##a##", "2\t#a#").union(posts("2024-03-06", "3\t#a# #a#", "3\t#B#")).union(
        posts("2024-03-07", "4\t#a#", "5\tno topic #")).union(posts("unknown", "6\t#a#"))
    assert sorted(tuple(r) for r in trending_topics(table).collect()) == [
        (day("2024-02-28"), 1, "a", 2, 0), (day("2024-02-28"), 2, "c", 1, 0), (day("2024-03-06"), 1, "B", 1, 0),
        (day("2024-03-06"), 2, "a", 1, 2), (day("2024-03-07"), 1, "a", 1, 1)]


def test_heat_wave_over_new_year(spark):
    days = {"2019-12-30": 30, "2019-12-31": 35.5, "2020-01-01": 35.5, "2020-01-02": 29.9, "2020-02-28": 31, "2020-02-29": 31, "2020-03-01": 40,
            "2020-03-03": 40, "2020-03-04": 40}
    lines = [f"{d} 12:00:00\t{v}c" for d, v in days.items()] * 2 + ["2020-03-02 12:00:00\t50C", None]
    assert [tuple(r) for r in heat_waves(ingest_readings(lines_df(spark, lines))).orderBy("start_day").collect()] == [
        (day("2019-12-30"), day("2020-01-01"), 3, 35.5, day("2019-12-31")), (day("2020-02-28"), day("2020-03-01"), 3, 40.0, day("2020-03-01"))]


def test_pairs_skip_empty_tokens_and_line_ends(spark):
    lines = lines_df(spark, ["new  york is big", " new york", "york new", None, "", "  "] * 3 + ["is is is"])
    got = {(r["first"], r["second"]): r["n"] for r in collocations(lines, min_count=1).collect()}
    assert got[("new", "york")] == 6 and ("big", "new") not in got and got[("is", "is")] == 2


def test_new_posts_are_scored_again_without_the_corpus(spark):
    out = new_run_dir(spark, "new-posts")
    words = spark.createDataFrame([], "word string")
    jobs.count_terms(lines_df(spark, ["1\tred fish", "2\tblue fish", "3\tfish", "4\told"]), words, f"{out}/corpus")
    jobs.count_terms(lines_df(spark, ["1\tred red new", "9\tunseen", "8\t!", None]), words, f"{out}/new")
    jobs.document_frequency_stage(spark, f"{out}/corpus")
    for _ in range(2):  # the third program alone, again
        got = {r["doc_id"]: ({k: round(v, 6) for k, v in r["vector"].items()}, r["unknown_terms"]) for r in jobs.score_new_posts_stage(spark, f"{out}/corpus", f"{out}/new").collect()}
        assert got == {"1": ({"red": 2.772589}, 1), "9": ({}, 1)}
    with pytest.raises(Exception, match="(?i)exists"):
        jobs.document_frequency_stage(spark, f"{out}/corpus")
