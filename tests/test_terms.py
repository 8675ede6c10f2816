import math

import pytest
from helpers import lines_df

from linemill.operators import terms
from linemill.sources import posts

DOCS = ["d1\tSpark spark data", "d2\tspark data graph", " d3 \t data rank ", "d4\ttext\tignored", "d5\t!!!", "orphan", "d6\t"]


def scores(spark, real=False, extra=()):
    accepted = posts.ingest_posts(lines_df(spark, DOCS + list(extra)))
    dictionary = spark.createDataFrame([], "word string")
    tf = terms.term_frequency(terms.tokenize_terms(accepted, dictionary))
    return terms.tfidf_scores(tf, terms.document_frequency(tf), terms.corpus_size(accepted), real)


def test_documents_and_rejects(spark):
    df = lines_df(spark, DOCS)
    assert posts.ingest_posts(df).count() == 5
    assert {r["line_id"]: r["reason"] for r in posts.rejected_posts(df).collect()} == {5: "no_tab", 6: "no_tab"}


def test_integer_division_scores(spark):
    got = {(r["doc_id"], r["term"]): round(r["score"], 5) for r in scores(spark).collect()}
    assert got == {
        ("d1", "data"): 0.0, ("d1", "spark"): 1.38629, ("d2", "data"): 0.0, ("d2", "graph"): 1.60944,
        ("d2", "spark"): 0.69315, ("d3", "data"): 0.0, ("d3", "rank"): 1.60944, ("d4", "text"): 1.60944,
    }


def test_real_division_scores(spark):
    got = {(r["doc_id"], r["term"]): round(r["score"], 5) for r in scores(spark, real=True).collect()}
    assert got[("d1", "data")] == 0.51083 and got[("d1", "spark")] == 1.83258 and got[("d2", "spark")] == 0.91629


def test_known_score_values():
    assert round(34 * math.log(1056 // 5), 5) == 181.96318
    assert round(34 * math.log(1056 / 5), 5) == 181.99539


def test_vector_text(spark):
    lines = {r["doc_id"]: r["line"] for r in terms.vector_text(scores(spark)).collect()}
    assert lines["d1"] == "d1\tdata:0\tspark:1.38629\t"
    df = spark.createDataFrame([(1234.5,), (0.015625,)], "x double")
    assert [r[0] for r in df.select(terms.score_text(df["x"])).collect()] == ["1,234.5", "0.01562"]


def test_ids_with_underscores_survive(spark):
    got = {r["doc_id"] for r in scores(spark, extra=["d_7\tspark_x"]).collect()}
    assert "d_7" in got


def test_segmentation(spark):
    dictionary = spark.createDataFrame([("大数据",), ("数据",), ("分析",), ("数据分析",), ("数据",)], "word string")
    runs = spark.createDataFrame([("大数据分析很好",), ("数据分析",), ("好",)], "run string")
    got = {r["run"]: r["terms"] for r in terms.segment_runs(runs, dictionary).collect()}
    assert got == {"大数据分析很好": ["大数据", "分析", "很", "好"], "数据分析": ["数据分析"], "好": ["好"]}
    letters = spark.createDataFrame([("AB",), ("ABC",), ("CD",)], "word string")
    got = terms.segment_runs(spark.createDataFrame([("ABCDE",)], "run string"), letters).first()["terms"]
    assert got == ["ABC", "D", "E"]


def test_tokenize_mixed_text(spark):
    accepted = posts.ingest_posts(lines_df(spark, ["p1\t大数据分析 Café #Top10# x́y"]))
    dictionary = spark.createDataFrame([("大数据",), ("分析",)], "word string")
    got = [r["term"] for r in terms.tokenize_terms(accepted, dictionary).orderBy("pos").collect()]
    assert got == ["大数据", "分析", "café", "top10", "x", "y"]


def test_zero_score_terms(spark):
    accepted = posts.ingest_posts(lines_df(spark, DOCS))
    dictionary = spark.createDataFrame([], "word string")
    tf = terms.term_frequency(terms.tokenize_terms(accepted, dictionary))
    got = {r["term"]: r["df"] for r in terms.zero_score_terms(terms.document_frequency(tf), terms.corpus_size(accepted)).collect()}
    assert got == {"data": 3}


@pytest.mark.parametrize("real", [False, True])
def test_df_bounds(spark, real):
    rows = scores(spark, real).collect()
    assert all(1 <= r["df"] <= 5 for r in rows)
