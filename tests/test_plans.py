"""Physical-plan properties that matter at scale."""

import pytest
from compare import data_dir

from linemill import catalog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", [
    "word_count", "monthly_top_k", "recommendation_lists", "tfidf_vectors", "pagerank_step",
    "canonical_edges", "tokenize_terms", "similar_posts",
])
def test_no_python_in_core_paths(spark, name):
    text = plan(getattr(catalog, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_top_k_limits_before_shuffle(spark):
    df = catalog.monthly_top_k(spark, data_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text or "WindowGroupLimit" in optimized(df)


def test_word_count_combines_before_shuffle(spark):
    text = plan(catalog.word_count(spark, data_dir("sf0.001")))
    assert "partial_count" in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(catalog.word_count(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<line:string>" in text


def test_file_filter_reaches_the_scan(spark):
    text = plan(catalog.filter_by_source_file(spark, data_dir("sf0.001")))
    assert "PushedFilters: [" in text and "StringContains(file_name" in text


def test_no_cartesian_products(spark):
    for name in ("recommendation_lists", "co_cited_pages", "similar_posts", "tfidf_scores"):
        text = plan(getattr(catalog, name)(spark, data_dir("sf0.001")))
        assert "CartesianProduct" not in text, name
