"""Clusters of posts: every condition recomputed from the result with numpy."""

import numpy as np
import pytest
from compare import data_dir

from linemill import catalog
from linemill.functions.plan import stored
from linemill.operators.clusters import post_clusters


def check(scores, result, k):
    rows = [r for r in scores.collect() if r["score"]]
    posts = {d: i for i, d in enumerate(sorted({r["doc_id"] for r in rows}))}
    terms = {t: i for i, t in enumerate(sorted({r["term"] for r in rows}))}
    x = np.zeros((len(posts), len(terms)))
    for r in rows:
        x[posts[r["doc_id"]], terms[r["term"]]] = r["score"]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = {r["doc_id"]: (r["cluster"], r["cosine"]) for r in result.collect()}
    assert set(got) == set(posts)
    own = np.array([got[d][0] for d in posts])
    assert len(set(own)) == min(k, len(np.unique(x.round(9), axis=0))) and set(own) <= set(range(k))
    used = sorted(set(own))
    centres = np.array([x[own == j].mean(0) for j in used])
    cosines = x @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T
    mine = cosines[np.arange(len(x)), np.searchsorted(used, own)]
    assert np.allclose(mine, [got[d][1] for d in posts], atol=1e-6)
    assert (cosines.max(1) > mine + 1e-6).mean() <= 0.02


def test_whole_table(spark):
    scores = stored(catalog.tfidf_scores(spark, data_dir("sf0.001")), "scores")
    check(scores, post_clusters(scores, 20), 20)


@pytest.mark.parametrize("k", [1, 3, 8])
def test_few_and_equal_vectors(spark, k):
    rows = [(f"d{i}", t, s) for i in range(12) for t, s in ((f"t{i % 4}", 1.0 + i), ("common", 0.5 * (1 + i)), ("zero", 0.0))]
    scores = spark.createDataFrame([*rows, ("nothing", "zero", 0.0)], "doc_id string, term string, score double")
    check(scores, post_clusters(scores, k), k)
    assert post_clusters(scores.limit(0), k).count() == 0
