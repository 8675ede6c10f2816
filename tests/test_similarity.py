import math
import random

from compare import data_dir

from linemill import catalog


def brute_force_neighbours(vectors, k=5):
    norms = {d: math.sqrt(sum(s * s for s in v.values())) for d, v in vectors.items()}
    out = {}
    for d, v in vectors.items():
        if norms[d] == 0:
            continue
        scored = []
        for o, w in vectors.items():
            if o == d or norms[o] == 0:
                continue
            dot = sum(s * w[t] for t, s in v.items() if t in w)
            cos = dot / (norms[d] * norms[o])
            if cos > 1e-12:
                scored.append((-round(cos, 12), o))
        out[d] = [(o, -c) for c, o in sorted(scored)[:k]]
    return {d: v for d, v in out.items() if v}


def test_similar_posts_equal_brute_force(spark):
    folder = data_dir("sf0.001")
    vectors = {r["doc_id"]: r["vector"] for r in catalog.tfidf_vectors(spark, folder).collect()}
    expected = brute_force_neighbours(vectors)
    got = {}
    for r in sorted(catalog.similar_posts(spark, folder).collect(), key=lambda r: (r["doc_id"], r["pos"])):
        got.setdefault(r["doc_id"], []).append((r["other_id"], r["cosine"]))
    assert set(got) == set(expected)
    for d, rows in expected.items():
        assert [round(c, 9) for _, c in got[d]] == [round(c, 9) for _, c in rows], d
        assert [o for o, _ in got[d]] == [o for o, _ in rows], d


def test_approx_similar_posts_see_every_close_pair(spark):
    folder = data_dir("sf0.001")
    best = {r["doc_id"]: r for r in catalog.similar_posts(spark, folder).filter("pos = 1").collect()}
    got = {r["doc_id"]: r for r in catalog.approx_similar_posts(spark, folder).filter("pos = 1").collect()}
    close = [d for d, r in best.items() if r["cosine"] >= 0.3]
    assert close and all(got[d]["other_id"] == best[d]["other_id"] for d in close)
