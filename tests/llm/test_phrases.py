"""Phrase mining against plain counting of all word sequences."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from linemill.llm import phrases
from linemill.llm.phrases import Trie, mine_phrases


def brute_phrases(rows, min_count, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, c in counts.items():
        n, frequent, inner, kept = total[lang], {p: a for p, a in c.items() if len(p) > 1 and a >= min_count}, set(), []
        for p, a in frequent.items():
            parts = {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}
            inner |= {q for q in parts if a >= frequent[q]}
        for p, a in frequent.items():
            if p not in inner:
                score, cut = min((1000 * a * n // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), c[p[:cut]], c[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [500_000, 50])
def test_phrases_equal_plain_counts(spark, block):
    rng = random.Random(5)
    words = ["New", "new", "york", "City", "of", "the", "é", "漢字", "a-b", "x" * 400]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r"])
             for _ in range(rng.randrange(60)))) for _ in range(300)]
    rows += rows[:20] + [("en", None), ("en", ""), (None, " .. \n"), ("fr", "seul")]
    docs = spark.createDataFrame([(*r, 1, "y") for r in rows], "lang string, text string, n long, word string")
    for least, top in ((4, 2000), (30, 5)):
        got = sorted(tuple(r) for r in mine_phrases(docs, least, top=top, block=block).collect())
        assert got == brute_phrases(rows, least, top)


def test_tasks_get_texts_in_small_batches(spark, monkeypatch):
    # Workers fail on a larger batch, and the query with them.
    hashed = phrases._hashed_texts
    count_words = phrases._count_words

    def bounded(batches):
        for batch in batches:
            assert batch.nbytes < 3_000_000
            yield batch

    monkeypatch.setattr(phrases, "_hashed_texts", lambda batches: hashed(bounded(batches)))
    monkeypatch.setattr(phrases, "_count_words", lambda batches: count_words(bounded(batches)))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 600, 1, 1).selectExpr("'en' AS lang", "repeat('new york ', 2000) AS text")
    found = {r["phrase"]: r["a"] for r in phrases.mine_phrases(docs, longest=2).collect()}
    assert found == {"new york": 1_200_000, "york new": 1_199_400}
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_trie_tells_all_phrases_apart():
    rng = np.random.default_rng(1)
    words = rng.integers(1, 2**63, 2000).astype(np.uint64)
    size = rng.integers(2, 6, 20_000)
    phrases = np.unique(np.where(np.arange(5) < size[:, None], words[rng.zipf(1.3, (20_000, 5)) % 2000], 0).astype(np.uint64), axis=0)
    trie = Trie(phrases)
    assert len(set(trie.accepting)) == len(phrases)
    flat, lengths = phrases[phrases != 0], (phrases != 0).sum(1)
    follows = np.ones(len(flat), bool)
    follows[np.cumsum(lengths) - 1] = False
    whole = Counter(p[p != 0].tobytes() for p in phrases)
    for p in phrases:
        p = p[p != 0]
        whole.update(p[i:j].tobytes() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p))
    assert [whole[p[p != 0].tobytes()] for p in phrases] == trie.count(flat, follows, 5)[trie.accepting].tolist()
