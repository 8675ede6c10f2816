"""Queries over whole tables of documents against plain Python versions."""

import hashlib
import re
from collections import Counter

import pytest
from compare import data_dir

from linemill.llm import credentials, leaks, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_document_secrets(spark, texts):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    got = by_id(credentials.document_secrets(spark, data_dir("sf0.001")))
    assert set(got) == set(texts)
    for i, text in texts.items():
        found = [[m.span() for m in assign.finditer(text) if len(m[2]) >= 6],
                 [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
        spans = sorted((a, k, b) for k, spans in enumerate(found) for a, b in spans)
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans)
        assert (got[i]["n_assign"], got[i]["n_access"], got[i]["n_hex"], got[i]["base_sha256"]) == (*map(len, found), sha(listed))


def test_document_quality(spark, texts):
    got = by_id(quality.document_quality(spark, data_dir("sf0.001")))
    assert set(got) == set(texts)
    for i, text in texts.items():
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == want
        assert not (got[i]["base_failed"] and got[i]["kept"])


def test_benchmark_leaks(spark, texts):
    lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = {}
    for r in spark.read.parquet(f"{data_dir('sf0.001')}/benchmark.parquet").collect():
        words = words_of(r["text"])
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(str(r["item_id"]))
    sizes = {len(w) for w in windows}
    got = by_id(leaks.benchmark_leaks(spark, data_dir("sf0.001")))
    assert set(got) == set(texts)
    for i, text in texts.items():
        words, hit, items = words_of(text), set(), set()
        for n in sizes:
            for k in range(len(words) - n + 1):
                if found := windows.get(tuple(words[k:k + n])):
                    hit.update(range(k, k + n))
                    items |= found
        want = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
        assert tuple(got[i][c] for c in ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")) == want
