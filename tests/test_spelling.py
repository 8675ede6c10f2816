"""Spelling suggestions against every single edit tried in plain Python."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex
from compare import data_dir
from helpers import lines_df

from linemill import catalog
from linemill.operators.spelling import spelling_suggestions


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    for a, b in cuts:
        yield from (a + c + b for c in letters)
        if b:
            yield a + b[1:]
            yield from (a + c + b[1:] for c in letters)
        if len(b) > 1:
            yield a + b[1] + b[0] + b[2:]


def by_trying(lines, min_length=4, ratio=10):
    n = Counter(w for line in lines if line is not None for w in regex.findall(r"[\p{L}\p{M}]+", line.lower()))
    letters = sorted({c for w, k in n.items() if k >= ratio for c in w})
    expected = {}
    for word, count in n.items():
        if len(word) >= min_length and count * ratio <= max(n.values()):
            found = {e for e in edits(word, letters) if e != word and n.get(e, 0) >= ratio * count}
            if found:
                best = min(found, key=lambda e: (-n[e], e))
                expected[word] = (count, best, n[best])
    return expected


def suggested(df):
    return {r["word"]: (r["n"], r["suggestion"], r["suggestion_n"]) for r in df.collect()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_whole_table(spark, sf):
    folder = data_dir(sf)
    lines = pq.read_table(f"{folder}/text_lines.parquet").column("line").to_pylist()
    assert suggested(catalog.spelling_suggestions(spark, folder)) == by_trying(lines)


@pytest.mark.parametrize("min_length, ratio", [(4, 3), (1, 2), (2, 1.5)])
def test_each_kind_of_edit(spark, min_length, ratio):
    # Words made up for the test: slips of every kind, ties, marks, long words and letters beyond the BMP.
    long = "ab" * 60
    lines = (["house Horse mouse, (planet) straße été été " + long] * 6 + ["a ab abc 𐐨𐐨𐐨𐐨"] * 7
             + ["huose hous housee hoose PLANTE planett lanet strase ete", long[:-1], long + "a", long[1] + long[0] + long[2:],
                "𐐨𐐨𐐨 𐐨𐐨𐐨𐐨𐐨 x xab acb", "", None, "12 -- 3", "planet2plnet"])
    expected = by_trying(lines, min_length, ratio)
    assert len(expected) >= 12
    assert suggested(spelling_suggestions(lines_df(spark, lines), min_length, ratio)) == expected


def test_no_words(spark):
    assert suggested(spelling_suggestions(lines_df(spark, [None, "", "1 2 3"]))) == {}
