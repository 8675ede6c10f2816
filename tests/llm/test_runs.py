"""Periodic runs against a search through all periods."""

import random

import pytest

from linemill.llm.runs import find_runs, run_report, text_runs


def brute_runs(words, min_length):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if len(run) >= max(min_length, 2 * period) and not any(run[d:] == run[:-d] for d in range(1, period)):
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_search_through_all_periods(letters):
    rng = random.Random(letters)
    for _ in range(150):
        words = []
        while len(words) < rng.randrange(5, 90):
            words += [b"%d" % rng.randrange(letters) for _ in range(rng.randrange(1, 12))] * rng.choice([1, 1, 2, 3, 6])
        for least in (2, 7, 12):
            assert text_runs(words, least) == brute_runs(words, least), (words, least)


def test_long_periodic_text():
    assert text_runs([b"%d" % (i % 977) for i in range(20_000)]) == [(0, 20_000, 977)]


def test_odd_rows(spark):
    rows = [(1, "a b c " * 5, "x"), (1, "a b c " * 5, "x"), (2, None, "x"), (None, "", "x"), (3, " \t\n", "x"), (4, "A a " * 6 + "é", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in find_runs(docs).collect()), key=repr)
    assert got == sorted([(1, 15, [(0, 15, 3)], "a b c")] * 2 + [(2, 0, [], ""), (None, 0, [], ""), (3, 0, [], ""), (4, 13, [(0, 12, 2)], "A a é")], key=repr)
    assert find_runs(docs.limit(0)).count() == 0


def test_report_names_longest_run(spark):
    docs = spark.createDataFrame([(1, "a " * 12 + "x " + "b c " * 7), (2, "one two")], "doc_id long, text string")
    first, second = sorted(run_report(docs).collect())
    assert tuple(first)[:6] == (1, 2, 13, 14, 2, 7000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None) and len(second["runs_sha256"]) == 64
