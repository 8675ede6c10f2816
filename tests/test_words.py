from helpers import lines_df

from linemill.operators import words


def counts(df):
    return {r["word"]: r["n"] for r in df.collect()}


def test_sample_counts(spark):
    lines = lines_df(spark, ["rain on rain", "sun, then rain", "Sun on snow"])
    assert counts(words.word_count(lines)) == {"rain": 3, "on": 2, "sun,": 1, "then": 1, "Sun": 1, "snow": 1}


def test_single_space_tokens(spark):
    cases = {
        "a  b ": ["a", "", "b"],
        " a": ["", "a"],
        "": [""],
        "   ": [],
        "a\tb": ["a\tb"],
        "A a a,": ["A", "a", "a,"],
        "x y": ["x y"],
    }
    for line, expected in cases.items():
        got = [r["word"] for r in words.explode_words(lines_df(spark, [line])).orderBy("pos").collect()]
        assert got == expected, line


def test_null_line_gives_no_tokens(spark):
    assert words.explode_words(lines_df(spark, [None, "a"])).count() == 1


def test_positions_are_one_based(spark):
    rows = words.explode_words(lines_df(spark, ["x y z"])).orderBy("pos").collect()
    assert [(r["pos"], r["word"]) for r in rows] == [(1, "x"), (2, "y"), (3, "z")]


def test_drop_empty(spark):
    lines = lines_df(spark, [" a  b", ""])
    assert counts(words.word_count(lines, drop_empty=True)) == {"a": 1, "b": 1}


def test_counts_sum_to_tokens(spark):
    lines = lines_df(spark, ["a b a", " c", "", "d\r", "d"])
    total = sum(counts(words.word_count(lines)).values())
    assert total == words.explode_words(lines).count() == 8


def test_top_words_order(spark):
    lines = lines_df(spark, ["b a", "a b", "c"])
    rows = words.top_words(words.word_count(lines), 2).collect()
    assert [(r["pos"], r["word"], r["n"]) for r in rows] == [(1, "a", 2), (2, "b", 2)]


def test_heavy_hitters_match_exact_counts(spark):
    # Made-up text: one word holds half the tokens, a long tail of rare words.
    text = ["hot " * 50 + " ".join(f"w{i}" for i in range(j * 50, j * 50 + 50)) for j in range(20)]
    lines = lines_df(spark, text)
    exact = counts(words.word_count(lines))
    total = sum(exact.values())
    got = {r["word"]: r["n_est"] for r in words.heavy_hitter_words(lines, support=0.001, counters=50).collect()}
    for w, n in exact.items():
        if n >= 0.001 * total:
            assert w in got
        if n < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= max(1, 0.02 * total)


def test_approx_distinct_within_two_percent(spark):
    lines = lines_df(spark, [" ".join(f"t{i}_{j}" for j in range(100)) for i in range(100)])
    est = words.approx_distinct_words(lines).first()["n_distinct"]
    assert abs(est - 10_000) <= 200
