import pytest
from compare import assert_same, data_dir
from helpers import lines_df

from linemill import catalog
from linemill.plans import jobs, merges


def test_word_count_job_round_trip(spark, tmp_path):
    src = str(tmp_path / "in")
    lines_df(spark, ["a b\ta", " x\r y", "", "a"]).write.parquet(src)
    got = {r["word"]: r["n"] for r in jobs.word_count_job(spark, src, str(tmp_path / "out")).collect()}
    assert got == {"a": 2, "b\ta": 1, "": 2, "x\r": 1, "y": 1}
    again = jobs.word_count_job(spark, src, str(tmp_path / "out")).count()
    assert again == 5


def test_monthly_job_buckets(spark, tmp_path):
    src = str(tmp_path / "in")
    lines = ["1948-03-01 00:00:00\t1.5c", "1949-03-01 00:00:00\t36c", "1950-03-01 00:00:00\t2c", "bad"]
    lines_df(spark, lines).write.parquet(src)
    out = jobs.monthly_top3_job(spark, src, str(tmp_path / "top"), str(tmp_path / "q")).collect()
    assert sorted((r["bucket"], r["year"], r["value"]) for r in out) == [(0, 1949, 36.0), (1, 1950, 2.0), (2, 1948, 1.5)]
    text = spark.read.text(str(tmp_path / "top" / "bucket=0")).first()["value"]
    assert text == "1949\t3\t36.0"
    assert spark.read.parquet(str(tmp_path / "q")).first()["reason"] == "no_tab"


def test_tfidf_job_never_replaces_df(spark, tmp_path):
    src, words = str(tmp_path / "in"), str(tmp_path / "dict")
    lines_df(spark, ["d1\tSpark spark data", "d2\tspark data graph", "x"]).write.parquet(src)
    spark.createDataFrame([], "word string").write.parquet(words)
    rows = {r["doc_id"]: r["line"] for r in jobs.tfidf_job(spark, src, words, str(tmp_path / "out")).collect()}
    assert rows["d1"] == "d1\tdata:0\tspark:0\t"
    before = sorted(p.name for p in (tmp_path / "out").rglob("part-*"))
    with pytest.raises(FileExistsError):
        jobs.tfidf_job(spark, src, words, str(tmp_path / "out"))
    assert sorted(p.name for p in (tmp_path / "out").rglob("part-*")) == before
    assert jobs.scores_stage(spark, str(tmp_path / "out")).count() == 2


def test_text_folder_keeps_carriage_returns(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_bytes(b"x\r y\nz\r\n")
    got = {r["word"]: r["n"] for r in jobs.word_count_job(spark, str(tmp_path / "in"), str(tmp_path / "out"), fmt="text").collect()}
    assert got == {"x\r": 1, "y": 1, "z\r": 1}


@pytest.mark.parametrize("lines", [["1950-03-01 00:00:00\t2c"], ["bad"]])
def test_monthly_job_writes_every_bucket(spark, tmp_path, lines):
    lines_df(spark, lines).write.parquet(str(tmp_path / "in"))
    out = jobs.monthly_top3_job(spark, str(tmp_path / "in"), str(tmp_path / "top"), str(tmp_path / "q"))
    assert out.count() == (lines != ["bad"])
    assert sorted(p.name for p in (tmp_path / "top").glob("bucket=*")) == ["bucket=0", "bucket=1", "bucket=2"]


def test_friend_job_lines(spark, tmp_path):
    src = str(tmp_path / "in")
    lines_df(spark, ["x\ta\tb", "y\ta\tb", "a\tx"]).write.parquet(src)
    got = {r["node"]: r["line"] for r in jobs.friend_recommendation_job(
        spark, src, str(tmp_path / "pairs"), str(tmp_path / "lists")).collect()}
    assert got == {"a": "a\tb:2,", "b": "b\ta:2,"}


def test_merges_equal_full_runs(spark):
    folder = data_dir("sf0.001")
    assert_same(catalog.word_count_merge(spark, folder).collect(), catalog.word_count(spark, folder).collect())
    assert_same(catalog.monthly_top3_merge(spark, folder).collect(), catalog.monthly_top_k(spark, folder).collect())


def test_merging_a_file_twice_changes_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    first = lines_df(spark, ["a b", "a"], file_name="f1")
    assert merges.merge_word_counts(spark, store, first)
    assert not merges.merge_word_counts(spark, store, first)
    assert merges.merge_word_counts(spark, store, lines_df(spark, ["a b"], file_name="f2"))
    assert {r["word"]: r["n"] for r in merges.word_counts(spark, store).collect()} == {"a": 3, "b": 2}


def test_bucket_files_match_the_monthly_tops(spark):
    folder = data_dir("sf0.001")
    tops = sorted(((r["year"], r["month"], -r["value"]) for r in catalog.monthly_top_k(spark, folder).collect()))
    line = lambda top: f"{top[0]}\t{top[1]}\t{-top[2]}"
    got = {r["bucket"]: (r["n_lines"], r["first_line"], r["last_line"]) for r in catalog.monthly_top3_bucket_files(spark, folder).collect()}
    own = {b: [t for t in tops if (t[0] - 1949) % 3 == b] for b in range(3)}
    assert got == {b: (len(t), line(t[0]), line(t[-1])) for b, t in own.items()}


@pytest.mark.parametrize("lines, filled", [(["2019-07-04 13:05:09\t31.4c", "2019-07-04 13:05:09\t36c"], (1, 2, "2019\t7\t36.0", "2019\t7\t31.4")),
                                           (["no reading", None], None)])
def test_bucket_files_of_empty_buckets(spark, tmp_path, lines, filled):
    lines_df(spark, lines).write.parquet(str(tmp_path / "lines"))
    jobs.monthly_top3_job(spark, str(tmp_path / "lines"), str(tmp_path / "top"), str(tmp_path / "refused"))
    rows = {tuple(r) for r in jobs.year_bucket_files(spark, str(tmp_path / "top")).collect()}
    expected = {b: (b, 0, None, None) for b in range(3)}
    if filled:
        expected[filled[0]] = filled
    assert rows == set(expected.values())
