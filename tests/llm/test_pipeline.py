"""The corpus pipeline from documents to packed sequences, on small tables the tests build."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from linemill.llm import credentials, language, likelihood, near
from test_corpus import TEXTS, frame, prose


GOOD = [". ".join(prose(100 + i, 90).capitalize().split(" elm")) + "." for i in range(6)]


def write(spark, folder, rows, benchmark=()):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(f"q{i}", t) for i, t in enumerate(benchmark)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_copies_leaks_and_odd_rows_go_and_clean_documents_stay(spark, tmp_path):
    leak = " ".join(GOOD[1].split()[20:35])
    rows = [(1, GOOD[0]), (1, GOOD[0]), (2, GOOD[0] + " more"), (3, GOOD[1]), (4, GOOD[2]), (None, GOOD[3]), (None, GOOD[3]), (5, None), (6, ""), (7, "x")]
    write(spark, tmp_path, rows, [leak])
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"] for r in got), key=str) == [1, 4, None]


def test_empty_tables(spark, tmp_path):
    write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_columns_named_like_working_columns_survive(spark):
    docs = frame(spark, TEXTS).select("*", *[F.lit("kept").alias(c) for c in ("_near_row", "_key", "_secrets", "set", "id")])
    for out in (near.drop_near_copies(docs), credentials.redact(docs, "source", "doc_id")):
        assert out.columns == docs.columns
        assert {tuple(r)[-5:] for r in out.collect()} == {("kept",) * 5}


def test_headers_without_letters_do_not_mislead_language(spark):
    words = {"a": "sol luna mar rio cielo nube", "b": "haus baum feld wald stein berg"}
    rows = [(i, lang, "-=" * 500 + " ".join(w.split()[(i * k) % 6] + w[k % 5] for k in range(60))) for i in range(40) for lang, w in words.items()]
    docs = spark.createDataFrame([(2 * i + (lang == "b"), lang, t) for i, lang, t in rows], "doc_id long, lang string, text string")
    found = language.identify(docs.withColumn("text", F.substring("text", 1001, 10_000)), docs).join(docs, "doc_id")
    assert found.filter("lang_pred = lang").count() == len(rows)


def test_labels_of_held_out_texts_change_no_score(spark):
    docs = frame(spark, [prose(i, 40) for i in range(14)])
    learn = F.col("doc_id") % 7 != 2
    other = docs.withColumn("lang", F.when(learn, F.col("lang")).otherwise("zz"))
    scores = [sorted((r["doc_id"], r["score"]) for r in likelihood.score_texts(d, learn).collect()) for d in (docs, other)]
    assert all(a == pytest.approx(b) for a, b in zip(*scores))


def test_long_word_is_summed_whole():
    pieces = [b" ", b"ab", b"a", b"b"]
    lattice = likelihood.Lattice(pieces, likelihood.np.log([0.25] * 4))
    ways = [1.0, 0.25]  # of a word of alternating letters, by length
    for n in range(2, 401):
        ways.append(ways[-1] * 0.25 + (ways[-2] * 0.25 if n % 2 == 0 else 0))
    (at, total, _), = lattice.batches([b"ab" * 200])
    assert total[0] == pytest.approx(likelihood.np.log(ways[400] * 0.25))
