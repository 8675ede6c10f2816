"""The corpus operators against plain Python on small tables, odd rows included."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.llm import credentials, language, leaks, licences, likelihood, near, packing, quality, repeats, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, failures string, row string, path string"


def frame(spark, texts):
    """A table of the texts with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", f"src{i % 4}", 7, "x", "y", f"a/b/{i}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("alder birch cedar elm fir hazel larch maple oak pine rowan willow".split()) + str(rng.randrange(9)) for _ in range(n))


BASE = prose(1, 300)
EDITED = BASE.replace(" ", " new ", 3)
TEXTS = [None, "", " \n\t", "one two", "one two", BASE, BASE, EDITED, prose(2, 30), prose(3, 5000), "é ß 漢 #$% " * 20,
         prose(4, 60) + " " + BASE[:400], "word " * 200]

OPERATORS = {
    "quality": quality.rule_ledger,
    "near": near.near_duplicates,
    "repeats": repeats.remove_repeats,
    "packing": packing.pack,
    "secrets": lambda d: credentials.find_secrets(d, "source", "doc_id"),
    "redact": lambda d: credentials.redact(d, "source", "doc_id"),
    "licences": licences.scan_licences,
    "language": lambda d: language.identify(d, d),
    "likelihood": lambda d: likelihood.score_texts(d, F.lit(True)),
    "leaks": lambda d: leaks.find_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text").limit(0)),
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit(d, d.select("doc_id", F.lit(0).alias("toxic")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_empty_results(spark, name):
    assert OPERATORS[name](frame(spark, [])).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_keep_their_number(spark, name):
    docs = frame(spark, TEXTS)
    got = Counter(r["doc_id"] for r in OPERATORS[name](docs).collect())
    assert set(got) == set(range(len(TEXTS)))
    if name != "packing":
        assert set(got.values()) == {1}


def shingles(text):
    words = (text or "").encode().lower().split()
    return set(zip(*(words[k:] for k in range(5)))) if len(words) > 4 else {tuple(words)} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    texts = list(TEXTS)
    rng = random.Random(5)
    for _ in range(60):  # copies of one text with ever other words replaced
        words = BASE.split()
        for _ in range(rng.randrange(12)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(1000)}"
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near.near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_repeats_match_a_search_for_every_string(spark):
    raw = [(t or "").encode() for t in TEXTS]
    seen, expected = set(), {}
    for i, text in enumerate(raw):
        strings = [text[k:k + 50] for k in range(len(text) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        expected[i] = (len(text), len(gone), hashlib.sha256(bytes(b for k, b in enumerate(text) if k not in gone)).hexdigest())
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["digest"]) for r in repeats.remove_repeats(frame(spark, TEXTS), False).collect()}
    assert got == expected


def test_packing_holds_every_token_once(spark):
    encoding = packing.byte_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = packing.pack(frame(spark, TEXTS), keep_ids=True, capacity=256).collect()
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4"))
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256
    for i, text in enumerate(TEXTS):
        ids = [t for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"]) for t in r["ids"]]
        assert ids == [*encoding.encode_ordinary(text or ""), 2]


def test_shared_values_are_examples_and_secrets_are_masked(spark):
    # Made-up credentials for this test.
    shared, own = "ghp_" + "z1" * 20, "ghp_" + "y2" * 20
    docs = frame(spark, [f"x {shared} y", f"{shared}", f"{shared} {own}", "password = hunter22 end", None])
    found = {r["doc_id"]: [s["kind"] for s in r["secrets"]] for r in credentials.find_secrets(docs, "source", "doc_id").collect()}
    assert found == {0: [], 1: [], 2: [3], 3: [0], 4: []}
    clean = {r["doc_id"]: r["text"] for r in credentials.redact(docs, "source", "doc_id").collect()}
    assert clean[2] == f"{shared} [SECRET]" and clean[3] == "[SECRET] end" and clean[4] is None


def test_private_keys_are_told_apart_and_masked_whole(spark):
    # Made-up key blocks for this test.
    def block(body, end="\n-----END RSA PRIVATE KEY-----"):
        return f"-----BEGIN RSA PRIVATE KEY-----\n{body}{end}"

    shared = "c2hhcmVk\nZXhhbXBsZQ"
    texts = [f"a {block(f'b3du{i}' * 9)} z" for i in range(4)] + [block(shared), block(shared.replace("\n", "\r\n")), block(shared)]
    texts += [f"cut {block('Y3V0', '')}\n{block('bmV4dA')} end", f"open {block('b3Blbg', '')}"]
    clean = {r["doc_id"]: r["text"] for r in credentials.redact(frame(spark, texts), "source", "doc_id").collect()}
    assert [clean[i] for i in range(9)] == ["a [SECRET] z"] * 4 + texts[4:7] + ["cut [SECRET][SECRET] end", "open [SECRET]"]


def test_leaks_point_at_the_original_text(spark):
    item = "What is the tallest tree, and where does it grow in the world today?"
    items = spark.createDataFrame([(7, item), (8, "Short one!"), (9, None)], "item_id long, text string")
    docs = frame(spark, [f"Intro: {item.upper()} Outro", "a short, ONE here", "shortone", None])
    got = {r["doc_id"]: r for r in leaks.find_leaks(docs, items).collect()}
    assert [got[i]["n_hit"] for i in range(4)] == [14, 2, 0, 0] and got[0]["items"] == ["7"]
    span = got[0]["spans"][0]
    assert f"Intro: {item.upper()} Outro"[span["start"]:span["end"]] == item.upper()[:-1]


def test_large_test_sets_are_searched_in_blocks(spark, monkeypatch):
    items = spark.createDataFrame([(i, prose(20 + i, 40)) for i in range(6)] + [(6, prose(30, 400)), (7, "Short one!")], "item_id long, text string")
    texts = [prose(20, 40) + " - " + prose(21, 40), prose(30, 400), "a short, ONE or short one", prose(40, 90), prose(25, 40)[30:200], None, "", prose(30, 400)[900:1300]]
    docs = frame(spark, texts + texts[:1])
    whole = sorted(map(str, leaks.find_leaks(docs, items).collect()))
    left = sorted(r["doc_id"] for r in leaks.drop_leaks(docs, items).collect())
    monkeypatch.setattr(leaks, "MAX_ITEM_CHARS", 700)
    assert sorted(map(str, leaks.find_leaks(docs, items).collect())) == whole
    assert sorted(r["doc_id"] for r in leaks.drop_leaks(docs, items).collect()) == left == [3, 5, 6]


def test_ablation_counts_what_a_rule_alone_removes(spark):
    ledger = quality.rule_ledger(frame(spark, ["a b", prose(1, 80), "word " * 200, "X# " * 60]))
    rows = {r["rule"]: (r["failed"], r["only_this"]) for r in quality.ablation(ledger, "standard-1").collect()}
    assert rows["few_words"][0] == 1 and rows["repeated_phrases"][0] == 2
    assert ledger.filter(quality.passes("standard-1")).count() == 1


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/x", "plain text"), (3, "a/b/c/y", "plain"),
            (4, "a/b/LICENSE", "Licensed under the Apache License, Version 2.0."), (5, "d/z", "text"), (6, None, None)]
    got = {r["doc_id"]: (r["licence"], r["inherited_from"]) for r in licences.scan_licences(
        spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", None), 2: ("Apache-2.0", "a/b"), 3: ("Apache-2.0", "a/b"), 4: ("Apache-2.0", None), 5: (None, None), 6: (None, None)}


def test_only_licence_files_speak_for_their_directory(spark):
    agpl = "GNU AFFERO GENERAL PUBLIC LICENSE\n" + (licences.TEXTS / "GPL-3.0.txt").read_text()  # put together for the test
    rows = [(1, "a/1", "Some words. This work is licensed under the GNU General Public License, version 2."), (2, "a/2", "plain text"),
            (3, "b/7", (licences.TEXTS / "MIT.txt").read_text()), (4, "b/8", "plain text"),
            (5, "c/COPYING.txt", agpl), (6, "c/d/9", "plain text"), (7, "e/licenser.c", "Released under the MIT License."), (8, "e/f", "x")]
    got = {r["doc_id"]: r["licence"] for r in licences.scan_licences(
        spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got == {1: "GPL-2.0", 2: None, 3: "MIT", 4: "MIT", 5: "AGPL-3.0", 6: "AGPL-3.0", 7: "MIT", 8: None}


def test_licence_texts_and_headers_are_found(spark):
    texts = {p.stem: p.read_text() for p in licences.TEXTS.glob("*.txt")}
    code = "\n\nint main() {\n  return count(words, 7);\n}\n" * 20
    gpl = """ * Copyright (C) 2020 A. Writer
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version %s of the License, or
 * (at your option) any later version.
"""
    bsd = "".join(f"# {line}\n" for line in texts["BSD-3-Clause"].splitlines())
    mit = texts["MIT"].replace("<year> <copyright holders>", "2021 A. Writer")
    cases = [*((name, f"{name}/LICENSE", text) for name, text in texts.items()), ("MIT", "own/LICENSE", mit), ("MIT", "own/src/a.c", "int x;"),
             ("GPL-2.0", "x/a.c", f"/*\n{gpl % 2} */{code}"), ("GPL-3.0", "x/b.c", f"/*\n{gpl % 3} */{code}"), ("BSD-3-Clause", "x/c.py", bsd + code),
             ("MIT", "x/d.c", "// SPDX-License-Identifier: MIT" + code), ("GPL-2.0", "x/e.c", "// SPDX-License-Identifier: GPL-2.0-or-later" + code),
             (None, "y/f.c", "// Copyright 2020 A. Writer" + code)]
    docs = spark.createDataFrame([(i, path, text) for i, (_, path, text) in enumerate(cases)], "doc_id long, path string, text string")
    got = {r["doc_id"]: r["licence"] for r in licences.scan_licences(docs).collect()}
    assert [(got[i], c[1]) for i, c in enumerate(cases)] == [(c[0], c[1]) for c in cases]


def test_lattice_sums_all_segmentations():
    pieces = [b" ", b"a", b"b", b"ab", b"ba"]
    p = np.array([0.2, 0.3, 0.2, 0.2, 0.1])
    total, _ = likelihood.Lattice(pieces, np.log(p)).run([b"aba"])
    assert np.exp(total[0]) == pytest.approx(0.2 * (0.3 * 0.2 * 0.3 + 0.2 * 0.3 + 0.3 * 0.1))


def test_lattice_sums_long_pieces_and_counts_them():
    pieces = [b" ", b"a", b"b", b"ab" * 8, b"ab" * 7]
    p = np.array([0.2, 0.3, 0.2, 0.2, 0.1])
    total, counts = likelihood.Lattice(pieces, np.log(p)).run([b"ab" * 8, b"ab"], True)
    pair = 0.3 * 0.2
    paths = np.array([0.2, 2 * 0.1 * pair, pair ** 8])
    assert np.exp(total) == pytest.approx([0.2 * paths.sum(), 0.2 * pair])
    share = paths / paths.sum()
    assert counts == pytest.approx([2, share[1] + 8 * share[2] + 1, share[1] + 8 * share[2] + 1, share[0], share[1]])
    assert b"international" in likelihood.vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_pieces_are_fitted_to_every_distinct_word(spark, monkeypatch):
    class Seen(Exception):
        pass

    def fit(words, pieces):
        raise Seen(words.count())

    monkeypatch.setattr(likelihood, "_piece_scores", fit)
    docs = spark.range(250_000).select(F.concat(F.lit("w"), "id").alias("text"), F.col("id").alias("doc_id"), F.lit("en").alias("lang"))
    with pytest.raises(Seen) as seen:
        likelihood.score_texts(docs, F.lit(True))
    assert seen.value.args == (250_000,)


def test_machine_learns_what_two_terms_mean_together(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1200):
        first, second = rng.random() < 0.7, rng.random() < 0.7
        rows.append((i, " ".join(["insult"] * first + ["group"] * second + prose(i, 5).split()), int(first == second)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.fit(docs.filter("doc_id < 900"), docs.filter("doc_id < 900").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs.filter("doc_id >= 900"), machine).collect()
    right = sum((r["score"] >= 0.5) == (rows[r["doc_id"]][2] == 1) for r in scored)
    assert right >= 0.95 * len(scored)


def test_rows_that_share_an_id_are_compared_by_their_own_texts(spark):
    other = prose(9, 200)
    docs = spark.createDataFrame([(1, BASE), (1, other), (2, EDITED), (3, other + " end")], "doc_id long, text string")
    got = {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in near.near_duplicates(docs).collect()}
    assert set(got.values()) == {1} and len(got) == 4


def test_one_row_of_each_group_of_near_copies_stays(spark):
    other, third = prose(9, 200), prose(10, 200)
    rows = [(1, BASE), (1, BASE), (2, EDITED), (2, other), (None, third), (None, third), (None, BASE), (3, None), (3, None)]
    kept = near.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, BASE), (2, other), (None, third), (3, None), (3, None)])
