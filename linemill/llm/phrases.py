"""Phrase mining: word sequences that occur together more often than their parts explain.

Phrases of up to five words are counted per language. Only phrases whose parts
are all frequent can be frequent themselves, so few need an exact count:

1. words are counted;
2. length by length, each task adds up the phrases it meets whose shorter parts
   are frequent, and what reaches the minimum in all becomes a candidate;
3. the candidates go to every task as double-array tries, in blocks of bounded
   size. All text positions step through a trie at once, word by word, and each
   task counts how often every accepting state is reached. The tasks' counts are
   added up.

Words travel as 64-bit hashes that include their language.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.llm.common import (
    byte_texts, hashed_set, may_hold, mix, packed, powers, prefix_hash, shuffle_partitions, small_batches, stored, text_chunks,
)

#: Characters that no phrase reaches across; words end at these, spaces and tabs.
BREAKS = b".,;:!?\n\v\f\r"
#: Candidates in one broadcast trie (about 30 MB).
BLOCK = 500_000
#: Phrases whose counts travel in one row.
SLICE = 4096
#: Words, or hashed phrases, that a task adds up before it passes them on.
HELD = 400_000
#: Word positions for each part that proposed phrases are dealt over, so that a part fits a task however many texts there are.
PART = 1_000_000
_U = np.uint64
_FACTOR = _U(0x9FB21C651E98DF25)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_PLAIN = bytes(32 if b in BREAKS + b"\t" else b for b in bytes(range(256)).lower())
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))
_IS_WORD = ~np.isin(np.arange(256), list(BREAKS + b" \t"))


def _count_words(batches):
    """Occurrences of every word in a task: rows of language, word and count."""
    def rows():
        for lang, words in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()).cast(pa.string()),
                 pa.array(list(words.values()), pa.int64())], ["lang", "word", "n"])
    counts: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
            counts.setdefault(lang, Counter()).update(text.translate(_PLAIN).split())
        if sum(map(len, counts.values())) > HELD // 2:
            yield from rows()
            counts.clear()
    yield from rows()


def _words(data: np.ndarray, bounds: np.ndarray, langs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of some texts, and whether the next word continues its piece of text."""
    if not len(data):
        return np.zeros(0, _U), np.zeros(0, bool)
    word, edge = _IS_WORD[data], np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(word & (edge[:-1] | ~np.append(False, word[:-1])))
    ends = np.flatnonzero(word & (edge[1:] | ~np.append(word[1:], False))) + 1
    text = np.repeat(np.arange(len(langs)), np.diff(np.searchsorted(starts, bounds)))
    salts = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    h = prefix_hash(_LOWER[data])
    h = mix((h[ends] - h[starts]) * powers(len(data) + 1)[1][starts] ^ np.array([salts[x] for x in langs], _U)[text])
    piece = np.cumsum(_IS_BREAK[data])[starts] + text
    return h, np.append(piece[1:] == piece[:-1], False)[:len(h)]


def _hashed_texts(batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for first, data, bounds in text_chunks(batch.column(1)):
            yield _words(data, bounds, langs[first:first + len(bounds) - 1])


def _columns(longest: int) -> list[str]:
    return [f"w{i}" for i in range(1, longest + 1)]


def _phrase_rows(words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(np.ascontiguousarray(w).view(np.int64)) for w in words.T]
    return pa.RecordBatch.from_arrays([*columns, pa.array(counts.astype(np.int64))], [*_columns(len(columns)), "n"])


def _summed(parts: list) -> list:
    """Add up the counts of equal phrases: arrays of keys, words and counts."""
    keys, words, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return [(keys[first], words[order[first]], np.add.reduceat(counts, first))] if len(keys) else []


def _extended(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of phrases with one more word each."""
    return mix(key * _FACTOR + word)


def _propose(size: int, frequent, parts: int):
    """Count the phrases of ``size`` words whose first and last ``size - 1`` words are frequent phrases.

    The counts are dealt over ``parts`` by phrase; those of a task for one part travel in one row.
    """
    def dealt(keys, words, counts):
        rows = [(part, *both) for part, both in packed((keys % _U(parts)).astype(np.int64), words, counts.astype(np.int64))]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["part", "words", "counts"])

    def scan(batches):
        held, pending, bits = [], 0, frequent.value
        for h, follows in _hashed_texts(batches):
            if len(h) < size:
                continue
            key, whole = h, follows[:len(h) - size + 1].copy()
            for m in range(2, size):
                key = _extended(key[:-1], h[m - 1:])
                whole &= follows[m - 1:len(h) - size + m]
            known = may_hold(bits, key)
            at = np.flatnonzero(whole & known[:-1] & known[1:])
            unique, first, counts = np.unique(_extended(key[at], h[at + size - 1]), return_index=True, return_counts=True)
            held.append((unique, h[at[first][:, None] + np.arange(size)], counts))
            pending += len(unique)
            if pending > HELD:
                held = _summed(held)
                pending = len(held[0][0])
                if pending > HELD // 2:
                    yield dealt(*held[0])
                    held, pending = [], 0
        for found in _summed(held) if held else []:
            yield dealt(*found)
    return scan


def _reaching(size: int, min_count: int):
    """The phrases of a part that occur often enough in all tasks together."""
    def add(batches):
        held = []
        for batch in batches:
            for words, counts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = np.frombuffer(words, _U).reshape(-1, size)
                held.append((reduce(_extended, words.T[1:], words.T[0]), words, np.frombuffer(counts, np.int64)))
        for _, words, counts in _summed(held) if held else []:
            yield _phrase_rows(words[counts >= min_count], counts[counts >= min_count])
    return add


class Trie:
    """Double-array trie of phrases, given as rows of word hashes with zeros after the last word.

    A word is stepped through in two halves of its number, so that no state has
    more than ``radix`` successors and all fit closely into one array.
    """

    def __init__(self, phrases: np.ndarray):
        self.words = np.unique(phrases[phrases != 0])
        self.radix = max(2, int(np.ceil(np.sqrt(len(self.words) + 1))))
        number = np.where(phrases != 0, np.searchsorted(self.words, phrases), -1)
        node, made, parents, digits = np.zeros(len(phrases), np.int64), 1, [], []
        for column in number.T:
            for half in (column // self.radix, column % self.radix):
                rows = np.flatnonzero(column >= 0)
                edges, child = np.unique(node[rows] * self.radix + half[rows], return_inverse=True)
                parents.append(edges // self.radix)
                digits.append(edges % self.radix)
                node[rows] = made + child
                made += len(edges)
        parent, digit = np.concatenate(parents), np.concatenate(digits)
        base = self._place(parent, digit, made)
        slot = np.append(0, base[parent] + digit + 1)
        self.base, self.check = np.zeros(slot.max() + self.radix + 2, np.int32), np.full(slot.max() + self.radix + 2, -1, np.int32)
        self.base[slot], self.check[slot[1:]] = base, slot[parent]
        self.accepting = slot[node]

    def _place(self, parent: np.ndarray, digit: np.ndarray, nodes: int) -> np.ndarray:
        """Where the successors of each state begin, so that no two states claim a place; the widest go first."""
        rng, base = np.random.default_rng(0), np.zeros(nodes, np.int64)
        size = np.bincount(parent, minlength=nodes)
        wide = np.flatnonzero(size > self.radix // 8)
        base[wide] = np.arange(len(wide)) * self.radix
        room = len(wide) * self.radix + 2 * nodes + self.radix
        taken = np.zeros(room, bool)
        taken[(base[parent] + digit)[size[parent] > self.radix // 8]] = True
        left = np.setdiff1d(np.flatnonzero(size), wide)
        left = left[np.argsort(-size[left], kind="stable")]
        first = np.cumsum(size) - size  # edges are sorted by parent
        while len(left):
            now = left[:max(1, room // (8 * int(size[left[0]])))]
            tried = rng.integers(0, room - self.radix, len(now))
            owner = np.repeat(np.arange(len(now)), size[now])
            edge = np.arange(len(owner)) + (first[now] - np.cumsum(size[now]) + size[now])[owner]
            place = tried[owner] + digit[edge]
            _, back, times = np.unique(place, return_inverse=True, return_counts=True)
            good = np.ones(len(now), bool)
            good[owner[taken[place] | (times[back] > 1)]] = False
            base[now[good]] = tried[good]
            taken[place[good[owner]]] = True
            left = np.concatenate([now[~good], left[len(now):]])
            if good.sum() * 50 < len(now):
                taken, room = np.append(taken, np.zeros(room // 2, bool)), room + room // 2
        return base

    def count(self, h: np.ndarray, follows: np.ndarray, longest: int) -> np.ndarray:
        """How often each state ends a word of these texts."""
        number = np.minimum(np.searchsorted(self.words, h), len(self.words) - 1)
        known = self.words[number] == h
        at = np.flatnonzero(known)
        state, reached = np.zeros(len(at), np.int64), np.zeros(len(self.base), np.int64)
        for level in range(longest):
            if level:
                more = follows[at + level - 1]
                more[more] = known[at[more] + level]
                at, state = at[more], state[more]
            for half in (np.floor_divide, np.remainder):
                there = self.base[state] + half(number[at + level], self.radix) + 1
                kept = np.flatnonzero(self.check[there] == state)
                at, state = at[kept], there[kept]
            reached += np.bincount(state, minlength=len(reached))
        return reached


def _count(block, longest: int):
    """A task's counts of all phrases of a trie, in slices."""
    def scan(batches):
        trie = block.value
        reached = np.zeros(len(trie.base), np.int64)
        for h, follows in _hashed_texts(batches):
            reached += trie.count(h, follows, longest)
        counts = reached[trie.accepting]
        parts = {i: part.tobytes() for i in range(-(-len(counts) // SLICE)) if (part := counts[i * SLICE:(i + 1) * SLICE]).any()}
        yield pa.RecordBatch.from_arrays([pa.array([*parts], pa.int32()), pa.array([*parts.values()], pa.binary())], ["slice", "counts"])
    return scan


def _add_up(block):
    """The sums of all tasks' counts: a row for each phrase that occurs."""
    def add(batches):
        phrases = block.value
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total[i] = np.frombuffer(counts, np.int64) + total.get(i, 0)
        for i, counts in total.items():
            yield _phrase_rows(phrases[i * SLICE:(i + 1) * SLICE][counts > 0], counts[counts > 0])
    return add


def count_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5, lang_col: str = "lang", text_col: str = "text",
                  block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Words and frequent phrases of each language with their numbers of occurrences.

    Returns all words (``lang``, ``word``, ``n``) and the phrases of 2 to
    ``longest`` words that occur at least ``min_count`` times, with every frequent
    word as a phrase of one (``lang``, ``words``, ``n``). A-Z count as lower case.
    Phrases don't reach across ``. , ; : ! ?`` or line ends. Null languages count as
    ``und``; null and empty texts hold nothing. Repeated rows count each time.
    """
    spark, columns = docs.sparkSession, _columns(longest)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))

    def hashed(batches):
        for batch in batches:
            h = [_words(data, bounds, batch.column(0).to_pylist()[first:first + len(bounds) - 1])[0] for first, data, bounds in text_chunks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*h, np.zeros(0, _U)]).view(np.int64))], ["lang", "word", "n", "key"])

    def joined(batches):
        for batch in batches:
            first, *others = (c.to_numpy().view(_U) for c in batch.columns)
            yield pa.RecordBatch.from_arrays([pa.array(reduce(_extended, others, first).view(np.int64))], ["key"])

    with small_batches(spark):
        words = stored(texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
        known = stored(words.filter(F.col("n") >= min_count).mapInArrow(hashed, "lang string, word string, n long, key long"), "frequent-words")
        frequent, candidates = known.select(F.col("key").alias("w1")), None
        parts = max(shuffle_partitions(docs), math.ceil((words.agg(F.sum("n")).first()[0] or 0) / PART))
        for size in range(2, longest + 1):
            keys = hashed_set(frequent.mapInArrow(joined, "key long"), "key")
            own = columns[:size]
            rows = texts.mapInArrow(_propose(size, spark.sparkContext.broadcast(keys), parts), "part int, words binary, counts binary")
            rows = rows.repartitionById(parts, F.col("part")).mapInArrow(_reaching(size, min_count), ", ".join(f"{w} long" for w in [*own, "n"]))
            frequent = stored(rows, f"phrases-{size}").select(*own)
            padded = frequent.select(*own, *[F.lit(0).cast("long").alias(w) for w in columns[size:]])
            candidates = candidates.unionByName(padded) if candidates else padded
        blocks = -(-candidates.count() // block)
        schema = ", ".join(f"{w} long" for w in [*columns, "n"])
        counted = spark.createDataFrame([], schema)
        for i in range(blocks):
            own = candidates.filter(F.pmod(F.xxhash64(*columns), F.lit(blocks)) == i).select(*columns).toArrow()
            phrases = np.column_stack([c.to_numpy() for c in own.columns]).view(_U)
            if len(phrases):
                parts = texts.mapInArrow(_count(spark.sparkContext.broadcast(Trie(phrases)), longest), "slice int, counts binary")
                counted = counted.unionByName(parts.repartition("slice").mapInArrow(_add_up(spark.sparkContext.broadcast(phrases)), schema))
        keys = F.filter(F.array(*columns), lambda w: w != 0)
        counted = stored(counted.select(keys.alias("keys"), "n"), "phrase-counts")
        spelled = counted.select("keys", "n", F.posexplode("keys").alias("at", "key")).join(known.select("key", "lang", "word"), "key")
        spelled = spelled.groupBy("keys", "n").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word")))["word"].alias("words"))
        single = known.select("lang", F.array("word").alias("words"), "n")
        return words, stored(single.unionByName(spelled.select("lang", "words", "n")), "phrases")


def mine_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, lang_col: str = "lang",
                 text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase that occurs ``a`` times is cut in two where that explains it best: its
    score is the least of ``1000 * a * n / (l * r)``, rounded down, where ``l`` and
    ``r`` count its parts and ``n`` all words of the language. Phrases that occur only
    inside one longer phrase are left out. Returns lang, rank, phrase, a, l, r, n and
    score, by score, then ``a``, then phrase. See :func:`count_phrases` for odd rows.
    """
    words, counts = count_phrases(docs, min_count, longest, lang_col, text_col, block)
    phrases = counts.filter(F.size("words") > 1)
    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "*", F.expr("slice(words, 1, cut)").alias("left"), F.expr("slice(words, cut + 1, size(words))").alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("words").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("words").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
    exact = {c: F.col(c).cast("decimal(17,0)") for c in ("a", "n", "l", "r")}
    cuts = cuts.withColumn("up", exact["a"] * exact["n"] * F.lit(1000).cast("decimal(4,0)")).withColumn("down", exact["l"] * exact["r"])
    best = cuts.groupBy("lang", "words").agg(F.min(F.struct(F.expr("up div down").alias("score"), "cut", "a", "l", "r", "n")).alias("best"))
    inside = phrases.filter(F.size("words") > 2).select("lang", "n", F.explode(F.array(
        F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words))"))).alias("words"))
    inside = inside.groupBy("lang", "words").agg(F.max("n").alias("longer"))
    kept = best.select("lang", "words", "best.*").join(inside, ["lang", "words"], "left").filter(F.coalesce(F.col("longer") < F.col("a"), F.lit(True)))
    kept = kept.withColumn("phrase", F.array_join("words", " "))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return kept.select("lang", place.alias("rank"), "phrase", "a", "l", "r", "n", "score").filter(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("long"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
