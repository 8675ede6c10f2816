"""Periodic runs: stretches of a text's words that repeat with a fixed period.

Every appended word is looked up in the suffix automaton of the text. On the way
from its prefix to the root of the suffix links lie all suffixes, coloured by
where each ended last before. An access recolours that path, and each of its
coloured segments tells the longest suffix that was seen before at one place.
If that place is no farther away than the suffix is long, the two form a
square, and squares that follow word by word form a run.

The tree no longer changes when it is accessed, so its preferred paths are the
heavy paths, and each keeps its coloured segments on a stack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.common import byte_texts

RUN = "struct<start:long,length:long,period:long>"


def _automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton: length and suffix link of each state, and the state of every prefix."""
    follow, link, length, prefix, last = [{}], [-1], [0], [], 0
    for w in words:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and w not in follow[at]:
            follow[at][w] = new
            at = link[at]
        if at >= 0:
            old = follow[at][w]
            if length[old] > length[at] + 1:
                split = len(follow)
                follow.append(follow[old].copy())
                length.append(length[at] + 1)
                link.append(link[old])
                link[old] = split
                while at >= 0 and follow[at].get(w) == old:
                    follow[at][w] = split
                    at = link[at]
                old = split
            link[new] = old
        prefix.append(new)
    return length, link, prefix


def _path_heads(length: list[int], link: list[int]) -> list[int]:
    """The topmost state of the heavy path that each state lies on."""
    down = np.argsort(length, kind="stable").tolist()
    size, heavy = [1] * len(link), [0] * len(link)
    for v in reversed(down[1:]):
        size[link[v]] += size[v]
    for v in down[1:]:
        if not heavy[link[v]] or size[v] > size[heavy[link[v]]]:
            heavy[link[v]] = v
    head = list(range(len(link)))
    for v in down[1:]:
        if link[v] and heavy[link[v]] == v:
            head[v] = head[link[v]]
    return head


def word_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Runs of at least ``min_length`` words and two periods: sorted (start, length, period)."""
    length, link, prefix = _automaton(words)
    head = _path_heads(length, link)
    coloured: dict[int, list[tuple[int, int]]] = {}  # of each heavy path: (longest suffix, its last end), shortest on top
    latest: dict[int, tuple[int, int]] = {}  # of each period: first and last word of the latest run
    runs = []
    for i, v in enumerate(prefix):
        while v:
            top, reach = head[v], length[v]
            stack = coloured.setdefault(top, [])
            seen, below = [], 0
            while stack and stack[-1][0] <= reach:
                seen.append(stack.pop())
                below = seen[-1][0]
            if stack and below < reach:
                seen.append((reach, stack[-1][1]))
            stack.append((reach, i))
            for suffix, end in seen:
                period = i - end
                if period <= suffix:
                    start, known = end - suffix + 1, latest.get(period)
                    if known and known[1] == i:
                        continue  # a shorter suffix of the same place
                    if known and known[0] != start:
                        runs.append((known[0], known[1] - known[0] + 1, period))
                    latest[period] = start, i
            v = link[top]
    runs += [(a, b - a + 1, period) for period, (a, b) in latest.items()]
    return sorted(r for r in runs if r[1] >= min_length)


def _stretches(hashes: np.ndarray, min_length: int) -> Iterator[tuple[int, int]]:
    """Parts of a text outside which no run can lie.

    At least half of a run's words begin a passage that comes again one period
    later, so every word of it lies in a passage of ``min_length / 2`` words that
    occurs twice in the run.
    """
    gram, todo = (min_length + 1) // 2, [(0, len(hashes))]
    while todo:
        a, b = todo.pop()
        if b - a < min_length:
            continue
        keys = np.zeros(b - a - gram + 1, np.uint64)
        for k in range(gram):
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[a + k:b - gram + 1 + k]
        ordered = np.sort(keys)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(again):
            continue
        first = np.flatnonzero(np.isin(keys, again))
        edge = np.zeros(b - a + 1, np.int64)
        edge[first] += 1
        edge[first + gram] -= 1
        cover = np.concatenate(([0], np.cumsum(edge) > 0, [0])).astype(np.int8)
        parts = list(zip(np.flatnonzero(np.diff(cover) > 0) + a, np.flatnonzero(np.diff(cover) < 0) + a))
        if parts == [(a, b)]:
            yield a, b
        else:
            todo += parts


def text_runs(words: list[bytes], min_length: int = 12) -> list[tuple[int, int, int]]:
    """All runs of a text's words, sorted: (start, length, period)."""
    if len(words) < min_length:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = []
    for a, b in _stretches(hashes, min_length):
        runs += [(int(start + a), length, period) for start, length, period in word_runs(words[a:b], min_length)]
    return sorted(runs)


def find_runs(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Periodic runs of every text and the text without their repeats.

    Words stand between ASCII white space and are numbered from 0. A run is a
    stretch of words with smallest period q, at least ``min_length`` and 2q long,
    that can't be extended. Returns the id, ``n_words``, ``runs`` (start, length,
    period; sorted) and ``collapsed``: the words, joined by single spaces, without
    those that any run holds after its first q. Null and empty texts have no words,
    no runs and an empty ``collapsed``. Repeated rows and null ids give a row each;
    other columns are ignored.
    """
    def scan(batches):
        for batch in batches:
            counts, found, collapsed = [], [], []
            for text in byte_texts(batch.column(1)):
                words = text.split()
                runs = text_runs(words, min_length)
                counts.append(len(words))
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                if runs:
                    keep = np.ones(len(words), bool)
                    for start, length, period in runs:
                        keep[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                collapsed.append(b" ".join(words))
            run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                [id_col, "n_words", "runs", "collapsed"])

    kept = docs.select(F.col(id_col), F.col(text_col))
    kind = kept.schema[0].dataType.simpleString()
    return kept.mapInArrow(scan, f"`{id_col}` {kind}, n_words long, runs array<{RUN}>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the longest one, and digests of all runs and of the collapsed text."""
    first = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[k].cast("string") for k in ("start", "length", "period"))), F.lit("\n")))
    found = find_runs(docs).withColumn("first", first).select(
        "*", F.col("first.start"), (-F.col("first.col1")).alias("length"), F.col("first.period"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "start", "length", "period",
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
