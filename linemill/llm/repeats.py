"""Passages that repeat across documents, removed after their first occurrence.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id. Suffixes are sorted by bucket-pointer refinement:
a position's first bucket is its q-gram; longer strings are told apart by the
buckets of later offsets, as three q-grams one behind the other name a string
of ``LENGTH`` bytes. Bucket identifiers are hashes of their strings, so
every task finds the same ones without exchanging ranks.

Not every position is sorted. Of the q-grams inside each string the one with
the least bucket is its anchor, alike in every document that holds the string;
neighbouring strings with one anchor are a run. Runs that share the q-grams
around the anchor are compared: equal runs are settled at once, and only the
others send their text, whose strings are then sorted one by one.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.common import mix, packed, powers, prefix_hash, shuffle_partitions, stored, text_chunks

LENGTH = 50
Q = (LENGTH + 2) // 3
#: Of the bytes that a shared string has beside its anchor, one side has so many.
SIDE = (LENGTH - Q + 1) // 2
_U = np.uint64
_LAST = np.iinfo(np.int64).max
GONE, OPEN = 1, 2
#: Text that one task sorts the runs of; sorting single strings takes more room, so a task gets a quarter of it.
PART_BYTES = 24_000_000
_REPLY = "bucket int, keys binary, places binary, states binary"


class Runs:
    """The runs of texts that lie one after another in ``data``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        n = len(data)
        self.bounds = bounds
        if n < LENGTH:
            self.start = self.count = self.text = self.nth = np.zeros(0, np.int64)
            self.run = self.right = self.left = self.anchor = self.bucket = np.zeros(0, _U)
            return
        h, inverse = prefix_hash(data), powers(n + 1)[1]
        self.bucket = bucket = mix((h[Q:] - h[:-Q]) * inverse[:n - Q + 1])
        place = _U((1 << max(26, n.bit_length())) - 1)
        least = (bucket & ~place) | np.arange(len(bucket), dtype=_U)
        width = 1
        while 2 * width <= LENGTH - Q + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if more := LENGTH - Q + 1 - width:
            least = np.minimum(least[:-more], least[more:])
        crossing = np.zeros(n + 1, np.int32)  # strings that reach into the next text
        np.add.at(crossing, np.maximum(bounds[1:] - LENGTH + 1, bounds[:-1]), 1)
        np.add.at(crossing, bounds[1:], -1)
        at = np.flatnonzero(np.cumsum(crossing)[:len(least)] == 0)
        anchors = (least[at] & place).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        anchor = anchors[first]
        self.start, self.count = at[first], np.diff(np.append(first, len(at)))
        self.text = np.searchsorted(bounds, self.start, "right") - 1
        self.nth = np.arange(len(first)) - np.searchsorted(self.text, self.text)
        end = self.start + self.count + LENGTH - 1
        self.run = mix((h[end] - h[self.start]) * inverse[self.start] + self.count.astype(_U))
        self.anchor = bucket[anchor]
        later, earlier = np.minimum(anchor + SIDE, len(bucket) - 1), np.maximum(anchor - SIDE, 0)
        self.right = np.where(anchor + SIDE + Q <= bounds[self.text + 1], mix(self.anchor * _U(3) + bucket[later]), _U(0))
        self.left = np.where(anchor - SIDE >= bounds[self.text], mix(self.anchor * _U(5) + bucket[earlier]), _U(0))


def _strings(data: np.ndarray) -> np.ndarray:
    """The identifier of the string at every place, from the buckets of its q-grams."""
    if len(data) < LENGTH:
        return np.zeros(0, _U)
    h, inverse = prefix_hash(data), powers(len(data) + 1)[1]
    bucket = mix((h[Q:] - h[:-Q]) * inverse[:len(data) - Q + 1])
    n = len(data) - LENGTH + 1
    return mix(bucket[:n] * _U(7) + bucket[Q:Q + n] * _U(11) + bucket[LENGTH - Q:])


def _later(ident: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which entries have the same identifier as one with a smaller order."""
    out = np.zeros(len(ident), bool)
    by = np.argsort(ident)
    same = ident[by[1:]] == ident[by[:-1]]
    by = by[np.append(same, False) | np.insert(same, 0, False)] if len(by) else by
    by = by[np.lexsort((order[by], ident[by]))]
    if len(by):
        first = np.flatnonzero(np.append(True, ident[by[1:]] != ident[by[:-1]]))
        out[by] = order[by] > np.repeat(order[by[first]], np.diff(np.append(first, len(by))))
    return out


def _small(numbers: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes that hold them all; the reader knows how many there are."""
    kind = next(k for k in (np.uint8, np.uint16, np.uint32) if not len(numbers) or numbers.max() <= np.iinfo(k).max)
    return numbers.astype(kind).tobytes()


def _unpack(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{max(len(data) // max(n, 1), 1)}").astype(np.int64)


def _owned(owner: np.ndarray, orders: np.ndarray, keys: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """For ascending owners: how often each occurs, and its order and key."""
    used, times = np.unique(owner, return_counts=True)
    return times.astype(np.uint32).tobytes(), orders[used].tobytes(), keys[used].tobytes()


def _owners(times: bytes, orders: bytes, keys: bytes) -> tuple[np.ndarray, np.ndarray]:
    times = np.frombuffer(times, np.uint32)
    return np.repeat(np.frombuffer(orders, np.int64), times), np.repeat(np.frombuffer(keys, np.int64), times)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(columns)], names)


def _read(column, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for x in column.to_pylist())])


def _reply(keys, places, states, buckets):
    """What a document (by its key) is to do with a run or string, on its way to the document's bucket."""
    to = keys.astype(np.int64) % buckets
    rows = [(b, *x) for b, x in packed(to, keys.astype(np.int64), places.astype(np.uint32), states.astype(np.uint8))]
    return _batch(rows, ["bucket", "keys", "places", "states"])


_RUNS = ["bucket", "run", "right", "left", "gaps", "begin", "times", "orders", "keys", "gone_keys", "gone_nth"]


def _send_runs(buckets: int):
    """Runs by the bucket of their anchor. Of equal runs in one batch only the first travels; the others are gone."""
    def send(batches):
        for batch in batches:
            orders, keys = batch.column("order").to_numpy(), batch.column("key").to_numpy()
            for first, data, bounds in text_chunks(batch.column("text")):
                r = Runs(data, bounds)
                text = r.text + first
                gone = _later(r.run, orders[text])
                keep = np.flatnonzero(~gone)
                rows, lost = [], np.flatnonzero(gone)
                fields = (r.run[keep].astype(np.uint32), (r.right[keep] >> _U(32)).astype(np.uint32),
                          (r.left[keep] >> _U(32)).astype(np.uint32), keep)
                begin = np.searchsorted(r.text, np.arange(len(bounds) - 1))
                for bucket, (*values, nth) in packed((r.anchor[keep] % _U(buckets)).astype(np.int64), *fields):
                    nth = np.frombuffer(nth, np.int64)
                    used = np.unique(r.text[nth])
                    rows.append((bucket, *values, _small(np.diff(nth, prepend=0)), begin[used].astype(np.uint32).tobytes(),
                                 *_owned(text[nth], orders, keys), b"", b""))
                if len(lost):
                    rows.append((int(keys[first]) % buckets, *[b""] * 8, keys[text[lost]].tobytes(), r.nth[lost].astype(np.uint32).tobytes()))
                yield _batch(rows, _RUNS)
    return send


def _judge_runs(buckets: int):
    """Runs with an equal one in an earlier document are gone; those that share a side of the anchor with another stay open."""
    def judge(batches):
        parts = [[np.zeros(0, k)] for k in (_U, _U, _U, np.int64, np.int64, np.int64)]
        for batch in batches:
            gone = _read(batch.column("gone_keys"), np.int64)
            if len(gone):
                yield _reply(gone, _read(batch.column("gone_nth"), np.uint32), np.full(len(gone), GONE), buckets)
            for bucket, run, right, left, gaps, begin, *owners in zip(*(c.to_pylist() for c in batch.columns[:9])):
                run, right, left = (np.frombuffer(x, np.uint32).astype(_U) for x in (run, right, left))
                begin = np.repeat(np.frombuffer(begin, np.uint32), np.frombuffer(owners[0], np.uint32))
                nth = np.cumsum(_unpack(gaps, len(run))[:len(run)]) - begin
                high = _U(bucket + 1) << _U(32)
                new = (mix(run | right << _U(32)) + mix(left | high), np.where(right > 0, right | high, 0), np.where(left > 0, left | high, 0),
                       nth, *_owners(*owners))
                for part, x in zip(parts, new):
                    part.append(x)
        ident, right, left, nth, order, key = (np.concatenate(p) for p in parts)
        gone = _later(ident, order)
        states = np.where(gone, GONE, 0)
        for side in (right, left):
            at = np.flatnonzero(~gone & (side > 0))
            at = at[np.argsort(side[at], kind="stable")]
            if len(at):
                first = np.flatnonzero(np.diff(side[at], prepend=_U(0)))
                size = np.diff(np.append(first, len(at)))
                several = np.maximum.reduceat(order[at], first) > np.minimum.reduceat(order[at], first)
                states[at[np.repeat(several, size)]] = OPEN
        told = np.flatnonzero(states)
        yield _reply(key[told], nth[told], states[told], buckets)
    return judge


def _answers(replies: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Places and states by document key."""
    keys, places, states = (_read(replies[c], k) for c, k in (("keys", np.int64), ("places", np.uint32), ("states", np.uint8)))
    by = np.argsort(keys, kind="stable")
    keys, places, states = keys[by], places[by], states[by]
    cuts = np.flatnonzero(np.diff(keys)) + 1
    return {int(keys[a]): (places[a:b], states[a:b]) for a, b in zip([0, *cuts], [*cuts, len(keys)]) if a < b}


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bytes [a, b) that runs of strings cover, with touching ones joined; starts first, then ends."""
    by = np.argsort(starts)
    starts, ends = starts[by].astype(np.int64), (starts + counts)[by].astype(np.int64) + LENGTH - 1
    ends = np.maximum.accumulate(ends) if len(ends) else ends
    new = np.append(True, starts[1:] > ends[:-1]) if len(starts) else np.zeros(0, bool)
    return np.stack([starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)] if len(ends) else ends])


_RESULT = {"order": "long", "key": "long", "n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary", "digest": "string"}
_PENDING = {"spans": "binary", "open_at": "binary", "open_count": "binary", "open_bucket": "binary", "open_text": "binary"}


def _table(rows: list[tuple], columns: dict[str, str]) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    values = list(zip(*rows)) or [()] * len(columns)
    return pa.Table.from_arrays([pa.array(v, kinds[k]) for v, k in zip(values, columns.values())], list(columns))


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{n} {k}" for n, k in columns.items())


def _finished(order: int, key: int, text: bytes, spans: np.ndarray, keep_text: bool) -> tuple:
    starts, ends = spans.tolist()
    rest = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
    return order, key, len(text), len(text) - len(rest), len(starts), rest if keep_text else None, hashlib.sha256(rest).hexdigest()


_NONE = np.zeros((2, 0), np.int64)


def _apply_runs(keep_text: bool):
    """Finishes the documents without open runs; of the others it returns what is gone, and the text of the open runs."""
    def apply(texts: pa.Table, replies: pa.Table) -> pa.Table:
        answers, unpack = _answers(replies), zstandard.ZstdDecompressor()
        orders, keys = texts["order"].to_pylist(), texts["key"].to_pylist()
        raw = [unpack.decompress(t) if t else b"" for t in texts["packed"].to_pylist()]
        out = [_finished(o, k, t, _NONE, keep_text) + (None,) * 5 for o, k, t in zip(orders, keys, raw) if k not in answers]
        rest = [i for i, k in enumerate(keys) if k in answers]
        for first, data, bounds in text_chunks(pa.array([raw[i] for i in rest], pa.large_binary())):
            runs = Runs(data, bounds)
            begin = np.searchsorted(runs.text, np.arange(len(bounds)))
            for j in range(len(bounds) - 1):
                i = rest[first + j]
                places, states = answers[keys[i]]
                gone, still = (begin[j] + places[states == s].astype(np.int64) for s in (GONE, OPEN))
                spans = _spans(runs.start[gone] - bounds[j], runs.count[gone])
                if len(still):
                    at, count = runs.start[still] - bounds[j], runs.count[still]
                    out.append((orders[i], keys[i], *[None] * 5, spans.astype(np.uint32).tobytes(), at.astype(np.uint32).tobytes(),
                                count.astype(np.uint8).tobytes(), runs.anchor[still].astype(np.uint32).tobytes(),
                                b"".join(raw[i][a:a + n + LENGTH - 1] for a, n in zip(at.tolist(), count.tolist()))))
                else:
                    out.append(_finished(orders[i], keys[i], raw[i], spans, keep_text) + (None,) * 5)
        return _table(out, _RESULT | _PENDING)
    return apply


_OPEN = ["bucket", "text", "count", "at", "times", "orders", "keys"]


def _send_open(buckets: int):
    """The texts of open runs, by the bucket of their anchor."""
    def send(batches):
        for batch in batches:
            orders, keys = batch.column("order").to_numpy(), batch.column("key").to_numpy()
            at, count, bucket, text = (_read(batch.column(f"open_{c}"), k) for c, k in (
                ("at", np.uint32), ("count", np.uint8), ("bucket", np.uint32), ("text", np.uint8)))
            owner = np.repeat(np.arange(len(batch)), [len(x) for x in batch.column("open_count").to_pylist()])
            size = count.astype(np.int64) + LENGTH - 1
            begin, rows = np.cumsum(size) - size, []
            for b, (run,) in packed(bucket % np.uint32(buckets), np.arange(len(at))):
                run = np.frombuffer(run, np.int64)
                inside = np.repeat(begin[run] - np.cumsum(size[run]) + size[run], size[run]) + np.arange(size[run].sum())
                rows.append((b, text[inside].tobytes(), count[run].tobytes(), at[run].tobytes(), *_owned(owner[run], orders, keys)))
            yield _batch(rows, _OPEN)
    return send


def _judge_open(buckets: int):
    """Strings of open runs that an earlier document has; neighbours are answered together, their number as the state."""
    def judge(batches):
        parts = [[np.zeros(0, k)] for k in (np.uint8, np.uint8, np.uint32, np.int64, np.int64)]
        for batch in batches:
            for _, text, count, at, *owners in zip(*(c.to_pylist() for c in batch.columns)):
                new = np.frombuffer(text, np.uint8), np.frombuffer(count, np.uint8), np.frombuffer(at, np.uint32), *_owners(*owners)
                for part, x in zip(parts, new):
                    part.append(x)
        text, count, at, order, key = (np.concatenate(p) for p in parts)
        count = count.astype(np.int64)
        size = count + LENGTH - 1
        run = np.repeat(np.arange(len(count)), count)
        inside = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        gone = np.flatnonzero(_later(_strings(text)[(np.cumsum(size) - size)[run] + inside], order[run])) if len(run) else run
        first = np.flatnonzero((np.diff(gone, prepend=-2) > 1) | (np.diff(run[gone], prepend=-1) > 0))
        times = np.diff(np.append(first, len(gone)))
        gone = gone[first]
        yield _reply(key[run[gone]], at[run[gone]] + inside[gone], times, buckets)
    return judge


def _apply_open(keep_text: bool):
    """Finishes the documents with open runs. ``replies`` has their own row, with the spans known before, and the answers."""
    def apply(texts: pa.Table, replies: pa.Table) -> pa.Table:
        known = replies.filter(pc.is_valid(replies["spans"]))
        spans = dict(zip(known["key"].to_pylist(), known["spans"].to_pylist()))
        answers, out = _answers(replies.filter(pc.is_valid(replies["keys"]))), []
        for order, key, text in zip(*(texts[c].to_pylist() for c in ("order", "key", "packed"))):
            if key in spans:
                starts, ends = np.frombuffer(spans[key], np.uint32).reshape(2, -1).astype(np.int64)
                places, counts = answers.get(key, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                every = _spans(np.append(starts, places), np.append(ends - starts - LENGTH + 1, counts))
                out.append(_finished(order, key, zstandard.decompress(text), every, keep_text))
        return _table(out, _RESULT)
    return apply


def _pack_texts(batches):
    packer = zstandard.ZstdCompressor(1)
    for batch in batches:
        texts = [packer.compress(t) if t else b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("bucket"), batch.column("order"), batch.column("key"), pa.array(texts, pa.binary())],
                                         ["bucket", "order", "key", "packed"])


def _part_count(texts: DataFrame, column: str, part_bytes: int) -> int:
    """The tasks that a column is dealt over: they follow its size, so that none holds more as it grows."""
    size = texts.agg(F.sum(F.octet_length(column).cast("long"))).first()[0] or 0
    return max(shuffle_partitions(texts), math.ceil(size / part_bytes))


def remove_repeats(docs: DataFrame, keep_text: bool = True, id_col: str = "doc_id", text_col: str = "text",
                   part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per row of ``docs``: id, bytes, bytes and spans removed, ``digest`` (SHA-256 of the rest) and, if wanted, the rest (``kept``).

    Ids are integers; a null id comes after all others. Strings are judged on
    the input. Null and empty texts have no bytes. Rows with one id never take
    from each other, so repeated rows stay alike.
    """
    parts = _part_count(docs, text_col, part_bytes)
    buckets = 2 * parts
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST))
    texts = docs.select(order.alias("order"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    binary = lambda names: "bucket int, " + ", ".join(f"{n} binary" for n in names)
    sent = texts.mapInArrow(_send_runs(buckets), binary(_RUNS[1:])).repartitionById(parts, "bucket")
    replies = sent.mapInArrow(_judge_runs(buckets), _REPLY)
    bucket = F.pmod("key", F.lit(buckets)).cast("int")
    whole = texts.withColumn("bucket", bucket).mapInArrow(_pack_texts, "bucket int, order long, key long, packed binary")
    first = stored(whole.groupBy("bucket").cogroup(replies.groupBy("bucket")).applyInArrow(
        _apply_runs(keep_text), _ddl(_RESULT | _PENDING)), "repeats")
    pending = first.filter("spans is not null")
    parts = _part_count(pending, "open_text", part_bytes // 4)
    sent = pending.mapInArrow(_send_open(parts), binary(_OPEN[1:])).repartitionById(parts, "bucket")
    answers = sent.mapInArrow(_judge_open(buckets), _REPLY).unionByName(
        pending.select(bucket.alias("bucket"), "key", "spans"), allowMissingColumns=True)
    second = whole.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(_apply_open(keep_text), _ddl(_RESULT))
    done = first.filter("spans is null").select(*_RESULT).unionByName(second)
    kept = [F.col("kept").cast("string").alias("kept")] * keep_text
    return done.select(F.when(F.col("order") != _LAST, F.col("order")).alias(id_col), "n_bytes", "n_removed", "n_spans", "digest", *kept)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the passages that earlier ones hold."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), keep_text=False)
    return found.withColumnRenamed("digest", "kept_sha256")
