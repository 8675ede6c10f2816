"""What the corpus operators share: stored intermediate tables, Arrow access to
texts, word hashing with numpy, and packing of arrays into buckets."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.session import new_run_dir
from linemill.sinks import fs

#: ASCII white space that separates words.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Bytes of text that the numpy helpers take at once; a longer document is taken alone.
CHUNK_BYTES = 2_000_000
_U = np.uint64


#: Tables stored within :func:`working_tables`; None outside.
_made: list[str] | None = None


@contextmanager
def working_tables() -> Iterator[list[str]]:
    """Lists the folders of all tables that :func:`stored` makes within the block, for :func:`release`."""
    global _made
    _made = []
    try:
        yield _made
    finally:
        _made = None


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a read of the table, not a new run
    of the plan, and what was computed once is computed once.
    """
    path = new_run_dir(df.sparkSession, name)
    if _made is not None:
        _made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release(spark: SparkSession, tables: list[str]) -> None:
    """Delete working tables, once every result that reads them is written."""
    while tables:
        fs.remove(spark, tables.pop())


@contextmanager
def small_batches(spark: SparkSession, size: int = 1_000_000) -> Iterator[None]:
    """Tables stored within the block hand their rows to Python in batches of about ``size`` bytes.

    Spark fills batches by rows and up to 64 MB otherwise, and a task holds several copies of one.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(size))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def id_share(id_col: str, parts: int) -> Column:
    """Remainder of the CRC-32 of an id's text; splits documents into learned and held-out."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: first row, their joined bytes, and where each begins (and the last ends)."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (in place)."""
    h ^= h >> _U(32)
    h *= _U(0x9E3779B97F4A7C15)
    h ^= h >> _U(29)
    h *= _U(0xBF58476D1CE4E5B9)
    h ^= h >> _U(32)
    return h


_BASE = 0x5851F42D4C957F2D
_powers = (np.ones(1, _U), np.ones(1, _U))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers modulo 2**64 of the hash base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        both = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(n, base, _U)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=_U))
        _powers = tuple(both)
    return _powers


#: A random 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=_U) * _U(0xD1342543DE82EF95))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: any slice [a, b) hashes to ``(h[b] - h[a]) * inverse[a]``."""
    out = np.zeros(len(data) + 1, _U)
    np.cumsum(BYTE_VALUES[data] * powers(len(data) + 1)[0][:len(data)], out=out[1:])
    return out


def _table(members: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(members)] = True
    return out


IS_SPACE = _table(SPACES)
#: ASCII other than letters and digits.
IS_PUNCTUATION = _table(bytes(b for b in range(128) if not chr(b).isalnum()))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def word_hashes(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = IS_SPACE, stem: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (A-Z lower-cased) and, for each text, where its words begin among them.

    With ``stem``, only the first so many bytes of a word count.
    """
    if not len(data):
        return np.zeros(0, _U), np.zeros(len(bounds), np.int64)
    word = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = word.copy()
    starts[1:] &= edge[1:-1] | ~word[:-1]
    ends = word
    ends[:-1] = word[:-1] & (edge[1:-1] | ~np.append(word[1:-1], word[-1]))
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    if stem:
        ends = np.minimum(ends, starts + stem)
    h = prefix_hash(_LOWER[data])
    return mix((h[ends] - h[starts]) * powers(len(data) + 1)[1][starts]), np.searchsorted(starts, bounds)


def packed(bucket: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Split parallel arrays by bucket number; yields each bucket with its slices as bytes.

    One row for a bucket and task instead of one for every value keeps the
    shuffle free of per-row work.
    """
    if len(bucket) and bucket.max() < 1 << 16:
        bucket = bucket.astype(np.uint16)  # sorted by radix
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    arrays = [a[order] for a in arrays]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(bucket)]):
        if a < b:
            yield int(bucket[a]), [x[a:b].tobytes() for x in arrays]


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


#: Bits of the hashed sets below: 8 MB, whatever the number of keys.
_SET_BITS = 26


def hashed_set(keys: DataFrame, key: str) -> np.ndarray:
    """A bit for each key (64-bit hashes), gathered on Spark; a set of fixed size that tasks can filter by.

    Other keys may share a bit and pass, the more the fuller the set is, but no key of the table is ever missed.
    """
    slot = keys.select(F.shiftrightunsigned(key, 64 - _SET_BITS).alias("slot"))
    bits = slot.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")).toArrow()
    out = np.zeros(1 << _SET_BITS - 6, np.int64)
    out[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return out.view(_U)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit in a :func:`hashed_set`."""
    slot = keys >> _U(64 - _SET_BITS)
    return (bits[slot >> _U(6)] >> (slot & _U(63)) & _U(1)).astype(bool)
