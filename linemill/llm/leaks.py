"""Benchmark passages in documents, found with Aho-Corasick automata.

Questions and answers of the test sets are cut into windows of ten words. The
windows go into one automaton, and each document is scanned once; larger test
sets fill several automata, each of which scans all documents. Both sides are
normalised alike (A-Z lower-cased; ASCII other than letters and digits separates
words); matches are mapped back to the document's own characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from linemill.llm.common import byte_texts, stored

WINDOW = 10
#: Characters of benchmark text that one automaton may hold (about 100 bytes of memory each); non-ASCII ones count by their bytes.
MAX_ITEM_CHARS = 2_000_000
_NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SPAN = StructType().add("start", "long").add("end", "long")
LEAKS = (StructType().add("n_words", "long").add("n_hit", "long").add("items", ArrayType(StringType()))
         .add("spans", ArrayType(_SPAN)))


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


def _automaton(items: list[tuple[str, bytes]]):
    """Maps each window, with a space on either side, to its number of words and the ids of its items."""
    windows: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(len(words) - WINDOW + 1, bool(words))):
            part = words[i:i + WINDOW]
            windows.setdefault(f" {b' '.join(part).decode('latin-1')} ", (len(part), set()))[1].add(item)
    found = ahocorasick.Automaton()
    for window, value in windows.items():
        found.add_word(window, value)
    found.make_automaton()
    return found if windows else None


def _scan(automaton, text: bytes):
    """Number of words, runs of hit words [first, last), and the items that occur."""
    words = _words(text)
    runs: list[list[int]] = []
    items: set[str] = set()
    if automaton and words:
        line = f" {b' '.join(words).decode('latin-1')} "
        seen = before = 0
        for end, (n, ids) in automaton.iter(line):
            before += line.count(" ", seen, end)
            seen = end
            items |= ids
            first = before - n
            while runs and runs[-1][0] >= first:  # a longer window that ends here holds earlier ones
                runs.pop()
            if runs and first <= runs[-1][1]:
                runs[-1][1] = before
            else:
                runs.append([first, before])
    return len(words), runs, items


def _spans(text: bytes, runs: list[list[int]]) -> list[dict[str, int]]:
    at = [m.span() for m in _WORD.finditer(text.decode("utf-8"))]
    return [{"start": at[a][0], "end": at[b - 1][1]} for a, b in runs]


def _parts(text: bytes) -> Iterator[bytes]:
    """A text whole or, if it is too long for an automaton, in parts that together have the same windows."""
    if len(text) <= MAX_ITEM_CHARS:
        yield text
        return
    words = _words(text)
    first = size = 0
    for last, word in enumerate(words):
        size += len(word) + 1
        if size > MAX_ITEM_CHARS and last - first >= WINDOW:
            yield b" ".join(words[first:last])
            first = last - WINDOW + 1
            size = sum(len(w) + 1 for w in words[first:last + 1])
    yield b" ".join(words[first:])


def _blocks(items: Iterable[tuple[str, str]]) -> Iterator[list[tuple[str, bytes]]]:
    """The items in blocks that fit an automaton each; one empty block if there are none."""
    block: list[tuple[str, bytes]] = []
    size = 0
    for item, text in items:
        for part in _parts(text.encode()):
            if block and size + len(part) > MAX_ITEM_CHARS:
                yield block
                block, size = [], 0
            block.append((item, part))
            size += len(part)
    yield block


def _united(runs: list[list[int]]) -> list[list[int]]:
    """Runs of several scans as one scan would give them."""
    out: list[list[int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def _report(texts: list[bytes], n_words: list[int], runs: list[list[list[int]]], items: list[set[str]]) -> list[pa.Array]:
    """The columns of ``LEAKS``."""
    return [
        pa.array(n_words, pa.int64()),
        pa.array([sum(b - a for a, b in r) for r in runs], pa.int64()),
        pa.array([sorted(i) for i in items], pa.list_(pa.string())),
        pa.array([_spans(t, r) if r else [] for t, r in zip(texts, runs)], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]


def _block_hits(rows: DataFrame, block: list[tuple[str, bytes]]) -> DataFrame:
    """(row, runs, items) of the rows in which items of the block occur."""
    sent = rows.sparkSession.sparkContext.broadcast(block)

    def scan(batches):
        automaton = _automaton(sent.value)
        for batch in batches:
            found = [(row, runs, sorted(items)) for row, (_, runs, items) in zip(
                batch.column(0).to_pylist(), (_scan(automaton, t) for t in byte_texts(batch.column(1)))) if runs]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                list(zip(*found)) or [()] * 3, [pa.int64(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.string())])], ["row", "runs", "items"])

    hits = stored(rows.select("_leak_row", "text").mapInArrow(scan, "row long, runs array<array<long>>, items array<string>"), "leak-hits")
    sent.destroy()
    return hits


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", carry: bool = False) -> DataFrame:
    """One row per row of ``docs``: words, words inside any benchmark window, the items hit (sorted
    as text) and the hit passages as character spans of the original text.

    Null texts have no words and null item ids count as the text ``null``. Repeated items count once.
    The items are sent to every task in blocks of at most ``MAX_ITEM_CHARS``; if there are several, the
    documents are stored and scanned once for each. With ``carry``, all columns of ``docs`` come
    along in a struct ``row``.
    """
    spark = docs.sparkSession
    size = items.agg(F.coalesce(F.sum(F.octet_length(item_text_col)), F.lit(0)).alias("n")).first()["n"]
    known = items.filter(F.col(item_text_col).isNotNull()).select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("null")), item_text_col).distinct()
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[F.struct("*").alias("row")] * carry)
    schema = StructType([*kept.drop("text").schema, *LEAKS])
    names = [*kept.drop("text").columns, *LEAKS.names]

    if size <= MAX_ITEM_CHARS:
        sent = spark.sparkContext.broadcast(next(_blocks(known.collect())))

        def scan(batches):
            automaton = _automaton(sent.value)
            for batch in batches:
                texts = byte_texts(batch.column(1))
                found = [_scan(automaton, t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *batch.columns[2:], *_report(texts, *(list(zip(*found)) or [()] * 3))], names)

        return kept.mapInArrow(scan, schema).withColumnRenamed("id", id_col)

    rows = stored(kept.withColumn("_leak_row", F.monotonically_increasing_id()), "leak-rows")
    known = stored(known, "leak-items")
    hits = None
    for block in _blocks(known.toLocalIterator()):  # holds one block and one partition of the items at a time
        more = _block_hits(rows, block)
        hits = more if hits is None else hits.unionByName(more)
    hits = hits.groupBy("row").agg(F.flatten(F.collect_list("runs")).alias("_runs"), F.flatten(F.collect_list("items")).alias("_items"))

    def unite(batches):
        for batch in batches:
            texts = byte_texts(batch.column(1))
            runs = [_united(r or []) for r in batch.column(-2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:-2], *_report(
                texts, [len(_words(t)) for t in texts], runs, [set(i or []) for i in batch.column(-1).to_pylist()])], names)

    joined = rows.join(hits.withColumnRenamed("row", "_leak_row"), "_leak_row", "left").select(*kept.columns, "_runs", "_items")
    return joined.mapInArrow(unite, schema).withColumnRenamed("id", id_col)


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with all their columns."""
    return find_leaks(docs, items, id_col, text_col, carry=True).filter("n_hit = 0").select("row.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents against the benchmark items, with a digest of the items found in each."""
    found = find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
