"""Best-two-fit packing of tokenised documents into training sequences.

A sequence is filled greedily with the longest pieces that fit. Then its
smallest piece is taken out again if two other pieces fill the widened gap
more tightly. Only the length of a piece matters for that, so the packing is
planned on the number of pieces of each length (at most ``capacity`` counts,
whatever the corpus) and the pieces then take their places in parallel.
"""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.llm.common import stored

#: Tasks whose numbers of pieces (at most one row a length) are sent out together: some 30 MB.
TASKS = 1000
END_ID = 2
END_OF_TEXT = "<|endoftext|>"
#: How the byte-level vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_bpe(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in a file of merge ranks; its end-of-text mark is one token."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    ids = encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text)
    return np.array([*ids, END_ID], "<u4")


def _pieces(path: str, capacity: int, keep_ids: bool):
    def cut(batches):
        encoding, part, placed = byte_bpe(path), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, at, all_ids = [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = _encode(encoding, text or "")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity)
                    taken = ids[start:end]
                    at.append(i)
                    rows.append((piece, start, len(taken), zlib.crc32(taken), placed[len(taken)]))
                    placed[len(taken)] += 1
                    if keep_ids:
                        all_ids.append(taken.astype(np.int32))
            piece, start, length, crc, nth = np.array(rows, np.int64).reshape(-1, 5).T
            out = {"id": batch.column(0).take(pa.array(at, pa.int64())), "piece": piece.astype(np.int32), "start": start,
                   "length": length, "ids_crc32": crc, "part": np.full(len(rows), part, np.int32), "nth": nth}
            if keep_ids:
                out["ids"] = pa.array(all_ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in out.values()], list(out))
    return cut


def _largest(left: np.ndarray) -> np.ndarray:
    """For each size, the longest length up to it that has pieces left; 0 if none."""
    return np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))


def plan(counts: np.ndarray) -> np.ndarray:
    """Places for pieces, from the number of pieces of each length (``counts[0]`` is ignored).

    Rows (length, first, sequence, offset): the pieces of that length numbered
    from ``first`` up to the next row's ``first`` go to consecutive sequences
    from ``sequence``, at ``offset``. Alike sequences are planned as one, so the
    work depends on the capacity and not on the number of pieces.
    """
    capacity, left = len(counts) - 1, counts.astype(np.int64).copy()
    left[0] = 0
    given, places, sequence = np.zeros(capacity + 1, np.int64), [], 0
    while left.any():
        rest, gap, items = left.copy(), capacity, []
        while n := int(_largest(rest)[gap]):
            rest[n] -= 1
            items.append(n)
            gap -= n
        if gap and len(items) > 1:
            smallest = items[-1]
            wide, best = gap + smallest, (smallest,)
            fits = _largest(rest)
            for a in np.flatnonzero(rest[:wide]):
                rest[a] -= 1
                b = int(fits[wide - a]) if wide - a != a or rest[a] else int(_largest(rest)[wide - a])
                if b and rest[b] and a + b > sum(best):
                    best = (int(a), b)
                rest[a] += 1
            items[-1:] = sorted(best, reverse=True)
        need = np.bincount(items, minlength=capacity + 1)
        used = np.flatnonzero(need)
        times = int((left[used] // need[used]).min())
        offset = 0
        for n in items:
            places.append((n, given[n], sequence, offset))
            given[n] += times
            offset += n
        left -= times * need
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024, keep_ids: bool = False,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every document, end it with token 2 and give each piece a place in a sequence.

    One row per piece: document id, piece, start (tokens before it), length,
    ids_crc32, sequence_id, offset and, if wanted, the token ids. Documents
    longer than ``capacity`` are cut; the first piece takes the remainder, so
    that all others fill a sequence. Null and empty texts are the end token
    alone. Repeated rows are packed as often as they occur.
    ``vocabulary`` is a file of byte-level merge ranks.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {kept.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, "
              "part int, nth long" + ", ids array<int>" * keep_ids)
    pieces = stored(kept.mapInArrow(_pieces(vocabulary, capacity, keep_ids), schema), "pieces")
    in_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for r in in_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r["length"]] = r["n"]
    places = docs.sparkSession.sparkContext.broadcast(plan(counts))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = in_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    before = stored(before, "earlier-pieces")
    columns = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    tasks = 1 + (in_part.agg(F.max("part")).first()[0] or 0)
    numbered = None
    for first in range(0, tasks, TASKS):  # a bounded table goes to the pieces; these stay in place
        some = F.col("part").between(first, first + TASKS - 1)
        own = pieces.filter(some).join(F.broadcast(before.filter(some)), ["length", "part"])
        own = own.select(*columns, (F.col("nth") + F.col("before")).alias("nth"))
        numbered = numbered.unionByName(own) if numbered else own

    def place(batches):
        length, first, sequence, offset = places.value.T
        keys = (length << 44) + first
        for batch in batches:
            nth = batch.column("nth").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 44) + nth, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[at] + nth - first[at]), pa.array(offset[at])],
                [*columns, "sequence_id", "offset"])

    out = numbered.select(*columns).schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, out).withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
