"""Toxicity by a factorization machine over hashed terms.

A term is a word or the beginning of one, hashed to a slot. Each telling slot
has a weight and a short vector; besides the weights of its terms a document
gets the products of the vectors of every two of them, so that an insult
beside the mention of a group can weigh more than both alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.common import IS_PUNCTUATION, id_share, mix, text_chunks, word_hashes

#: Most labelled documents that the machine is fitted on, picked by hashed id.
SAMPLE_ROWS = 20_000
SLOTS = 1 << 21
#: Bytes of a word's beginnings that are terms of their own.
STEMS = (4, 5)
FACTORS, EPOCHS, BATCH = 4, 25, 256
#: Least likelihood ratio (G squared) between a term and the label.
TELLING = 15.0


def document_terms(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots of each text, one after another, and the text each belongs to."""
    slots, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, data, bounds in text_chunks(texts):
        for stem in (0, *STEMS):
            h, at = word_hashes(data, bounds, IS_PUNCTUATION, stem)
            slot = (mix(h + np.uint64(stem)) % np.uint64(SLOTS)).astype(np.int64)
            row = np.repeat(np.arange(first, first + len(at) - 1), np.diff(at))
            if wanted is not None:
                keep = wanted[slot]
                slot, row = slot[keep], row[keep]
            both = np.unique(row * SLOTS + slot)
            slots.append(both % SLOTS)
            rows.append(both // SLOTS)
    return np.concatenate(slots), np.concatenate(rows)


class FactorizationMachine:
    """Logistic second-order factorization machine on documents with 0/1 features."""

    def __init__(self, slots: np.ndarray, rows: np.ndarray, labels: np.ndarray):
        self.slots = self._telling(slots, rows, labels)
        self.place = np.zeros(SLOTS, np.int32)  # 0: not used
        self.place[self.slots] = np.arange(1, len(self.slots) + 1)
        rng = np.random.default_rng(7)
        self.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        self.w = np.zeros((len(self.slots) + 1, 1 + FACTORS))
        self.w[1:, 1:] = rng.normal(0, 0.05, (len(self.slots), FACTORS))
        self._fit(slots, rows, labels, rng)

    @staticmethod
    def _telling(slots, rows, labels):
        """The slots whose presence depends on the label."""
        n, pos = len(labels), labels.sum()
        both = np.bincount(slots, minlength=SLOTS).astype(float)
        toxic = np.bincount(slots, labels[rows], SLOTS)
        some = np.flatnonzero(both >= 3)
        seen = np.stack([toxic[some], both[some] - toxic[some], pos - toxic[some], n - pos - both[some] + toxic[some]])
        even = np.stack([both[some] * pos, both[some] * (n - pos), (n - both[some]) * pos, (n - both[some]) * (n - pos)]) / n
        g2 = 2 * np.sum(np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(even, 1e-9)), 0), 0)
        return some[g2 >= TELLING]

    def _sums(self, at, rows, n):
        w = self.w[at]
        total = np.stack([np.bincount(rows, w[:, k], n) for k in range(1 + FACTORS)], 1)
        square = np.bincount(rows, (w[:, 1:] ** 2).sum(1), n)
        return self.bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(1) - square), total, w

    def _fit(self, slots, rows, labels, rng):
        at = self.place[slots]
        rows, at = rows[at > 0], at[at > 0]
        order = np.argsort(rows, kind="stable")
        rows, at = rows[order], at[order]
        bounds = np.searchsorted(rows, np.arange(len(labels) + 1))
        step = np.full(self.w.shape, 1e-6)
        for _ in range(EPOCHS):
            for batch in np.array_split(rng.permutation(len(labels)), len(labels) // BATCH + 1):
                sizes = bounds[batch + 1] - bounds[batch]
                own = np.repeat(np.arange(len(batch)), sizes)
                here = at[np.repeat(bounds[batch] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
                z, total, w = self._sums(here, own, len(batch))
                error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[batch]
                slope = np.concatenate([np.ones((len(own), 1)), total[own, 1:] - w[:, 1:]], 1) * error[own, None]
                grad = np.stack([np.bincount(here, slope[:, k], len(self.w)) for k in range(1 + FACTORS)], 1)
                grad = grad / max(len(batch), 1) + 1e-5 * self.w * (grad != 0)
                step += grad ** 2
                self.w -= 0.1 * grad / np.sqrt(step)

    def score(self, texts: pa.Array) -> np.ndarray:
        slots, rows = document_terms(texts, self.place > 0)
        z = self._sums(self.place[slots], rows, len(texts))[0]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _featurise(batches):
    for batch in batches:
        slots, rows = document_terms(batch.column(1))
        order = np.argsort(rows, kind="stable")
        slots, bounds = slots[order].astype(np.int32), np.searchsorted(rows[order], np.arange(len(batch) + 1))
        terms = [slots[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.binary())], ["label", "terms"])


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> FactorizationMachine:
    """Fit on at most ``SAMPLE_ROWS`` labelled documents. Null labels are left out; without any the score is even."""
    sample = labels.filter(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    sample = sample.orderBy(F.xxhash64(id_col), id_col, "label").limit(SAMPLE_ROWS)
    # The sample has SAMPLE_ROWS rows of two numbers at most.
    known = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(sample), id_col)
    rows = known.select("label", "text").mapInArrow(_featurise, "label int, terms binary").collect()
    terms = [np.frombuffer(r["terms"], np.int32) for r in rows]
    slots = np.concatenate([np.zeros(0, np.int32), *terms]).astype(np.int64)
    return FactorizationMachine(slots, np.repeat(np.arange(len(rows)), [len(t) for t in terms]), np.array([r["label"] for r in rows], float))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and ``score`` from 0 to 1. Null and empty texts get the score of a text without telling terms."""
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(machine.score(batch.column(1)))], ["id", "score"])

    return kept.mapInArrow(score, kept.select("id").schema.add("score", "double")).withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = id_share("doc_id", 5) == 0
    scored = score_toxicity(docs, fit(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
