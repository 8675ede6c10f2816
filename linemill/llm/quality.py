"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document and leaves one bit in ``failures``
beside the measurements it used. Which rules count is decided later by a
policy, a named and versioned set of rules: applying another policy, or asking
what a rule alone would remove, reads the ledger and never the texts.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.common import SPACES, byte_texts

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters")
#: Rules by bit, lowest first; a rule fails a document when its condition holds. Append only.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "capitals": "100 * n_upper > 60 * n_letters",
    "word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
}
#: The rules that reject a document, by version of the policy.
POLICIES = {
    "basic-1": ("few_words", "repeated_phrases"),
    "standard-1": tuple(RULES),
}
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123))
_NOT_IN_WORDS = SPACES + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of a character


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    windows = ids[:-1] * len(known) + ids[1:]
    if len(known) > 2_000_000:  # keeps the next product below 2**63
        windows = np.unique(windows, return_inverse=True)[1]
    _, which, count = np.unique(windows[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
    again = count[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:k + len(again)] |= again
    return int(covered.sum())


def _measure(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip(SPACES)]
    without = lambda drop: len(text.translate(None, drop))
    return (
        len(words), without(_NOT_IN_WORDS), len(text) - without(_SYMBOLS), len(lines), len(lines) - len(set(lines)),
        _repeated_words(words), len(text) - without(_UPPER), len(text) - without(_LETTERS),
    )


def _measure_batches(batches):
    for batch in batches:
        rows = np.array([_measure(t) for t in byte_texts(batch.column(1))], np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], *map(pa.array, rows.T)],
                                         [batch.schema.names[0], *batch.schema.names[2:], *MEASURES])


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """One row per row of ``docs``: its id, all measurements and ``failures``, a bit for each failed rule.

    A null or empty text has no words and fails ``few_words``. Repeated rows give
    repeated results. With ``carry``, all columns of ``docs`` come along in a struct ``row``.
    """
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[F.struct("*").alias("row")] * carry)
    schema = kept.drop("text").schema
    for m in MEASURES:
        schema = schema.add(m, "long")
    bits: list[Column] = [F.when(F.expr(c), 1 << i).otherwise(0) for i, c in enumerate(RULES.values())]
    measured = kept.mapInArrow(_measure_batches, schema).withColumnRenamed("id", id_col)
    return measured.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a ledger row passes the named policy."""
    return F.col(failures).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def keep_good(docs: DataFrame, policy: str = "standard-1", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the policy, with all their columns."""
    return rule_ledger(docs, id_col, text_col, carry=True).filter(passes(policy)).select("row.*")


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those that it alone fails.

    ``only_this`` is how many more documents the policy would keep without the
    rule. An empty ledger gives zero counts.
    """
    failed = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    counts = [
        x
        for r in POLICIES[policy]
        for x in (F.count_if(failed.bitwiseAND(F.lit(mask((r,)))) != 0).alias(f"{r}_all"),
                  F.count_if(failed == mask((r,))).alias(f"{r}_only"))
    ]
    rows = [F.struct(F.lit(r).alias("rule"), F.col(f"{r}_all").alias("failed"), F.col(f"{r}_only").alias("only_this"))
            for r in POLICIES[policy]]
    return ledger.agg(*counts).select(F.inline(F.array(*rows)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of all documents with the verdict of the standard policy."""
    ledger = rule_ledger(spark.read.parquet(f"{folder}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("basic-1")).alias("base_failed"), passes("standard-1").alias("kept"), "failures",
    )
