"""From raw documents to packed training sequences.

Five stages run one after another. Each reads the table that the one before it
wrote, so a stopped run loses no finished stage and a lost executor costs only
tasks of the current one:

1. quality rules drop documents that fail the standard policy;
2. near copies are reduced to one document of each group;
3. documents that hold passages of the benchmark are dropped;
4. secrets are masked in the texts that stay;
5. the texts are tokenised and packed into sequences of 1024 tokens.

``run`` applies them to the ``documents`` table of a folder.

Every stage keeps null ids, repeated rows and further columns, and gives an empty
table for an empty one. Documents without text fail the quality rules. A stage
begins by deleting the working tables of the one before it, whose result has to be
written by then.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm import credentials, leaks, near, packing, quality
from linemill.llm.common import release, working_tables
from linemill.session import new_run_dir


#: Working tables of the stage that ran last.
_left: list[str] = []


def _stage(work):
    """A stage that first deletes the working tables of the one before it."""
    @wraps(work)
    def staged(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release(spark, _left)
        with working_tables() as made:
            result = work(spark, docs, sf_dir)
        _left.extend(made)
        return result
    return staged


@_stage
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the standard policy."""
    return quality.keep_good(docs)


@_stage
def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near.drop_near_copies(docs)


@_stage
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return leaks.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@_stage
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with their secrets masked."""
    masked = credentials.redact(docs, "source", "doc_id")
    return masked.withColumn("n_chars", F.length("text").cast("long"))


@_stage
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their tokens and places in the sequences."""
    return packing.pack(docs, keep_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents of a folder that pass every stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    release(spark, _left)
    return docs
