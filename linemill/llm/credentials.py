"""Secrets in texts, judged by how many owners share them.

Candidates are found by pattern. Every value is then counted over the corpus:
one that several owners hold is a copied example, one that stays with a single
owner looks live. All of it is DataFrame expressions; values leave a document
only as hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.common import stored

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A whole key block; one that is cut off ends at the next block or with the text.
_KEY = (r"(?s)-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(.*?)"
        r"(?:-----END [A-Z ]{0,30}PRIVATE KEY-----|(?=-----BEGIN )|\z)")
#: Kinds of candidates in order: name, pattern, group that holds the value, least length of that value.
PATTERNS = (
    ("assign", _ASSIGN, 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 0),
    ("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 0),
    ("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 0),
    ("private_key", _KEY, 1, 0),
)
#: Kinds whose spans are always reported; the others only where the value looks live.
ALWAYS = ("assign", "access", "hex")
#: A value that this many owners hold is an example.
SHARED_BY = 3
#: White space and written-out line ends, by which copies of one key differ.
_LAYOUT = r"\s|\\[nrt]"
MASK = "[SECRET]"
#: Secrets of texts that are small enough together to be sent to every task (about 50 MB).
FEW = 500_000
#: Columns that stand beside those of the documents while secrets are masked.
_KEY_COL, _SPANS_COL = "secrets: text key", "secrets: spans"


_FOUND = "struct<start: int, kind: int, end: int, value: binary>"


def _candidates(text: Column, kind: int) -> Column:
    """The candidates of one kind with their places in characters and hashed values.

    The text between the matches, cut by the same pattern, gives their places.
    """
    name, pattern, group, least = PATTERNS[kind]
    none = F.array().cast(f"array<{_FOUND}>")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["0"])
        value = F.regexp_extract(x["1"], pattern, group)
        if name == "private_key":
            value = F.regexp_replace(value, _LAYOUT, "")
        one = F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(x["1"])).alias("end"),
                       F.unhex(F.sha2(value, 256)).alias("value"))
        return F.struct(
            F.coalesce(one["end"], start).alias("at"),
            F.when(F.length(value) >= least, F.array_append(done["found"], one)).otherwise(done["found"]).alias("found"))

    pairs = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda x: x["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, owner_col: str, repo_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``text_key`` (a hash of the text), ``candidates`` and ``secrets``.

    Both are arrays of (start, kind, end, value, owners, repos) in order of
    place; kind is a position in ``PATTERNS``, owners and repos count who
    holds the value. ``secrets`` leaves out the kinds beyond ``ALWAYS`` whose
    value ``SHARED_BY`` or more owners hold. A null text has none; a null owner
    is one more owner.
    """
    text = F.col(text_col)
    found = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(owner_col).alias("owner"),
        F.col(repo_col).alias("repo"), F.xxhash64(text).alias("text_key"),
        F.array_sort(F.concat(*[_candidates(text, k) for k in range(len(PATTERNS))])).alias("found"),
    ), "secrets")
    held = found.select("owner", "repo", F.explode(F.array_distinct(F.transform("found", lambda x: x["value"]))).alias("value"))
    held = held.groupBy("value", "owner", "repo").agg(F.count("*").alias("rows")).groupBy("value", "owner")
    held = held.agg(F.count("*").alias("repos")).groupBy("value").agg(F.count("*").alias("owners"), F.sum("repos").alias("repos"))
    one = F.struct("start", "kind", "end", "value", "owners", "repos")
    judged = found.select("row", F.inline("found")).join(held, "value").groupBy("row").agg(
        F.array_sort(F.collect_list(one)).alias("candidates"))
    judged = judged.withColumn("secrets", F.filter(
        "candidates", lambda x: (x["kind"] < len(ALWAYS)) | (x["owners"] < SHARED_BY)))
    empty = F.array().cast(judged.schema["candidates"].dataType)
    return found.select("row", "id", "text_key").join(judged, "row", "left").select(
        F.col("id").alias(id_col), "text_key", *[F.coalesce(c, empty).alias(c) for c in ("candidates", "secrets")])


def redact(docs: DataFrame, owner_col: str, repo_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``MASK``; all rows, repeated ones too, and columns stay.

    Up to ``FEW`` texts with secrets are sent to every task, so that all texts stay where they are.
    """
    spans = find_secrets(docs, owner_col, repo_col, id_col, text_col).filter(F.size("secrets") > 0)
    spans = stored(spans.groupBy(F.col("text_key").alias(_KEY_COL)).agg(F.first("secrets").alias(_SPANS_COL)), "secret-spans")
    text = F.col(text_col)

    def mask(done: Column, x: Column) -> Column:
        kept = F.concat(done["text"], F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit(MASK))
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"),
                        F.when(x["start"] >= done["at"], kept).otherwise(done["text"]).alias("text"))

    clean = F.aggregate(F.col(_SPANS_COL), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), mask,
                        lambda x: F.concat(x["text"], F.substring(text, x["at"] + 1, F.length(text))))
    few = spans.agg(F.sum(F.size(_SPANS_COL))).first()[0] or 0
    joined = docs.withColumn(_KEY_COL, F.xxhash64(text)).join(F.broadcast(spans) if few <= FEW else spans, _KEY_COL, "left")
    return joined.withColumn(text_col, F.when(F.col(_SPANS_COL).isNull(), text).otherwise(clean)).select(docs.columns)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(p[0]) for p in PATTERNS])
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents; a document's source is its owner, the document itself a repository."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"), "source", "doc_id")
    of = lambda k: F.size(F.filter("candidates", lambda x: x["kind"] == k)).cast("long")
    base = F.filter("candidates", lambda x: x["kind"] < len(ALWAYS))
    return found.select(
        "doc_id", *[of(k).alias(f"n_{name}") for k, name in enumerate(ALWAYS)],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("candidates", lambda x: x["owners"] >= SHARED_BY)).cast("long").alias("n_shared"),
    )
