"""Word counting over plain-text lines.

Tokens are pieces between single U+0020 spaces, exactly as written: case,
punctuation, tabs and Unicode form are kept, and leading or doubled spaces
give empty tokens (see :func:`linemill.functions.text.space_tokens`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.text import space_tokens

WORD_COUNT_SQL = """
WITH tokens AS (
  SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
  FROM text_lines
  WHERE line IS NOT NULL AND (line = '' OR rtrim(line, ' ') <> '')
)
SELECT word, count(*) AS n FROM tokens GROUP BY word
"""


def explode_words(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (1-based) and ``word``."""
    return lines.select(*keep, F.posexplode(space_tokens(F.col("line"))).alias("p", "word")).select(
        *keep, (F.col("p") + 1).alias("pos"), "word"
    )


def count_words(words: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each word (optionally per ``by`` group), with map-side combining."""
    return words.groupBy(*by, "word").agg(F.count("*").alias("n"))


def word_count(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """``word, n`` over all lines; ``drop_empty`` leaves out the empty token."""
    words = explode_words(lines, keep=())
    if drop_empty:
        words = words.filter(F.col("word") != "")
    return count_words(words)


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """``file_name, word, n``: counts per source file."""
    return count_words(explode_words(lines, keep=("file_name",)), by=("file_name",))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, by ``n`` descending then word: ``pos, word, n``."""
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(w).alias("pos"), "word", "n")


def approx_distinct_words(lines: DataFrame, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens: ``n_distinct``."""
    words = explode_words(lines, keep=())
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("n_distinct"))


# Expected-result SQL (DuckDB) over ``text_lines``.
_TOKENS = """
WITH toks AS (
  SELECT line_id, file_name, string_split(rtrim(line, ' '), ' ') AS t
  FROM text_lines
  WHERE line IS NOT NULL AND (line = '' OR rtrim(line, ' ') <> '')
), words AS (
  SELECT line_id, file_name, unnest(generate_series(1, len(t))) AS pos, unnest(t) AS word FROM toks
)
"""

EXPLODE_WORDS_SQL = _TOKENS + "SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM words"

WORD_COUNT_DROP_EMPTY_SQL = _TOKENS + "SELECT word, count(*) AS n FROM words WHERE word <> '' GROUP BY word"

TOP_WORDS_SQL = _TOKENS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS pos, word, n
FROM (SELECT word, count(*) AS n FROM words GROUP BY word)
ORDER BY n DESC, word LIMIT 100
"""

WORD_COUNT_BY_FILE_SQL = _TOKENS + "SELECT file_name, word, count(*) AS n FROM words GROUP BY file_name, word"


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary: at most ``counters`` (word, count) rows.

    Counts are lowered by at most (partition tokens) / (counters + 1), never raised.
    """
    import pandas as pd

    def summarize(batches):
        held = pd.Series(dtype="int64")
        for pdf in batches:
            held = held.add(pdf["word"].value_counts(dropna=False), fill_value=0)
            if len(held) > 2 * counters:
                cut = held.nlargest(counters + 1).iloc[-1]
                held = held[held > cut] - cut
        if len(held) > counters:
            cut = held.nlargest(counters + 1).iloc[-1]
            held = held[held > cut] - cut
        yield pd.DataFrame({"word": held.index.astype(object), "c": held.values.astype("int64")})

    return summarize


def heavy_hitter_words(lines: DataFrame, support: float = 0.001, counters: int = 20_000) -> DataFrame:
    """``word, n_est`` for tokens making up at least ``support`` of all tokens.

    Each partition keeps a bounded Misra-Gries summary; summaries are summed per
    word. An estimate is low by at most W / (counters + 1) (W = all tokens),
    so reporting estimates of at least ``0.75 * support * W`` keeps every word
    above ``support`` and none below half of it.
    """
    toks = explode_words(lines, keep=()).select("word")
    total = toks.agg(F.count("*").alias("w")).scalar()
    summaries = toks.mapInPandas(_misra_gries(counters), "word string, c long")
    est = summaries.groupBy("word").agg(F.sum("c").alias("n_est"))
    return est.filter(F.col("n_est") >= F.lit(0.75 * support) * total).select(
        "word", F.col("n_est").cast("long").alias("n_est")
    )
