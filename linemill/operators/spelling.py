"""Likely misspellings: rare words that are one edit away from a far more frequent word.

No pairs of words are formed. Two words that differ by one edit share a written-out
form, such as the word with its third character left out, so each form only has to
know the most frequent word that has it. A form fits few distinct words (at most
one for each letter and position), which keeps every group small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.plan import stored

WORD_PATTERN = r"[\p{L}\p{M}]+"
#: Forms with more characters than this travel as a digest.
LONG_FORM = 64


def letter_words(lines: DataFrame) -> DataFrame:
    """``word, n``: counts of the lower-cased runs of letters and marks."""
    found = F.explode(F.regexp_extract_all(F.lower("line"), F.lit(WORD_PATTERN), 0))
    return lines.select(found.alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _form(kind: str, *parts: Column) -> Column:
    text = F.concat(*parts)
    return F.concat(F.lit(kind), F.when(F.length(text) > LONG_FORM, F.sha2(text, 256)).otherwise(text))


def _forms(words: DataFrame, whole: str, shortened: str) -> DataFrame:
    """The forms of each word; ``whole`` and ``shortened`` name the two that match words of different length."""
    at = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("i"))
    word, i = F.col("word"), F.col("i")
    before, here, after = F.substring(word, F.lit(1), i - 1), F.substring(word, i, F.lit(1)), F.substring(word, i + 1, F.length(word))
    following, rest = F.substring(word, i + 1, F.lit(1)), F.substring(word, i + 2, F.length(word))
    place = F.concat(i.cast("string"), F.lit(":"))
    forms = F.array(
        _form("replaced:", place, before, after),
        F.when(i < F.length(word), _form("swapped:", place, before, F.least(here, following), F.greatest(here, following), rest)),
        _form(shortened, before, after),
        F.when(i == 1, _form(whole, word)),
    )
    return at.select("word", "n", F.explode(forms).alias("form")).filter(F.col("form").isNotNull())


def spelling_suggestions(lines: DataFrame, min_length: int = 4, ratio: float = 10) -> DataFrame:
    """``word, n, suggestion, suggestion_n`` for each word that is probably a slip.

    One edit inserts, deletes or replaces a character or swaps two neighbours.
    The suggestion is the most frequent word one edit away, the first by code
    point of equals, and occurs at least ``ratio`` times as often as the word.
    Words under ``min_length`` characters get none. Null lines have no words.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1: a suggestion is more frequent than its word")
    words = stored(letter_words(lines), "word-counts")
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("word").alias("suggestion")))
    # A word met at least once needs a suggestion met at least ``ratio`` times.
    offers = _forms(words.filter(F.col("n") >= ratio), "shorter:", "longer:").groupBy("form").agg(best.alias("best"))
    asked = _forms(words.filter(F.length("word") >= min_length), "longer:", "shorter:")
    found = asked.join(offers, "form").filter(-F.col("best.neg") >= F.col("n") * ratio)
    return found.groupBy("word", "n").agg(F.min("best").alias("best")).select(
        "word", "n", "best.suggestion", (-F.col("best.neg")).alias("suggestion_n"))
