"""String expressions for splitting and cleaning raw lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point from U+0000 to U+0020: what "trim" removes in the line formats.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Terms: maximal runs of Han characters, or of other letters and digits.
TERM_PATTERN = r"\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+"
HAN_RUN = r"^\p{IsHan}"


def strip_control(col: Column) -> Column:
    """Remove characters up to U+0020 (spaces, tabs, controls) at both ends."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def tab_fields(col: Column) -> Column:
    """Cut a line at every tab, keeping empty fields, trailing ones included."""
    return F.split(col, "\t", -1)


def space_tokens(col: Column) -> Column:
    """Tokens at single U+0020 spaces.

    Null lines and lines of spaces only give null (no tokens). Trailing spaces
    are dropped first; leading and doubled spaces give empty tokens and an
    empty line gives one empty token. Tabs and other blanks do not separate.
    """
    trimmed = F.rtrim(col)
    return F.when(col.isNotNull() & ((col == "") | (trimmed != "")), F.split(trimmed, " ", -1))


def lower_terms(col: Column) -> Column:
    """Lower-case a text and extract its term runs, in order."""
    return F.regexp_extract_all(F.lower(col), F.lit(TERM_PATTERN), 0)
