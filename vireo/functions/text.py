"""Text helpers: hashtag tokens, strict integer parsing, UTF-16 length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that are copied out of a column at a time.
COPIED = 256


def each_value(column: pa.Array) -> Iterator:
    """The values of a column in order, without a copy of the whole column as Python objects."""
    for start in range(0, len(column), COPIED):
        yield from column.slice(start, COPIED).to_pylist()


def hashtag_tokens(text: Column) -> Column:
    """Array of tokens of ``text`` split on the single space character.

    Newlines stay inside tokens; callers keep the tokens that start with '#'.
    """
    return F.split(text, " ")


def strip_line(line: Column) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(line, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def parse_strict_long(line: Column) -> Column:
    """The line as a signed 64-bit integer, or null when it is not one.

    Accepts an optional '+' or '-' followed by ASCII digits (leading zeros
    allowed) after stripping; anything else, including values that overflow
    64 bits, decimals, exponents and non-ASCII digits, yields null.
    """
    s = strip_line(line)
    return F.when(s.rlike(r"\A[+-]?[0-9]+\z"), s.try_cast("bigint"))


def utf16_length(text: Column) -> Column:
    """Length of the text in UTF-16 code units (a supplementary character counts 2)."""
    return F.floor(F.octet_length(F.encode(text, "UTF-16BE")) / F.lit(2))
