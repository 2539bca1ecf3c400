"""Column helpers: strict id parsing, UTF-16 length, bit tricks."""

from __future__ import annotations

from pyspark.sql import functions as F

from vireo.functions import lowest_set_bit, parse_strict_long, trailing_zeros_62, utf16_length


def test_parse_strict_long(spark):
    # Made-up raw lines covering padding, signs, junk and overflow.
    cases = [(" 42", 42), ("42\r", 42), ("+042", 42), ("-7", -7), ("\t9\n", 9), ("", None), ("null", None),
             ("12ab", None), ("1.5e3", None), ("１２", None), ("9223372036854775807", 9223372036854775807),
             ("9223372036854775808", None), ("-9223372036854775808", -9223372036854775808), ("+", None),
             ("4 2", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "line string")
    got = [r[0] for r in df.select(parse_strict_long(F.col("line"))).collect()]
    assert got == [v for _, v in cases]


def test_utf16_length_counts_supplementary_characters_twice(spark):
    df = spark.createDataFrame([("ab",), ("🎮",), ("a\nb",), ("é",), ("",)], "t string")
    assert [r[0] for r in df.select(utf16_length(F.col("t"))).collect()] == [2, 2, 3, 1, 0]


def test_lowest_set_bit_registers(spark):
    df = spark.createDataFrame([(0,), (7,), (12,), (4096,)], "h long")
    assert [r[0] for r in df.select(lowest_set_bit(F.col("h"))).collect()] == [1, 1, 4, 4096]


def test_trailing_zeros(spark):
    df = spark.createDataFrame([(1,), (8,), (0,), (-9223372036854775808,), (6,)], "h long")
    assert [r[0] for r in df.select(trailing_zeros_62(F.col("h"))).collect()] == [0, 3, 62, 62, 1]
