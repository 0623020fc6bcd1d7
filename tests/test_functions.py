"""Column expressions: tokens, white space, literals, rounding, bands, vowels, GCD."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tallykit.functions.numbers import gcd, parse_decimal, parse_int32, parse_int64, round_half_even
from tallykit.functions.text import first_char, is_blank, starts_with_vowel, strip_ws, vowel_count, words
from tallykit.operators.bands import band
from tallykit.sources.catalogue import quoted_fields


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_words_follow_unicode_letters_numbers_and_underscore(spark):
    text = "Señor MÁS a_b 17 l'eau x² ½ Ⅻ ΛΌΓΟΣ ß"
    assert one(spark, words, text) == ["señor", "más", "a_b", "17", "l", "eau", "x²", "½", "ⅻ", "λόγος", "ß"]


def test_combining_accent_separates_words(spark):
    assert one(spark, words, "café noche dia\tfin") == ["cafe", "noche", "dia", "fin"]


def test_strip_and_blank_use_all_unicode_white_space(spark):
    assert one(spark, strip_ws, "\t  Jose Juan 　\n") == "Jose Juan"
    assert one(spark, is_blank, "\t  ") is True
    assert one(spark, is_blank, " x ") is False


def test_integer_literals(spark):
    assert one(spark, parse_int32, " 123 ") == 123
    for bad in ["123.0", "1e3", "2147483648", "x", "", "0x1F"]:
        assert one(spark, parse_int32, bad) is None, bad
    assert one(spark, parse_int64, "2147483648") == 2147483648


def test_decimal_literals(spark):
    assert one(spark, parse_decimal, " 3.5") == 3.5
    assert one(spark, parse_decimal, "4") == 4.0
    assert one(spark, parse_decimal, ".5") == 0.5
    for bad in ["NA", "x", "", "1e3", "NaN", "Infinity", "1.5d", "cuatro"]:
        assert one(spark, parse_decimal, bad) is None, bad


def test_rounding_matches_python_round(spark):
    values = [25 / 8, 107 / 40, 2.675, 0.125, 0.375, 5.005, 1 / 3, 7.665, -0.001]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["r"] for r in df.select(round_half_even(F.col("v"), 2).alias("r")).collect()]
    assert got == [round(v, 2) for v in values]
    assert got[:2] == [3.12, 2.67]


def test_bands_are_strict_and_nan_is_hot(spark):
    df = spark.createDataFrame([(14.9,), (15.0,), (30.0,), (30.1,), (None,), (float("nan"),)], "t double")
    got = [r["b"] for r in df.select(band(F.col("t")).alias("b")).collect()]
    assert got == ["Frio", "Templado", "Templado", "Caluroso", "Templado", "Caluroso"]


def test_vowels_counted_and_initial(spark):
    assert one(spark, vowel_count, "PingÜino Él") == 4
    assert one(spark, starts_with_vowel, "Sol") is False
    assert one(spark, starts_with_vowel, "árbol") is False
    assert one(spark, starts_with_vowel, "Oscuro") is True
    assert one(spark, starts_with_vowel, None) is False
    assert one(spark, first_char, "") == ""


def test_quoted_fields_are_not_csv(spark):
    df = spark.createDataFrame([('"1",7,"x, y"',), ('"a""b"',), ("",)], "value string")
    got = [r["fields"] for r in quoted_fields(df).collect()]
    assert got == [["1", "x, y"], ["a", "b"], []]


def test_gcd_is_exact_non_negative_and_null_safe(spark):
    big = 2**62 + 1
    rows = [(84, 126), (1000, 35), (51, 17), (77, 130), (0, 0), (-12, 18), (None, 3), (big, big), (7, None)]
    df = spark.createDataFrame(rows, "a bigint, b bigint")
    got = [r["g"] for r in df.select(gcd("a", "b").alias("g")).collect()]
    want = [None if a is None or b is None else math.gcd(a, b) for a, b in rows]
    assert got == want
    assert got[:4] == [42, 5, 17, 1]
