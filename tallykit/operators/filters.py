"""Row filters and predicates over text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallykit.functions.text import is_blank, starts_with_vowel, vowel_count, words


def drop_blank_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Drop rows whose text is empty or only Unicode white space."""
    return df.where(~is_blank(F.col(col)))


def pairs_equal(df: DataFrame, left: str, right: str) -> DataFrame:
    """Pairs spelled the same, case-sensitively; two nulls are equal."""
    return df.where(F.col(left).eqNullSafe(F.col(right)))


def pairs_different(df: DataFrame, left: str, right: str) -> DataFrame:
    """The complement of ``pairs_equal``."""
    return df.where(~F.col(left).eqNullSafe(F.col(right)))


def filter_min_vowels(df: DataFrame, col: str, n: int = 4) -> DataFrame:
    """Rows whose text has at least ``n`` vowels, acute-accented ones included."""
    return df.where(vowel_count(F.col(col)) >= n)


def words_vowel_initial(df: DataFrame, col: str = "word") -> DataFrame:
    """Words whose lower-cased first character is an unaccented vowel."""
    return df.where(starts_with_vowel(F.col(col)))


def words_non_vowel_initial(df: DataFrame, col: str = "word") -> DataFrame:
    """All other words, null and '' included."""
    return df.where(~starts_with_vowel(F.col(col)))


def word_lookup(lines: DataFrame, word: str, col: str = "value") -> DataFrame:
    """One row: the lower-cased ``word`` and its occurrences in the text lines (0 if none)."""
    target = F.lower(F.lit(word))
    hits = F.size(F.filter(words(F.col(col)), lambda w: w == target))
    total = lines.agg(F.coalesce(F.sum(hits), F.lit(0)).cast("bigint").alias("n"))
    return total.select(target.alias("word"), "n")

