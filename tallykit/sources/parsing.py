"""Evaluating a row's parse once, however many filters read its fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_once(df: DataFrame, parsed: Column) -> DataFrame:
    """Add the fields of the struct ``parsed``, evaluated once per row.

    A filter on plain derived columns would be pushed below their projection
    with every parse expression copied into it; the fields come out of a
    one-element generator instead, which filters cannot be pushed through.
    """
    return df.select("*", F.inline(F.array(parsed)))
