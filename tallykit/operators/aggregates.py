"""Per-key statistics built from Spark's partial (map-side) aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallykit.functions.numbers import round_half_even


def mean_by_key(df: DataFrame, key: str, value: str, name: str = "avg") -> DataFrame:
    """Unrounded mean of the non-null values per key (null when none)."""
    return df.groupBy(key).agg(F.avg(value).alias(name))


def mean_above(df: DataFrame, key: str, value: str, threshold: float = 3.0, name: str = "avg") -> DataFrame:
    """Keys whose mean is strictly above ``threshold``; no minimum count."""
    return mean_by_key(df, key, value, name).where(F.col(name) > threshold)


def rounded_mean_by_key(df: DataFrame, key: str, value: str, digits: int = 2, name: str = "mean") -> DataFrame:
    """Mean per key rounded like Python's ``round`` (half to even on the binary value)."""
    return df.groupBy(key).agg(round_half_even(F.avg(value), digits).alias(name))


def min_by_key(df: DataFrame, key: str, value: str, name: str = "min") -> DataFrame:
    """Lowest value per key."""
    return df.groupBy(key).agg(F.min(value).alias(name))


def count_at_least_by_key(df: DataFrame, key: str, value: str, threshold: float = 7.0, name: str = "n") -> DataFrame:
    """Per key, how many values are >= threshold; keys with none get 0."""
    return df.groupBy(key).agg(F.count_if(F.col(value) >= threshold).cast("bigint").alias(name))


def failing_keys_by_group(
    df: DataFrame, group: str, key: str, value: str, threshold: float = 5.0, name: str = "n"
) -> DataFrame:
    """Per group, distinct keys with some value below ``threshold``; 0 when none."""
    failing = F.when(F.col(value) < threshold, F.col(key))
    return df.groupBy(group).agg(F.count_distinct(failing).alias(name))


def distinct_groups_by_key(df: DataFrame, key: str, group: str, name: str = "n") -> DataFrame:
    """Number of different groups per key."""
    return df.groupBy(key).agg(F.count_distinct(group).alias(name))


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row: the number of rows, duplicates included."""
    return df.agg(F.count(F.lit(1)).alias(name))
