"""Threshold banding of a numeric column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Band labels: hot above the upper threshold, cold below the lower one, mild otherwise.
HOT, COLD, MILD = "Caluroso", "Frio", "Templado"


def band(c: Column | str, low: float = 15.0, high: float = 30.0) -> Column:
    """Strict comparisons: above ``high`` hot, below ``low`` cold, else mild.

    Exactly ``low``, exactly ``high`` and null are mild; NaN compares above
    every number in Spark, so it is hot.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x > high, F.lit(HOT)).when(x < low, F.lit(COLD)).otherwise(F.lit(MILD))


def band_by_thresholds(
    df: DataFrame, col: str, low: float = 15.0, high: float = 30.0, name: str = "day_category"
) -> DataFrame:
    """Add the band label of ``col`` as ``name``."""
    return df.withColumn(name, band(F.col(col), low, high))


def band_counts(
    df: DataFrame, col: str, low: float = 15.0, high: float = 30.0, name: str = "day_category"
) -> DataFrame:
    """Rows per band; a band with no rows has no output row."""
    return (
        band_by_thresholds(df, col, low, high, name)
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("count"))
    )
