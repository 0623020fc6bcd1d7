"""Top-k, maximum, previews and ranked lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_distinct(df: DataFrame, col: str, k: int = 5, rank: str = "rank") -> DataFrame:
    """The ``k`` largest distinct non-null values, descending, with ``rank`` 1..k.

    Planned as a partial distinct plus ``TakeOrderedAndProject``: no full sort.
    """
    top = (
        df.where(F.col(col).isNotNull())
        .select(col)
        .distinct()
        .orderBy(F.desc(col))
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(F.desc(col))).cast("int").alias(rank), col
    )


def top_k_tail(df: DataFrame, col: str, k: int = 5, m: int = 2, rank: str = "rank") -> DataFrame:
    """The last ``m`` entries of the top ``k`` (the smallest of those k), still descending."""
    top = top_k_distinct(df, col, k, rank)
    size = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    return top.withColumn("_size", size).where(F.col(rank) > F.col("_size") - m).drop("_size")


def max_value(df: DataFrame, col: str) -> DataFrame:
    """One row: the largest non-null value, null when there is none."""
    return df.agg(F.max(col).alias(col))


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group.

    A ``row_number() <= k`` filter is planned with a partial group limit
    before the shuffle, so a huge group sends only k rows per task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (
        df.withColumn(rank, F.row_number().over(w).cast("int"))
        .where(F.col(rank) <= k)
    )


def first_n(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in an explicit order (a preview)."""
    return df.orderBy(*order_by).limit(n)


def ordered_list(value: Column | str, *order: Column | str) -> Column:
    """Aggregate: all values of a group as an array, duplicates kept, sorted by ``order``.

    The whole group lands in one row, so it must fit in one task's memory.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in order]
    v = F.col(value) if isinstance(value, str) else value
    named = [f.alias(f"_o{i}") for i, f in enumerate(fields)] + [v.alias("_v")]
    return F.transform(F.array_sort(F.collect_list(F.struct(*named))), lambda s: s["_v"])
