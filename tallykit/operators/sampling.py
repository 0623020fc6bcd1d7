"""Exact-size random samples, reproducible from a seed.

``DataFrame.sample`` only gives an expected size; these give the exact size
and the same rows for the same seed whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallykit.operators.indexing import dense_index


def _key(seed: int, *cols) -> F.Column:
    return F.xxhash64(F.lit(int(seed)), *cols)


def sample_distinct(df: DataFrame, col: str, k: int = 5, seed: int = 42) -> DataFrame:
    """``min(k, #distinct)`` different values, every subset equally likely.

    Distinct values are ordered by a seeded 64-bit hash, which acts as a
    random permutation; the top k are taken without a full sort.
    """
    distinct = df.select(col).distinct()
    return (
        distinct.withColumn("_h", _key(seed, F.col(col)))
        .orderBy("_h", col)
        .limit(k)
        .drop("_h")
    )


def sample_with_replacement(
    df: DataFrame,
    order_by: Sequence[str],
    k: int | None = None,
    seed: int = 42,
    draw: str = "draw",
) -> DataFrame:
    """``k`` independent uniform draws from the rows (default ``k = n // 2``).

    Draw ``i`` picks row number ``hash(seed, i) mod n``; rows are numbered
    0..n-1 in ``order_by`` order, so the choice does not depend on the
    partitioning.  Draws and numbered rows meet in one equi-join.
    """
    spark = df.sparkSession
    n = df.count()
    size = n // 2 if k is None else k
    if n == 0 or size <= 0:
        return df.withColumn(draw, F.lit(None).cast("bigint")).limit(0).select(draw, *df.columns)
    numbered = dense_index(df, list(order_by), name="_row")
    draws = spark.range(size).select(
        F.col("id").alias(draw),
        F.pmod(_key(seed, F.col("id")), F.lit(n)).alias("_row"),
    )
    return draws.join(numbered, "_row").select(draw, *df.columns)
