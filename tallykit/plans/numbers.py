"""Integer jobs: top-k over a bag of numbers, per-batch GCD, pairwise GCD.

Inputs are ``number_bag`` (value_id, batch, value) and ``int_pairs``
(pair_id, a, b).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.functions.numbers import gcd, gcd_of_list
from tallykit.operators.ranking import max_value, top_k_distinct, top_k_per_group, top_k_tail
from tallykit.operators.sets import distinct_values
from tallykit.sources.tables import read_table

# The per-task GCD fold runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def number_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number_bag table: value_id, batch, value."""
    return read_table(spark, data_dir, "number_bag")


def max_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the largest non-null value of the bag (null when there is none)."""
    return max_value(number_bag(spark, data_dir).select("value"), "value")


def top_five_distinct_numbers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` largest distinct values, descending, with rank 1 for the largest."""
    return top_k_distinct(number_bag(spark, data_dir), "value", k)


def top_five_tail(spark: SparkSession, data_dir: str, k: int = 5, m: int = 2) -> DataFrame:
    """The smallest ``m`` of the top ``k`` distinct values, with their rank in the top k."""
    return top_k_tail(number_bag(spark, data_dir), "value", k, m)


def distinct_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The different values of the bag; null is one value."""
    return distinct_values(number_bag(spark, data_dir), "value")


def top_five_distinct_per_batch(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per batch, its ``k`` largest distinct non-null values, rank 1 for the largest."""
    distinct = number_bag(spark, data_dir).where(F.col("value").isNotNull()).select("batch", "value").distinct()
    ranked = top_k_per_group(distinct, ["batch"], [F.desc("value")], k)
    return ranked.select("batch", "rank", "value")


def _partial_gcd(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold every Arrow batch into (batch, n, gcd) per batch key, so memory does not grow with the keys."""
    for pdf in batches:
        if pdf.empty:
            continue
        values = np.abs(pdf["value"].to_numpy(dtype=np.int64))
        frame = pd.DataFrame({"batch": pdf["batch"].to_numpy(), "v": values})
        folded = [
            (key, len(group), int(np.gcd.reduce(group["v"].to_numpy()))) for key, group in frame.groupby("batch", sort=False)
        ]
        yield pd.DataFrame(folded, columns=["batch", "n_values", "gcd"]).astype({"n_values": "int64", "gcd": "int64"})


def batch_gcd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: number of non-null values and the GCD of all of them (signs ignored).

    GCD is associative, so every task first folds its rows into partial GCDs
    per batch (a map-side combine); only those partials are shuffled, and a
    batch holding a third of all rows sends one value per ten thousand rows.
    """
    values = number_bag(spark, data_dir).where(F.col("value").isNotNull()).select("batch", "value")
    partial = values.mapInPandas(_partial_gcd, "batch string, n_values bigint, gcd bigint")
    merged = partial.groupBy("batch").agg(
        F.sum("n_values").cast("bigint").alias("n_values"), F.collect_list("gcd").alias("_parts")
    )
    return merged.select("batch", "n_values", gcd_of_list(F.col("_parts")).alias("gcd"))


def integer_pair_gcd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair with ``mcd``, the non-negative GCD of a and b (null if either is null)."""
    pairs = read_table(spark, data_dir, "int_pairs").select("pair_id", "a", "b")
    return pairs.withColumn("mcd", gcd(F.col("a"), F.col("b")))


# Reference SQL (DuckDB) of the jobs above.
MAX_NUMBER_SQL = "SELECT max(value) AS value FROM number_bag"
DISTINCT_NUMBERS_SQL = "SELECT DISTINCT value FROM number_bag"
TOP_FIVE_DISTINCT_NUMBERS_SQL = """
SELECT row_number() OVER (ORDER BY value DESC)::INTEGER AS rank, value
FROM (SELECT DISTINCT value FROM number_bag WHERE value IS NOT NULL ORDER BY value DESC LIMIT 5)
"""
TOP_FIVE_TAIL_SQL = f"""
SELECT rank, value FROM ({TOP_FIVE_DISTINCT_NUMBERS_SQL})
QUALIFY rank > count(*) OVER () - 2
"""
TOP_FIVE_DISTINCT_PER_BATCH_SQL = """
SELECT batch, rank::INTEGER AS rank, value FROM (
  SELECT batch, value, row_number() OVER (PARTITION BY batch ORDER BY value DESC) AS rank
  FROM (SELECT DISTINCT batch, value FROM number_bag WHERE value IS NOT NULL)
) WHERE rank <= 5
"""
BATCH_GCD_SQL = """
SELECT batch, count(value)::BIGINT AS n_values,
       list_reduce(list(abs(value)), lambda x, y: gcd(x, y))::BIGINT AS gcd
FROM number_bag WHERE value IS NOT NULL GROUP BY batch
"""
INTEGER_PAIR_GCD_SQL = """
SELECT pair_id, a, b, CASE WHEN a IS NULL OR b IS NULL THEN NULL ELSE abs(gcd(a, b)) END::BIGINT AS mcd
FROM int_pairs
"""
