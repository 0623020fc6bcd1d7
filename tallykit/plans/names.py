"""Name-list jobs: split comma-separated lists, count, group by initial, sample.

Input is ``name_lists`` (one row per comma-separated list of first names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.functions.text import first_char, split_items, strip_ws
from tallykit.operators.aggregates import row_count
from tallykit.operators.ranking import ordered_list
from tallykit.operators.sampling import sample_distinct, sample_with_replacement
from tallykit.operators.sets import distinct_values
from tallykit.plans.sql_parts import NAME_ITEMS_CTE
from tallykit.sources.tables import read_table


def name_items(lines: DataFrame) -> DataFrame:
    """One row per item: list_id, pos (0-based, INT), name stripped of white space.

    Every comma splits, so empty items and a trailing comma give '' names.
    """
    return lines.select(
        "list_id", F.posexplode(split_items(F.col("value"))).alias("pos", "_item")
    ).select("list_id", F.col("pos").cast("int").alias("pos"), strip_ws(F.col("_item")).alias("name"))


def split_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per name item of every list: list_id, pos, name."""
    return name_items(read_table(spark, data_dir, "name_lists"))


def distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The different names over all lists, '' included; exact comparison."""
    return distinct_values(split_name_lists(spark, data_dir), "name")


def name_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: number of name items, repeats and empty items included."""
    return row_count(split_name_lists(spark, data_dir))


def name_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each name occurs over all lists."""
    return split_name_lists(spark, data_dir).groupBy("name").agg(F.count(F.lit(1)).alias("n"))


def names_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names listed under their first character (case and accents kept; '' for '').

    Each initial's list is one row ordered by list and position, so a
    frequent initial's names must fit in one task's memory.
    """
    items = split_name_lists(spark, data_dir).withColumn("initial", first_char(F.col("name")))
    grouped = items.groupBy("initial").agg(ordered_list("name", "list_id", "pos").alias("names"))
    return grouped.select("initial", "names", F.size("names").cast("bigint").alias("n"))


def sample_five_distinct_names(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """``min(k, #distinct)`` different names drawn uniformly without replacement."""
    return sample_distinct(split_name_lists(spark, data_dir), "name", k, seed)


def sample_half_names_with_replacement(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """floor(m / 2) independent uniform draws from the m name items (repeats possible)."""
    items = split_name_lists(spark, data_dir)
    return sample_with_replacement(items, ["list_id", "pos"], None, seed)


# Reference SQL (DuckDB) of the jobs above.
SPLIT_NAME_LISTS_SQL = NAME_ITEMS_CTE + "SELECT list_id, pos, name FROM name_items"
DISTINCT_NAMES_SQL = NAME_ITEMS_CTE + "SELECT DISTINCT name FROM name_items"
NAME_COUNT_SQL = NAME_ITEMS_CTE + "SELECT count(*)::BIGINT AS n FROM name_items"
NAME_FREQUENCIES_SQL = NAME_ITEMS_CTE + "SELECT name, count(*)::BIGINT AS n FROM name_items GROUP BY name"
NAMES_BY_INITIAL_SQL = NAME_ITEMS_CTE + """
SELECT substr(name, 1, 1) AS initial, list(name ORDER BY list_id, pos) AS names, count(*)::BIGINT AS n
FROM name_items GROUP BY 1
"""
