"""Set operations over one-column DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct rows of the given columns; null is one value."""
    return df.select(*cols).distinct()


def vocabulary_union(*word_lists: DataFrame, name: str = "word") -> DataFrame:
    """Distinct words of whole lists (one column each), including items a zip would cut off."""
    renamed = [w.select(F.col(w.columns[0]).alias(name)) for w in word_lists]
    return union_all(*renamed).distinct()


def words_of_pairs(df: DataFrame, left: str, right: str, name: str = "word") -> DataFrame:
    """Distinct words found on either side of the pairs (null counts as one word)."""
    return df.select(F.explode(F.array(F.col(left), F.col(right))).alias(name)).distinct()


def keys_absent_from(df: DataFrame, key: str, group: str, all_groups: DataFrame | None = None) -> DataFrame:
    """Per group, the keys seen somewhere but never in that group.

    Each key's set of groups is collected (bounded by the number of groups)
    and subtracted from the list of all groups, so no key-by-group pairs are
    materialised.
    """
    groups = all_groups if all_groups is not None else df.select(group)
    every = groups.select(F.array_sort(F.collect_set(group))).scalar()
    per_key = df.groupBy(key).agg(F.collect_set(group).alias("_groups"))
    return per_key.select(
        F.explode(F.array_except(every, F.col("_groups"))).alias(group), key
    )
