"""The best-scored items of every user, where a score is the product of two factor vectors.

No product exceeds the product of both vectors' lengths.  So the items with the
longest vectors are scored first, and a user whose k-th best score is beyond
reach of all shorter ones is done.  What is left is scored in blocks of users
and items, each by a task of its own; nothing is estimated.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Items scored for every user, and those of every later block.
FIRST_ITEMS, ITEMS_PER_BLOCK = 8192, 32768

#: Users of one block, and those scored at a time.
USERS_PER_BLOCK, _TOGETHER = 8192, 256

#: Share by which scores in single precision may be off.
_ROUNDING = 1e-5


def _length(features: str) -> Column:
    return F.sqrt(F.aggregate(features, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))


def _best_of_block(users: pd.DataFrame, items: pd.DataFrame, k: int) -> pd.DataFrame:
    """(user, item, score): the ``k`` best items of every user that reach the user's ``bar``."""
    items = items.sort_values("item")
    ids, of_items = items["item"].to_numpy(), np.stack(items["features"]).astype(np.float32)
    slack = _ROUNDING * items["length"].max()
    parts = []
    for at in range(0, len(users), _TOGETHER):
        some = users.iloc[at : at + _TOGETHER]
        of_users = np.stack(some["features"]).astype(np.float32)
        scores = of_users @ of_items.T
        for row, known in enumerate(some["known"]):
            if known is not None:
                scores[row, np.searchsorted(ids, known)] = -np.inf
        bar = some["bar"].to_numpy()
        many = np.flatnonzero((scores >= bar[:, None]).sum(axis=1) > 4 * k)
        if len(many):
            bar = bar.copy()
            bar[many] = np.maximum(bar[many], np.partition(scores[many], -k, axis=1)[:, -k])
        bar = np.maximum(bar - slack * some["length"].to_numpy(), np.finfo(np.float32).min)
        row, column = np.nonzero(scores >= bar[:, None])
        exact = np.einsum("ij,ij->i", of_users[row].astype(float), of_items[column].astype(float))
        order = np.lexsort((column, -exact, row))
        row, column, exact = row[order], column[order], exact[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        parts.append(
            pd.DataFrame({"user": some["user"].to_numpy()[row[best]], "item": ids[column[best]], "score": exact[best]})
        )
    return pd.concat(parts)


def best_new_items(users: DataFrame, items: DataFrame, known: DataFrame, k: int, first: int = FIRST_ITEMS) -> DataFrame:
    """(user, item, score): at least the ``k`` best items of every user without the pairs in ``known``.

    ``users`` and ``items`` have rows (user or item, features), ``known`` (user, item).
    About ``first`` items, those with the longest vectors, are scored for everyone.
    """
    n_items, n_blocks = items.count(), 1 + users.count() // USERS_PER_BLOCK
    items = items.withColumn("length", _length("features"))
    shares = [1 - n / n_items for n in range(first, n_items, ITEMS_PER_BLOCK)]
    limits = F.array(*map(F.lit, items.approxQuantile("length", shares, 1e-4) if shares else [])).cast("array<double>")
    # Part 0 holds the longest vectors; those of part n are shorter than the n-th limit.
    items = items.withColumn("part", F.size(F.filter(limits, lambda x: x > F.col("length")))).checkpoint()
    users = users.withColumn("length", _length("features")).withColumn(
        "block", F.pmod(F.xxhash64("user"), F.lit(n_blocks)).cast("int")
    )

    def best(asked: DataFrame, parts: DataFrame) -> DataFrame:
        seen = known.join(parts.select("item", "part"), "item").join(asked.select("user", "part"), ["user", "part"], "left_semi")
        asked = asked.join(seen.groupBy("user", "part").agg(F.collect_set("item").alias("known")), ["user", "part"], "left")
        needed = asked.select(F.col("block").alias("to"), F.col("part").alias("_part")).distinct()
        sent = parts.join(needed, F.col("part") == F.col("_part")).drop("part")
        groups = asked.repartition(2 * n_blocks, "block", "part").groupBy("block", "part")
        against = sent.repartition(2 * n_blocks, "to", "_part").groupBy("to", "_part")

        def score(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
            if some.empty or others.empty:
                return pd.DataFrame({"user": [], "item": [], "score": []})
            return _best_of_block(some, others, k)

        return groups.cogroup(against).applyInPandas(score, "user int, item int, score double")

    everyone = users.withColumns({"part": F.lit(0), "bar": F.lit(float("-inf"))})
    top = best(everyone, items.where("part = 0")).checkpoint()
    if not shares:
        return top
    bars = top.groupBy("user").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("bar"))
    barred = users.join(bars, "user", "left").withColumn("bar", F.coalesce("bar", F.lit(float("-inf"))))
    within_reach = F.size(F.filter(limits, lambda x: x * F.col("length") * (1 + _ROUNDING) >= F.col("bar")))
    asked = barred.withColumn("reach", within_reach).where("reach > 0")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(1), F.col("reach")))).drop("reach").checkpoint()
    return top.unionByName(best(asked, items.where("part > 0")))
