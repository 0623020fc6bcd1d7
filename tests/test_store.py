"""Stored tables: only committed versions are seen, and a merge touches only its parts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallykit.sources import store as stores
from tallykit.sources.store import Store


def highest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def content(store):
    return {r["k"]: r["v"] for r in store.read().collect()}


def test_merges_add_up_and_touch_only_their_parts(spark, scratch):
    store = Store(spark, os.path.join(scratch, "s"), "k int, v int", ("k",))
    assert content(store) == {}
    store.merge(spark.createDataFrame([(i, i) for i in range(200)], "k int, v int"), highest)
    before = store._newest().placed
    store.merge(spark.createDataFrame([(5, 9), (None, 1)], "k int, v int"), highest)
    store.merge(spark.createDataFrame([], "k int, v int"), highest)
    after = store._newest().placed
    assert content(store) == {i: i for i in range(200)} | {5: 9, None: 1}
    assert 1 <= sum(after[p] != before[p] for p in before) <= 2
    store.replace(spark.createDataFrame([(5, 2), (7, 0)], "k int, v int"))
    assert content(store) == {i: i for i in range(200)} | {5: 2, 7: 0, None: 1}


def test_an_abandoned_merge_is_ignored(spark, scratch, monkeypatch):
    store = Store(spark, os.path.join(scratch, "s"), "k int, v int", ("k",))
    store.merge(spark.createDataFrame([(1, 1), (2, 2)], "k int, v int"), highest)
    spark.createDataFrame([(1, 100, 0)], "k int, v int, part int").write.partitionBy("part").parquet(f"{store.path}/data/half")
    assert content(store) == {1: 1, 2: 2}

    stale = store._newest()
    store.merge(spark.createDataFrame([(3, 3)], "k int, v int"), highest)
    real = Store._newest
    answers = iter([stale])
    monkeypatch.setattr(Store, "_newest", lambda self: next(answers, None) or real(self))
    monkeypatch.setattr(stores.uuid, "uuid4", lambda: type("Last", (), {"hex": "z" * 32})())
    with pytest.raises(stores.ConcurrentMergeError):  # it began before the other one had committed
        store.merge(spark.createDataFrame([(4, 4)], "k int, v int"), highest)
    monkeypatch.undo()
    assert content(store) == {1: 1, 2: 2, 3: 3}


def test_a_store_gets_more_parts_as_it_grows(spark, scratch):
    store = Store(spark, os.path.join(scratch, "s"), "k int, v int", ("k",), parts=2, part_rows=50)
    store.merge(spark.range(1000).selectExpr("int(id) k", "int(id) v"), highest)
    assert store._newest().parts == 2
    store.merge(spark.createDataFrame([(5, 9), (2000, 1)], "k int, v int"), highest)
    grown = store._newest()
    assert grown.parts == 32 and len({folder for folder, _ in grown.placed.values()}) == 1
    assert sum(n for _, n in grown.placed.values()) == 1001
    store.replace(spark.createDataFrame([(7, 0)], "k int, v int"))
    assert content(store) == {i: i for i in range(1000)} | {5: 9, 7: 0, 2000: 1}
    assert len({folder for folder, _ in store._newest().placed.values()}) == 2


def test_a_large_part_is_written_by_several_tasks(spark, scratch):
    store = Store(spark, os.path.join(scratch, "s"), "k int, v int", ("k",), parts=1)
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        store.merge(spark.range(0, 200_000, 1, 8).selectExpr("int(id) k", "int(hash(id)) v"), highest)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(store.read().inputFiles()) > 1
    assert store.read().count() == 200_000
