"""Operators checked against brute force on small built rows."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from tallykit.operators import matching
from tallykit.operators.indexing import dense_index, running_sum, zip_by_position
from tallykit.operators.ranking import top_k_distinct, top_k_tail
from tallykit.operators.sampling import sample_distinct, sample_with_replacement
from tallykit.operators.sets import keys_absent_from


def test_dense_index_numbers_each_group_without_gaps(spark):
    rng = random.Random(7)
    # one group holds most rows, as a hot key would
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randrange(20)}", p) for p in rng.sample(range(10**6), 3000)]
    df = spark.createDataFrame(rows, "g string, pos bigint").repartition(5)
    got = {(r["g"], r["pos"]): r["i"] for r in dense_index(df, ["pos"], ["g"], "i", num_slices=7).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for i, p in enumerate(sorted(p for gg, p in rows if gg == g)):
            want[(g, p)] = i
    assert got == want


def test_dense_index_without_groups(spark):
    df = spark.createDataFrame([(p,) for p in [50, 3, 9, 1000, -4]], "pos bigint")
    got = sorted((r["pos"], r["index"]) for r in dense_index(df, ["pos"]).collect())
    assert got == [(-4, 0), (3, 1), (9, 2), (50, 3), (1000, 4)]


def test_running_sum_matches_brute_force(spark):
    rng = random.Random(3)
    # one group holds most rows, as a hot key would
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randrange(10)}", p, rng.randrange(-5, 20)) for p in rng.sample(range(10**6), 2000)]
    df = spark.createDataFrame(rows, "g string, pos bigint, v bigint").repartition(4)
    got = {(r["g"], r["pos"]): r["s"] for r in running_sum(df, "v", ["pos"], ["g"], "s", num_slices=6).collect()}
    want = {}
    for g in {g for g, _, _ in rows}:
        total = 0
        for p, v in sorted((p, v) for gg, p, v in rows if gg == g):
            total += v
            want[(g, p)] = total
    assert got == want


def test_zip_stops_at_the_shorter_list(spark):
    left = spark.createDataFrame([("g", 10, "a"), ("g", 20, "b"), ("g", 30, "c")], "k string, pos bigint, l string")
    right = spark.createDataFrame([("g", 5, "x"), ("g", 7, "y")], "k string, pos bigint, r string")
    got = sorted((r["position"], r["l"], r["r"]) for r in zip_by_position(left, right, "pos", ["k"]).collect())
    assert got == [(0, "a", "x"), (1, "b", "y")]


def test_top_k_distinct_and_tail(spark):
    values = [61, 12, 77, 12, -3, 40, 77, 0, 15, 90, None, 40, 12]
    df = spark.createDataFrame([(v,) for v in values], "value bigint")
    top = [(r["rank"], r["value"]) for r in top_k_distinct(df, "value").orderBy("rank").collect()]
    assert top == [(1, 90), (2, 77), (3, 61), (4, 40), (5, 15)]
    tail = [(r["rank"], r["value"]) for r in top_k_tail(df, "value").orderBy("rank").collect()]
    assert tail == [(4, 40), (5, 15)]
    single = spark.createDataFrame([(3,), (3,)], "value bigint")
    assert [r["value"] for r in top_k_tail(single, "value").collect()] == [3]


def test_sample_distinct_is_exact_and_stable(spark):
    names = ["Nerea", "Bruno", "Oriol", "Teo", "Marta", "Vega", "Iker", "Noa", "Bruno", "Leire"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    a = [r["name"] for r in sample_distinct(df, "name", 5, seed=3).collect()]
    b = [r["name"] for r in sample_distinct(df.repartition(4), "name", 5, seed=3).collect()]
    assert len(a) == 5 == len(set(a)) and set(a) <= set(names) and sorted(a) == sorted(b)
    assert len(sample_distinct(df.limit(3), "name", 5).collect()) == 3


def test_sample_distinct_is_roughly_uniform(spark):
    df = spark.createDataFrame([(str(i),) for i in range(10)], "name string")
    counts = {str(i): 0 for i in range(10)}
    for seed in range(200):
        for r in sample_distinct(df, "name", 1, seed=seed).collect():
            counts[r["name"]] += 1
    assert min(counts.values()) > 5


def test_sample_with_replacement_size_and_members(spark):
    rows = [(i // 3, i % 3, f"n{i}") for i in range(9)]
    df = spark.createDataFrame(rows, "list_id bigint, pos int, name string")
    got = sample_with_replacement(df, ["list_id", "pos"], seed=11).collect()
    assert sorted(r["draw"] for r in got) == [0, 1, 2, 3]
    assert all((r["list_id"], r["pos"], r["name"]) in rows for r in got)
    again = sample_with_replacement(df.repartition(3), ["list_id", "pos"], seed=11).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    assert sample_with_replacement(df.limit(1), ["list_id", "pos"]).count() == 0


def test_keys_absent_from_each_group(spark):
    rows = [("Nerea", "Mat"), ("Nerea", "Fis"), ("Bruno", "Mat"), ("Bruno", "Fis"), ("Bruno", "Ing"), ("Teo", "Ing")]
    df = spark.createDataFrame(rows, "student string, subject string")
    got = sorted((r["subject"], r["student"]) for r in keys_absent_from(df, "student", "subject").collect())
    assert got == [("Fis", "Teo"), ("Ing", "Nerea"), ("Mat", "Teo")]


def test_best_new_items_look_only_where_better_ones_can_be(spark, monkeypatch):
    monkeypatch.setattr(matching, "ITEMS_PER_BLOCK", 40)
    monkeypatch.setattr(matching, "USERS_PER_BLOCK", 20)
    rng = np.random.default_rng(5)
    of_users, of_items = rng.normal(size=(50, 4)), rng.normal(size=(300, 4)) * rng.uniform(0.01, 1, (300, 1)) ** 2
    known = {(u, int(i)) for u in range(50) for i in rng.choice(300, 290 if u == 0 else 20, replace=False)}
    frame = lambda name, x: spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], f"{name} int, features array<float>")
    rated = spark.createDataFrame(sorted(known), "user int, item int")
    rows = matching.best_new_items(frame("user", of_users), frame("item", of_items), rated, 12, first=30).collect()
    assert len(rows) < 50 * 12 * 4  # eight blocks of items, most of them out of reach
    scores = of_users.astype("f4").astype(float) @ of_items.astype("f4").astype(float).T
    for u in range(50):
        want = sorted((i for i in range(300) if (u, i) not in known), key=lambda i: -scores[u, i])[:12]
        found = sorted((r for r in rows if r["user"] == u), key=lambda r: -r["score"])
        assert [r["item"] for r in found][:12] == want
