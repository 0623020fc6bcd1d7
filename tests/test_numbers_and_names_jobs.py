"""Integer and name jobs against brute force on built tables with a hot key."""

from __future__ import annotations

import math
import random

from tallykit.plans import names, numbers
from tests.tables import table_folder

BAG_DDL = "value_id bigint, batch string, value bigint"


def bag_rows(seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        # one batch holds about a third of all rows
        batch = "hot" if i % 3 == 0 else f"b{rng.randrange(40)}"
        roll = rng.random()
        if roll < 0.02:
            value = None
        elif roll < 0.04:
            value = 0
        elif roll < 0.05:
            value = -rng.randrange(1, 10**12) * 6
        else:
            value = rng.randrange(0, 100) * 6 if batch == "hot" else rng.randrange(-50, 10**6)
        rows.append((i, batch, value))
    rows.append((99999, "zeros", 0))
    rows.append((99998, "nulls", None))
    return rows


def test_batch_gcd_matches_brute_force(spark):
    rows = bag_rows()
    folder = table_folder(spark, parts=6, number_bag=(rows, BAG_DDL))
    got = {r["batch"]: (r["n_values"], r["gcd"]) for r in numbers.batch_gcd(spark, folder).collect()}
    want = {}
    for _, batch, value in rows:
        if value is not None:
            n, g = want.get(batch, (0, 0))
            want[batch] = (n + 1, math.gcd(g, value))
    assert got == want
    assert got["zeros"] == (1, 0) and "nulls" not in got
    assert got["hot"][1] % 6 == 0


def test_top_five_per_batch_matches_brute_force(spark):
    rows = bag_rows(6)
    folder = table_folder(spark, parts=6, number_bag=(rows, BAG_DDL))
    got = {}
    for r in numbers.top_five_distinct_per_batch(spark, folder).collect():
        got.setdefault(r["batch"], []).append((r["rank"], r["value"]))
    for batch in {b for _, b, _ in rows}:
        values = sorted({v for _, b, v in rows if b == batch and v is not None}, reverse=True)[:5]
        assert sorted(got.get(batch, [])) == list(enumerate(values, 1)), batch


def test_name_samples_have_exact_sizes(spark):
    lists = [(1, "Ana, Luis,\tMar, "), (2, "Ana,Eva"), (3, "Ñu, , Ómar"), (4, "x")]
    folder = table_folder(spark, name_lists=(lists, "list_id bigint, value string"))
    items = names.split_name_lists(spark, folder).collect()
    m = len(items)
    assert m == 10
    half = names.sample_half_names_with_replacement(spark, folder, seed=9).collect()
    assert sorted(r["draw"] for r in half) == list(range(m // 2))
    assert {(r["list_id"], r["pos"], r["name"]) for r in half} <= {(r["list_id"], r["pos"], r["name"]) for r in items}
    five = [r["name"] for r in names.sample_five_distinct_names(spark, folder, seed=9).collect()]
    distinct = {r["name"] for r in items}
    assert len(five) == 5 == len(set(five)) and set(five) <= distinct
    one = table_folder(spark, name_lists=([(1, "Solo")], "list_id bigint, value string"))
    assert names.sample_half_names_with_replacement(spark, one).count() == 0
