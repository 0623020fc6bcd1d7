"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from tallykit.plans import books, ratings, weather
from tests.tables import RATING_DDL, rating_rows, table_folder


def within_rank(sorted_values, value, target_position, n):
    """True when ``value`` fills a 1-based position within ceil(0.01 n) of ``target_position``."""
    lo, hi = bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value)
    slack = math.ceil(0.01 * n)
    return lo <= hi and lo - slack <= target_position <= hi + slack


def test_distinct_words_within_five_percent(spark, sf001):
    est = books.approx_distinct_book_words(spark, sf001).first()["n_distinct"]
    exact = books.word_totals(books.book_lines(spark, sf001)).count()
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_users_per_movie_within_five_percent(spark, sf001):
    est = {r["movie_id"]: r["n_users"] for r in ratings.approx_distinct_users_per_movie(spark, sf001).collect()}
    exact = {
        r["movie_id"]: r["n"]
        for r in ratings.valid_rating_rows(spark, sf001).groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_distinct_users_of_many_small_movies(spark):
    lines = [f"{user}::{movie}::4::{user}" for movie in range(2000) for user in range(movie, movie + 12)]
    data = table_folder(spark, rating_lines=(rating_rows(lines), RATING_DDL))
    counts = {r["n_users"] for r in ratings.approx_distinct_users_per_movie(spark, data).collect()}
    assert counts == {12.0}


def test_median_rating_within_rank_error(spark, sf001):
    est = {r["movie_id"]: r["median_rating"] for r in ratings.approx_median_rating_per_movie(spark, sf001).collect()}
    lists = {
        r["movie_id"]: sorted(r["v"])
        for r in ratings.valid_rating_rows(spark, sf001).groupBy("movie_id").agg(F.collect_list("rating").alias("v")).collect()
    }
    assert est.keys() == lists.keys()
    for movie, values in lists.items():
        n = len(values)
        assert within_rank(values, est[movie], math.ceil(n / 2), n), movie


def test_temperature_percentiles_within_rank_error(spark, odd):
    est = {r["station"]: (r["p10"], r["p50"], r["p90"]) for r in weather.approx_temperature_percentiles(spark, odd).collect()}
    t = F.col("temperature_max_c")
    rows = weather.weather(spark, odd).where(t.isNotNull() & ~F.isnan(t)).groupBy("station").agg(F.collect_list(t).alias("v"))
    for r in rows.collect():
        values, n = sorted(r["v"]), len(r["v"])
        for p, got in zip((0.1, 0.5, 0.9), est[r["station"]]):
            assert within_rank(values, got, math.ceil(p * n), n), (r["station"], p)
