"""Physical plans: pruned scans, JVM-side expressions, partial top-k and aggregation."""

from __future__ import annotations

import pytest

from tallykit.plans import books, films, glossary, marks, names, numbers, ratings, weather


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    ratings.movie_rating_stats, ratings.user_average_ratings, ratings.rating_line_quarantine,
    films.genre_mean_ratings, films.top_rated_movies_per_genre, marks.subject_mark_summary,
    marks.marks_per_student, books.word_counts_per_book, books.top_words_per_book, books.book_word_totals,
    names.names_by_initial, numbers.top_five_distinct_per_batch, glossary.zip_glossary_lists,
    weather.yearly_band_counts_per_station,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_the_plan(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_only_the_gcd_jobs_use_arrow_batches(spark, sf0001):
    assert "ArrowEvalPython" in plan_of(numbers.integer_pair_gcd(spark, sf0001))
    batch = plan_of(numbers.batch_gcd(spark, sf0001))
    assert "MapInPandas" in batch and "BatchEvalPython" not in batch


def test_rating_scan_reads_only_the_line_text(spark, sf0001):
    plan = plan_of(ratings.movie_rating_stats(spark, sf0001))
    # the line id is read only to spread a small single-split table over the cores
    assert "ReadSchema: struct<value:string>" in plan or "ReadSchema: struct<line_id:bigint,value:string>" in plan
    assert "file:string" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_weather_scan_is_pruned_and_band_counts_are_partial(spark, sf0001):
    plan = plan_of(weather.hot_cold_mild_day_counts(spark, sf0001))
    assert "ReadSchema: struct<temperature_max_c:double>" in plan
    assert "partial_count" in plan


def test_top_k_has_no_full_sort(spark, sf0001):
    plan = plan_of(numbers.top_five_distinct_numbers(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, sf0001):
    plan = plan_of(books.top_words_per_book(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregates_combine_before_the_shuffle(spark, sf0001):
    plan = plan_of(ratings.user_average_ratings(spark, sf0001))
    assert plan.index("partial_avg") > plan.index("Exchange")
