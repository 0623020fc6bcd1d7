"""Rating jobs on hand-built lines, including deliberately malformed ones (made up for this test)."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from tallykit.plans import books, ratings, stores
from tallykit.sources.sinks import sink_text
from tests.tables import RATING_DDL, rating_rows, table_folder

LINES = [
    "1::10::4::1420070400",
    "2::10::2::1420070500",
    " 3::10::3.5::1420070600 ",
    "1::2",
    "1::2::x::4",
    "",
    "\t",
    "7::20::7.5::1420070700",
    "7.0::20::3::1420070800",
    "8::99999999999::3::1420070900",
    "9::20::5::1420071000::extra",
    "9::20::5::1420071000::extra",
]


@pytest.fixture(scope="module")
def folder(spark):
    return table_folder(spark, rating_lines=(rating_rows(LINES), RATING_DDL))


def test_loose_parse_keeps_nulls(spark, folder):
    got = {r["line_id"]: (r["user_id"], r["movie_id"], r["rating"]) for r in ratings.parse_rating_lines(spark, folder).collect()}
    assert got[4] == (1, 2, None)
    assert got[5] == (1, 2, None)
    assert got[6] == (None, None, None)
    assert got[9] == (None, 20, 3.0)
    assert got[10] == (8, None, 3.0)


def test_means_count_every_line(spark, folder):
    means = {r["movie_id"]: r["avg_rating"] for r in ratings.movie_average_ratings(spark, folder).collect()}
    assert means[10] == pytest.approx(9.5 / 3)
    assert means[2] is None
    assert means[20] == pytest.approx((7.5 + 3 + 5 + 5) / 4)
    above = {r["movie_id"] for r in ratings.movies_rated_above_three(spark, folder, preview=0).collect()}
    assert above == {10, 20}


def test_quarantine_reasons(spark, folder):
    got = {r["value"]: r["reason"] for r in ratings.rating_line_quarantine(spark, folder).collect()}
    assert got == {
        "1::2": "fields", "1::2::x::4": "rating", "7::20::7.5::1420070700": "range",
        "7.0::20::3::1420070800": "user_id", "8::99999999999::3::1420070900": "movie_id",
    }


def test_stats_use_valid_lines_only(spark, folder):
    stats = {r["movie_id"]: (r["n_ratings"], r["min_rating"], r["max_rating"]) for r in ratings.movie_rating_stats(spark, folder).collect()}
    assert stats == {10: (3, 2.0, 4.0), 20: (2, 5.0, 5.0)}
    dedup = {r["movie_id"]: r["n_ratings"] for r in ratings.deduplicated_movie_averages(spark, folder).collect()}
    assert dedup == {10: 3, 20: 1}


def test_latest_rating_merges_in_batches(spark, folder, scratch):
    store = os.path.join(scratch, "latest")
    first = rating_rows(["1::10::4::100", "2::10::2::100"], "a.dat", 1)
    later = rating_rows(["1::10::1::50", "1::10::5::200", "2::10::3::100"], "b.dat", 10)
    a = table_folder(spark, rating_lines=(first, RATING_DDL))
    b = table_folder(spark, rating_lines=(later, RATING_DDL))
    stores.latest_rating_per_user_movie(spark, a, store)
    got = {(r["user_id"], r["movie_id"]): (r["rating"], r["line_id"]) for r in stores.latest_rating_per_user_movie(spark, b, store).collect()}
    # equal ts: the larger line id wins
    assert got == {(1, 10): (5.0, 11), (2, 10): (3.0, 12)}


def test_incremental_merge_equals_whole_and_skips_repeats(spark, scratch):
    store = os.path.join(scratch, "sums")
    a_rows = rating_rows(["1::10::4::1", "2::10::2::2", "3::11::x::3"], "a.dat", 1)
    b_rows = rating_rows(["4::10::3::4", "", "5::12::1::5"], "b.dat", 10)
    a = table_folder(spark, rating_lines=(a_rows, RATING_DDL))
    both = table_folder(spark, rating_lines=(a_rows + b_rows, RATING_DDL))
    stores.merge_movie_average_batch(spark, store, spark.read.parquet(os.path.join(a, "rating_lines.parquet")))
    merged = stores.merge_movie_average_batch(spark, store, spark.read.parquet(os.path.join(both, "rating_lines.parquet")))
    again = stores.merge_movie_average_batch(spark, store, spark.read.parquet(os.path.join(both, "rating_lines.parquet")))
    whole = {r["movie_id"]: (r["n_ratings"], r["sum_rating"]) for r in stores.incremental_movie_average_merge(spark, both).collect()}
    got = {r["movie_id"]: (r["n_ratings"], r["sum_rating"]) for r in merged.collect()}
    assert got == whole == {10: (3, 9.0), 11: (0, 0.0), 12: (1, 1.0), None: (0, 0.0)}
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
    assert sorted(r["file"] for r in stores.merged_files(spark, store).collect()) == ["a.dat", "b.dat"]


def test_text_sink_refuses_existing_folder_and_keeps_rank_order(spark, scratch):
    lines = [(1, "B", 1, "b a b c b a"), (2, "B", 2, "d")]
    folder = table_folder(spark, book_lines=(lines, "line_id bigint, book string, line_no bigint, value string"))
    out = os.path.join(scratch, "ranking")
    got = [(r["word"], r["n"]) for r in books.book_word_ranking(spark, folder, out).collect()]
    assert got == [("b", 3), ("a", 2), ("c", 1), ("d", 1)]
    saved = [line for part in sorted(os.listdir(out)) if part.startswith("part-") for line in open(os.path.join(out, part)).read().splitlines()]
    assert saved == ["3\tb", "2\ta", "1\tc", "1\td"]
    with pytest.raises(AnalysisException):
        sink_text(spark.createDataFrame([("x",)], "value string"), out)


def test_csv_sink_replaces_earlier_output(spark, folder, scratch):
    out = os.path.join(scratch, "means")
    ratings.movie_average_ratings(spark, folder, out)
    again = ratings.movie_average_ratings(spark, folder, out)
    assert again.count() == 4  # movies 2, 10, 20 and the null id
