"""Reports, series and stored results on small hand-built tables, with rows worked out by hand.

All names, films, texts and readings are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pyarrow.parquet as pq

from tallykit.plans import books, films, glossary, marks, ratings, stores, weather
from tests.tables import MARK_DDL, RATING_DDL, mark_rows, rating_rows, table_folder
from tests.test_worked_examples import BOOK_DDL, LINE_DDL, WEATHER_DDL, WORD_DDL, film_line, rows, weather_rows

DAY = 86400


def test_retention_counts_users_once_a_month(spark):
    january, march = 0, 60 * DAY
    lines = [f"1::1::4::{january}", f"1::2::4::{january + DAY}", f"1::1::4::{march}", f"2::1::3::{january}", f"3::1::3::{march}"]
    folder = table_folder(spark, rating_lines=(rating_rows(lines), RATING_DDL))
    assert rows(ratings.user_retention_cohorts(spark, folder)) == [
        (dt.date(1970, 1, 1), 0, 2, 2, 1.0), (dt.date(1970, 1, 1), 2, 2, 1, 0.5), (dt.date(1970, 3, 1), 0, 1, 1, 1.0),
    ]


def test_missing_days_and_values_lie_between_their_neighbours(spark):
    feed = weather_rows("A", "2024-02-27", [None, 10.0, "gap", float("nan"), 16.0, float("inf")])
    series = weather.complete_weather_series(spark, table_folder(spark, weather_daily=(feed, WEATHER_DDL)))
    maxima = [(r["obs_date"].isoformat(), r["temperature_max_c"], r["max_filled"]) for r in series.orderBy("obs_date").collect()]
    assert maxima == [
        ("2024-02-27", None, False), ("2024-02-28", 10.0, False), ("2024-02-29", 12.0, True),
        ("2024-03-01", 14.0, True), ("2024-03-02", 16.0, False), ("2024-03-03", None, False),
    ]
    assert {tuple(r) for r in series.select("temperature_min_c", "min_filled").collect()} == {(0.0, False), (0.0, True)}


def test_trend_ignores_the_seasons(spark):
    summer_and_winter = [
        ("A", dt.date(year, month, 1), 0, usual + (year - 2000) * 0.1, 0.0, 0.0, 0.0, dt.datetime(2024, 1, 1))
        for year in range(2000, 2021) for month, usual in ((1, 5.0), (7, 25.0))
    ]
    lone = weather_rows("B", "2024-01-01", [20.0])
    folder = table_folder(spark, weather_daily=(summer_and_winter + lone, WEATHER_DDL))
    (a, n_a, warming), lone_station = rows(weather.warming_trend_per_station(spark, folder))
    assert (a, n_a) == ("A", 42) and abs(warming - 1.0) < 0.01
    assert lone_station == ("B", 1, None)


def test_equal_results_share_a_rank(spark):
    lines = {"Maths": ["Ana,9", "Bo,7", "Cy,8", "Cy,6", "Di,3"], "Art": ["Ana,5"]}
    folder = table_folder(spark, mark_lines=(mark_rows(lines), MARK_DDL))
    assert rows(marks.student_ranks_per_subject(spark, folder)) == [
        ("Art", "Ana", 5.0, 1, None),
        ("Maths", "Ana", 9.0, 1, 1.0), ("Maths", "Bo", 7.0, 2, 1 / 3), ("Maths", "Cy", 7.0, 2, 1 / 3), ("Maths", "Di", 3.0, 4, 0.0),
    ]


def test_film_money_counts_once_however_many_ratings(spark):
    nowhere = film_line("3", "Mist", "Sea", budget="1").replace("Norway", " ")
    catalogue = [film_line("1", "Fjord", "Sea"), film_line("2", "Harbour", "Sea", year="2002"), nowhere]
    folder = table_folder(
        spark,
        catalogue_lines=(list(enumerate(catalogue)), LINE_DDL),
        rating_lines=(rating_rows(["1::1::4::0", "2::1::2::0", "3::2::5::0", "3::9::1::0"]), RATING_DDL),
    )
    d = Decimal
    assert rows(films.box_office_report(spark, folder)) == sorted([
        ("country_year", "Norway", 2001, 1, d("10.00"), d("2.50"), 2, 3.0),
        ("country_year", "Norway", 2002, 1, d("10.00"), d("2.50"), 1, 5.0),
        ("country_year", None, 2001, 1, d("1.00"), d("2.50"), 0, None),
        ("country", "Norway", None, 2, d("20.00"), d("5.00"), 3, 11 / 3),
        ("country", None, None, 1, d("1.00"), d("2.50"), 0, None),
        ("all", None, None, 3, d("21.00"), d("7.50"), 3, 11 / 3),
    ], key=repr)
    empty = table_folder(spark, catalogue_lines=([], LINE_DDL), rating_lines=([], RATING_DDL))
    assert films.box_office_report(spark, empty).count() == 0


def test_search_index_lists_each_line_once_and_lets_lookups_skip(spark, tmp_path):
    lines = [(1, "Q", 3, "la casa, La Casa"), (2, "Q", 1, "casa"), (3, "R", 1, "mar")]
    index = books.book_search_index(spark, table_folder(spark, book_lines=(lines, BOOK_DDL)), str(tmp_path / "index"))
    assert rows(books.lines_with_word(index, "CASA")) == [("casa", "Q", 3, [1, 3])]
    plan = books.lines_with_word(index, "CASA")._jdf.queryExecution().toString()
    assert "EqualTo(word,casa)" in plan
    for file in glob.glob(str(tmp_path / "index" / "*.parquet")):
        words = pq.read_table(file)["word"].to_pylist()
        assert words == sorted(words)


def test_books_are_translated_in_place_and_written_in_order(spark, tmp_path):
    pairs = [("sea", "mar"), ("house", "Casa"), ("home", "casa"), ("home", "casa")]
    lists = [(0, f"g{i}", lang, 0, w) for i, pair in enumerate(pairs) for lang, w in zip(("en", "es"), pair)]
    lines = [(2, "Q", 2, "¡El MAR, la casa!  "), (1, "Q", 1, ""), (3, "Q", 3, "marea"), (4, "R", 1, "mar")]
    folder = table_folder(spark, word_lists=(lists, WORD_DDL), book_lines=(lines, BOOK_DDL))
    out = str(tmp_path / "texts")
    assert rows(glossary.translated_books(spark, folder, out)) == [
        (1, "", 0, 0), (2, "¡El sea, la home!  ", 4, 2), (3, "marea", 1, 0), (4, "sea", 1, 1),
    ]
    parts = sorted(glob.glob(f"{out}/book=Q/part-*"))
    assert "".join(open(p, encoding="utf-8").read() for p in parts) == "\n¡El sea, la home!  \nmarea\n"


def test_forgotten_users_leave_no_trace_in_storage(spark):
    lines = ["7::1::4::0", "07::1::4::0", " 7.0 ::x", "7", "+7.::2::9::0", "70::1::4::0", "7a::1::4::0", "1::7::4::0", "  ", "1::7::4::0"]
    folder = table_folder(spark, rating_lines=(rating_rows(lines), RATING_DDL))
    left = stores.forget_users(spark, folder, users=[7])
    assert sorted(map(tuple, left.collect())) == [(6, "ratings"), (7, "quarantine"), (8, "ratings"), (10, "ratings")]
    stored = {os.path.dirname(os.path.dirname(f.removeprefix("file:"))) for f in left.inputFiles()}
    assert len(stored) == 2
    ids = [i for path in stored for f in glob.glob(f"{path}/**/*.parquet", recursive=True) for i in pq.ParquetFile(f).read()["line_id"].to_pylist()]
    assert sorted(i for i in ids if i is not None) == [6, 7, 8, 10]
    assert stores.forget_users(spark, folder, users=[]).count() == 9
