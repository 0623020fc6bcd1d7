"""Jobs on small hand-built tables, with expected rows worked out by hand.

All names, films, texts and readings are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallykit.plans import books, films, glossary, marks, ratings, weather
from tests.tables import MARK_DDL, RATING_DDL, mark_rows, rating_rows, table_folder

LINE_DDL = "line_id bigint, value string"
BOOK_DDL = "line_id bigint, book string, line_no bigint, value string"
WORD_DDL = "entry_id bigint, glossary string, lang string, pos bigint, word string"
WEATHER_DDL = (
    "station string, obs_date date, weather_code int, temperature_max_c double, temperature_min_c double, "
    "precipitation_mm double, wind_speed_max_kmh double, loaded_at timestamp"
)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def film_line(film_id, title, genres, budget="10", year="2001"):
    fields = [film_id, title, "Ida Moss", "90", "1", "1.85", year, "PG", "Norway", "Norwegian", budget, "2.5", "", genres]
    return ",".join(f'"{f}"' for f in fields)


def weather_rows(station, first, maxima):
    start = dt.date.fromisoformat(first)
    loaded = dt.datetime(2024, 6, 1)
    return [(station, start + dt.timedelta(i), 0, t, 0.0, 0.0, 0.0, loaded) for i, t in enumerate(maxima) if t != "gap"]


def test_genre_ratings(spark):
    folder = table_folder(
        spark,
        catalogue_lines=([(1, film_line("1", "Fjord", "Drama, Sea")), (2, film_line("2", "Harbour", "Sea,"))], LINE_DDL),
        rating_lines=(rating_rows(["5::1::4::0", "6::1::2::0", "5::2::5::0", "5::3::1::0", "5::2::x::0"]), RATING_DDL),
    )
    assert rows(films.genre_mean_ratings(spark, folder)) == [("Drama", 2, 3.0), ("Sea", 3, 11 / 3)]
    assert rows(films.top_rated_movies_per_genre(spark, folder)) == [
        ("Drama", 1, 1, 2, 3.0), ("Sea", 1, 2, 1, 5.0), ("Sea", 2, 1, 2, 3.0),
    ]


def test_film_catalogue_sets_bad_lines_aside(spark, tmp_path):
    lines = [
        film_line("7", " Fjord ", "Drama,, Sea ", budget="12.50"),
        film_line("7", "Later line of the same film", "Drama"),
        film_line("8", "Too precise", "Drama", budget="1.234"),
        film_line("9", "No year", "Drama", year="soon"),
        '"10","short"',
        "  ",
    ]
    folder = table_folder(spark, catalogue_lines=([(i, v) for i, v in enumerate(lines)], LINE_DDL))
    film, = films.clean_film_catalogue(spark, folder, quarantine=str(tmp_path / "bad")).collect()
    assert tuple(film) == (
        7, "Fjord", "Ida Moss", 90, True, "1.85", 2001, "PG", "Norway", "Norwegian",
        Decimal("12.50"), Decimal("2.50"), None, ["Drama", "Sea"],
    )
    bad = spark.read.parquet(str(tmp_path / "bad")).select("line_id", "reason")
    assert rows(bad) == [(2, "budget"), (3, "year"), (4, "fields")]


def test_weather_years_and_spells(spark):
    nan = float("nan")
    feed = (
        weather_rows("north", "2023-12-30", [31.0, nan, 33.5, 30.5, 20.0, 31.0, "gap", 32.0, 33.0])
        + weather_rows("south", "2024-02-01", [14.0, 3.5, -1.0, 15.0, 14.0, 14.0])
    )
    folder = table_folder(spark, weather_daily=(feed, WEATHER_DDL))
    assert rows(weather.yearly_band_counts_per_station(spark, folder)) == [
        ("north", 2023, 2, 0, 0, 2), ("north", 2024, 5, 0, 1, 6), ("south", 2024, 0, 5, 1, 6),
    ]
    assert rows(weather.hot_and_cold_spells(spark, folder)) == [
        ("north", dt.date(2023, 12, 30), dt.date(2024, 1, 2), "Caluroso", 4, 33.5),
        ("south", dt.date(2024, 2, 1), dt.date(2024, 2, 3), "Frio", 3, -1.0),
    ]


def test_book_words(spark):
    text = [(1, "a", 1, "Snow snow, ice"), (2, "a", 2, "and snow"), (3, "b", 1, "ice and ICE"), (4, "c", 1, "...")]
    entries = [(1, "g", "en", 1, "ice"), (2, "g", "es", 4, " Ice ")]
    folder = table_folder(spark, book_lines=(text, BOOK_DDL), word_lists=(entries, WORD_DDL))
    assert rows(books.word_book_frequency(spark, folder)) == [("and", 2, 2), ("ice", 2, 3), ("snow", 1, 3)]
    # Two books have words; "snow" stands in one of them: 3 * ln 2.
    assert rows(books.characteristic_words_per_book(spark, folder)) == [
        ("a", 1, "snow", 3, 1, 2.079442), ("a", 2, "and", 1, 2, 0.0), ("a", 3, "ice", 1, 2, 0.0),
        ("b", 1, "and", 1, 2, 0.0), ("b", 2, "ice", 2, 2, 0.0),
    ]
    assert rows(glossary.book_glossary_coverage(spark, folder)) == [
        ("a", 5, 1, 0.2, "snow", 3), ("b", 3, 2, 2 / 3, "and", 1), ("c", 0, 0, None, None, 0),
    ]


def test_dictionary_takes_the_most_common_translation(spark):
    lists = {
        "one": (["Boat", "sun", None], ["barco", "sol", "x"]),
        "two": (["boat ", "boat", "boat"], ["bote", "bote", "barca"]),
        "three": (["BOAT", "sun"], ["Bote", "astro"]),
    }
    entries = [
        (0, name, lang, pos, word)
        for name, sides in lists.items() for lang, side in zip(("en", "es"), sides) for pos, word in enumerate(side)
    ]
    folder = table_folder(spark, word_lists=(entries, WORD_DDL))
    assert rows(glossary.consolidated_dictionary(spark, folder)) == [("boat", "bote", 2, 3), ("sun", "astro", 1, 2)]


def test_weekly_chart_follows_movies(spark):
    monday = 1_704_067_200  # 2024-01-01
    week = 7 * 86_400
    lines = [
        f"1::10::4::{monday}", f"1::10::4::{monday}", f"2::10::3::{monday + week - 1}", f"1::11::5::{monday}",
        f"3::11::5::{monday + week}", f"3::10::5::{monday + 3 * week}",
    ]
    folder = table_folder(spark, rating_lines=(rating_rows(lines), RATING_DDL))
    assert rows(ratings.weekly_movie_chart(spark, folder)) == [
        (dt.date(2024, 1, 1), 1, 10, 2, None, 1),
        (dt.date(2024, 1, 1), 2, 11, 1, None, 1),
        (dt.date(2024, 1, 22), 1, 10, 1, None, 2),
        (dt.date(2024, 1, 8), 1, 11, 1, 2, 2),
    ]


def test_subjects_that_go_together(spark):
    lines = {
        "Art": ["Bo,4", "Bo,6", "Cy,7", "Di,9"],
        "Botany": ["Bo,2", "Cy,4", "Di,6"],
        "Chess": ["Bo,8", "Cy,8"],
    }
    folder = table_folder(spark, mark_lines=(mark_rows(lines), MARK_DDL))
    found = [(a, b, n, c and round(c, 9)) for a, b, n, c in rows(marks.subject_correlations(spark, folder))]
    assert found == [("Art", "Botany", 3, 1.0), ("Art", "Chess", 2, None), ("Botany", "Chess", 2, None)]


def test_word_pairs_meet_more_often_than_chance(spark):
    lines = ["a a a", "A-b", "a", "b c"] * 5
    folder = table_folder(spark, book_lines=([(i, "x", i, v) for i, v in enumerate(lines)], BOOK_DDL))
    # 20 pairs: (a, a) 10 times, (a, b) and (b, c) 5 times each
    assert rows(books.book_collocations(spark, folder)) == [
        ("a", "a", 10, 10 * 20 / (15 * 10)), ("a", "b", 5, 5 * 20 / (15 * 5)), ("b", "c", 5, 5 * 20 / (5 * 5)),
    ]
    assert rows(books.book_collocations(spark, folder, least=6)) == [("a", "a", 10, 10 * 20 / (15 * 10))]


def test_names_spelled_in_several_ways(spark):
    lines = ["Ana  Gil,5", "ana gil,6", "ANA\tGIL,7", "ana gil,8", "José,5", "JOSÉ,5", "Jose,5", "Eva,x", "eva,1"]
    folder = table_folder(spark, mark_lines=(mark_rows({"Arte": lines}), MARK_DDL))
    assert rows(marks.student_name_variants(spark, folder)) == [
        ("ANA\tGIL", "ana gil", 1), ("Ana  Gil", "ana gil", 1), ("JOSÉ", "JOSÉ", 1), ("José", "JOSÉ", 1), ("ana gil", "ana gil", 2),
    ]


def test_hardest_subject_follows_the_order_of_the_report(spark):
    failing = {"Arte": ["a,1"], "Fisica": ["a,2", "b,9"], "Latin": ["c,3"]}
    folder = table_folder(spark, mark_lines=(mark_rows(failing), MARK_DDL))
    assert rows(marks.hardest_subject(spark, folder)) == [("Arte", 1)]
    assert rows(marks.hardest_subject(spark, folder, ["Musica", "Latin", "Fisica"])) == [("Latin", 1)]
