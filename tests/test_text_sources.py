"""Text and CSV sources: raw export files rather than tables."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from tallykit.plans import books, marks, ratings, weather
from tallykit.sources.catalogue import scan_quoted_fields
from tallykit.sources.marks import check_mark_lines, scan_subject_files
from tallykit.sources.text import scan_delimited, scan_text_lines


def test_movie_means_from_raw_text_files(spark, scratch):
    src = os.path.join(scratch, "ratings.txt")
    with open(src, "w", encoding="utf-8") as f:
        f.write("1::10::4::1\n2::10::3::2\n\n1::11::x::3\n 5::11::2.5::4 \n")
    lines = scan_text_lines(spark, src)
    assert lines.count() == 5
    got = {r["movie_id"]: r["avg_rating"] for r in ratings.movie_average_ratings_from_text(spark, src, os.path.join(scratch, "out")).collect()}
    assert got == {10: 3.5, 11: 2.5, None: None}


def test_band_counts_from_csv_with_inferred_types(spark, scratch):
    src = os.path.join(scratch, "weather.csv")
    column = "temperature_2m_max (°C)"
    with open(src, "w", encoding="utf-8") as f:
        f.write(f"time,{column}\n2024-01-01,14.9\n2024-01-02,15\n2024-01-03,30\n2024-01-04,30.1\n2024-01-05,\n")
    got = {r["day_category"]: r["count"] for r in weather.hot_cold_mild_from_csv(spark, src, column).collect()}
    assert got == {"Frio": 1, "Templado": 3, "Caluroso": 1}


def test_delimited_scan_types_every_field(spark, scratch):
    src = os.path.join(scratch, "lines.txt")
    with open(src, "w", encoding="utf-8") as f:
        f.write("1::10::4.5::1420070400\n1::2\n1::2::x::4::extra\n123.0::7::3::5\n")
    got = [tuple(r) for r in scan_delimited(spark, src, "user_id int, movie_id int, rating double, ts bigint").collect()]
    assert got == [
        (1, 10, 4.5, 1420070400, 4), (1, 2, None, None, 2), (1, 2, None, 4, 5), (None, 7, 3.0, 5, 4),
    ]


def test_subject_files_feed_the_mark_parser(spark, scratch):
    # made-up names and marks for this test
    paths = {}
    for subject, text in {"Fisica": "Nerea,1.5\n\nBruno,8\n", "Ingles": "Bruno,6.25\n\t\nTeo,x"}.items():
        paths[subject] = os.path.join(scratch, f"{subject}.txt")
        with open(paths[subject], "w", encoding="utf-8") as f:
            f.write(text)
    lines = scan_subject_files(spark, paths)
    got = sorted((r["subject"], r["student"], r["score"], r["reason"]) for r in check_mark_lines(lines).collect())
    assert got == [("Fisica", "Bruno", 8.0, None), ("Fisica", "Nerea", 1.5, None),
                   ("Ingles", "Bruno", 6.25, None), ("Ingles", "Teo", None, "mark")]


def test_quoted_field_scan(spark, scratch):
    # made-up catalogue lines; the second has an unquoted field that shifts positions
    src = os.path.join(scratch, "catalogue.txt")
    with open(src, "w", encoding="utf-8") as f:
        f.write('"1","Luna de Papel","Dir","90"\n"2",x,"Sol","D","80"\n')
    got = [(r["id"], r["title"], r["n_fields"]) for r in scan_quoted_fields(spark, src).collect()]
    assert got == [(1, "Luna de Papel", 4), (2, "Sol", 4)]


def test_book_ranking_from_text_files(spark, scratch, capsys):
    src, out = os.path.join(scratch, "books"), os.path.join(scratch, "ranking")
    os.mkdir(src)
    for name, text in {"a.txt": "El sol, el mar\n\nSol", "b.txt": "Más mar; EL mas"}.items():
        with open(os.path.join(src, name), "w", encoding="utf-8") as f:
            f.write(text)
    want = [("el", 3), ("mar", 2), ("sol", 2), ("mas", 1), ("más", 1)]
    assert [tuple(r) for r in books.book_ranking_from_text(spark, src, "SOL", out).collect()] == want
    assert capsys.readouterr().out == "SOL: 2\n"
    assert [r["value"] for r in spark.read.text(out).collect()] == [f"{w}\t{n}" for w, n in want]
    with pytest.raises(AnalysisException):
        books.book_ranking_from_text(spark, src, output=out)
    books.book_ranking_from_text(spark, src, "luna")
    assert capsys.readouterr().out == "luna: 0\n"


def test_marks_report_from_subject_files(spark, scratch):
    # made-up names and marks for this test
    paths = {}
    for subject, text in {"Dibujo": "Vera,4\nHugo,8\nVera,7\n\nbad\n", "Musica": "Hugo,3.5\nIris,9\n"}.items():
        paths[subject] = os.path.join(scratch, f"{subject}.txt")
        with open(paths[subject], "w", encoding="utf-8") as f:
            f.write(text)
    got = {}
    for section, *row in marks.marks_report_from_files(spark, paths).collect():
        got.setdefault(section, set()).add(tuple(row))
    assert got == {
        "subject_mark_preview": {
            ("Dibujo", "Vera", 1, 4.0), ("Dibujo", "Hugo", 2, 8.0), ("Dibujo", "Vera", 3, 7.0),
            ("Musica", "Hugo", 1, 3.5), ("Musica", "Iris", 2, 9.0),
        },
        "lowest_mark_per_student": {(None, "Vera", None, 4.0), (None, "Hugo", None, 3.5), (None, "Iris", None, 9.0)},
        "mean_mark_per_student": {(None, "Vera", None, 5.5), (None, "Hugo", None, 5.75), (None, "Iris", None, 9.0)},
        "failing_students_per_subject": {("Dibujo", None, None, 1.0), ("Musica", None, None, 1.0)},
        "hardest_subject": {("Dibujo", None, None, 1.0)},
        "high_marks_per_student": {(None, "Vera", None, 1.0), (None, "Hugo", None, 1.0), (None, "Iris", None, 1.0)},
        "students_absent_from_subject": {("Dibujo", "Iris", None, None), ("Musica", "Vera", None, None)},
        "subjects_per_student": {(None, "Vera", None, 1.0), (None, "Hugo", None, 2.0), (None, "Iris", None, 1.0)},
        "marks_per_student": {
            (None, "Vera", 1, 4.0), (None, "Vera", 2, 7.0), (None, "Hugo", 1, 8.0), (None, "Hugo", 2, 3.5),
            (None, "Iris", 1, 9.0),
        },
    }
