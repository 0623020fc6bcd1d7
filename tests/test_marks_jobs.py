"""Mark jobs on a small hand-built set of three subject files.

The names and marks are made up for this test; blank, tab-only, malformed
and padded lines are included on purpose.
"""

from __future__ import annotations

import pytest

from tallykit.plans import marks
from tests.tables import MARK_DDL, mark_rows, table_folder

LINES = {
    "Matematicas": ["Lucia,3.5", "Bruno,9", "Marta Ines,6.25", "Oriol,7", "Nerea,4", "", "\t"],
    "Fisica": ["Lucia,8", "Bruno,4.75", "Oriol,6", " Bruno\t,7.5", "Marta Ines,2", "Nerea,1", "Teo,x", "Sin coma"],
    "Ingles": ["Bruno,5.5", "Marta Ines,9.00", "Oriol,7", "Nerea,4.5"],
}


@pytest.fixture(scope="module")
def folder(spark):
    return table_folder(spark, mark_lines=(mark_rows(LINES), MARK_DDL))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_per_student_measures(spark, folder):
    assert as_dict(marks.lowest_mark_per_student(spark, folder), "student", "min_score") == {
        "Lucia": 3.5, "Bruno": 4.75, "Marta Ines": 2.0, "Oriol": 6.0, "Nerea": 1.0,
    }
    assert as_dict(marks.mean_mark_per_student(spark, folder), "student", "mean_score") == {
        "Lucia": 5.75, "Bruno": 6.69, "Marta Ines": 5.75, "Oriol": 6.67, "Nerea": 3.17,
    }
    assert as_dict(marks.high_marks_per_student(spark, folder), "student", "n") == {
        "Lucia": 1, "Bruno": 2, "Marta Ines": 1, "Oriol": 2, "Nerea": 0,
    }
    assert as_dict(marks.subjects_per_student(spark, folder), "student", "n_subjects") == {
        "Lucia": 2, "Bruno": 3, "Marta Ines": 3, "Oriol": 3, "Nerea": 3,
    }
    assert as_dict(marks.marks_per_student(spark, folder), "student", "scores")["Lucia"] == [8.0, 3.5]


def test_subject_measures(spark, folder):
    assert as_dict(marks.failing_students_per_subject(spark, folder), "subject", "n") == {
        "Matematicas": 2, "Fisica": 3, "Ingles": 1,
    }
    hardest = marks.hardest_subject(spark, folder).collect()
    assert [(r["subject"], r["n"]) for r in hardest] == [("Fisica", 3)]
    absent = [(r["subject"], r["student"]) for r in marks.students_absent_from_subject(spark, folder).collect()]
    assert absent == [("Ingles", "Lucia")]
    preview = marks.subject_mark_preview(spark, folder).where("subject = 'Fisica'").orderBy("rank").collect()
    assert [(r["rank"], r["student"]) for r in preview] == [(1, "Lucia"), (2, "Bruno"), (3, "Oriol")]


def test_quarantine_reasons(spark, folder):
    got = {r["value"]: r["reason"] for r in marks.mark_line_quarantine(spark, folder).collect()}
    assert got == {"Teo,x": "mark", "Sin coma": "fields"}


def test_report_has_every_section(spark, folder):
    report = marks.student_marks_report(spark, folder)
    sections = {r["section"] for r in report.collect()}
    assert sections == {
        "preview", "lowest", "mean", "failing", "worst_subject", "high_marks", "absent", "subjects", "marks",
    }
    worst = report.where("section = 'worst_subject'").collect()
    assert [(r["key"], r["value"]) for r in worst] == [("Fisica", "3")]
