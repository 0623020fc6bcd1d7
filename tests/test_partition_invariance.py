"""Results do not depend on how the tables are split into files and tasks."""

from __future__ import annotations

import os
import tempfile

import pytest

from tallykit.plans import books, glossary, marks, names, numbers

TABLES = ("mark_lines", "name_lists", "word_lists", "book_lines", "number_bag")


@pytest.fixture(scope="module")
def resplit(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tallykit-resplit-")
    for t in TABLES:
        spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).repartition(7).write.parquet(
            os.path.join(folder, f"{t}.parquet")
        )
    return folder


JOBS = [
    marks.marks_per_student, marks.subject_mark_preview, names.names_by_initial,
    names.sample_five_distinct_names, names.sample_half_names_with_replacement,
    glossary.zip_glossary_lists, books.top_words_per_book, numbers.batch_gcd,
]


def rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_after_resplitting(spark, sf001, resplit, job):
    assert rows(job(spark, sf001)) == rows(job(spark, resplit))
