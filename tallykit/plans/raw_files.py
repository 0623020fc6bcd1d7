"""All analyses that start from raw files, run together, each saving its result in a folder of its own.

Ratings, marks, books and the film catalogue are UTF-8 text files, the weather
feed is a CSV file with a header; a folder of such files does as well.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallykit.operators.filters import filter_min_vowels
from tallykit.plans import books, marks, ratings, weather
from tallykit.sources.catalogue import scan_quoted_fields
from tallykit.sources.sinks import read_csv_output, sink_csv


def _csv(spark: SparkSession, result: DataFrame, output: str) -> DataFrame:
    sink_csv(result, output, mode="errorifexists")
    return read_csv_output(spark, output, result.schema)


def day_counts(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Hot, cold and mild days of a weather CSV file."""
    return _csv(spark, weather.hot_cold_mild_from_csv(spark, path, "temperature_max_c"), output)


def vowel_titles(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Titles with four vowels or more in a catalogue file."""
    films = scan_quoted_fields(spark, path).where("n_fields >= 2")
    return _csv(spark, filter_min_vowels(films, "title", 4).select("title"), output)


class Analysis(NamedTuple):
    """Which kind of input an analysis reads, and how it runs: (spark, input, output folder)."""

    reads: str
    run: Callable[[SparkSession, str | Mapping[str, str], str], DataFrame]


ANALYSES = {
    "movie_average_ratings": Analysis("ratings", ratings.movie_average_ratings_from_text),
    "movies_rated_above_three": Analysis("ratings", ratings.movies_rated_above_three_from_text),
    "hot_cold_mild_day_counts": Analysis("weather", day_counts),
    "marks_report_from_files": Analysis("marks", marks.marks_report_from_files),
    "book_ranking_from_text_files": Analysis(
        "books", lambda spark, path, output: books.book_ranking_from_text(spark, path, output=output)
    ),
    "titles_with_four_vowels": Analysis("catalogue", vowel_titles),
}


def run_on_files(
    spark: SparkSession, inputs: Mapping[str, str | Mapping[str, str]], output: str, analyses: Sequence[str] = ()
) -> DataFrame:
    """Run the named analyses, or all that have an input, and report (analysis, n_rows).

    ``inputs`` maps ratings, weather, books and catalogue to a path, and marks to
    a path for each subject.  The report is saved beside the results, in ``report``.
    """
    chosen = analyses or [name for name, a in ANALYSES.items() if a.reads in inputs]
    for name in chosen:
        if name not in ANALYSES:
            raise ValueError(f"unknown analysis {name!r}; there are {', '.join(ANALYSES)}")
        if ANALYSES[name].reads not in inputs:
            raise ValueError(f"{name} needs the input {ANALYSES[name].reads!r}")
    counts = [
        (name, ANALYSES[name].run(spark, inputs[ANALYSES[name].reads], f"{output.rstrip('/')}/{name}").count())
        for name in dict.fromkeys(chosen)
    ]
    report = spark.createDataFrame(counts, "analysis string, n_rows bigint")
    return _csv(spark, report.coalesce(1), f"{output.rstrip('/')}/report")
