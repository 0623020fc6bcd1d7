"""Film catalogue lines: fields are the double-quoted runs of a line.

This is deliberately not CSV: text outside quotes is skipped (which shifts
later positions) and a doubled quote ends one field and starts the next.
Real CSV files go through ``sources.text.scan_csv_inferred``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.functions.numbers import parse_int32
from tallykit.functions.text import split_items, strip_ws
from tallykit.sources.parsing import parse_once

# A field: a quote, any run of non-quote characters, a quote.
QUOTED_FIELD = r'"([^"]*)"'

# Names of the 14 catalogue fields, in file order.
CATALOGUE_FIELDS = (
    "id", "title", "director", "duration", "colour", "aspect_ratio", "year",
    "age_rating", "country", "language", "budget", "revenue", "url", "genres",
)


def quoted_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``fields`` (ARRAY<STRING>, possibly empty) and ``n_fields``."""
    return df.withColumn(
        "fields", F.regexp_extract_all(F.col(value), F.lit(QUOTED_FIELD), 1)
    ).withColumn("n_fields", F.size("fields"))


def parse_catalogue(df: DataFrame, value: str = "value") -> DataFrame:
    """Quoted fields plus the named columns ``id`` (INT), ``title``, ``director``,
    ``duration`` and ``genres`` (null when the line has too few fields).

    The regex extraction runs once per line (inside a one-element
    generator), however many later filters look at the fields.
    """
    fields = F.regexp_extract_all(F.col(value), F.lit(QUOTED_FIELD), 1)
    extracted = parse_once(df, F.struct(fields.alias("fields")))
    f = F.col("fields")
    return extracted.select(
        "*",
        F.size(f).alias("n_fields"),
        parse_int32(F.get(f, 0)).alias("id"),
        F.get(f, 1).alias("title"),
        F.get(f, 2).alias("director"),
        F.get(f, 3).alias("duration"),
        F.get(f, 13).alias("genres"),
    )


def genre_items(catalogue: DataFrame) -> DataFrame:
    """One row per comma-separated item of ``genres`` (lines with 14+ fields):
    ``pos`` (0-based) and ``genre`` stripped of white space, '' kept."""
    return (
        catalogue.where(F.col("n_fields") >= 14)
        .select("*", F.posexplode(split_items(F.col("genres"))).alias("pos", "_item"))
        .withColumn("genre", strip_ws(F.col("_item")))
        .drop("_item")
    )


def film_genres(catalogue: DataFrame) -> DataFrame:
    """Distinct ``(id, genre)`` films: non-null id, empty genre items dropped."""
    return (
        genre_items(catalogue.where(F.col("id").isNotNull()))
        .where(F.col("genre") != "")
        .select("id", "genre")
        .distinct()
    )


def scan_quoted_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read catalogue text lines and parse their quoted fields (see ``parse_catalogue``)."""
    return parse_catalogue(spark.read.text(path))
