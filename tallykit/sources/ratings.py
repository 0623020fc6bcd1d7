"""Rating export lines ``user::movie::rating::epoch_seconds`` to typed ratings.

Two readings are supported:

* loose: fields that are missing or unparsable become null, any decimal
  rating is kept (``parse_ratings_loose``), as the per-movie mean jobs expect;
* strict: a line is valid when it has four parsable fields and the rating is
  a multiple of 0.5 from 0.5 to 5 (``validate_ratings``); other non-blank
  lines get the first failing reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallykit.functions.numbers import parse_decimal, parse_int32, parse_int64
from tallykit.functions.text import field, field_count, is_blank
from tallykit.sources.parsing import parse_once

FIELD_SEPARATOR = "::"

# Quarantine reasons, in the order they are checked.
REASONS = ("fields", "user_id", "movie_id", "rating", "ts", "range")

# Largest |epoch seconds| that a Spark TIMESTAMP (microseconds) can hold.
_MAX_TS_SECONDS = 9_223_372_036_854


def epoch_to_timestamp(seconds: Column) -> Column:
    """UTC timestamp of epoch seconds; null when out of TIMESTAMP range."""
    return F.when(F.abs(seconds) <= F.lit(_MAX_TS_SECONDS), F.timestamp_seconds(seconds))


# Allowed ratings: the multiples of 0.5 from 0.5 to 5.
RATING_VALUES = tuple(i / 2 for i in range(1, 11))


def rating_in_range(rating: Column) -> Column:
    """True for multiples of 0.5 from 0.5 to 5 (one hash-set lookup)."""
    return rating.isin(*RATING_VALUES)


def parse_ratings_loose(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``user_id, movie_id, rating, ts_seconds``; unparsable or missing fields are null."""
    return lines.select("*", *_rating_fields(F.col(value)))


def _rating_fields(v: Column) -> list[Column]:
    return [
        parse_int32(field(v, FIELD_SEPARATOR, 1)).alias("user_id"),
        parse_int32(field(v, FIELD_SEPARATOR, 2)).alias("movie_id"),
        parse_decimal(field(v, FIELD_SEPARATOR, 3)).alias("rating"),
        parse_int64(field(v, FIELD_SEPARATOR, 4)).alias("ts_seconds"),
        field_count(v, FIELD_SEPARATOR).alias("n_fields"),
    ]


def rating_reason() -> Column:
    """First failing reason of a parsed line (null when the line is valid)."""
    return (
        F.when(F.col("n_fields") < 4, F.lit("fields"))
        .when(F.col("user_id").isNull(), F.lit("user_id"))
        .when(F.col("movie_id").isNull(), F.lit("movie_id"))
        .when(F.col("rating").isNull(), F.lit("rating"))
        .when(F.col("ts_seconds").isNull(), F.lit("ts"))
        .when(~rating_in_range(F.col("rating")), F.lit("range"))
    )


def validate_ratings(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse every line and add ``blank`` and ``reason`` (null for valid lines).

    The fields are parsed once per line, since the validity filters that
    follow would otherwise re-run the parse for every condition.
    """
    parsed = parse_once(lines, F.struct(*_rating_fields(F.col(value))))
    return parsed.withColumn("blank", is_blank(F.col(value))).withColumn(
        "reason", rating_reason()
    )


def valid_ratings(lines: DataFrame, value: str = "value") -> DataFrame:
    """Valid lines only, typed: ``user_id, movie_id, rating, ts`` (+ the input columns)."""
    checked = validate_ratings(lines, value)
    return (
        checked.where(F.col("reason").isNull())
        .withColumn("ts", epoch_to_timestamp(F.col("ts_seconds")))
        .drop("blank", "reason", "n_fields")
    )


def quarantined_ratings(lines: DataFrame, value: str = "value") -> DataFrame:
    """Non-blank invalid lines with their first failing ``reason``."""
    checked = validate_ratings(lines, value)
    return checked.where(~F.col("blank") & F.col("reason").isNotNull())
