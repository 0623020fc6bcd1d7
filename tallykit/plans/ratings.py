"""Rating jobs: per-movie and per-user statistics over rating export lines.

Input is the ``rating_lines`` table (one row per line of a rating export
file, ``user::movie::rating::epoch_seconds``).  Every job parses the lines
with column expressions and aggregates with Spark's two-phase hash
aggregation, so a movie or user holding a large share of the lines is
pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tallykit.functions.dates import SECONDS_PER_DAY, utc_date
from tallykit.operators.aggregates import mean_above, mean_by_key
from tallykit.operators.ranking import top_k_per_group
from tallykit.plans.sql_parts import RATING_CHECKED_CTE
from tallykit.session import new_folder
from tallykit.sources.ratings import (
    REASONS,
    epoch_to_timestamp,
    validate_ratings,
    parse_ratings_loose,
    quarantined_ratings,
    valid_ratings,
)
from tallykit.sources.sinks import read_csv_output, sink_csv
from tallykit.sources.tables import read_table
from tallykit.sources.text import scan_text_lines

MOVIE_AVERAGE_SCHEMA = StructType(
    [StructField("movie_id", IntegerType()), StructField("avg_rating", DoubleType())]
)

#: Epoch seconds of the years 1 to 9999.
_CALENDAR_SECONDS = (-62_135_596_800, 253_402_300_799)


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating_lines table: line_id, file, line_no, value."""
    return read_table(spark, data_dir, "rating_lines")


def movie_means(lines: DataFrame) -> DataFrame:
    """Mean of the non-null parsed ratings per parsed movie_id (null id included).

    Every line counts, repeated and out-of-range ones too, as in a plain
    average over the export.
    """
    return mean_by_key(parse_ratings_loose(lines.select("value")), "movie_id", "rating", "avg_rating")


def movie_average_ratings_from_text(
    spark: SparkSession, text_path: str, output: str | None = None
) -> DataFrame:
    """Same job over raw text export files: read, parse, average, write CSV."""
    out = output or new_folder(spark, "movie_average_ratings")
    sink_csv(movie_means(scan_text_lines(spark, text_path)), out)
    return read_csv_output(spark, out, MOVIE_AVERAGE_SCHEMA)


def movie_average_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mean rating of every movie, written as a CSV folder with a header.

    Unparsable fields are null; the folder is replaced if it exists.  The
    returned DataFrame reads the written folder back.
    """
    out = output or new_folder(spark, "movie_average_ratings")
    sink_csv(movie_means(rating_lines(spark, data_dir)), out)
    return read_csv_output(spark, out, MOVIE_AVERAGE_SCHEMA)


def movies_rated_above_three(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 3.0,
    preview: int = 10,
) -> DataFrame:
    """Movies whose mean rating is strictly above ``threshold`` (no minimum votes).

    Writes the result as a CSV folder (replacing earlier output), prints the
    first ``preview`` rows of the written result, and returns it.
    """
    return _saved_above(rating_lines(spark, data_dir), output, threshold, preview)


def movies_rated_above_three_from_text(
    spark: SparkSession, text_path: str, output: str | None = None, threshold: float = 3.0, preview: int = 10
) -> DataFrame:
    """Same job over raw text export files."""
    return _saved_above(scan_text_lines(spark, text_path), output, threshold, preview)


def _saved_above(lines: DataFrame, output: str | None, threshold: float, preview: int) -> DataFrame:
    spark = lines.sparkSession
    out = output or new_folder(spark, "movies_rated_above_three")
    above = mean_above(parse_ratings_loose(lines.select("value")), "movie_id", "rating", threshold, "avg_rating")
    sink_csv(above, out)
    result = read_csv_output(spark, out, MOVIE_AVERAGE_SCHEMA)
    if preview:
        result.show(preview)
    return result


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line typed; missing or unparsable fields are null; ts is a UTC timestamp."""
    parsed = parse_ratings_loose(rating_lines(spark, data_dir).select("line_id", "value"))
    return parsed.select(
        "line_id", "user_id", "movie_id", "rating",
        epoch_to_timestamp(F.col("ts_seconds")).alias("ts"),
    )


def valid_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines with ``line_id, file, user_id, movie_id, rating, ts_seconds, ts``."""
    return valid_ratings(
        rating_lines(spark, data_dir).select("line_id", "file", "line_no", "value")
    )


def rating_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank invalid lines with the first reason: fields, user_id, movie_id, rating, ts, range."""
    bad = quarantined_ratings(rating_lines(spark, data_dir))
    return bad.select("line_id", "file", "line_no", "value", "reason")


def valid_ratings_with_quarantine(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Valid typed ratings; rejected non-blank lines are written to a quarantine table.

    The quarantine (Parquet: line_id, file, line_no, value, reason) is
    written first; the valid rows are returned lazily.
    """
    out = quarantine or new_folder(spark, "rating_quarantine")
    rating_line_quarantine(spark, data_dir).write.mode("errorifexists").parquet(out)
    return valid_rating_rows(spark, data_dir).select(
        "line_id", "user_id", "movie_id", "rating", "ts"
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: count, mean, lowest and highest of its valid ratings."""
    return valid_rating_rows(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def user_average_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: number of valid ratings and their mean."""
    return valid_rating_rows(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and rating value, the number of valid lines."""
    return (
        valid_rating_rows(spark, data_dir)
        .groupBy("movie_id", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def deduplicated_movie_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per movie after collapsing lines whose four parsed fields are equal.

    The distinct step is keyed by all four fields, so it spreads evenly even
    when one movie dominates.
    """
    distinct = (
        valid_rating_rows(spark, data_dir)
        .select("user_id", "movie_id", "rating", "ts_seconds")
        .distinct()
    )
    return distinct.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def approx_distinct_users_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per movie, counted exactly.

    A sketch small enough to keep per movie misses a 5% bound for some movies;
    distinct (movie, user) pairs spread evenly, however popular one movie is.
    """
    pairs = valid_rating_rows(spark, data_dir).select("movie_id", "user_id").distinct()
    return pairs.groupBy("movie_id").agg(F.count(F.lit(1)).cast("double").alias("n_users"))


def approx_median_rating_per_movie(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median rating per movie; rank error at most n / ``accuracy``."""
    return valid_rating_rows(spark, data_dir).groupBy("movie_id").agg(
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating")
    )


def movie_rating_trend_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and UTC calendar year of rating time: valid ratings and their mean."""
    valid = valid_rating_rows(spark, data_dir)
    return valid.groupBy("movie_id", F.year(utc_date(F.col("ts"))).alias("year")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def rating_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, blank lines, valid lines and rejected lines by reason.

    One pass and one aggregation keyed by file; useful to spot a bad export
    before its ratings reach the statistics.
    """
    checked = validate_ratings(rating_lines(spark, data_dir).select("file", "value"))
    rejected = ~F.col("blank") & F.col("reason").isNotNull()
    per_reason = [
        F.count_if(rejected & (F.col("reason") == r)).cast("bigint").alias(f"n_{r}") for r in REASONS
    ]
    return checked.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("blank")).cast("bigint").alias("n_blank"),
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("n_valid"),
        *per_reason,
    )


def weekly_movie_chart(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """The most rated movies of every week, with last week's place and the weeks on the chart so far.

    Lines whose parsed fields are all equal count once.  Weeks start on
    Monday, UTC, and are named by that day.  Only the charts themselves, a
    few rows a week, are followed from week to week.
    """
    day = F.floor(F.col("ts_seconds") / SECONDS_PER_DAY)
    counted = (
        valid_rating_rows(spark, data_dir)
        .where(F.col("ts_seconds").between(*_CALENDAR_SECONDS))
        .select("user_id", "movie_id", "rating", "ts_seconds")
        .distinct()
        .groupBy((day - F.pmod(day + 3, F.lit(7))).cast("int").alias("_monday"), "movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )
    chart = top_k_per_group(counted, ["_monday"], [F.desc("n_ratings"), F.asc("movie_id")], places)
    so_far = Window.partitionBy("movie_id").orderBy("_monday")
    last_week = F.lag("_monday").over(so_far) == F.col("_monday") - 7
    return chart.select(
        F.date_from_unix_date("_monday").alias("week"),
        "rank",
        "movie_id",
        "n_ratings",
        F.when(last_week, F.lag("rank").over(so_far)).alias("previous_rank"),
        F.row_number().over(so_far).cast("int").alias("weeks_on_chart"),
    )


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who began rating in a month, how many still rate one, two and more months later.

    Users are reduced to the months they are active in before anything is
    compared, so a very active user is at most one row a month.
    """
    day = F.date_from_unix_date(F.floor(F.col("ts_seconds") / SECONDS_PER_DAY).cast("int"))
    active = (
        valid_rating_rows(spark, data_dir)
        .where(F.col("ts_seconds").between(*_CALENDAR_SECONDS))
        .select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("_month"))
        .distinct()
    )
    began = F.min("_month").over(Window.partitionBy("user_id"))
    counts = (
        active.select(began.alias("_began"), (F.col("_month") - began).alias("months_after"))
        .groupBy("_began", "months_after")
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    everyone = F.max(F.when(F.col("months_after") == 0, F.col("n_active"))).over(Window.partitionBy("_began"))
    return counts.withColumn("n_users", everyone).select(
        F.make_date(F.floor(F.col("_began") / 12).cast("int"), F.col("_began") % 12 + 1, F.lit(1)).alias("cohort"),
        "months_after",
        "n_users",
        "n_active",
        (F.col("n_active") / F.col("n_users")).alias("retention"),
    )


# Reference SQL (DuckDB) of the jobs above.
MOVIE_AVERAGE_RATINGS_SQL = RATING_CHECKED_CTE + """
SELECT movie_id, avg(rating) AS avg_rating FROM rating_checked GROUP BY movie_id
"""

MOVIES_RATED_ABOVE_THREE_SQL = RATING_CHECKED_CTE + """
SELECT movie_id, avg(rating) AS avg_rating FROM rating_checked
GROUP BY movie_id HAVING avg(rating) > 3
"""

PARSE_RATING_LINES_SQL = RATING_CHECKED_CTE + """
SELECT line_id, user_id, movie_id, rating, make_timestamp(ts_seconds * 1000000) AS ts
FROM rating_checked
"""

RATING_LINE_QUARANTINE_SQL = RATING_CHECKED_CTE + """
SELECT line_id, file, line_no, value, reason FROM rating_checked
WHERE NOT blank AND reason IS NOT NULL
"""

VALID_RATINGS_SQL = RATING_CHECKED_CTE + """
SELECT line_id, user_id, movie_id, rating, ts FROM valid_ratings
"""

MOVIE_RATING_STATS_SQL = RATING_CHECKED_CTE + """
SELECT movie_id, count(*)::BIGINT AS n_ratings, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM valid_ratings GROUP BY movie_id
"""

USER_AVERAGE_RATINGS_SQL = RATING_CHECKED_CTE + """
SELECT user_id, count(*)::BIGINT AS n_ratings, avg(rating) AS avg_rating
FROM valid_ratings GROUP BY user_id
"""

MOVIE_RATING_HISTOGRAM_SQL = RATING_CHECKED_CTE + """
SELECT movie_id, rating, count(*)::BIGINT AS n FROM valid_ratings GROUP BY movie_id, rating
"""

DEDUPLICATED_MOVIE_AVERAGES_SQL = RATING_CHECKED_CTE + """
SELECT movie_id, count(*)::BIGINT AS n_ratings, avg(rating) AS avg_rating
FROM (SELECT DISTINCT user_id, movie_id, rating, ts_seconds FROM valid_ratings)
GROUP BY movie_id
"""

LATEST_RATING_PER_USER_MOVIE_SQL = RATING_CHECKED_CTE + """
SELECT user_id, movie_id, rating, ts, line_id FROM valid_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts_seconds DESC, line_id DESC) = 1
"""

MOVIE_SUM_AND_COUNT_SQL = RATING_CHECKED_CTE + """
SELECT movie_id, count(rating)::BIGINT AS n_ratings, coalesce(sum(rating), 0) AS sum_rating,
       avg(rating) AS avg_rating
FROM rating_checked GROUP BY movie_id
"""

DAILY_RATING_COUNTS_SQL = RATING_CHECKED_CTE + """
SELECT CAST(ts AS DATE) AS day, count(*)::BIGINT AS n_ratings, avg(rating) AS avg_rating
FROM valid_ratings GROUP BY 1
"""

RATING_FILE_AUDIT_SQL = RATING_CHECKED_CTE + """
SELECT file, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE blank)::BIGINT AS n_blank,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_valid,
       count(*) FILTER (WHERE NOT blank AND reason = 'fields')::BIGINT AS n_fields,
       count(*) FILTER (WHERE NOT blank AND reason = 'user_id')::BIGINT AS n_user_id,
       count(*) FILTER (WHERE NOT blank AND reason = 'movie_id')::BIGINT AS n_movie_id,
       count(*) FILTER (WHERE NOT blank AND reason = 'rating')::BIGINT AS n_rating,
       count(*) FILTER (WHERE NOT blank AND reason = 'ts')::BIGINT AS n_ts,
       count(*) FILTER (WHERE NOT blank AND reason = 'range')::BIGINT AS n_range
FROM rating_checked GROUP BY file
"""

MOVIE_RATING_TREND_PER_YEAR_SQL = RATING_CHECKED_CTE + """
SELECT movie_id, year(ts)::INTEGER AS year, count(*)::BIGINT AS n_ratings, avg(rating) AS avg_rating
FROM valid_ratings GROUP BY 1, 2
"""
WEEKLY_MOVIE_CHART_SQL = RATING_CHECKED_CTE.rstrip() + """, counted AS (
  SELECT date_trunc('week', ts)::DATE AS week, movie_id, count(*)::BIGINT AS n_ratings
  FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM valid_ratings WHERE year(ts) BETWEEN 1 AND 9999)
  GROUP BY 1, 2
), chart AS (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY n_ratings DESC, movie_id)::INTEGER AS rank
  FROM counted QUALIFY rank <= 10
)
SELECT c.week, c.rank, c.movie_id, c.n_ratings, p.rank AS previous_rank,
       (SELECT count(*) FROM chart e WHERE e.movie_id = c.movie_id AND e.week <= c.week)::INTEGER AS weeks_on_chart
FROM chart c LEFT JOIN chart p ON p.movie_id = c.movie_id AND p.week = c.week - 7
"""
USER_RETENTION_COHORTS_SQL = RATING_CHECKED_CTE.rstrip() + """, active AS (
  SELECT DISTINCT user_id, date_trunc('month', ts)::DATE AS month
  FROM valid_ratings WHERE year(ts) BETWEEN 1 AND 9999
), since AS (
  SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort FROM active
)
SELECT s.cohort, date_diff('month', s.cohort, s.month)::INTEGER AS months_after, any_value(c.n_users) AS n_users,
       count(*) AS n_active, count(*) / any_value(c.n_users) AS retention
FROM since s JOIN (SELECT cohort, count(DISTINCT user_id) AS n_users FROM since GROUP BY cohort) c USING (cohort)
GROUP BY s.cohort, s.month
"""
