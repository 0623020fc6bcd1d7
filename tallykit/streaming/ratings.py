"""Streaming rating jobs: running per-movie means, exactly-once ingest, daily counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.functions.dates import utc_date
from tallykit.plans.ratings import DAILY_RATING_COUNTS_SQL, MOVIE_SUM_AND_COUNT_SQL, VALID_RATINGS_SQL
from tallykit.session import new_folder
from tallykit.sources.ratings import epoch_to_timestamp, parse_ratings_loose, valid_ratings, validate_ratings
from tallykit.sources.store import Store, read_parquet
from tallykit.sources.tables import stream_path, table_path
from tallykit.streaming.common import (
    BATCH_COLUMN, FILES_PER_BATCH, file_stream, kept_while, run_until_caught_up, write_batch,
)

# How late, in rating time, a line may arrive and still be counted.
LATENESS = "90 days"


@dataclass(frozen=True)
class StreamFolders:
    """Checkpoint and output folders of one streaming job."""

    checkpoint: str
    result: str
    quarantine: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, name: str, with_quarantine: bool = False) -> StreamFolders:
        base = new_folder(spark, name)
        return cls(f"{base}/checkpoint", f"{base}/result", f"{base}/quarantine" if with_quarantine else None)


def _schema(spark: SparkSession, data_dir: str):
    return spark.read.parquet(table_path(data_dir, "rating_lines")).schema


# ---------------------------------------------------------------- movie means

def movie_averages_store(spark: SparkSession, folders: StreamFolders) -> Store:
    """The result table of the running means."""
    return Store(spark, folders.result, "movie_id int, n_ratings bigint, avg_rating double", ("movie_id",))


def run_movie_averages(spark: SparkSession, source: str, schema, folders: StreamFolders, max_files: int | None = FILES_PER_BATCH) -> None:
    """Keep per-movie rating count and mean in streaming state; store the changed means per batch."""
    lines = file_stream(spark, source, schema, max_files)
    sums = parse_ratings_loose(lines.select("value")).groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    store = movie_averages_store(spark, folders)
    run_until_caught_up(sums, folders.checkpoint, kept_while(store.replace), "update")


def movie_averages_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """movie_id, n_ratings (non-null ratings), avg_rating: the current means."""
    return movie_averages_store(spark, folders).read()


def streaming_movie_averages(spark: SparkSession, data_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    """Read the rating lines as a stream and keep every movie's mean rating current."""
    f = folders or StreamFolders.fresh(spark, "streaming_movie_averages")
    run_movie_averages(spark, stream_path(data_dir, "rating_lines"), _schema(spark, data_dir), f)
    return movie_averages_table(spark, f)


# ---------------------------------------------------------------- exactly-once ingest

def run_rating_ingest(spark: SparkSession, source: str, schema, folders: StreamFolders, max_files: int | None = FILES_PER_BATCH) -> None:
    """Append valid typed ratings and quarantined lines, each batch exactly once."""
    lines = file_stream(spark, source, schema, max_files).select("line_id", "file", "line_no", "value")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_ratings(batch).persist()
        good = checked.where(F.col("reason").isNull()).withColumn("ts", epoch_to_timestamp(F.col("ts_seconds")))
        write_batch(good.select("line_id", "user_id", "movie_id", "rating", "ts"), folders.result, batch_id)
        bad = checked.where(~F.col("blank") & F.col("reason").isNotNull())
        write_batch(bad.select("line_id", "file", "line_no", "value", "reason"), folders.quarantine, batch_id)
        checked.unpersist()

    run_until_caught_up(lines, folders.checkpoint, handle)


def ingested_ratings(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The typed ratings written by the ingest stream."""
    schema = "line_id bigint, user_id int, movie_id int, rating double, ts timestamp"
    return read_parquet(spark, schema, folders.result).drop(BATCH_COLUMN)


def ingested_quarantine(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The rejected non-blank lines written by the ingest stream, with reasons."""
    schema = "line_id bigint, file string, line_no bigint, value string, reason string"
    return read_parquet(spark, schema, folders.quarantine).drop(BATCH_COLUMN)


def restartable_rating_ingest(spark: SparkSession, data_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    """Stream rating lines into a typed ratings table and a quarantine, exactly once."""
    f = folders or StreamFolders.fresh(spark, "rating_ingest", with_quarantine=True)
    run_rating_ingest(spark, stream_path(data_dir, "rating_lines"), _schema(spark, data_dir), f)
    return ingested_ratings(spark, f)


# ---------------------------------------------------------------- daily counts

def daily_counts_store(spark: SparkSession, folders: StreamFolders) -> Store:
    """The result table of the daily counts."""
    return Store(spark, folders.result, "day date, n_ratings bigint, avg_rating double", ("day",))


def run_daily_rating_counts(spark: SparkSession, source: str, schema, folders: StreamFolders, max_files: int | None = FILES_PER_BATCH) -> None:
    """Per UTC day of rating time: count and mean of valid ratings.

    The watermark lets lines arrive up to ``LATENESS`` late and lets Spark drop
    the state of days that can no longer change.
    """
    lines = file_stream(spark, source, schema, max_files).select("line_id", "file", "line_no", "value")
    rated = valid_ratings(lines).withWatermark("ts", LATENESS)
    daily = rated.groupBy(F.window("ts", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    days = daily.select(
        utc_date(F.col("w.start")).alias("day"),
        "n_ratings", "avg_rating",
    )
    store = daily_counts_store(spark, folders)
    run_until_caught_up(days, folders.checkpoint, kept_while(store.replace), "update")


def daily_rating_counts_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Current per-day valid rating counts and means."""
    return daily_counts_store(spark, folders).read()


def streaming_daily_rating_counts(spark: SparkSession, data_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    """Valid ratings per calendar day of rating time, from a stream with late lines."""
    f = folders or StreamFolders.fresh(spark, "daily_rating_counts")
    run_daily_rating_counts(spark, stream_path(data_dir, "rating_lines"), _schema(spark, data_dir), f)
    return daily_rating_counts_table(spark, f)


# Reference SQL (DuckDB): the final results equal the batch answers.

STREAMING_MOVIE_AVERAGES_SQL = MOVIE_SUM_AND_COUNT_SQL.replace(
    "coalesce(sum(rating), 0) AS sum_rating,", ""
)
RESTARTABLE_RATING_INGEST_SQL = VALID_RATINGS_SQL
STREAMING_DAILY_RATING_COUNTS_SQL = DAILY_RATING_COUNTS_SQL
