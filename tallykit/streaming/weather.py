"""Streaming weather jobs: per-station band counts and the current record per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.operators.bands import band
from tallykit.plans.weather import (
    LATEST_WEATHER_PER_STATION_DAY_SQL,
    STATION_BAND_COUNTS_SQL,
    latest_per_station_day,
)
from tallykit.sources.store import Store
from tallykit.sources.tables import stream_path, table_path
from tallykit.streaming.common import FILES_PER_BATCH, file_stream, kept_while, run_until_caught_up
from tallykit.streaming.ratings import StreamFolders


def _schema(spark: SparkSession, data_dir: str):
    return spark.read.parquet(table_path(data_dir, "weather_daily")).schema


def band_counts_store(spark: SparkSession, folders: StreamFolders) -> Store:
    """The result table of the band counts."""
    return Store(spark, folders.result, "station string, day_category string, count bigint", ("station", "day_category"))


def run_band_counts(spark: SparkSession, source: str, schema, folders: StreamFolders, max_files: int | None = FILES_PER_BATCH) -> None:
    """Running rows per (station, band), kept in streaming state."""
    feed = file_stream(spark, source, schema, max_files)
    counts = feed.groupBy("station", band(F.col("temperature_max_c")).alias("day_category")).agg(
        F.count(F.lit(1)).alias("count")
    )
    store = band_counts_store(spark, folders)
    run_until_caught_up(counts, folders.checkpoint, kept_while(store.replace), "update")


def band_counts_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Current per-station band counts."""
    return band_counts_store(spark, folders).read()


def streaming_weather_band_counts(spark: SparkSession, data_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    """Per-station hot, cold and mild row counts from the feed read as a stream."""
    f = folders or StreamFolders.fresh(spark, "streaming_band_counts")
    run_band_counts(spark, stream_path(data_dir, "weather_daily"), _schema(spark, data_dir), f)
    return band_counts_table(spark, f)


def latest_weather_store(spark: SparkSession, folders: StreamFolders) -> Store:
    """The stored table with one row per station and day."""
    schema = (
        "station string, obs_date date, weather_code int, temperature_max_c double, temperature_min_c double,"
        " precipitation_mm double, wind_speed_max_kmh double, loaded_at timestamp"
    )
    return Store(spark, folders.result, schema, ("station", "obs_date"))


def run_latest_weather(spark: SparkSession, source: str, schema, folders: StreamFolders, max_files: int | None = FILES_PER_BATCH) -> None:
    """Upsert each batch's rows into the stored table, the latest ``loaded_at`` winning.

    Late corrections win whenever they arrive, and the stream itself keeps no
    state that grows with the number of days.
    """
    feed = file_stream(spark, source, schema, max_files)
    store = latest_weather_store(spark, folders)
    run_until_caught_up(feed, folders.checkpoint, kept_while(lambda df: store.merge(df, latest_per_station_day)))


def latest_weather_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Current record of every station and day."""
    return latest_weather_store(spark, folders).read()


def streaming_latest_weather_per_station_day(spark: SparkSession, data_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    """Current weather record of every station and day, from the feed read as a stream."""
    f = folders or StreamFolders.fresh(spark, "streaming_latest_weather")
    run_latest_weather(spark, stream_path(data_dir, "weather_daily"), _schema(spark, data_dir), f)
    return latest_weather_table(spark, f)


# Reference SQL (DuckDB): the final results equal the batch answers.
STREAMING_WEATHER_BAND_COUNTS_SQL = STATION_BAND_COUNTS_SQL
STREAMING_LATEST_WEATHER_PER_STATION_DAY_SQL = LATEST_WEATHER_PER_STATION_DAY_SQL
