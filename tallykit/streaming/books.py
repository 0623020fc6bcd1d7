"""Streaming word counts over book lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.functions.text import words
from tallykit.plans.books import BOOK_WORD_RANKING_SQL
from tallykit.sources.store import Store
from tallykit.sources.tables import stream_path, table_path
from tallykit.streaming.common import FILES_PER_BATCH, file_stream, kept_while, run_until_caught_up
from tallykit.streaming.ratings import StreamFolders


def word_counts_store(spark: SparkSession, folders: StreamFolders) -> Store:
    """The result table of the running word counts."""
    return Store(spark, folders.result, "word string, n bigint", ("word",))


def run_word_counts(spark: SparkSession, source: str, schema, folders: StreamFolders, max_files: int | None = FILES_PER_BATCH) -> None:
    """Running occurrences per word, kept in streaming state; changes written per batch."""
    lines = file_stream(spark, source, schema, max_files)
    counts = lines.select(F.explode(words(F.col("value"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    store = word_counts_store(spark, folders)
    run_until_caught_up(counts, folders.checkpoint, kept_while(store.replace), "update")


def word_counts_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Current running word counts (word, n)."""
    return word_counts_store(spark, folders).read()


def streaming_book_word_counts(spark: SparkSession, data_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    """Book lines read as a stream; running totals per word."""
    f = folders or StreamFolders.fresh(spark, "streaming_word_counts")
    schema = spark.read.parquet(table_path(data_dir, "book_lines")).schema
    run_word_counts(spark, stream_path(data_dir, "book_lines"), schema, f)
    return word_counts_table(spark, f)


# Reference SQL (DuckDB): the final counts equal the batch word totals.
STREAMING_BOOK_WORD_COUNTS_SQL = BOOK_WORD_RANKING_SQL
