"""Stored rating tables kept current by merging batches instead of recomputing.

* ``merge_latest_ratings``: upsert of valid ratings keyed by (user, movie),
  the newer rating time winning (ties: the larger line id).
* ``merge_movie_average_batch``: per-movie count and sum of ratings plus the
  files already merged, so a file delivered twice is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.functions.text import field, strip_ws
from tallykit.plans.ratings import (
    LATEST_RATING_PER_USER_MOVIE_SQL,
    MOVIE_SUM_AND_COUNT_SQL,
    rating_lines,
)
from tallykit.plans.sql_parts import RATING_CHECKED_CTE, decimal_sql, strip_sql
from tallykit.session import new_folder
from tallykit.sources.ratings import (
    FIELD_SEPARATOR,
    epoch_to_timestamp,
    parse_ratings_loose,
    valid_ratings,
    validate_ratings,
)
from tallykit.sources.store import Store


# ---------------------------------------------------------------- latest ratings

_LATEST_ROW = ("rating", "ts_seconds", "line_id")


def latest_ratings_store(spark: SparkSession, store: str) -> Store:
    """The store of current ratings at a path."""
    schema = "user_id int, movie_id int, rating double, ts_seconds bigint, line_id bigint"
    return Store(spark, store, schema, ("user_id", "movie_id"))


def merge_latest_ratings(spark: SparkSession, store: str, lines: DataFrame) -> DataFrame:
    """Upsert the valid ratings of ``lines`` into the store; returns the new table.

    Per (user_id, movie_id) the row with the largest (ts, line_id) wins; the
    choice is a ``max_by`` aggregate, partially reduced in every task.
    """
    batch = valid_ratings(lines.select("line_id", "file", "line_no", "value")).select(
        "user_id", "movie_id", *_LATEST_ROW
    )

    def latest(rows: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*_LATEST_ROW), F.struct("ts_seconds", "line_id")).alias("_row")
        return rows.groupBy("user_id", "movie_id").agg(newest).select("user_id", "movie_id", "_row.*")

    latest_ratings_store(spark, store).merge(batch, latest)
    return latest_ratings_table(spark, store)


def latest_ratings_table(spark: SparkSession, store: str) -> DataFrame:
    """The current upsert view: user_id, movie_id, rating, ts (UTC timestamp), line_id."""
    return latest_ratings_store(spark, store).read().select(
        "user_id", "movie_id", "rating", epoch_to_timestamp(F.col("ts_seconds")).alias("ts"), "line_id"
    )


def latest_rating_per_user_movie(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Latest valid rating of every user for every movie, merged into a stored table."""
    target = store or new_folder(spark, "latest_ratings")
    return merge_latest_ratings(spark, target, rating_lines(spark, data_dir))


# ------------------------------------------------------------ per-movie sums

def movie_sums_store(spark: SparkSession, store: str) -> Store:
    """The store of per-movie sums at a path: one row per movie and one per merged file."""
    schema = "kind string, movie_id int, file string, n_ratings bigint, sum_rating double"
    return Store(spark, store, schema, ("kind", "movie_id", "file"))


def merge_movie_average_batch(spark: SparkSession, store: str, lines: DataFrame) -> DataFrame:
    """Merge the lines of files not merged before into the stored per-movie sums.

    Lines are parsed loosely (as for the plain per-movie mean); the store
    keeps, per parsed movie_id (null included), the count and sum of
    non-null ratings, plus one row per merged file.  Files already recorded
    are skipped, so merging a file again changes nothing.
    """
    table = movie_sums_store(spark, store)
    batch = lines.select("file", "value").join(merged_files(spark, store), "file", "left_anti")
    if batch.isEmpty():
        return movie_average_table(spark, store)
    nothing = F.lit(None)
    movies = parse_ratings_loose(batch).select(
        F.lit("movie").alias("kind"), "movie_id", nothing.cast("string").alias("file"),
        F.when(F.col("rating").isNotNull(), 1).otherwise(0).cast("bigint").alias("n_ratings"),
        F.coalesce("rating", F.lit(0.0)).alias("sum_rating"),
    )
    files = batch.select("file").distinct().select(
        F.lit("file").alias("kind"), nothing.cast("int").alias("movie_id"), "file",
        nothing.cast("bigint").alias("n_ratings"), nothing.cast("double").alias("sum_rating"),
    )

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("kind", "movie_id", "file").agg(
            F.sum("n_ratings").alias("n_ratings"), F.sum("sum_rating").alias("sum_rating")
        )

    table.merge(summed(movies).unionByName(files), summed)
    return movie_average_table(spark, store)


def movie_average_table(spark: SparkSession, store: str) -> DataFrame:
    """movie_id, n_ratings, sum_rating, avg_rating (null when no rating): the current sums."""
    return movie_sums_store(spark, store).read().where(F.col("kind") == "movie").select(
        "movie_id", "n_ratings", "sum_rating",
        F.when(F.col("n_ratings") > 0, F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"),
    )


def merged_files(spark: SparkSession, store: str) -> DataFrame:
    """The files merged so far."""
    return movie_sums_store(spark, store).read().where(F.col("kind") == "file").select("file")


def incremental_movie_average_merge(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge every rating file into a stored per-movie sum/count table and return it.

    A second delivery of the same files is merged too, and skipped, as a
    re-sent export would be.
    """
    target = store or new_folder(spark, "movie_sums")
    lines = rating_lines(spark, data_dir)
    merge_movie_average_batch(spark, target, lines)
    return merge_movie_average_batch(spark, target, lines)


# ------------------------------------------------------------ forgotten users

def line_user(value: Column) -> Column:
    """Whose rating line it is: what stands before the first '::', numbers in their shortest form."""
    first = strip_ws(field(value, FIELD_SEPARATOR, 1))
    shortest = F.regexp_replace(first, r"^\+?(-?)0*([0-9]+)(\.0*)?$", "$1$2")
    return F.when(first.rlike(r"^[+-]?(0+(\.0*)?|\.0+)$"), F.lit("0")).otherwise(shortest)


def forget_users(spark: SparkSession, data_dir: str, users: Sequence[int] = (7, 8, 9), parts: int = 64) -> DataFrame:
    """Store valid ratings and rejected lines, then erase the lines of ``users`` from both tables.

    The tables are divided by a hash of the user, so erasing rewrites only the
    parts that can hold one of these users.  New files take the place of the
    old ones, of which no copy stays.  Returns the lines left and where they are.
    """
    lines = validate_ratings(rating_lines(spark, data_dir)).withColumn("user", line_user(F.col("value")))
    lines = lines.withColumn("part", F.pmod(F.xxhash64("user"), F.lit(parts)).cast("int"))
    valid = F.col("reason").isNull()
    typed = lines.where(valid).withColumn("ts", epoch_to_timestamp(F.col("ts_seconds")))
    tables = {
        "ratings": typed.select("line_id", "user", "user_id", "movie_id", "rating", "ts", "part"),
        "quarantine": lines.where(~valid & ~F.col("blank")).select("line_id", "user", "file", "line_no", "value", "reason", "part"),
    }
    names = [str(u) for u in users]
    # Foldable expressions, so Spark opens no other part.
    concerned = [F.pmod(F.xxhash64(F.lit(n)), F.lit(parts)).cast("int") for n in names]
    left = []
    for name, rows in tables.items():
        path = new_folder(spark, name)
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(path)
        stored = spark.read.schema(rows.schema).parquet(path)
        if names:
            others = stored.where(F.col("part").isin(*concerned) & ~F.col("user").isin(*names))
            # A row without a line replaces the files of a part that has no other user.
            emptied = spark.range(1).select(F.explode(F.array(*concerned)).alias("part")).distinct()
            kept = others.unionByName(emptied, allowMissingColumns=True)
            replace = kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            replace.partitionBy("part").parquet(path)
            stored = spark.read.schema(rows.schema).parquet(path)
        left.append(stored.where(F.col("line_id").isNotNull()).select("line_id", F.lit(name).alias("stored_in")))
    return left[0].unionByName(left[1])


# Reference SQL (DuckDB): a merged store equals the answer over the whole table.
LATEST_RATING_PER_USER_MOVIE_STORE_SQL = LATEST_RATING_PER_USER_MOVIE_SQL
INCREMENTAL_MOVIE_AVERAGE_MERGE_SQL = MOVIE_SUM_AND_COUNT_SQL
FORGET_USERS_SQL = RATING_CHECKED_CTE + f"""
SELECT line_id, CASE WHEN reason IS NULL THEN 'ratings' ELSE 'quarantine' END AS stored_in
FROM rating_checked
WHERE NOT blank AND coalesce({decimal_sql(strip_sql("string_split(value, '::')[1]"))} NOT IN (7, 8, 9), true)
"""
