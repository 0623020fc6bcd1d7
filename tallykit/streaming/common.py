"""Running a stream to completion, and appending its batches exactly once.

Results that change are kept in stores (``tallykit.sources.store``): every batch
replaces the rows it changes, and replaying one after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Files read per micro-batch by default: a backlog is worked off in bounded
# batches (``availableNow`` honours the limit) instead of one huge batch.
FILES_PER_BATCH = 100


def file_stream(
    spark: SparkSession, source: str, schema: StructType, max_files: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Parquet files under ``source`` (a folder or glob) as a stream, ``max_files`` per batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


#: Partition column that tells micro-batches apart in a stored table.
BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as its own partition of the table at ``path``.

    Dynamic partition overwrite replaces only that partition, so a batch that
    is replayed after a failure is written exactly once.
    """
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process everything available now in micro-batches, then stop.

    Called again later (a restart), it resumes from the checkpoint.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def kept_while(handle: Callable[[DataFrame], None]) -> Callable[[DataFrame, int], None]:
    """A batch handler that may read its batch several times without computing it again."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(batch)
        finally:
            batch.unpersist()

    return run
