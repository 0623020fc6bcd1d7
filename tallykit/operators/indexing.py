"""Gap-free positional numbering and positional zips.

``row_number()`` over a window partitioned by the group would sort a whole
group in one task, and a global ``row_number()`` would sort everything in one
task.  Instead rows are range-partitioned on (group, order), so a large
group is spread over many tasks; each task numbers its own rows; and a small
table of per-(group, task) counts gives every task its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallykit.session import shared_folder

_ROW_BITS = 33  # monotonically_increasing_id(): task id above bit 33, row below


def dense_index(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    name: str = "index",
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``partition_by`` group in ``order_by`` order.

    ``order_by`` must be unique within a group.  The range-partitioned rows
    are checkpointed into the shared checkpoint folder, so the numbering is
    fixed once even if tasks are retried or executors are lost.
    """
    spark = df.sparkSession
    shared_folder(spark)
    keys = [*partition_by, *order_by]
    slices = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(slices, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_slice", F.shiftright(F.col("_rid"), _ROW_BITS))
    )
    counts = ranged.groupBy(*partition_by, "_slice").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    if partition_by:
        before = Window.partitionBy(*partition_by).orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
    offsets = counts.select(
        *partition_by,
        "_slice",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    return (
        ranged.join(offsets, [*partition_by, "_slice"])
        .withColumn(name, F.col("_offset") + F.col("_rid") - F.col("_first"))
        .drop("_rid", "_slice", "_first", "_offset")
    )


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    order_by: str,
    partition_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` within each group.

    Like Python's ``zip``: it stops at the shorter side and never pads with
    nulls.  Both sides are numbered by ``order_by`` and joined on (group, i).
    """
    li = dense_index(left, [order_by], partition_by, name)
    ri = dense_index(right, [order_by], partition_by, name)
    return li.join(ri, [*partition_by, name], "inner")


def running_sum(
    df: DataFrame,
    value: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    name: str = "running",
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows up to and including each row.

    Rows are summed within each ``partition_by`` group in ``order_by`` order
    (unique within a group).  As in ``dense_index``, rows are range-partitioned
    and checkpointed, each task sums its own slice, and slice totals from a
    small table give each slice its starting offset, so a group holding a
    large share of the rows is summed by many tasks.
    """
    spark = df.sparkSession
    shared_folder(spark)
    keys = [*partition_by, *order_by]
    slices = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(slices, *keys)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy(*partition_by, "_slice").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*partition_by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    if not partition_by:
        before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *partition_by, "_slice", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")
    )
    upto = Window.partitionBy(*partition_by, "_slice").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_local", F.sum(value).over(upto))
    return (
        local.join(offsets, [*partition_by, "_slice"])
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_slice", "_offset", "_local")
    )
