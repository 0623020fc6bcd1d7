"""Write an intermediate result once to shared storage and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallykit.session import new_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared folder.

    Later steps then neither repeat the work nor depend on the executors
    that did it, and Spark knows the table's size when it plans joins.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
