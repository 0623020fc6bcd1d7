"""File sinks: CSV folders (replaced) and text folders (never overwritten)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def sink_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV folder with a header, replacing any earlier output by default."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_csv_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a folder written by ``sink_csv`` with its known schema."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS).option("multiLine", True).csv(path)


def text_line(*cols: Column | str, sep: str = "::") -> Column:
    """Join fields into one line; a null field is written as an empty field."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    if len(parts) == 1:
        return parts[0]
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit(sep), p)
    return out


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether something exists at ``path``, in any file system Spark can read."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def sink_text(df: DataFrame, path: str, *cols: str, sep: str = "::", mode: str = "errorifexists") -> None:
    """Write one line per row (fields joined by ``sep``); a line break inside a field becomes a space.

    By default the write fails when the folder exists, so an earlier result is
    never silently replaced.  Rows keep their partition order, so a sorted
    DataFrame is written in order across part files.
    """
    columns = cols or tuple(df.columns)
    line = F.regexp_replace(text_line(*columns, sep=sep), r"\r\n|\r|\n", " ")
    df.select(line.alias("value")).write.mode(mode).text(path)
