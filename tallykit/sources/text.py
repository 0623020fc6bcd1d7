"""Plain text and CSV scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from tallykit.functions.numbers import parse_decimal
from tallykit.functions.text import field, field_count, strip_ws


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``), blank lines kept."""
    return spark.read.text(path)


def scan_csv_inferred(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file with a header.

    Without a schema the types are inferred, which costs one extra pass over
    the file; pass a schema on large inputs to skip it.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def _typed(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (ByteType, ShortType, IntegerType, LongType)):
        return strip_ws(text).try_cast(data_type)
    if isinstance(data_type, (DoubleType, FloatType)):
        return parse_decimal(text).cast(data_type)
    if isinstance(data_type, StringType):
        return text
    return strip_ws(text).try_cast(data_type)


def parse_delimited(lines: DataFrame, schema: StructType | str, sep: str = "::", value: str = "value") -> DataFrame:
    """Split each line at every ``sep`` into the typed columns of ``schema``.

    Field i of the line feeds column i; extra fields are ignored and missing
    ones are null.  Integer columns take trimmed integer literals in range,
    floating columns trimmed decimal numbers, strings the field as written;
    anything else is null, never an error.  ``n_fields`` is added.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    v = F.col(value)
    cols = [
        F.when(field_count(v, sep) >= i + 1, _typed(field(v, sep, i + 1), f.dataType)).alias(f.name)
        for i, f in enumerate(struct.fields)
    ]
    return lines.select(*cols, field_count(v, sep).alias("n_fields"))


def scan_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = "::") -> DataFrame:
    """Read separated text lines (no header) into typed columns; see ``parse_delimited``."""
    return parse_delimited(scan_text_lines(spark, path), schema, sep)
