"""Subject mark files: lines ``name,mark``, each file belonging to one subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.functions.numbers import parse_decimal
from tallykit.functions.text import field, is_blank, strip_ws
from tallykit.sources.parsing import parse_once


def check_mark_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Drop blank lines; add ``student``, ``score`` and ``reason``.

    A line splits at every comma; the student is the stripped first field
    (case and inner spaces kept), the score the second field as a decimal
    number; later fields are ignored.  ``reason`` is 'fields' for a line
    without a comma, 'mark' for a score that is not a number, else null.
    A decimal comma ('6,5') therefore reads as score 6.
    """
    v = F.col(value)
    parsed = F.struct(
        strip_ws(field(v, ",", 1)).alias("student"), parse_decimal(field(v, ",", 2)).alias("score")
    )
    return parse_once(lines.where(~is_blank(v)), parsed).withColumn(
        "reason",
        F.when(~v.contains(","), F.lit("fields")).when(F.col("score").isNull(), F.lit("mark")),
    )


def parse_marks(lines: DataFrame, value: str = "value") -> DataFrame:
    """Valid marks only, with every input column plus ``student`` and ``score``."""
    return check_mark_lines(lines, value).where(F.col("reason").isNull()).drop("reason")


def mark_quarantine(lines: DataFrame, value: str = "value") -> DataFrame:
    """Non-blank lines that cannot be read as name and mark, with ``reason``."""
    return (
        check_mark_lines(lines, value)
        .where(F.col("reason").isNotNull())
        .drop("student", "score")
    )


def scan_subject_files(spark: SparkSession, paths_by_subject: dict[str, str]) -> DataFrame:
    """Read one text file (or folder) per subject into mark lines labelled with it.

    Columns: subject, file, line_no (order of the line within the read,
    increasing through each file), value.  The subjects are unioned, so each
    file is read by its own scan and no rows move between tasks.
    """
    parts = []
    for subject, path in paths_by_subject.items():
        lines = spark.read.text(path).select(
            F.lit(subject).alias("subject"),
            F.col("_metadata.file_path").alias("file"),
            F.monotonically_increasing_id().alias("line_no"),
            "value",
        )
        parts.append(lines)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
