"""Write small hand-built tables into a folder laid out like a data folder."""

from __future__ import annotations

import os
import tempfile


def table_folder(spark, parts: int = 1, **tables) -> str:
    """Write each (rows, ddl) pair as <folder>/<name>.parquet in ``parts`` files; return the folder."""
    folder = tempfile.mkdtemp(prefix="tallykit-tables-")
    for name, (rows, ddl) in tables.items():
        df = spark.createDataFrame(rows, ddl)
        df = df.coalesce(1) if parts == 1 else df.repartition(parts)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


RATING_DDL = "line_id bigint, file string, line_no bigint, value string"
MARK_DDL = "line_id bigint, subject string, file string, line_no bigint, value string"


def rating_rows(values, file="r-0.dat", start=1):
    return [(start + i, file, i + 1, v) for i, v in enumerate(values)]


def mark_rows(subject_lines):
    """subject_lines: {subject: [line, ...]} -> mark_lines rows, one file per subject."""
    rows, n = [], 0
    for subject, lines in subject_lines.items():
        for i, v in enumerate(lines):
            n += 1
            rows.append((n, subject, f"notas_{subject.lower()}.txt", i + 1, v))
    return rows
