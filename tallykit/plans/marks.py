"""Mark jobs: students and subjects from subject mark files.

Input is ``mark_lines`` (one row per line ``name,mark`` of a subject's
file, with the file's ``subject``).  A student is known only by the name
text; retakes and repeated lines each count as marks.  Per-student and
per-subject measures are built-in aggregates with map-side combining; the
per-student mark list is the only measure that holds a whole group in one
row, and a student's marks are few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallykit.functions.numbers import round_half_even
from tallykit.functions.text import WHITESPACE_CLASS
from tallykit.operators.aggregates import (
    count_at_least_by_key,
    distinct_groups_by_key,
    failing_keys_by_group,
    min_by_key,
    rounded_mean_by_key,
)
from tallykit.operators.indexing import running_sum
from tallykit.operators.ranking import ordered_list, top_k_per_group
from tallykit.operators.sets import keys_absent_from, union_all
from tallykit.plans.sql_parts import MARK_CHECKED_CTE
from tallykit.session import new_folder
from tallykit.sources.marks import mark_quarantine, parse_marks, scan_subject_files
from tallykit.sources.sinks import read_csv_output, sink_csv
from tallykit.sources.tables import read_table

PASS_MARK = 5.0
HIGH_MARK = 7.0

REPORT_SCHEMA = StructType(
    [StructField("section", StringType()), StructField("key", StringType()),
     StructField("value", StringType())]
)

#: Columns of the report over subject files, beside its section.
REPORT_FIELDS = {"subject": "string", "student": "string", "pos": "int", "value": "double"}


def _as_text(name: str):
    return F.col(name).cast("string")


def marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid marks: line_id, subject, file, line_no, student, score."""
    lines = read_table(spark, data_dir, "mark_lines")
    return parse_marks(lines).select("line_id", "subject", "file", "line_no", "student", "score")


def mark_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines that are not ``name,mark``: reason 'fields' (no comma) or 'mark'."""
    lines = read_table(spark, data_dir, "mark_lines")
    return mark_quarantine(lines).select("line_id", "subject", "file", "line_no", "value", "reason")


def parse_mark_lines(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed marks labelled with their subject; invalid lines are written aside.

    Blank lines are skipped; the quarantine (Parquet) gets every other line
    that cannot be read, with its reason.
    """
    out = quarantine or new_folder(spark, "mark_quarantine")
    mark_line_quarantine(spark, data_dir).write.mode("errorifexists").parquet(out)
    return marks(spark, data_dir).select("line_id", "subject", "student", "score")


def lowest_mark_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest mark of every student over all subjects."""
    return min_by_key(marks(spark, data_dir), "student", "score", "min_score")


def mean_mark_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of all marks, repeats included, rounded to 2 decimals like Python's ``round``."""
    return rounded_mean_by_key(marks(spark, data_dir), "student", "score", 2, "mean_score")


def failing_counts(m: DataFrame, pass_mark: float = PASS_MARK) -> DataFrame:
    """Per subject with marks: distinct students with a mark below ``pass_mark`` (0 if none)."""
    return failing_keys_by_group(m, "subject", "student", "score", pass_mark)


def failing_students_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject with marks, the distinct students with a mark below 5 (0 when none)."""
    return failing_counts(marks(spark, data_dir))


def hardest_subject(spark: SparkSession, data_dir: str, subjects: Sequence[str] = ()) -> DataFrame:
    """The subject with most failing students.

    Ties go to the subject listed first in ``subjects``, the report's order;
    subjects not in it follow in code-point order.
    """
    listed = F.array(*[F.lit(s) for s in subjects]).cast("array<string>")
    place = F.nullif(F.array_position(listed, F.col("subject")), F.lit(0))
    return failing_counts(marks(spark, data_dir)).orderBy(F.desc("n"), F.asc_nulls_last(place), "subject").limit(1)


def high_marks_per_student(spark: SparkSession, data_dir: str, high_mark: float = HIGH_MARK) -> DataFrame:
    """Per student, how many marks are >= ``high_mark``; students with none get 0."""
    return count_at_least_by_key(marks(spark, data_dir), "student", "score", high_mark)


def students_absent_from_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject, students with marks elsewhere but none in it."""
    m = marks(spark, data_dir)
    return keys_absent_from(m, "student", "subject").select("subject", "student")


def subjects_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of different subjects in which each student has a mark."""
    return distinct_groups_by_key(marks(spark, data_dir), "student", "subject", "n_subjects")


def marks_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's marks as a list, duplicates kept, by subject, file and line."""
    return marks(spark, data_dir).groupBy("student").agg(
        ordered_list("score", "subject", "file", "line_no").alias("scores")
    )


def subject_mark_preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` valid marks of each subject by file and line number."""
    ranked = top_k_per_group(
        marks(spark, data_dir), ["subject"], [F.col("file"), F.col("line_no")], n
    )
    return ranked.select("subject", "rank", "student", "score")


def subject_mark_summary(spark: SparkSession, data_dir: str, pass_mark: float = PASS_MARK) -> DataFrame:
    """Per subject: marks, distinct students, unrounded mean, failing students."""
    failing = F.when(F.col("score") < pass_mark, F.col("student"))
    return marks(spark, data_dir).groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_marks"),
        F.count_distinct("student").alias("n_students"),
        F.avg("score").alias("mean_score"),
        F.count_distinct(failing).alias("n_failing"),
    )


def student_marks_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pass_mark: float = PASS_MARK,
    high_mark: float = HIGH_MARK,
) -> DataFrame:
    """One report of every mark analysis, saved as a CSV folder of (section, key, value).

    Sections, in order: ``preview`` (first three marks per subject), ``lowest``,
    ``mean``, ``failing`` (per subject), ``worst_subject``, ``high_marks``,
    ``absent`` (key: subject, value: student), ``subjects`` and ``marks``
    (the student's marks, comma-separated).  The per-student sections come
    from one aggregation pass.
    """
    out = output or new_folder(spark, "student_marks_report")
    # Every section reads the parsed marks; keep them once instead of
    # re-reading and re-parsing the files for each section.
    m = marks(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    preview = top_k_per_group(m, ["subject"], [F.col("file"), F.col("line_no")], 3).select(
        F.lit("preview").alias("section"),
        F.col("subject").alias("key"),
        F.concat_ws(",", F.col("rank").cast("string"), F.col("student"), _as_text("score")).alias("value"),
    )
    per_student = m.groupBy("student").agg(
        F.min("score").cast("string").alias("lowest"),
        round_half_even(F.avg("score"), 2).cast("string").alias("mean"),
        F.count_if(F.col("score") >= high_mark).cast("string").alias("high_marks"),
        F.count_distinct("subject").cast("string").alias("subjects"),
        F.array_join(
            F.transform(ordered_list("score", "subject", "file", "line_no"), lambda s: s.cast("string")),
            ",",
        ).alias("marks"),
    )
    student_sections = per_student.unpivot(
        ["student"], ["lowest", "mean", "high_marks", "subjects", "marks"], "section", "value"
    ).select("section", F.col("student").alias("key"), "value")
    failing = failing_counts(m, pass_mark)
    failing_rows = failing.select(
        F.lit("failing").alias("section"), F.col("subject").alias("key"), _as_text("n").alias("value")
    )
    worst = failing.orderBy(F.desc("n"), "subject").limit(1).select(
        F.lit("worst_subject").alias("section"), F.col("subject").alias("key"), _as_text("n").alias("value")
    )
    absent = keys_absent_from(m, "student", "subject").select(
        F.lit("absent").alias("section"), F.col("subject").alias("key"), F.col("student").alias("value")
    )
    report = preview.unionByName(student_sections).unionByName(failing_rows)
    report = report.unionByName(worst).unionByName(absent)
    try:
        sink_csv(report, out)
    finally:
        m.unpersist()
    return read_csv_output(spark, out, REPORT_SCHEMA)


def marks_report_from_files(
    spark: SparkSession, paths_by_subject: dict[str, str], output: str | None = None
) -> DataFrame:
    """Every mark analysis over one text file (or folder) per subject, as typed rows saved in JSON lines.

    ``section`` names the analysis, as the jobs above are called; ``pos`` is a
    mark's place in a preview or in a student's list, and ``value`` the mark,
    mean or count.  What a section lacks is null.
    """
    out = output or new_folder(spark, "marks_report")
    m = parse_marks(scan_subject_files(spark, paths_by_subject)).drop("value").persist(StorageLevel.MEMORY_AND_DISK)
    in_file_order = [F.col("file"), F.col("line_no")]
    place = F.row_number().over(Window.partitionBy("student").orderBy("subject", *in_file_order))
    failing = failing_counts(m)
    sections = {
        "subject_mark_preview": top_k_per_group(m, ["subject"], in_file_order, 3, "pos").withColumnRenamed("score", "value"),
        "lowest_mark_per_student": min_by_key(m, "student", "score", "value"),
        "mean_mark_per_student": rounded_mean_by_key(m, "student", "score", 2, "value"),
        "failing_students_per_subject": failing.withColumnRenamed("n", "value"),
        "hardest_subject": failing.orderBy(F.desc("n"), "subject").limit(1).withColumnRenamed("n", "value"),
        "high_marks_per_student": count_at_least_by_key(m, "student", "score", HIGH_MARK, "value"),
        "students_absent_from_subject": keys_absent_from(m, "student", "subject"),
        "subjects_per_student": distinct_groups_by_key(m, "student", "subject", "value"),
        "marks_per_student": m.select("student", place.alias("pos"), F.col("score").alias("value")),
    }
    rows = [
        df.select(
            F.lit(name).alias("section"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in REPORT_FIELDS.items()],
        )
        for name, df in sections.items()
    ]
    try:
        union_all(*rows).write.mode("errorifexists").json(out)
    finally:
        m.unpersist()
    return spark.read.schema("section string, " + ", ".join(f"{c} {t}" for c, t in REPORT_FIELDS.items())).json(out)


def student_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose name is written in several ways: every spelling, and the most frequent one to keep.

    Spellings belong to one name when they differ only in case and in the white
    space inside; on a tie the first spelling by code point is kept.
    """
    name = F.lower(F.regexp_replace("student", f"{WHITESPACE_CLASS}+", " ")).alias("name")
    spellings = marks(spark, data_dir).groupBy("student").agg(F.count(F.lit(1)).alias("n_marks")).select("*", name)
    names = spellings.groupBy("name").agg(
        F.min(F.struct((-F.col("n_marks")).alias("fewest"), "student"))["student"].alias("keep"),
        F.count(F.lit(1)).alias("n_spellings"),
    )
    several = names.where(F.col("n_spellings") > 1)
    return spellings.join(several, "name").select("student", "keep", "n_marks")


def mark_retakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with more than one mark in a subject, with those marks in file order."""
    per_subject = marks(spark, data_dir).groupBy("subject", "student").agg(
        F.count(F.lit(1)).alias("n_marks"), ordered_list("score", "file", "line_no").alias("scores")
    )
    return per_subject.where(F.col("n_marks") > 1)


def subject_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two subjects with common students: how many, and how their results correlate.

    A student's result is the mean of all their scores in the subject.  The
    join pairs the few subjects of one student, and each pair of subjects is
    reduced in every task.  ``corr`` itself fails where all results are equal,
    so the coefficient, null there, is made from its parts.
    """
    results = marks(spark, data_dir).groupBy("student", "subject").agg(F.round(F.avg("score"), 9).alias("result"))
    a, b = (results.select("student", F.col("subject").alias(f"subject_{s}"), F.col("result").alias(s)) for s in "ab")
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        a.join(b, "student")
        .where("subject_a < subject_b")
        .groupBy("subject_a", "subject_b")
        .agg(F.count(F.lit(1)).alias("n_students"), F.when(varied, pearson).alias("correlation"))
    )


def student_ranks_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student's place in each subject, equal results sharing one, and the share of the others they beat.

    Students are counted per result first, and places follow from running totals
    of those counts, so no task has to sort all students of a subject.
    """
    results = marks(spark, data_dir).groupBy("subject", "student").agg(round_half_even(F.avg("score"), 2).alias("result"))
    results = results.withColumn("_down", -F.col("result"))
    equals = results.groupBy("subject", "_down").agg(F.count(F.lit(1)).alias("_n"))
    placed = running_sum(equals, "_n", ["_down"], ["subject"], "_upto")
    totals = equals.groupBy("subject").agg(F.sum("_n").alias("_all"))
    beaten = (F.col("_all") - F.col("_upto")) / F.nullif(F.col("_all") - 1, F.lit(0))
    return (
        results.join(placed, ["subject", "_down"])
        .join(totals, "subject")
        .select("subject", "student", "result", (F.col("_upto") - F.col("_n") + 1).alias("rank"), beaten.alias("share_beaten"))
    )


# Reference SQL (DuckDB) of the jobs above.
PARSE_MARK_LINES_SQL = MARK_CHECKED_CTE + """
SELECT line_id, subject, student, score FROM marks
"""

MARK_LINE_QUARANTINE_SQL = MARK_CHECKED_CTE + """
SELECT line_id, subject, file, line_no, value, reason FROM mark_checked WHERE reason IS NOT NULL
"""

LOWEST_MARK_PER_STUDENT_SQL = MARK_CHECKED_CTE + """
SELECT student, min(score) AS min_score FROM marks GROUP BY student
"""

MEAN_MARK_PER_STUDENT_SQL = MARK_CHECKED_CTE + """
SELECT student, printf('%.2f', avg(score))::DOUBLE AS mean_score FROM marks GROUP BY student
"""

FAILING_STUDENTS_PER_SUBJECT_SQL = MARK_CHECKED_CTE + """
SELECT subject, count(DISTINCT CASE WHEN score < 5 THEN student END)::BIGINT AS n
FROM marks GROUP BY subject
"""

HARDEST_SUBJECT_SQL = FAILING_STUDENTS_PER_SUBJECT_SQL.replace(
    "FROM marks GROUP BY subject", "FROM marks GROUP BY subject ORDER BY n DESC, subject LIMIT 1"
)

HIGH_MARKS_PER_STUDENT_SQL = MARK_CHECKED_CTE + """
SELECT student, count(*) FILTER (WHERE score >= 7)::BIGINT AS n FROM marks GROUP BY student
"""

STUDENTS_ABSENT_FROM_SUBJECT_SQL = MARK_CHECKED_CTE + """
SELECT s.subject, p.student
FROM (SELECT DISTINCT subject FROM marks) s, (SELECT DISTINCT student FROM marks) p
WHERE NOT EXISTS (SELECT 1 FROM marks m WHERE m.subject = s.subject AND m.student = p.student)
"""

SUBJECTS_PER_STUDENT_SQL = MARK_CHECKED_CTE + """
SELECT student, count(DISTINCT subject)::BIGINT AS n_subjects FROM marks GROUP BY student
"""

MARKS_PER_STUDENT_SQL = MARK_CHECKED_CTE + """
SELECT student, list(score ORDER BY subject, file, line_no) AS scores FROM marks GROUP BY student
"""

SUBJECT_MARK_PREVIEW_SQL = MARK_CHECKED_CTE + """
SELECT subject, rank::INTEGER AS rank, student, score FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY file, line_no) AS rank FROM marks
) WHERE rank <= 3
"""

SUBJECT_MARK_SUMMARY_SQL = MARK_CHECKED_CTE + """
SELECT subject, count(*)::BIGINT AS n_marks, count(DISTINCT student)::BIGINT AS n_students,
       avg(score) AS mean_score,
       count(DISTINCT CASE WHEN score < 5 THEN student END)::BIGINT AS n_failing
FROM marks GROUP BY subject
"""

MARK_RETAKES_SQL = MARK_CHECKED_CTE + """
SELECT subject, student, count(*)::BIGINT AS n_marks, list(score ORDER BY file, line_no) AS scores
FROM marks GROUP BY subject, student HAVING count(*) > 1
"""
SUBJECT_CORRELATIONS_SQL = MARK_CHECKED_CTE.rstrip() + """, results AS (
  SELECT student, subject, round(avg(score), 9) AS result FROM marks GROUP BY student, subject
)
SELECT a.subject AS subject_a, b.subject AS subject_b, count(*)::BIGINT AS n_students,
       CASE WHEN min(a.result) < max(a.result) AND min(b.result) < max(b.result)
            THEN corr(a.result, b.result) END AS correlation
FROM results a JOIN results b ON a.student = b.student AND a.subject < b.subject
GROUP BY a.subject, b.subject
"""

STUDENT_NAME_VARIANTS_SQL = MARK_CHECKED_CTE.rstrip() + f""", spellings AS (
  SELECT student, lower(regexp_replace(student, '{WHITESPACE_CLASS}+', ' ', 'g')) AS name, count(*)::BIGINT AS n_marks
  FROM marks GROUP BY student
)
SELECT student, first_value(student) OVER (PARTITION BY name ORDER BY n_marks DESC, student) AS keep, n_marks
FROM spellings QUALIFY count(*) OVER (PARTITION BY name) > 1
"""
STUDENT_RANKS_PER_SUBJECT_SQL = MARK_CHECKED_CTE + """
SELECT subject, student, result, rank() OVER (PARTITION BY subject ORDER BY result DESC) AS rank,
       (count(*) OVER (PARTITION BY subject) - count(*) OVER (PARTITION BY subject ORDER BY result DESC))
         / nullif(count(*) OVER (PARTITION BY subject) - 1, 0) AS share_beaten
FROM (SELECT subject, student, printf('%.2f', avg(score))::DOUBLE AS result FROM marks GROUP BY subject, student)
"""
