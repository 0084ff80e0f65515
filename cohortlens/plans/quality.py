"""Data-quality checks and table profiles.

The checks only report offending rows; no report removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import days_between, utc_date
from cohortlens.functions.labels import canonical_status
from cohortlens.operators.joins import not_in
from cohortlens.operators.preagg import in_even_tasks
from cohortlens.schemas import CORE_TABLES, SCHEMAS
from cohortlens.sinks.datasets import write_datasets
from cohortlens.session import job_dir
from cohortlens.sources.tables import SchoolTables, query

VALID_ENROLLMENT = ("Active", "Inactive")


@query
def missing_required_fields(t: SchoolTables) -> DataFrame:
    """Student rows whose grade level or enrollment status is null (blank is not missing)."""
    s = t.students
    return s.where(F.col("grade_level").isNull() | F.col("enrollment_status").isNull())


MISSING_REQUIRED_FIELDS_SQL = """
SELECT * FROM students WHERE grade_level IS NULL OR enrollment_status IS NULL"""


@query
def invalid_scores(t: SchoolTables) -> DataFrame:
    """Assessment rows with a score below 0 or above 100; null is not reported."""
    a = t.assessments
    return a.where((F.col("score") < 0) | (F.col("score") > 100))


INVALID_SCORES_SQL = """SELECT * FROM assessments WHERE score < 0 OR score > 100"""


@query
def invalid_enrollment_status(t: SchoolTables) -> DataFrame:
    """Student rows whose status is neither 'Active' nor 'Inactive' (exact text; null skipped)."""
    s = t.students
    status = F.col("enrollment_status")
    return s.where(status.isNotNull() & ~status.isin(*VALID_ENROLLMENT))


INVALID_ENROLLMENT_STATUS_SQL = """
SELECT * FROM students WHERE enrollment_status NOT IN ('Active', 'Inactive')"""


@query
def orphan_attendance(t: SchoolTables) -> DataFrame:
    """Attendance rows whose student_id is NOT IN the student table (SQL null rules)."""
    return not_in(t.attendance, t.students, "student_id")


ORPHAN_ATTENDANCE_SQL = """
SELECT * FROM attendance WHERE student_id NOT IN (SELECT student_id FROM students)"""


@query
def duplicate_attendance(t: SchoolTables) -> DataFrame:
    """(student_id, date) pairs stored more than once, whatever the status.

    Nearly every pair is different, so counting before the shuffle would only fill memory.
    """
    a = in_even_tasks(t.attendance.select("student_id", "date"), "student_id", "date")
    counted = a.groupBy("student_id", "date").agg(F.count(F.lit(1)).alias("count"))
    return counted.where(F.col("count") > 1)


DUPLICATE_ATTENDANCE_SQL = """
SELECT student_id, date, count(*) AS count FROM attendance
GROUP BY student_id, date HAVING count(*) > 1"""


def shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each table: ``table_name, n_rows, n_columns``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@query
def table_shapes(t: SchoolTables) -> DataFrame:
    """Rows and columns of the four core tables."""
    return shapes(t.core())


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows, {len(SCHEMAS[name])} AS n_columns FROM {name}"
    for name in CORE_TABLES)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows ordered by every column in table order (ascending, nulls first).

    Planned as a distributed top-n: each task keeps its best ``n`` rows.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


@query
def table_preview(t: SchoolTables, table: str = "students", n: int = 5) -> DataFrame:
    """First rows of a table in a repeatable order (by student_id, then the other columns)."""
    return preview(t.get(table), n)


TABLE_PREVIEW_SQL = """
SELECT * FROM students
ORDER BY student_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
         grade_level NULLS FIRST, school_id NULLS FIRST, enrollment_status NULLS FIRST,
         ell_status NULLS FIRST, special_ed_flag NULLS FIRST
LIMIT 5"""


CHECKS = (
    ("missing_required_fields", "students", missing_required_fields),
    ("invalid_scores", "assessments", invalid_scores),
    ("invalid_enrollment_status", "students", invalid_enrollment_status),
    ("orphan_attendance", "attendance", orphan_attendance),
    ("duplicate_attendance", "attendance", duplicate_attendance),
)


def run_checks(t: SchoolTables, out_dir: str) -> DataFrame:
    """Write each check's offending rows to a dataset named after it; report counts.

    Returns ``check_name, table_name, n_found`` for all five checks, counted
    from what was written.  The source tables are only read.
    """
    found = {name: fn.on_tables(t) for name, _, fn in CHECKS}
    paths = write_datasets(found, out_dir)
    spark = t.spark
    parts = [
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("n_found")).select(
            F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), "n_found")
        for name, table, _ in CHECKS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@query
def data_quality_report(t: SchoolTables) -> DataFrame:
    """The five integrity checks: rows found per check, offending rows kept as datasets."""
    return run_checks(t, job_dir(t.spark, "data_quality_report", t.source))


DATA_QUALITY_REPORT_SQL = f"""
SELECT 'missing_required_fields' AS check_name, 'students' AS table_name, count(*) AS n_found
FROM ({MISSING_REQUIRED_FIELDS_SQL})
UNION ALL SELECT 'invalid_scores', 'assessments', count(*) FROM ({INVALID_SCORES_SQL})
UNION ALL SELECT 'invalid_enrollment_status', 'students', count(*) FROM ({INVALID_ENROLLMENT_STATUS_SQL})
UNION ALL SELECT 'orphan_attendance', 'attendance', count(*) FROM ({ORPHAN_ATTENDANCE_SQL})
UNION ALL SELECT 'duplicate_attendance', 'attendance', count(*) FROM ({DUPLICATE_ATTENDANCE_SQL})"""


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls and exact distinct non-null values.

    Each column is counted by its own narrow aggregate (the scan reads that
    column only; partial aggregation collapses frequent values before the
    shuffle), instead of one aggregate replicating every row once per column.
    """
    parts = []
    for c in df.columns:
        values = df.select(c).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(values.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_n"))), F.lit(0)).alias("n_null"),
            F.count(c).alias("n_distinct"),
        ).select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 "n_rows", "n_null", "n_distinct"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@query
def column_profile(t: SchoolTables) -> DataFrame:
    """Row, null and distinct-value counts of every column of the four core tables."""
    parts = [profile(df, name) for name, df in t.core().items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null, count(DISTINCT \"{c}\") AS n_distinct FROM {name}"
    for name in CORE_TABLES for c in SCHEMAS[name].fieldNames())


@query
def status_value_map(t: SchoolTables) -> DataFrame:
    """Every raw attendance status spelling, its canonical status and its row count."""
    a = t.attendance.select("status")
    counted = a.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("status", canonical_status("status").alias("canonical"), "n")


STATUS_VALUE_MAP_SQL = """
SELECT status,
       CASE WHEN status IS NULL THEN NULL
            WHEN lower(trim(status)) = 'present' THEN 'Present'
            WHEN lower(trim(status)) = 'absent' THEN 'Absent'
            WHEN lower(trim(status)) = 'tardy' THEN 'Tardy'
            WHEN lower(trim(status)) = 'excused' THEN 'Excused'
            ELSE 'Unknown' END AS canonical,
       count(*) AS n
FROM attendance GROUP BY status"""


@query
def namesake_groups(t: SchoolTables) -> DataFrame:
    """Names (exact text) shared by several student ids at one school."""
    s = t.students.where(F.col("school_id").isNotNull())
    g = s.groupBy("school_id", "first_name", "last_name").agg(
        F.count_distinct("student_id").alias("n_students"))
    return g.where(F.col("n_students") > 1)


NAMESAKE_GROUPS_SQL = """
SELECT school_id, first_name, last_name, count(DISTINCT student_id) AS n_students
FROM students WHERE school_id IS NOT NULL
GROUP BY school_id, first_name, last_name HAVING count(DISTINCT student_id) > 1"""


@query
def late_arrival_profile(t: SchoolTables) -> DataFrame:
    """Per school day, how many days after the day its records arrived (UTC dates).

    Exact repeats count once; rows equal in attendance_id and recorded_at are
    copies, so the three projected columns identify a stored row.
    """
    a = t.attendance.select("attendance_id", "recorded_at", "date").where(F.col("date").isNotNull())
    rows = a.distinct().withColumn("delay_days", days_between("date", utc_date("recorded_at")))
    d = F.col("delay_days")
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(d == 0).alias("n_same_day"),
        F.count_if(d >= 1).alias("n_late"),
        F.count_if(d > 30).alias("n_very_late"),
        F.max(d).cast("int").alias("max_delay_days"),
    )


LATE_ARRIVAL_PROFILE_SQL = """
WITH r AS (
    SELECT DISTINCT attendance_id, recorded_at, date,
           date_diff('day', date, CAST(timezone('UTC', recorded_at) AS DATE)) AS delay_days
    FROM attendance WHERE date IS NOT NULL)
SELECT date, count(*) AS n_rows,
       count(*) FILTER (WHERE delay_days = 0) AS n_same_day,
       count(*) FILTER (WHERE delay_days >= 1) AS n_late,
       count(*) FILTER (WHERE delay_days > 30) AS n_very_late,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM r GROUP BY date"""
