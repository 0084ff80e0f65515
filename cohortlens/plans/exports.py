"""Extraction and publishing jobs: table shapes, report bundles and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_text
from cohortlens.operators.versions import current_versions
from cohortlens.plans import distributions, enrichment, features, metrics, quality
from cohortlens.schemas import ATTENDANCE
from cohortlens.session import job_dir, stored
from cohortlens.sinks.datasets import manifest, write_datasets
from cohortlens.sinks.merge import merge_latest, overwrite_partitions, read_merged
from cohortlens.sources.tables import SchoolTables, publish, query


@query
def source_extract(t: SchoolTables, show_preview: bool = True) -> DataFrame:
    """Read the four core tables whole with declared types, publish them as views, report shapes.

    Nothing is filtered or cleaned.  Each table is registered as a temporary
    view under its name for later SQL, and its first five rows are shown.
    """
    tables = publish(t.core())
    if show_preview:
        for name, df in tables.items():
            print(f"--- {name} ---")
            df.show(5, truncate=False)
    return quality.shapes(tables)


SOURCE_EXTRACT_SQL = quality.TABLE_SHAPES_SQL


@query
def table_extract(t: SchoolTables) -> DataFrame:
    """Publish the core tables and read each back through the catalog by name."""
    spark = t.spark
    publish(t.core())
    return quality.shapes({name: spark.table(name) for name in t.core()})


def workbook_tables(t: SchoolTables) -> dict[str, DataFrame]:
    """The ten workbook sheets as DataFrames, in sheet order."""
    return {
        "Students": t.students,
        "Attendance": t.attendance,
        "Assessments": t.assessments,
        "Schools": t.schools,
        "Assessment_Merged": enrichment.enriched_assessments(t),
        "Attendance_Merged": enrichment.students_attendance_flags(t),
        "Student_Summary": metrics.students_per_grade.on_tables(t),
        "Assessment_Summary": metrics.avg_score_by_grade_subject.on_tables(t),
        "School_Summary": metrics.avg_score_by_school_grade_subject.on_tables(t),
        "Attendance_Summary": metrics.attendance_totals_by_grade.on_tables(t),
    }


@query
def workbook_report_export(t: SchoolTables, out_dir: str | None = None) -> DataFrame:
    """Write the ten workbook tables as named Parquet datasets; return their shapes."""
    out_dir = out_dir or job_dir(t.spark, "workbook_report_export", t.source)
    with t.keeping():
        paths = write_datasets(workbook_tables(t), out_dir)
    return manifest(t.spark, paths, with_columns=True)


PRESENTATION_TABLES = {
    "el_summary": distributions.score_summary_by_el,
    "sped_summary": distributions.score_summary_by_sped,
    "grade_summary": distributions.score_summary_by_grade,
    "school_summary": distributions.score_summary_by_school,
    "att_el_summary": metrics.attendance_rates_by_el,
    "att_sped_summary": metrics.attendance_rates_by_sped,
    "att_grade_summary": metrics.attendance_rates_by_grade,
    "att_school_summary": metrics.attendance_rates_by_school,
}

# Text keeps its outer blanks.
CSV_OPTIONS = {"header": "true", "nullValue": "NA", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


@query
def presentation_summary_export(t: SchoolTables, out_dir: str | None = None) -> DataFrame:
    """Write the eight group-comparison tables as CSV (header, nulls as NA); return row counts.

    Each table is small (one row per group), so it is coalesced to a single
    file per dataset.  The per-student fact counts behind all eight are
    computed once for the job.
    """
    out_dir = out_dir or job_dir(t.spark, "presentation_summary_export", t.source)
    with t.keeping():
        frames = {name: fn.on_tables(t).coalesce(1) for name, fn in PRESENTATION_TABLES.items()}
        paths = write_datasets(frames, out_dir, fmt="csv", options=CSV_OPTIONS)
    return manifest(t.spark, paths, fmt="csv", options=CSV_OPTIONS)


DASHBOARD_TABLES = {
    "overview_kpis": metrics.overview_kpis,
    "grade_distribution": metrics.grade_distribution,
    "attendance_status_by_grade": metrics.attendance_status_by_grade,
    "boxplot_stats_by_el": distributions.boxplot_stats_by_el,
    "boxplot_stats_by_sped": distributions.boxplot_stats_by_sped,
    "boxplot_outliers": distributions.boxplot_outliers,
    "score_histogram_by_school": metrics.score_histogram_by_school,
    "correlation_matrix": features.correlation_matrix,
}


@query
def dashboard_tables_export(t: SchoolTables, out_dir: str | None = None) -> DataFrame:
    """Write the eight tables behind the dashboard page as named datasets; return row counts."""
    out_dir = out_dir or job_dir(t.spark, "dashboard_tables_export", t.source)
    with t.keeping():
        paths = write_datasets({name: fn.on_tables(t) for name, fn in DASHBOARD_TABLES.items()}, out_dir)
    return manifest(t.spark, paths)


@query
def attendance_partitioned_export(t: SchoolTables, out_dir: str | None = None,
                                  file_rows: int = 5_000_000) -> DataFrame:
    """Write current attendance versions partitioned by month, replacing only months present.

    Returns ``month, n_rows`` for each partition written, counted from the
    written files.  Months absent from this input keep their files; an empty
    input writes nothing and returns no rows.
    """
    out_dir = out_dir or job_dir(t.spark, "attendance_partitioned_export", t.source) + "/attendance"
    cur = stored(current_versions(t.attendance, "attendance_id", "recorded_at").withColumn("month", month_text("date")))
    months = [row["month"] for row in cur.select("month").distinct().collect()]
    if not months:
        return t.spark.createDataFrame([], "month string, n_rows long")
    files = max(1, -(-cur.count() // (12 * file_rows)))                       # tasks that share a month
    spread = cur.repartition("month", F.pmod(F.xxhash64("attendance_id"), F.lit(files)))
    overwrite_partitions(spread, out_dir, ["month"])
    written = t.spark.read.schema(cur.schema).parquet(out_dir)
    present = F.col("month").isin([m for m in months if m is not None])
    if None in months:
        present = present | F.col("month").isNull()
    return written.where(present).groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"))


ATTENDANCE_PARTITIONED_EXPORT_SQL = """
WITH c AS (SELECT * FROM attendance
           QUALIFY row_number() OVER (PARTITION BY attendance_id ORDER BY recorded_at DESC) = 1)
SELECT strftime(date, '%Y-%m') AS month, count(*) AS n_rows FROM c GROUP BY 1"""


@query
def attendance_current_merge(t: SchoolTables, out_dir: str | None = None, buckets: int | None = None) -> DataFrame:
    """Upsert the attendance feed into a current table keyed by attendance_id (latest wins)."""
    target = out_dir or job_dir(t.spark, "attendance_current_merge", t.source) + "/current"
    merge_latest(t.attendance, target, "attendance_id", "recorded_at", buckets)
    return read_merged(t.spark, target, ATTENDANCE)


ATTENDANCE_CURRENT_MERGE_SQL = """
SELECT * FROM attendance
QUALIFY row_number() OVER (PARTITION BY attendance_id ORDER BY recorded_at DESC) = 1"""


def _count_sql(name: str, sql: str, n_columns: int | None = None) -> str:
    cols = f", {n_columns} AS n_columns" if n_columns is not None else ""
    return f"SELECT '{name}' AS name, count(*) AS n_rows{cols} FROM ({sql})"


WORKBOOK_REPORT_EXPORT_SQL = "\nUNION ALL ".join([
    _count_sql("Students", "SELECT * FROM students", 8),
    _count_sql("Attendance", "SELECT * FROM attendance", 6),
    _count_sql("Assessments", "SELECT * FROM assessments", 6),
    _count_sql("Schools", "SELECT * FROM schools", 3),
    _count_sql("Assessment_Merged", enrichment.ASSESSMENTS_ENRICHED_SQL, 17),
    _count_sql("Attendance_Merged", enrichment.ATTENDANCE_WITH_STUDENTS_SQL, 15),
    _count_sql("Student_Summary", metrics.STUDENTS_PER_GRADE_SQL, 2),
    _count_sql("Assessment_Summary", metrics.AVG_SCORE_BY_GRADE_SUBJECT_SQL, 3),
    _count_sql("School_Summary", metrics.AVG_SCORE_BY_SCHOOL_GRADE_SUBJECT_SQL, 4),
    _count_sql("Attendance_Summary", metrics.ATTENDANCE_TOTALS_BY_GRADE_SQL, 4),
])

PRESENTATION_SUMMARY_EXPORT_SQL = "\nUNION ALL ".join([
    _count_sql("el_summary", distributions.SCORE_SUMMARY_BY_EL_SQL),
    _count_sql("sped_summary", distributions.SCORE_SUMMARY_BY_SPED_SQL),
    _count_sql("grade_summary", distributions.SCORE_SUMMARY_BY_GRADE_SQL),
    _count_sql("school_summary", distributions.SCORE_SUMMARY_BY_SCHOOL_SQL),
    _count_sql("att_el_summary", metrics.ATTENDANCE_RATES_BY_EL_SQL),
    _count_sql("att_sped_summary", metrics.ATTENDANCE_RATES_BY_SPED_SQL),
    _count_sql("att_grade_summary", metrics.ATTENDANCE_RATES_BY_GRADE_SQL),
    _count_sql("att_school_summary", metrics.ATTENDANCE_RATES_BY_SCHOOL_SQL),
])

DASHBOARD_TABLES_EXPORT_SQL = "\nUNION ALL ".join([
    _count_sql("overview_kpis", metrics.OVERVIEW_KPIS_SQL),
    _count_sql("grade_distribution", metrics.GRADE_DISTRIBUTION_SQL),
    _count_sql("attendance_status_by_grade", metrics.ATTENDANCE_STATUS_BY_GRADE_SQL),
    _count_sql("boxplot_stats_by_el", distributions.BOXPLOT_STATS_BY_EL_SQL),
    _count_sql("boxplot_stats_by_sped", distributions.BOXPLOT_STATS_BY_SPED_SQL),
    _count_sql("boxplot_outliers", distributions.BOXPLOT_OUTLIERS_SQL),
    _count_sql("score_histogram_by_school", metrics.SCORE_HISTOGRAM_BY_SCHOOL_SQL),
    _count_sql("correlation_matrix", features.CORRELATION_MATRIX_SQL),
])
