"""Joined and labelled row sets: facts with their students and schools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.labels import (
    EL_LABELS,
    SPED_LABELS,
    label_code,
    lenient_label,
    score_bin,
    status_flag,
    strict_label,
)
from cohortlens.operators import joins
from cohortlens.plans.sqltext import ASSESSMENTS_ENRICHED_CTE, ATTENDANCE_ENRICHED_CTE
from cohortlens.sources.tables import SchoolTables, query


@query
def join_students_attendance(t: SchoolTables) -> DataFrame:
    """Attendance records paired with their students (unmatched records dropped)."""
    return joins.students_attendance(t.students, t.attendance)


JOIN_STUDENTS_ATTENDANCE_SQL = """
SELECT s.*, a.attendance_id, a.date, a.status, a.recorded_at, a.comment
FROM students s JOIN attendance a ON s.student_id = a.student_id"""


@query
def join_students_assessments(t: SchoolTables) -> DataFrame:
    """Results paired with their students (orphans and untested students dropped)."""
    return joins.students_assessments(t.students, t.assessments)


JOIN_STUDENTS_ASSESSMENTS_SQL = """
SELECT s.*, a.assessment_id, a.subject, a.score, a.test_date, a.recorded_at
FROM students s JOIN assessments a ON s.student_id = a.student_id"""


@query
def join_students_schools_assessments(t: SchoolTables) -> DataFrame:
    """Results with student and school; anything unmatched is dropped."""
    return joins.students_schools_assessments(t.students, t.schools, t.assessments)


JOIN_STUDENTS_SCHOOLS_ASSESSMENTS_SQL = """
SELECT s.*, sc.school_name, sc.district, a.assessment_id, a.subject, a.score, a.test_date, a.recorded_at
FROM students s JOIN schools sc ON s.school_id = sc.school_id
JOIN assessments a ON s.student_id = a.student_id"""


def enriched_assessments(t: SchoolTables) -> DataFrame:
    """Every result with its student and school, raw subgroup values copied as flags."""
    j = joins.assessments_with_students_schools(t.assessments, t.students, t.schools)
    return j.withColumns({"EL_flag": F.col("ell_status"), "SPED_flag": F.col("special_ed_flag")})


@query
def assessments_enriched(t: SchoolTables) -> DataFrame:
    """Every assessment result kept, with student, school and copied EL/SPED flags."""
    return enriched_assessments(t)


ASSESSMENTS_ENRICHED_SQL = f"WITH {ASSESSMENTS_ENRICHED_CTE} SELECT * FROM assessments_enriched"


def attendance_indicator_columns(null_status_as_zero: bool) -> dict:
    return {
        "absent_flag": status_flag("status", "absent", null_status_as_zero),
        "tardy_flag": status_flag("status", "tardy", null_status_as_zero),
    }


def students_attendance_flags(t: SchoolTables) -> DataFrame:
    """Every attendance record with its student and 0/1 absent and tardy indicators."""
    j = joins.attendance_with_students_schools(t.attendance, t.students)
    return j.withColumns(attendance_indicator_columns(null_status_as_zero=True))


@query
def attendance_with_students(t: SchoolTables) -> DataFrame:
    """Every attendance record with its student; a null status gives 0 indicators."""
    return students_attendance_flags(t)


ATTENDANCE_WITH_STUDENTS_SQL = """
SELECT a.*, s.first_name, s.last_name, s.grade_level, s.school_id, s.enrollment_status,
       s.ell_status, s.special_ed_flag,
       CAST(coalesce(lower(a.status) = 'absent', false) AS INTEGER) AS absent_flag,
       CAST(coalesce(lower(a.status) = 'tardy', false) AS INTEGER) AS tardy_flag
FROM attendance a LEFT JOIN students s ON a.student_id = s.student_id"""


def lenient_group_columns() -> dict:
    return {
        "EL_flag": lenient_label("ell_status", *EL_LABELS),
        "SPED_flag": lenient_label("special_ed_flag", *SPED_LABELS),
    }


def enriched_attendance(t: SchoolTables) -> DataFrame:
    """Attendance with student, school, lenient labels and null-preserving indicators."""
    j = joins.attendance_with_students_schools(t.attendance, t.students, t.schools)
    return j.withColumns({**lenient_group_columns(),
                          **attendance_indicator_columns(null_status_as_zero=False)})


@query
def attendance_enriched(t: SchoolTables) -> DataFrame:
    """Every attendance record with student, school, group labels and indicators."""
    return enriched_attendance(t)


ATTENDANCE_ENRICHED_SQL = f"WITH {ATTENDANCE_ENRICHED_CTE} SELECT * FROM attendance_enriched"


def strict_labels(df: DataFrame) -> DataFrame:
    """Add strict EL/SPED labels and their 1/0 codes."""
    return df.withColumns({
        "EL_flag": strict_label("ell_status", *EL_LABELS),
        "SPED_flag": strict_label("special_ed_flag", *SPED_LABELS),
    }).withColumns({
        "EL_num": label_code("EL_flag", *EL_LABELS),
        "SPED_num": label_code("SPED_flag", *SPED_LABELS),
    })


def strict_labelled_results(t: SchoolTables) -> DataFrame:
    """One row per enriched result with strict labels (school columns are not needed)."""
    j = joins.with_students(t.assessments, t.students, "left")
    return strict_labels(j)


@query
def subgroup_labels_strict(t: SchoolTables) -> DataFrame:
    """EL/Non-EL and SPED/Non-SPED only for clear yes/no values, with 1/0 codes."""
    return strict_labelled_results(t).select(
        "assessment_id", "student_id", "grade_level", "EL_flag", "SPED_flag", "EL_num", "SPED_num")


SUBGROUP_LABELS_STRICT_SQL = f"""
WITH {ASSESSMENTS_ENRICHED_CTE}, l AS (
    SELECT assessment_id, student_id, grade_level,
           CASE WHEN lower(ell_status) = 'yes' THEN 'EL' WHEN lower(ell_status) = 'no' THEN 'Non-EL' END AS EL_flag,
           CASE WHEN lower(special_ed_flag) = 'yes' THEN 'SPED'
                WHEN lower(special_ed_flag) = 'no' THEN 'Non-SPED' END AS SPED_flag
    FROM assessments_enriched)
SELECT *, CASE EL_flag WHEN 'EL' THEN 1 WHEN 'Non-EL' THEN 0 END AS EL_num,
          CASE SPED_flag WHEN 'SPED' THEN 1 WHEN 'Non-SPED' THEN 0 END AS SPED_num
FROM l"""


@query
def subgroup_numeric_encoding(t: SchoolTables) -> DataFrame:
    """The strict labels encoded as 1 (member) or 0; unclear values stay null."""
    return strict_labelled_results(t).select("assessment_id", "student_id", "EL_num", "SPED_num")


@query
def subgroup_labels_lenient(t: SchoolTables) -> DataFrame:
    """EL/SPED membership where any non-null value other than 'yes' is a non-member."""
    j = joins.with_students(t.assessments, t.students, "left")
    return j.withColumns(lenient_group_columns()).select(
        "assessment_id", "student_id", "ell_status", "special_ed_flag", "EL_flag", "SPED_flag")


@query
def subgroup_flag_alias(t: SchoolTables) -> DataFrame:
    """Raw EL and SPED values copied unchanged as the workbook's flag columns."""
    return enriched_assessments(t).select("assessment_id", "student_id", "EL_flag", "SPED_flag")


@query
def attendance_flags(t: SchoolTables) -> DataFrame:
    """0/1 absent and tardy indicators per record; a null status gives 0."""
    a = t.attendance.select("attendance_id", "status")
    return a.withColumns(attendance_indicator_columns(null_status_as_zero=True))


@query
def attendance_flags_nullable(t: SchoolTables) -> DataFrame:
    """0/1 absent and tardy indicators per record; a null status stays null."""
    a = t.attendance.select("attendance_id", "status")
    return a.withColumns(attendance_indicator_columns(null_status_as_zero=False))


@query
def score_bins(t: SchoolTables) -> DataFrame:
    """Each stored result with its right-closed score band (0-50 ... 91-100)."""
    a = t.assessments.select("assessment_id", "score")
    return a.withColumn("score_bin", score_bin("score"))


SCORE_BINS_SQL = """
SELECT assessment_id, score,
       CASE WHEN score > 0 AND score <= 50 THEN '0-50' WHEN score > 50 AND score <= 60 THEN '51-60'
            WHEN score > 60 AND score <= 70 THEN '61-70' WHEN score > 70 AND score <= 80 THEN '71-80'
            WHEN score > 80 AND score <= 90 THEN '81-90' WHEN score > 90 AND score <= 100 THEN '91-100'
       END AS score_bin
FROM assessments"""


SUBGROUP_NUMERIC_ENCODING_SQL = f"""
SELECT assessment_id, student_id, EL_num, SPED_num FROM ({SUBGROUP_LABELS_STRICT_SQL})"""

SUBGROUP_LABELS_LENIENT_SQL = """
SELECT a.assessment_id, a.student_id, s.ell_status, s.special_ed_flag,
       CASE WHEN lower(s.ell_status) = 'yes' THEN 'EL' WHEN s.ell_status IS NOT NULL THEN 'Non-EL' END AS EL_flag,
       CASE WHEN lower(s.special_ed_flag) = 'yes' THEN 'SPED'
            WHEN s.special_ed_flag IS NOT NULL THEN 'Non-SPED' END AS SPED_flag
FROM assessments a LEFT JOIN students s ON a.student_id = s.student_id"""

SUBGROUP_FLAG_ALIAS_SQL = f"""
WITH {ASSESSMENTS_ENRICHED_CTE} SELECT assessment_id, student_id, EL_flag, SPED_flag FROM assessments_enriched"""

ATTENDANCE_FLAGS_SQL = """
SELECT attendance_id, status, CAST(coalesce(lower(status) = 'absent', false) AS INTEGER) AS absent_flag,
       CAST(coalesce(lower(status) = 'tardy', false) AS INTEGER) AS tardy_flag
FROM attendance"""

ATTENDANCE_FLAGS_NULLABLE_SQL = """
SELECT attendance_id, status, CAST(lower(status) = 'absent' AS INTEGER) AS absent_flag,
       CAST(lower(status) = 'tardy' AS INTEGER) AS tardy_flag
FROM attendance"""
