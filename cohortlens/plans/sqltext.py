"""Helpers for writing the reference SQL (DuckDB dialect) of the queries."""

from __future__ import annotations


def round_half_even_sql(num: str, den: str, digits: int) -> str:
    """SQL for ``num / den`` rounded half to even, computed in integers.

    Binary doubles cannot hold most decimal ties, so the reference rounds the
    exact rational ``num / den`` instead.
    """
    scale = 10 ** digits
    n = f"(({num})::HUGEINT * {scale})"
    d = f"(({den})::HUGEINT)"
    q = f"CAST(floor({n}::DOUBLE / {d}::DOUBLE) AS HUGEINT)"
    r = f"({n} - {q} * {d})"
    bump = f"CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 <> 0) THEN 1 ELSE 0 END"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST({q} + {bump} AS DOUBLE) / {scale} END)"


def number_text_sql(value: str) -> str:
    """SQL printing a number without a trailing '.0'."""
    return (f"(CASE WHEN {value} = floor({value}) THEN CAST(CAST({value} AS BIGINT) AS VARCHAR) "
            f"ELSE CAST({value} AS VARCHAR) END)")


# Row sets the queries share, as SQL common table expressions.
ASSESSMENTS_ENRICHED_CTE = """assessments_enriched AS (
    SELECT a.assessment_id, a.student_id, a.subject, a.score, a.test_date, a.recorded_at,
           s.first_name, s.last_name, s.grade_level, s.school_id, s.enrollment_status,
           s.ell_status, s.special_ed_flag, sc.school_name, sc.district,
           s.ell_status AS EL_flag, s.special_ed_flag AS SPED_flag
    FROM assessments a
    LEFT JOIN students s ON a.student_id = s.student_id
    LEFT JOIN schools sc ON s.school_id = sc.school_id)"""

ATTENDANCE_ENRICHED_CTE = """attendance_enriched AS (
    SELECT a.*, s.first_name, s.last_name, s.grade_level, s.school_id, s.enrollment_status,
           s.ell_status, s.special_ed_flag, sc.school_name, sc.district,
           CASE WHEN lower(s.ell_status) = 'yes' THEN 'EL'
                WHEN s.ell_status IS NOT NULL THEN 'Non-EL' END AS EL_flag,
           CASE WHEN lower(s.special_ed_flag) = 'yes' THEN 'SPED'
                WHEN s.special_ed_flag IS NOT NULL THEN 'Non-SPED' END AS SPED_flag,
           CAST(lower(a.status) = 'absent' AS INTEGER) AS absent_flag,
           CAST(lower(a.status) = 'tardy' AS INTEGER) AS tardy_flag
    FROM attendance a
    LEFT JOIN students s ON a.student_id = s.student_id
    LEFT JOIN schools sc ON s.school_id = sc.school_id)"""

CURRENT_ATTENDANCE_CTE = """current_attendance AS (
    SELECT * FROM attendance
    QUALIFY row_number() OVER (PARTITION BY attendance_id ORDER BY recorded_at DESC) = 1)"""

CURRENT_ASSESSMENTS_CTE = """current_assessments AS (
    SELECT * FROM assessments
    QUALIFY row_number() OVER (PARTITION BY assessment_id ORDER BY recorded_at DESC) = 1)"""

STUDENT_ABSENCE_CTE = """student_absence AS (
    SELECT student_id, count(*) AS n_records,
           count(*) FILTER (WHERE lower(status) = 'absent') AS n_absent,
           count(*) FILTER (WHERE lower(status) = 'tardy') AS n_tardy,
           (count(*) FILTER (WHERE lower(status) = 'absent'))::DOUBLE / count(*) AS absence_rate,
           (count(*) FILTER (WHERE lower(status) = 'tardy'))::DOUBLE / count(*) AS tardy_rate
    FROM current_attendance
    WHERE student_id IS NOT NULL AND status IS NOT NULL
    GROUP BY student_id)"""

STUDENT_SCORE_CTE = """student_score AS (
    SELECT student_id, avg(score) AS avg_score
    FROM current_assessments
    WHERE student_id IS NOT NULL AND score BETWEEN 0 AND 100
    GROUP BY student_id)"""
