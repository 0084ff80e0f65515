"""Group metrics: attendance rates, mean scores, counts, cubes and KPIs.

Where a metric groups facts by a student or school attribute, the fact is
first reduced per student (``operators.preagg``) and only the per-student rows
are joined to the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.labels import EL_LABELS, SPED_LABELS, lenient_label, score_bin
from cohortlens.functions.numbers import number_text, ratio, round_half_even
from cohortlens.operators import joins
from cohortlens.operators.preagg import attendance_counts, mean_from_sums, score_sums
from cohortlens.plans.sqltext import (
    ASSESSMENTS_ENRICHED_CTE,
    ATTENDANCE_ENRICHED_CTE,
    number_text_sql,
    round_half_even_sql,
)
from cohortlens.sources.tables import SchoolTables, query


@query
def attendance_rate_by_school(t: SchoolTables) -> DataFrame:
    """Share of matched attendance records marked exactly 'Present', per school_id."""
    per_student = attendance_per_student(t)
    j = per_student.join(t.students.select("student_id", "school_id"), "student_id", "inner")
    g = j.groupBy("school_id").agg(F.sum("n_present_exact").alias("p"), F.sum("n_rows").alias("n"))
    return g.select("school_id", ratio("p", "n").alias("attendance_rate"))


@query
def at_risk_students(t: SchoolTables, threshold: float = 70.0) -> DataFrame:
    """Students whose mean score over all their results is strictly below ``threshold``."""
    per_student = score_sums(t.assessments.select("student_id", "score"))
    j = per_student.join(t.students.select("student_id", "first_name", "last_name"), "student_id")
    g = j.groupBy("student_id", "first_name", "last_name").agg(mean_from_sums().alias("avg_score"))
    return g.where(F.col("avg_score") < threshold)


@query
def avg_score_by_ell_status(t: SchoolTables) -> DataFrame:
    """Mean score per raw ell_status value, weighted by result."""
    per_student = score_sums(t.assessments.select("student_id", "score"))
    j = per_student.join(t.students.select("student_id", "ell_status"), "student_id")
    return j.groupBy("ell_status").agg(mean_from_sums().alias("avg_score"))


@query
def avg_score_by_name_and_school(t: SchoolTables) -> DataFrame:
    """Mean score per (first name, last name, school name); namesakes at a school merge."""
    per_student = score_sums(t.assessments.select("student_id", "score"))
    s = joins.with_schools(t.students.select("student_id", "first_name", "last_name", "school_id"),
                           t.schools, "inner", columns=("school_name",))
    j = per_student.join(s, "student_id")
    return j.groupBy("first_name", "last_name", "school_name").agg(mean_from_sums().alias("avg_score"))


@query
def student_summary_view(t: SchoolTables, view_name: str = "student_summary") -> DataFrame:
    """Mean score per student with name and school, registered as a named view.

    Students without a known school or without results are absent; a student
    stored in two versions gives one row per version.
    """
    per_student = score_sums(t.assessments.select("student_id", "score"))
    s = joins.with_schools(t.students.select("student_id", "first_name", "last_name", "school_id"),
                           t.schools, "inner", columns=("school_name",))
    j = per_student.join(s, "student_id")
    out = j.groupBy("student_id", "first_name", "last_name", "school_name").agg(
        mean_from_sums().alias("avg_score"))
    out.createOrReplaceTempView(view_name)
    return out


@query
def students_per_grade(t: SchoolTables) -> DataFrame:
    """Student rows (non-null ids, not distinct) per non-null grade level."""
    s = t.students.where(F.col("grade_level").isNotNull())
    return s.groupBy("grade_level").agg(F.count("student_id").alias("total_students"))


STUDENTS_PER_GRADE_SQL = """
SELECT grade_level, count(student_id) AS total_students
FROM students WHERE grade_level IS NOT NULL GROUP BY grade_level"""


@query
def grade_distribution(t: SchoolTables) -> DataFrame:
    """Student rows per grade level, the null grade included."""
    return t.students.groupBy("grade_level").agg(F.count(F.lit(1)).alias("n"))


GRADE_DISTRIBUTION_SQL = "SELECT grade_level, count(*) AS n FROM students GROUP BY grade_level"


@query
def avg_score_by_grade_subject(t: SchoolTables) -> DataFrame:
    """Unrounded mean score per (grade, subject as stored) over every result."""
    per_student = score_sums(t.assessments.select("student_id", "subject", "score"), by=["subject"])
    j = per_student.join(t.students.select("student_id", "grade_level"), "student_id")
    j = j.where(F.col("grade_level").isNotNull() & F.col("subject").isNotNull())
    return j.groupBy("grade_level", "subject").agg(mean_from_sums().alias("score"))


AVG_SCORE_BY_GRADE_SUBJECT_SQL = f"""
WITH {ASSESSMENTS_ENRICHED_CTE}
SELECT grade_level, subject, avg(score) AS score FROM assessments_enriched
WHERE grade_level IS NOT NULL AND subject IS NOT NULL GROUP BY grade_level, subject"""


@query
def avg_score_by_school_grade_subject(t: SchoolTables) -> DataFrame:
    """Unrounded mean score per (school name, grade, subject) over every result."""
    per_student = score_sums(t.assessments.select("student_id", "subject", "score"), by=["subject"])
    s = joins.with_schools(t.students.select("student_id", "grade_level", "school_id"),
                           t.schools, "inner", columns=("school_name",))
    j = per_student.join(s, "student_id")
    j = j.where(F.col("grade_level").isNotNull() & F.col("subject").isNotNull()
                & F.col("school_name").isNotNull())
    return j.groupBy("school_name", "grade_level", "subject").agg(mean_from_sums().alias("score"))


AVG_SCORE_BY_SCHOOL_GRADE_SUBJECT_SQL = f"""
WITH {ASSESSMENTS_ENRICHED_CTE}
SELECT school_name, grade_level, subject, avg(score) AS score FROM assessments_enriched
WHERE school_name IS NOT NULL AND grade_level IS NOT NULL AND subject IS NOT NULL
GROUP BY school_name, grade_level, subject"""


@query
def attendance_totals_by_grade(t: SchoolTables) -> DataFrame:
    """Absent and tardy records and records with a status, per non-null grade."""
    per_student = attendance_per_student(t)
    j = per_student.join(t.students.select("student_id", "grade_level"), "student_id")
    j = j.where(F.col("grade_level").isNotNull())
    return j.groupBy("grade_level").agg(
        F.sum("n_absent").alias("total_absent"),
        F.sum("n_tardy").alias("total_tardy"),
        F.sum("n_status").alias("total_days"),
    )


ATTENDANCE_TOTALS_BY_GRADE_SQL = """
SELECT s.grade_level,
       CAST(sum(CAST(coalesce(lower(a.status) = 'absent', false) AS INTEGER)) AS BIGINT) AS total_absent,
       CAST(sum(CAST(coalesce(lower(a.status) = 'tardy', false) AS INTEGER)) AS BIGINT) AS total_tardy,
       count(a.status) AS total_days
FROM attendance a JOIN students s ON a.student_id = s.student_id
WHERE s.grade_level IS NOT NULL GROUP BY s.grade_level"""


@query
def attendance_status_by_grade(t: SchoolTables) -> DataFrame:
    """Attendance records per (grade, raw status), keeping null grade and status."""
    per_student = t.attendance.groupBy("student_id", "status").agg(F.count(F.lit(1)).alias("_n"))
    j = per_student.join(t.students.select("student_id", "grade_level"), "student_id", "left")
    return j.groupBy("grade_level", "status").agg(F.sum("_n").alias("n"))


ATTENDANCE_STATUS_BY_GRADE_SQL = """
SELECT s.grade_level, a.status, count(*) AS n
FROM attendance a LEFT JOIN students s ON a.student_id = s.student_id
GROUP BY s.grade_level, a.status"""


@query
def score_histogram_by_school(t: SchoolTables) -> DataFrame:
    """Results per (school name, score band); empty bands and unbanded scores give no row."""
    a = t.assessments.select("student_id", score_bin("score").alias("score_bin"))
    per_student = a.where(F.col("score_bin").isNotNull()).groupBy("student_id", "score_bin").agg(
        F.count(F.lit(1)).alias("_n"))
    s = joins.with_schools(t.students.select("student_id", "school_id"), t.schools, "inner",
                           columns=("school_name",))
    j = per_student.join(s, "student_id").where(F.col("school_name").isNotNull())
    return j.groupBy("school_name", "score_bin").agg(F.sum("_n").alias("count"))


SCORE_HISTOGRAM_BY_SCHOOL_SQL = f"""
WITH {ASSESSMENTS_ENRICHED_CTE}, b AS (
    SELECT school_name,
           CASE WHEN score > 0 AND score <= 50 THEN '0-50' WHEN score > 50 AND score <= 60 THEN '51-60'
                WHEN score > 60 AND score <= 70 THEN '61-70' WHEN score > 70 AND score <= 80 THEN '71-80'
                WHEN score > 80 AND score <= 90 THEN '81-90' WHEN score > 90 AND score <= 100 THEN '91-100'
           END AS score_bin
    FROM assessments_enriched)
SELECT school_name, score_bin, count(*) AS count FROM b
WHERE school_name IS NOT NULL AND score_bin IS NOT NULL GROUP BY school_name, score_bin"""


@query
def overview_kpis(t: SchoolTables, nulls: str = "skip") -> DataFrame:
    """Four headline figures as text: total students, average score, % EL, % SPED.

    Uses the unjoined tables; '% EL' and '% SPED' count exactly 'Yes' among
    non-null values.  Figures are rounded to one decimal, halves to even.
    With ``nulls="propagate"`` one null score makes the average null and one
    null flag makes its percentage null.
    """
    score = F.col("score")
    avg = F.avg(score)
    if nulls == "propagate":
        avg = F.when(F.count(score) == F.count(F.lit(1)), avg)
    avg_score = t.assessments.agg(avg).scalar()
    s = t.students.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("ell_status").alias("el_known"),
        F.count_if(F.col("ell_status") == "Yes").alias("el_yes"),
        F.count("special_ed_flag").alias("sped_known"),
        F.count_if(F.col("special_ed_flag") == "Yes").alias("sped_yes"),
    )

    def percent(yes, known):
        value = round_half_even(F.try_divide(F.col(yes) * 100.0, F.col(known).cast("double")), 1)
        if nulls == "propagate":
            value = F.when(F.col(known) == F.col("total"), value)
        return F.concat(number_text(value), F.lit("%"))

    def row(metric, value):
        return F.struct(F.lit(metric).alias("Metric"), value.cast("string").alias("Value"))

    rows = F.array(
        row("Total Students", F.col("total")),
        row("Average Score", number_text(round_half_even(avg_score, 1))),
        row("% EL", percent("el_yes", "el_known")),
        row("% SPED", percent("sped_yes", "sped_known")),
    )
    return s.select(F.inline(rows))


def _percent_sql(col: str) -> str:
    value = round_half_even_sql(f"count(*) FILTER (WHERE {col} = 'Yes') * 100", f"count({col})", 1)
    return f"{number_text_sql(value)} || '%'"


OVERVIEW_KPIS_SQL = f"""
SELECT 'Total Students' AS Metric, CAST(count(*) AS VARCHAR) AS Value FROM students
UNION ALL
SELECT 'Average Score', {number_text_sql(round_half_even_sql('sum(score)', 'count(score)', 1))} FROM assessments
UNION ALL
SELECT '% EL', {_percent_sql('ell_status')} FROM students
UNION ALL
SELECT '% SPED', {_percent_sql('special_ed_flag')} FROM students"""


@query
def category_levels(t: SchoolTables, column: str = "grade_level") -> DataFrame:
    """Sorted distinct non-null values of a student or school column with their 1-based position.

    The window runs over the distinct values only, never over the rows.
    """
    table = t.students if column in t.students.columns else t.schools
    levels = table.select(F.col(column).alias("level")).where(F.col("level").isNotNull()).distinct()
    return levels.select("level", F.row_number().over(Window.orderBy("level")).cast("int").alias("position"))


CATEGORY_LEVELS_SQL = """
SELECT level, CAST(row_number() OVER (ORDER BY level) AS INTEGER) AS position
FROM (SELECT DISTINCT grade_level AS level FROM students WHERE grade_level IS NOT NULL)"""


@query
def score_cube(t: SchoolTables) -> DataFrame:
    """Score count, sum and mean for every subset of (school name, grade, subject).

    Results are first summed at the finest grain, so the cube's row expansion
    applies to one row per combination instead of one per result.
    """
    per_student = score_sums(t.assessments.select("student_id", "subject", "score"), by=["subject"])
    s = joins.with_schools(t.students.select("student_id", "grade_level", "school_id"),
                           t.schools, "left", columns=("school_name",))
    fine = per_student.join(s, "student_id", "left").groupBy("school_name", "grade_level", "subject").agg(
        F.sum("n_scores").alias("n"), F.sum("sum_score").alias("s"))
    cubed = fine.cube("school_name", "grade_level", "subject").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("n").cast("long").alias("n_scores"),
        F.sum("s").cast("long").alias("sum_score"),
    )
    return cubed.withColumn("avg_score", ratio("sum_score", "n_scores"))


SCORE_CUBE_SQL = f"""
WITH {ASSESSMENTS_ENRICHED_CTE}
SELECT school_name, grade_level, subject,
       CAST(grouping(school_name, grade_level, subject) AS INTEGER) AS grouping_id,
       count(score) AS n_scores, CAST(sum(score) AS BIGINT) AS sum_score, avg(score) AS avg_score
FROM assessments_enriched GROUP BY CUBE (school_name, grade_level, subject)"""


@query
def attendance_cube(t: SchoolTables) -> DataFrame:
    """Absent, tardy and recorded-day totals for every subset of (school_id, grade)."""
    per_student = attendance_per_student(t)
    j = per_student.join(t.students.select("student_id", "school_id", "grade_level"), "student_id", "left")
    fine = j.groupBy("school_id", "grade_level").agg(
        F.sum("n_rows").alias("r"), F.sum("n_absent").alias("a"),
        F.sum("n_tardy").alias("t"), F.sum("n_status").alias("d"))
    return fine.cube("school_id", "grade_level").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("r").cast("long").alias("n_records"),
        F.sum("a").cast("long").alias("total_absent"),
        F.sum("t").cast("long").alias("total_tardy"),
        F.sum("d").cast("long").alias("total_days"),
    )


ATTENDANCE_CUBE_SQL = """
SELECT s.school_id, s.grade_level, CAST(grouping(s.school_id, s.grade_level) AS INTEGER) AS grouping_id,
       count(*) AS n_records,
       CAST(sum(CAST(coalesce(lower(a.status) = 'absent', false) AS INTEGER)) AS BIGINT) AS total_absent,
       CAST(sum(CAST(coalesce(lower(a.status) = 'tardy', false) AS INTEGER)) AS BIGINT) AS total_tardy,
       count(a.status) AS total_days
FROM attendance a LEFT JOIN students s ON a.student_id = s.student_id
GROUP BY CUBE (s.school_id, s.grade_level)"""


RATE_GROUPS = {
    "el": "EL_flag",
    "sped": "SPED_flag",
    "grade": "grade_level",
    "school": "school_name",
}


def attendance_per_student(t: SchoolTables) -> DataFrame:
    """Attendance record counts per student by status class (shared by several reports)."""
    return t.shared("attendance_per_student",
                    lambda: attendance_counts(t.attendance.select("student_id", "status")))


def attendance_rates(t: SchoolTables, group: str, nulls: str = "skip") -> DataFrame:
    """Shares of absent and tardy records per group, long form ``(group, type, value)``.

    Shares are taken over records with a status ("skip").  With "propagate"
    one null status in a group makes both shares null, as a mean without
    null removal would.
    """
    per_student = attendance_per_student(t)
    students = t.students.select("student_id", "school_id", "grade_level", "ell_status", "special_ed_flag")
    j = per_student.join(students, "student_id", "left")
    if group == "school_name":
        j = joins.with_schools(j, t.schools, "left", columns=("school_name",))
    j = j.withColumns(
        {"EL_flag": lenient_label("ell_status", *EL_LABELS),
         "SPED_flag": lenient_label("special_ed_flag", *SPED_LABELS)})
    g = j.groupBy(group).agg(F.sum("n_absent").alias("a"), F.sum("n_tardy").alias("t"),
                             F.sum("n_status").alias("d"), F.sum("n_rows").alias("r"))
    complete = F.col("d") == F.col("r") if nulls == "propagate" else F.lit(True)
    wide = g.select(group,
                    F.when(complete, ratio("a", "d")).alias("avg_absent"),
                    F.when(complete, ratio("t", "d")).alias("avg_tardy"))
    return wide.unpivot([group], ["avg_absent", "avg_tardy"], "type", "value")


def _rates_sql(group: str) -> str:
    return f"""
WITH {ATTENDANCE_ENRICHED_CTE}
SELECT {group}, 'avg_absent' AS type, avg(absent_flag) AS value FROM attendance_enriched GROUP BY {group}
UNION ALL
SELECT {group}, 'avg_tardy', avg(tardy_flag) FROM attendance_enriched GROUP BY {group}"""


@query
def attendance_rates_by_el(t: SchoolTables, nulls: str = "skip") -> DataFrame:
    """Absent and tardy shares per English-learner group (lenient label), long form."""
    return attendance_rates(t, "EL_flag", nulls)


@query
def attendance_rates_by_sped(t: SchoolTables, nulls: str = "skip") -> DataFrame:
    """Absent and tardy shares per special-education group (lenient label), long form."""
    return attendance_rates(t, "SPED_flag", nulls)


@query
def attendance_rates_by_grade(t: SchoolTables, nulls: str = "skip") -> DataFrame:
    """Absent and tardy shares per grade, long form."""
    return attendance_rates(t, "grade_level", nulls)


@query
def attendance_rates_by_school(t: SchoolTables, nulls: str = "skip") -> DataFrame:
    """Absent and tardy shares per school name, long form."""
    return attendance_rates(t, "school_name", nulls)


ATTENDANCE_RATES_BY_EL_SQL = _rates_sql("EL_flag")
ATTENDANCE_RATES_BY_SPED_SQL = _rates_sql("SPED_flag")
ATTENDANCE_RATES_BY_GRADE_SQL = _rates_sql("grade_level")
ATTENDANCE_RATES_BY_SCHOOL_SQL = _rates_sql("school_name")
