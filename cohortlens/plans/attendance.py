"""Attendance analytics over the current version of each record.

A corrected record is re-sent with the same attendance_id and a later
``recorded_at``; only its latest version counts here.  Double entries (a
second id for the same student and day) are separate records and do count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_text, utc_date, week_start
from cohortlens.functions.numbers import ratio
from cohortlens.operators.versions import current_versions
from cohortlens.plans.sqltext import CURRENT_ATTENDANCE_CTE, STUDENT_ABSENCE_CTE
from cohortlens.sources.tables import SchoolTables, query


def current_attendance(t: SchoolTables, *columns: str) -> DataFrame:
    """Latest version of every attendance record, projected to ``columns``.

    Projecting before the de-duplication keeps the shuffle to the columns
    the report reads; the latest row of the projection is the projection of
    the latest row.
    """
    cols = ["attendance_id", "recorded_at", *[c for c in columns if c not in ("attendance_id", "recorded_at")]]
    return current_versions(t.attendance.select(*cols), "attendance_id", "recorded_at")


def student_absence(t: SchoolTables) -> DataFrame:
    """Per student: current records with a status, absences, tardies and their rates."""
    cur = current_attendance(t, "student_id", "status")
    cur = cur.where(F.col("student_id").isNotNull() & F.col("status").isNotNull())
    low = F.lower("status")
    g = cur.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(low == "absent").alias("n_absent"),
        F.count_if(low == "tardy").alias("n_tardy"),
    )
    return g.withColumns({"absence_rate": ratio("n_absent", "n_records"),
                          "tardy_rate": ratio("n_tardy", "n_records")})


@query
def chronic_absenteeism(t: SchoolTables, threshold: float = 0.10) -> DataFrame:
    """Per student: current records, absences, absence rate and the chronic flag."""
    a = student_absence(t)
    return a.select("student_id", "n_records", "n_absent", "absence_rate",
                    (F.col("absence_rate") >= threshold).alias("is_chronic"))


CHRONIC_ABSENTEEISM_SQL = f"""
WITH {CURRENT_ATTENDANCE_CTE}, {STUDENT_ABSENCE_CTE}
SELECT student_id, n_records, n_absent, absence_rate, absence_rate >= 0.10 AS is_chronic
FROM student_absence"""


@query
def absence_streaks(t: SchoolTables) -> DataFrame:
    """Each student's longest run of consecutive recorded days marked absent.

    Runs follow the student's own recorded days, so a day without a record
    neither breaks nor extends a run.  The window runs over one row per
    student and day (gaps and islands), never over raw records.
    """
    cur = current_attendance(t, "student_id", "date", "status")
    cur = cur.where(F.col("student_id").isNotNull() & F.col("date").isNotNull() & F.col("status").isNotNull())
    days = cur.groupBy("student_id", "date").agg(F.max(F.lower("status") == "absent").alias("absent"))
    by_day = Window.partitionBy("student_id").orderBy("date")
    by_kind = Window.partitionBy("student_id", "absent").orderBy("date")
    runs = days.withColumn("run", F.row_number().over(by_day) - F.row_number().over(by_kind))
    streaks = runs.where("absent").groupBy("student_id", "run").agg(
        F.count(F.lit(1)).alias("length"), F.min("date").alias("start"), F.max("date").alias("end"))
    best = streaks.groupBy("student_id").agg(
        F.min(F.struct((-F.col("length")).alias("neg"), "start", "end")).alias("b"))
    return best.select("student_id", (-F.col("b.neg")).cast("int").alias("longest_streak"),
                       F.col("b.start").alias("streak_start"), F.col("b.end").alias("streak_end"))


ABSENCE_STREAKS_SQL = f"""
WITH {CURRENT_ATTENDANCE_CTE},
days AS (
    SELECT student_id, date, bool_or(lower(status) = 'absent') AS absent FROM current_attendance
    WHERE student_id IS NOT NULL AND date IS NOT NULL AND status IS NOT NULL GROUP BY student_id, date),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY date)
              - row_number() OVER (PARTITION BY student_id, absent ORDER BY date) AS run FROM days),
streaks AS (
    SELECT student_id, run, count(*) AS length, min(date) AS s, max(date) AS e
    FROM runs WHERE absent GROUP BY student_id, run)
SELECT student_id, CAST(length AS INTEGER) AS longest_streak, s AS streak_start, e AS streak_end
FROM streaks QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY length DESC, s) = 1"""


@query
def weekly_attendance_trend(t: SchoolTables) -> DataFrame:
    """Weekly share of present records per school (weeks start on Monday)."""
    cur = current_attendance(t, "student_id", "date", "status")
    cur = cur.where(F.col("date").isNotNull() & F.col("status").isNotNull())
    per_student = cur.groupBy("student_id", week_start("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.lower("status") == "present").alias("p"))
    j = per_student.join(t.students.select("student_id", "school_id"), "student_id", "left")
    g = j.groupBy("school_id", "week_start").agg(F.sum("n").alias("n_records"), F.sum("p").alias("n_present"))
    return g.withColumn("present_rate", ratio("n_present", "n_records"))


WEEKLY_ATTENDANCE_TREND_SQL = f"""
WITH {CURRENT_ATTENDANCE_CTE}
SELECT s.school_id, CAST(date_trunc('week', a.date) AS DATE) AS week_start, count(*) AS n_records,
       count(*) FILTER (WHERE lower(a.status) = 'present') AS n_present,
       (count(*) FILTER (WHERE lower(a.status) = 'present'))::DOUBLE / count(*) AS present_rate
FROM current_attendance a LEFT JOIN students s ON a.student_id = s.student_id
WHERE a.date IS NOT NULL AND a.status IS NOT NULL
GROUP BY s.school_id, CAST(date_trunc('week', a.date) AS DATE)"""


@query
def top_absent_students(t: SchoolTables, k: int = 100) -> DataFrame:
    """The ``k`` students with the most current absence records (ties by student_id).

    ``orderBy(...).limit(k)`` is planned as a distributed top-k: each task keeps
    its own best ``k`` and only those are merged.
    """
    cur = current_attendance(t, "student_id", "status")
    cur = cur.where(F.col("student_id").isNotNull() & (F.lower("status") == "absent"))
    counts = cur.groupBy("student_id").agg(F.count(F.lit(1)).alias("n_absent"))
    top = counts.orderBy(F.desc("n_absent"), F.asc("student_id")).limit(k)
    order = Window.orderBy(F.desc("n_absent"), F.asc("student_id"))
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


TOP_ABSENT_STUDENTS_SQL = f"""
WITH {CURRENT_ATTENDANCE_CTE}, c AS (
    SELECT student_id, count(*) AS n_absent FROM current_attendance
    WHERE student_id IS NOT NULL AND lower(status) = 'absent' GROUP BY student_id)
SELECT student_id, n_absent, CAST(row_number() OVER (ORDER BY n_absent DESC, student_id) AS INTEGER) AS rank
FROM c ORDER BY n_absent DESC, student_id LIMIT 100"""


@query
def approx_distinct_students_per_day(t: SchoolTables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct students with a record on each day (HyperLogLog++, ``rsd`` error)."""
    a = t.attendance.select("date", "student_id")
    a = a.where(F.col("date").isNotNull() & F.col("student_id").isNotNull())
    return a.groupBy("date").agg(F.approx_count_distinct("student_id", rsd).cast("double").alias("n_students_est"))


@query
def chronic_absence_by_school(t: SchoolTables, threshold: float = 0.10) -> DataFrame:
    """Per school and grade: students with current records, how many are chronically absent, and the share.

    A school's students are the distinct ids of student rows naming it (a
    student stored with two schools or grades counts in each); each is
    counted once with the absence rate of its current records.
    """
    members = t.students.select("school_id", "grade_level", "student_id").where(
        F.col("school_id").isNotNull() & F.col("student_id").isNotNull()).distinct()
    j = members.join(student_absence(t).select("student_id", "absence_rate"), "student_id")
    g = j.groupBy("school_id", "grade_level").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.count_if(F.col("absence_rate") >= threshold).alias("n_chronic"))
    return g.withColumn("chronic_share", ratio("n_chronic", "n_students"))


CHRONIC_ABSENCE_BY_SCHOOL_SQL = f"""
WITH {CURRENT_ATTENDANCE_CTE}, {STUDENT_ABSENCE_CTE},
m AS (SELECT DISTINCT school_id, grade_level, student_id FROM students
      WHERE school_id IS NOT NULL AND student_id IS NOT NULL)
SELECT m.school_id, m.grade_level, count(*) AS n_students,
       count(*) FILTER (WHERE a.absence_rate >= 0.10) AS n_chronic,
       (count(*) FILTER (WHERE a.absence_rate >= 0.10))::DOUBLE / count(*) AS chronic_share
FROM m JOIN student_absence a ON m.student_id = a.student_id
GROUP BY m.school_id, m.grade_level"""


@query
def attendance_status_audit(t: SchoolTables) -> DataFrame:
    """Attendance records re-sent in later versions: version count, first and final status.

    Exact repeats are one version (rows equal in attendance_id and
    recorded_at are copies).  ``changed`` compares the first and final status
    exactly, nulls equal only to each other.
    """
    a = t.attendance.select("attendance_id", "recorded_at", "status")
    versions = a.groupBy("attendance_id", "recorded_at").agg(F.max("status").alias("status"))
    g = versions.groupBy("attendance_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min_by("status", "recorded_at").alias("first_status"),
        F.max_by("status", "recorded_at").alias("final_status"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("final_recorded_at"))
    g = g.where(F.col("n_versions") > 1)
    return g.withColumn("changed", ~F.col("first_status").eqNullSafe(F.col("final_status")))


ATTENDANCE_STATUS_AUDIT_SQL = """
WITH v AS (SELECT DISTINCT attendance_id, recorded_at, status FROM attendance)
SELECT attendance_id, count(*) AS n_versions, arg_min_null(status, recorded_at) AS first_status,
       arg_max_null(status, recorded_at) AS final_status, min(recorded_at) AS first_recorded_at,
       max(recorded_at) AS final_recorded_at,
       arg_min_null(status, recorded_at) IS DISTINCT FROM arg_max_null(status, recorded_at) AS changed
FROM v GROUP BY attendance_id HAVING count(*) > 1"""


@query
def school_attendance_by_weekday(t: SchoolTables) -> DataFrame:
    """Per school and weekday (1 = Monday ... 7 = Sunday), current records and the share present."""
    cur = current_attendance(t, "student_id", "date", "status")
    cur = cur.where(F.col("date").isNotNull() & F.col("status").isNotNull())
    weekday = ((F.dayofweek("date") + 5) % 7 + 1).alias("weekday")
    per_student = cur.groupBy("student_id", weekday).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.lower("status") == "present").alias("p"))
    j = per_student.join(t.students.select("student_id", "school_id"), "student_id", "left")
    g = j.groupBy("school_id", "weekday").agg(F.sum("n").alias("n_records"), F.sum("p").alias("n_present"))
    return g.withColumn("present_rate", ratio("n_present", "n_records"))


SCHOOL_ATTENDANCE_BY_WEEKDAY_SQL = f"""
WITH {CURRENT_ATTENDANCE_CTE}
SELECT s.school_id, CAST(isodow(a.date) AS INTEGER) AS weekday, count(*) AS n_records,
       count(*) FILTER (WHERE lower(a.status) = 'present') AS n_present,
       (count(*) FILTER (WHERE lower(a.status) = 'present'))::DOUBLE / count(*) AS present_rate
FROM current_attendance a LEFT JOIN students s ON a.student_id = s.student_id
WHERE a.date IS NOT NULL AND a.status IS NOT NULL
GROUP BY s.school_id, isodow(a.date)"""


@query
def late_record_share_by_school(t: SchoolTables, days: int = 1) -> DataFrame:
    """Per school and month, the share of attendance records that arrived more than ``days`` days after their date.

    A record counts at its first arrival, so repeats and later corrections do not; it counts once for
    every school stored for its student, and under a null school if the student is unknown.
    """
    first = t.attendance.groupBy("attendance_id").agg(
        F.min(F.struct("recorded_at", "student_id", "date")).alias("r")).select("r.*").where("date is not null")
    late = F.date_diff(utc_date("recorded_at"), "date") > days
    counts = first.groupBy("student_id", month_text("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"))
    schools = t.students.select("student_id", "school_id").distinct()
    g = counts.join(schools, "student_id", "left").groupBy("school_id", "month").agg(
        F.sum("n").alias("n_records"), F.sum("late").alias("n_late"))
    return g.withColumn("late_share", F.col("n_late") / F.col("n_records"))
