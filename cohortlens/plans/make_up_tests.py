"""Tests that students still owe, so that schools can schedule make-up dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.versions import current_versions
from cohortlens.plans.roster import dedup_roster
from cohortlens.plans.school_days import UNMATCHED_SCANS
from cohortlens.session import stored
from cohortlens.sources.tables import SchoolTables, query


def held_sessions(results: DataFrame) -> DataFrame:
    """``(subject, month, next)``: months in which at least half as many students have a result as in the subject's fullest.

    ``next`` is the month of the subject's following session, null after the last one.  ``results`` holds
    ``(student_id, subject, month)``.
    """
    months = results.groupBy("subject", "month").agg(F.count_distinct("student_id").alias("n"))
    most = F.max("n").over(Window.partitionBy("subject"))
    return months.withColumn("most", most).where("2 * n >= most").select(
        "subject", "month", F.lead("month").over(Window.partitionBy("subject").orderBy("month")).alias("next"))


@query
def missing_test_results(t: SchoolTables) -> DataFrame:
    """Students who were at school in the month of a test session but have no result from it, nor made it up since.

    A result counts for the latest session up to its month, so each student is compared with the sessions of
    the months they attended, never with all results.
    """
    month = F.trunc("test_date", "month").alias("month")
    results = current_versions(t.assessments, "assessment_id").where(F.col("score").between(0, 100)).select(
        "student_id", F.lower(F.trim("subject")).alias("subject"), month).dropna().distinct()
    results = stored(results)
    sessions = stored(held_sessions(results))
    taken = results.withColumnRenamed("month", "taken").join(sessions, "subject").where(
        "taken >= month and (next is null or taken < next)").select("student_id", "subject", "month")
    current = current_versions(t.attendance.select("attendance_id", "recorded_at", "student_id", "date"), "attendance_id")
    attended = current.where(F.col("student_id") != UNMATCHED_SCANS).select(
        "student_id", F.trunc("date", "month").alias("month")).distinct()
    owed = attended.join(sessions, "month").join(taken, ["student_id", "subject", "month"], "left_anti")
    schools = dedup_roster(t.students).select("student_id", "school_id")
    return owed.join(schools, "student_id").select("student_id", "subject", F.date_format("month", "yyyy-MM").alias("month"), "school_id")


MISSING_TEST_RESULTS_SQL = """
WITH r AS (SELECT student_id AS s, lower(trim(subject, ' ')) AS subject, strftime(test_date, '%Y-%m') AS m
           FROM (SELECT * FROM assessments QUALIFY row_number() OVER (PARTITION BY assessment_id ORDER BY recorded_at DESC) = 1)
           WHERE score BETWEEN 0 AND 100 AND student_id IS NOT NULL AND subject IS NOT NULL AND test_date IS NOT NULL),
n AS (SELECT subject, m, count(DISTINCT s) AS n FROM r GROUP BY ALL),
w AS (SELECT subject, m FROM n JOIN (SELECT subject, max(n) AS most FROM n GROUP BY 1) USING (subject) WHERE n >= most / 2),
a AS (SELECT DISTINCT student_id AS s, strftime(date, '%Y-%m') AS m
      FROM (SELECT * FROM attendance QUALIFY row_number() OVER (PARTITION BY attendance_id ORDER BY recorded_at DESC) = 1)),
school AS (SELECT student_id AS s, school_id FROM students WHERE student_id <> 99999999
           QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY first_name DESC NULLS LAST,
               last_name DESC NULLS LAST, grade_level DESC NULLS LAST, school_id DESC NULLS LAST) = 1),
last AS (SELECT r.s, r.subject, max(w.m) AS m FROM r JOIN w ON r.subject = w.subject AND w.m <= r.m GROUP BY r.s, r.subject, r.m)
SELECT s AS student_id, subject, m AS month, school_id FROM w JOIN a USING (m) JOIN school USING (s)
WHERE (s, subject, m) NOT IN (SELECT (s, subject, m) FROM last)"""
