"""Absence over longer periods: how many different students, and how soon they become chronically absent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_text
from cohortlens.plans.attendance import CURRENT_ATTENDANCE_CTE, current_attendance
from cohortlens.plans.roster import dedup_roster
from cohortlens.session import job_dir
from cohortlens.sinks.datasets import write_datasets
from cohortlens.sources.tables import SchoolTables, query

UNMATCHED_SCANS = 99999999


def daily_absentees(t: SchoolTables, precision: int = 14) -> DataFrame:
    """``(date, students)``: a sketch of the different students absent on each day.

    With 2 to the power of ``precision`` registers an estimate is off by 0.8 % on average, whatever is merged.
    """
    cur = current_attendance(t, "student_id", "date", "status").where(
        F.col("student_id").isNotNull() & F.col("date").isNotNull() & (F.lower("status") == "absent"))
    return cur.groupBy("date").agg(F.hll_sketch_agg("student_id", precision).alias("students"))


def absentees_between(daily: DataFrame, first: dt.date, last: dt.date) -> float:
    """Estimated number of different students absent from ``first`` to ``last``, from the daily sketches alone."""
    found = daily.where(F.col("date").between(first, last)).agg(F.hll_sketch_estimate(F.hll_union_agg("students")))
    return float(found.first()[0] or 0)


@query
def distinct_absentees_by_period(t: SchoolTables, out_dir: str | None = None) -> DataFrame:
    """Estimated number of different students absent in every run of whole months.

    Writes one sketch per day and answers every period from these.
    """
    out_dir = out_dir or job_dir(t.spark, "distinct_absentees_by_period", t.source)
    daily = t.spark.read.parquet(write_datasets({"daily": daily_absentees(t)}, out_dir)["daily"])
    monthly = daily.groupBy(month_text("date").alias("month")).agg(F.hll_union_agg("students").alias("students"))
    months = F.array(*[F.lit(row[0]) for row in daily.select(month_text("date")).distinct().collect()])
    months = months.cast("array<string>")
    covering = monthly.withColumn("from_month", F.explode(F.filter(months, lambda m: m <= F.col("month")))).withColumn(
        "to_month", F.explode(F.filter(months, lambda m: m >= F.col("month"))))
    return covering.groupBy("from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("students")).cast("double").alias("n_students_est"))


@query
def time_to_chronic_absence(t: SchoolTables, limit: int = 18) -> DataFrame:
    """Per grade, the share of students not yet chronically absent after each number of school days.

    A student becomes chronic on the ``limit``-th absent day.  Others count as observed up to their last recorded day, so
    that those who leave early do not pass for good attenders (Kaplan-Meier).  A window holds one student's days, or
    one grade's day numbers.
    """
    cur = current_attendance(t, "student_id", "date", "status").dropna().where(F.col("student_id") != UNMATCHED_SCANS)
    days = cur.groupBy("student_id", "date").agg(F.max(F.lower("status") == "absent").alias("absent"))
    by_day = Window.partitionBy("student_id").orderBy("date")
    numbered = days.select("student_id", F.row_number().over(by_day).alias("day_no"),
                           F.count_if(F.col("absent")).over(by_day).alias("n_absent"))
    students = numbered.groupBy("student_id").agg(
        F.min(F.when(F.col("n_absent") >= limit, F.col("day_no"))).alias("chronic"), F.max("day_no").alias("last"))
    grades = dedup_roster(t.students).select("student_id", "grade_level")
    left = students.join(grades, "student_id", "left").groupBy("grade_level", F.coalesce("chronic", "last").alias("day_no")).agg(
        F.count(F.lit(1)).alias("n_leaving"), F.count("chronic").alias("n_events"))
    later = Window.partitionBy("grade_level").orderBy(F.desc("day_no"))
    events = left.withColumn("n_at_risk", F.sum("n_leaving").over(later)).where("n_events > 0")
    earlier = Window.partitionBy("grade_level").orderBy("day_no")
    return events.select("grade_level", "day_no", "n_at_risk", "n_events", F.product(
        1 - F.col("n_events") / F.col("n_at_risk")).over(earlier).alias("share_not_chronic"))


TIME_TO_CHRONIC_ABSENCE_SQL = f"""
WITH {CURRENT_ATTENDANCE_CTE},
d AS (SELECT student_id, date, bool_or(lower(status) = 'absent') AS absent FROM current_attendance
      WHERE student_id <> 99999999 AND date IS NOT NULL AND status IS NOT NULL GROUP BY ALL),
n AS (SELECT *, row_number() OVER w AS day_no, count(*) FILTER (WHERE absent) OVER w AS n_absent
      FROM d WINDOW w AS (PARTITION BY student_id ORDER BY date)),
s AS (SELECT student_id, min(day_no) FILTER (WHERE n_absent >= 18) AS chronic, max(day_no) AS last FROM n GROUP BY ALL),
g AS (SELECT student_id, grade_level FROM students QUALIFY row_number() OVER (PARTITION BY student_id
          ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, grade_level DESC NULLS LAST) = 1),
o AS (SELECT grade_level, chronic, coalesce(chronic, last) AS until FROM s LEFT JOIN g USING (student_id)),
e AS (SELECT grade_level, chronic AS day_no, count(*) AS n_events FROM o WHERE chronic IS NOT NULL GROUP BY ALL),
r AS (SELECT e.grade_level, e.day_no, e.n_events, count(*) AS n_at_risk
      FROM e JOIN o ON o.grade_level IS NOT DISTINCT FROM e.grade_level AND o.until >= e.day_no GROUP BY ALL)
SELECT grade_level, CAST(day_no AS INTEGER) AS day_no, n_at_risk, n_events,
       product(1 - n_events / n_at_risk) OVER (PARTITION BY grade_level ORDER BY day_no) AS share_not_chronic
FROM r"""
