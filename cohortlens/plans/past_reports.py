"""Past reports replayed as they stood, from the times at which records and transfers became known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_text, utc_month
from cohortlens.plans.roster import applicable_changes, dedup_roster
from cohortlens.sources.tables import SchoolTables, query

ALWAYS, NEVER = "", "~"          # sort before and after every 'yyyy-MM'


def known_until(rows: DataFrame, key: str, since: str = "since") -> DataFrame:
    """``rows`` with ``until``, the month from which the key's next row holds instead; keys have one row a month at most."""
    following = F.lead(since).over(Window.partitionBy(key).orderBy(since))
    return rows.withColumn("until", F.coalesce(following, F.lit(NEVER)))


def last_of_month(rows: DataFrame, key: str, at: Column, order: list[str]) -> DataFrame:
    """The last row of each key in each month of ``at``, with that month as ``since``."""
    months = rows.withColumn("since", at)
    last = Window.partitionBy(key, "since").orderBy(*[F.desc(c) for c in order])
    return months.withColumn("_place", F.row_number().over(last)).where("_place = 1").drop("_place")


def known_schools(students: DataFrame, updates: DataFrame) -> DataFrame:
    """``(student_id, school_id, since, until)``: the school each student was known to attend, without gaps."""
    changes = last_of_month(applicable_changes(updates), "student_id", utc_month("changed_at"), ["changed_at", "change_id"])
    changes = changes.select("student_id", F.when(F.col("op") == "upsert", F.col("school_id")).alias("school_id"), "since")
    before = dedup_roster(students).select("student_id", "school_id", F.lit(ALWAYS).alias("since"))
    unlisted = changes.select("student_id").distinct().join(before, "student_id", "left_anti").select(
        "student_id", F.lit(None).cast("long").alias("school_id"), F.lit(ALWAYS).alias("since"))
    return known_until(before.unionByName(unlisted).unionByName(changes), "student_id")


@query
def attendance_report_as_known(t: SchoolTables) -> DataFrame:
    """The monthly attendance report per school as each month's end knew it, corrections and transfers included.

    A record counts from the month it was recorded until a later version replaces it, and a student's
    school holds from one known change to the next.  Records are therefore counted per student and period first,
    matched with the periods of the student's schools, and enter a school's figures as one addition and one removal.
    No record is repeated for the reports it appears in.
    """
    facts = t.attendance.select("attendance_id", "student_id", "date", "status", "recorded_at")
    versions = known_until(last_of_month(facts, "attendance_id", utc_month("recorded_at"), ["recorded_at"]), "attendance_id")
    counted = versions.where("student_id is not null and date is not null and status is not null").groupBy(
        "student_id", month_text("date").alias("month"), "since", "until").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.lower("status") == "present").alias("present"))
    schools = known_schools(t.students, t.student_updates).withColumnsRenamed({"since": "from", "until": "to"})
    start, end = F.greatest("since", F.coalesce("from", F.lit(ALWAYS))), F.least("until", F.coalesce("to", F.lit(NEVER)))
    held = counted.join(schools, "student_id", "left").withColumns({"start": start, "end": end}).where("start < end")
    steps = F.array(F.struct(F.col("start").alias("at"), F.col("n"), F.col("present")),
                    F.struct(F.col("end").alias("at"), (-F.col("n")).alias("n"), (-F.col("present")).alias("present")))
    changes = held.select("school_id", "month", F.inline(steps)).groupBy("school_id", "month", "at").agg(
        F.sum("n").alias("n"), F.sum("present").alias("present"))
    months = [row[0] for row in t.attendance.select(utc_month("recorded_at")).distinct().collect()]
    reports = F.filter(F.array(*map(F.lit, sorted(months))).cast("array<string>"), lambda month: month >= F.col("at"))
    totals = changes.withColumn("report_month", F.explode(reports)).groupBy("report_month", "school_id", "month").agg(
        F.sum("n").alias("n_records"), F.sum("present").alias("n_present"))
    return totals.where("n_records > 0").withColumn("present_rate", F.col("n_present") / F.col("n_records"))


ATTENDANCE_REPORT_AS_KNOWN_SQL = """
WITH a AS (SELECT *, strftime(timezone('UTC', recorded_at), '%Y-%m') AS m FROM attendance),
reports AS (SELECT DISTINCT m AS report_month FROM a),
known AS (
    SELECT report_month, a.* FROM reports JOIN a ON a.m <= report_month
    QUALIFY row_number() OVER (PARTITION BY report_month, attendance_id ORDER BY recorded_at DESC) = 1),
changes AS (
    SELECT report_month, student_id, CASE WHEN op = 'upsert' THEN school_id END AS school_id
    FROM reports JOIN student_updates ON strftime(timezone('UTC', changed_at), '%Y-%m') <= report_month
    QUALIFY row_number() OVER (PARTITION BY report_month, student_id ORDER BY changed_at DESC, change_id DESC) = 1),
roster AS (
    SELECT student_id, school_id FROM students
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST,
        grade_level DESC NULLS LAST, school_id DESC NULLS LAST) = 1)
SELECT k.report_month, CASE WHEN c.student_id IS NOT NULL THEN c.school_id ELSE r.school_id END AS school,
       strftime(k.date, '%Y-%m') AS month, count(*) AS n_records,
       count(*) FILTER (WHERE lower(k.status) = 'present') AS n_present,
       count(*) FILTER (WHERE lower(k.status) = 'present') / count(*) AS present_rate
FROM known k LEFT JOIN changes c ON c.report_month = k.report_month AND c.student_id = k.student_id
LEFT JOIN roster r ON r.student_id = k.student_id
WHERE k.student_id IS NOT NULL AND k.date IS NOT NULL AND k.status IS NOT NULL
GROUP BY ALL"""
