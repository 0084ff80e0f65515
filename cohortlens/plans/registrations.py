"""Students who were probably registered twice under a misspelt name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import normalize_name
from cohortlens.operators.spelling import misspelt_pairs
from cohortlens.operators.versions import current_versions
from cohortlens.sources.tables import SchoolTables, query


def misspelt_students(students: DataFrame) -> DataFrame:
    """``(student_a, student_b)``, smaller id first: same school, grades at most one apart, one name one edit apart.

    The other name is equal.  Names are compared per school before students are, so that many
    namesakes cost one comparison.  Rows with a null id, school, grade or name match nothing.
    """
    rows = students.select("student_id", "school_id", "grade_level", normalize_name("first_name").alias("first"),
                           normalize_name("last_name").alias("last")).dropna().distinct()
    pairs = None
    for text, same in (("first", "last"), ("last", "first")):
        names = misspelt_pairs(rows, text, ["school_id", same])
        a = rows.join(names, ["school_id", same, text]).select(
            "school_id", same, F.col("other").alias(text), F.col("student_id").alias("student_a"), F.col("grade_level").alias("grade"))
        found = a.join(rows, ["school_id", same, text]).where(
            (F.col("student_a") < F.col("student_id")) & (F.abs(F.col("grade") - F.col("grade_level")) <= 1))
        found = found.select("student_a", F.col("student_id").alias("student_b"))
        pairs = found if pairs is None else pairs.union(found)
    return pairs.distinct()


@query
def likely_duplicate_students(t: SchoolTables) -> DataFrame:
    """Pairs of students probably registered twice, with the days on which both were present.

    Two registrations of one person are hardly ever both present, so many such days speak for two persons.
    """
    pairs = misspelt_students(t.students)
    named = pairs.select("student_a").union(pairs.select("student_b")).distinct().toDF("student_id")
    current = current_versions(t.attendance.select("attendance_id", "student_id", "date", "status", "recorded_at"), "attendance_id")
    present = current.where((F.lower("status") == "present") & F.col("date").isNotNull())
    days = present.join(named, "student_id", "left_semi").groupBy("student_id").agg(F.collect_set("date").alias("days"))
    for side in ("a", "b"):
        pairs = pairs.join(days.toDF(f"student_{side}", f"days_{side}"), f"student_{side}", "left")
    both = F.size(F.array_intersect("days_a", "days_b"))
    return pairs.select("student_a", "student_b", F.when(
        F.col("days_a").isNotNull() & F.col("days_b").isNotNull(), both).otherwise(0).cast("long").alias("n_days_both"))


LIKELY_DUPLICATE_STUDENTS_SQL = r"""
WITH s AS (
    SELECT DISTINCT student_id AS id, school_id AS school, grade_level AS grade,
           lower(regexp_replace(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS f,
           lower(regexp_replace(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS l
    FROM students),
c AS (
    SELECT a.id AS student_a, b.id AS student_b, CASE WHEN a.l = b.l THEN a.f ELSE a.l END AS x,
           CASE WHEN a.l = b.l THEN b.f ELSE b.l END AS y
    FROM s a JOIN s b ON a.school = b.school AND a.id < b.id AND abs(a.grade - b.grade) <= 1
        AND ((a.f = b.f AND a.l <> b.l) OR (a.l = b.l AND a.f <> b.f)) AND abs(length(a.f || a.l) - length(b.f || b.l)) <= 1),
p AS (
    SELECT DISTINCT student_a, student_b FROM c
    WHERE (length(x) = length(y) AND list_bool_or([
               left(x, i - 1) = left(y, i - 1) AND (substr(x, i + 1) = substr(y, i + 1)
                   OR (substr(x, i, 1) = substr(y, i + 1, 1) AND substr(x, i + 1, 1) = substr(y, i, 1)
                       AND substr(x, i + 2) = substr(y, i + 2))) FOR i IN range(1, length(x) + 1)]))
       OR (length(x) = length(y) + 1 AND list_bool_or([left(x, i - 1) || substr(x, i + 1) = y FOR i IN range(1, length(x) + 1)]))
       OR (length(y) = length(x) + 1 AND list_bool_or([left(y, i - 1) || substr(y, i + 1) = x FOR i IN range(1, length(y) + 1)]))),
r AS (SELECT * FROM attendance QUALIFY row_number() OVER (PARTITION BY attendance_id ORDER BY recorded_at DESC) = 1),
d AS (SELECT DISTINCT student_id, date FROM r WHERE lower(status) = 'present' AND date IS NOT NULL)
SELECT student_a, student_b, count(b.date) AS n_days_both
FROM p LEFT JOIN d a ON a.student_id = student_a LEFT JOIN d b ON b.student_id = student_b AND b.date = a.date
GROUP BY ALL"""
