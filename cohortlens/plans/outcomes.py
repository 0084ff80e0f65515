"""Student outcomes: early warnings, school comparisons, growth and models.

"Valid scores" are the current version of each result (greatest
``recorded_at`` per assessment_id) with a score from 0 to 100.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_text
from cohortlens.functions.labels import EL_LABELS, is_valid_score, lenient_label
from cohortlens.functions.numbers import ratio
from cohortlens.operators import joins
from cohortlens.operators.preagg import mean_from_sums, score_sums
from cohortlens.operators.ranking import percent_rank_in_group
from cohortlens.operators.stats import differs
from cohortlens.operators.versions import current_versions
from cohortlens.plans.attendance import current_attendance, student_absence
from cohortlens.plans.sqltext import (
    ASSESSMENTS_ENRICHED_CTE,
    CURRENT_ASSESSMENTS_CTE,
    CURRENT_ATTENDANCE_CTE,
    STUDENT_ABSENCE_CTE,
    STUDENT_SCORE_CTE,
)
from cohortlens.sources.tables import SchoolTables, query

SUBJECTS = ("Math", "English", "Science")
AT_RISK_SCORE = 70.0
CHRONIC_RATE = 0.10


def valid_current_scores(t: SchoolTables, *columns: str) -> DataFrame:
    """Current version of every result with a score from 0 to 100."""
    cols = ["assessment_id", "recorded_at", "score",
            *[c for c in columns if c not in ("assessment_id", "recorded_at", "score")]]
    cur = current_versions(t.assessments.select(*cols), "assessment_id", "recorded_at")
    return cur.where(is_valid_score("score"))


def student_scores(t: SchoolTables) -> DataFrame:
    """Per student: mean of valid current scores (students without one are absent)."""
    v = valid_current_scores(t, "student_id").where(F.col("student_id").isNotNull())
    return v.groupBy("student_id").agg(F.avg("score").alias("avg_score"))


@query
def early_warning_list(t: SchoolTables, score_threshold: float = AT_RISK_SCORE,
                       absence_threshold: float = CHRONIC_RATE) -> DataFrame:
    """Students flagged by a low mean score, chronic absence, or both."""
    scores = student_scores(t)
    absence = student_absence(t).select("student_id", "absence_rate")
    j = scores.join(absence, "student_id", "full")
    low = F.coalesce(F.col("avg_score") < score_threshold, F.lit(False))
    absent = F.coalesce(F.col("absence_rate") >= absence_threshold, F.lit(False))
    reason = F.when(low & absent, "both").when(low, "score").when(absent, "attendance")
    return j.where(low | absent).select("student_id", "avg_score", "absence_rate", reason.alias("reason"))


EARLY_WARNING_LIST_SQL = f"""
WITH {CURRENT_ATTENDANCE_CTE}, {CURRENT_ASSESSMENTS_CTE}, {STUDENT_ABSENCE_CTE}, {STUDENT_SCORE_CTE},
j AS (
    SELECT coalesce(s.student_id, a.student_id) AS student_id, s.avg_score, a.absence_rate,
           coalesce(s.avg_score < 70, false) AS low, coalesce(a.absence_rate >= 0.10, false) AS absent
    FROM student_score s FULL JOIN student_absence a ON s.student_id = a.student_id)
SELECT student_id, avg_score, absence_rate,
       CASE WHEN low AND absent THEN 'both' WHEN low THEN 'score' ELSE 'attendance' END AS reason
FROM j WHERE low OR absent"""


BANDS = (("0-5%", 0.0, 0.05), ("5-10%", 0.05, 0.10), ("10-20%", 0.10, 0.20), ("20%+", 0.20, None))


def absence_band(rate):
    expr = None
    for label, lo, hi in BANDS:
        cond = rate >= lo if hi is None else (rate >= lo) & (rate < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


@query
def attendance_score_by_band(t: SchoolTables) -> DataFrame:
    """Mean of students' mean scores per absence-rate band (each student weighted once)."""
    j = student_scores(t).join(student_absence(t).select("student_id", "absence_rate"), "student_id")
    j = j.withColumn("band", absence_band(F.col("absence_rate")))
    return j.groupBy("band").agg(F.count(F.lit(1)).alias("n_students"), F.avg("avg_score").alias("mean_score"))


ATTENDANCE_SCORE_BY_BAND_SQL = f"""
WITH {CURRENT_ATTENDANCE_CTE}, {CURRENT_ASSESSMENTS_CTE}, {STUDENT_ABSENCE_CTE}, {STUDENT_SCORE_CTE},
j AS (
    SELECT s.avg_score,
           CASE WHEN a.absence_rate < 0.05 THEN '0-5%' WHEN a.absence_rate < 0.10 THEN '5-10%'
                WHEN a.absence_rate < 0.20 THEN '10-20%' ELSE '20%+' END AS band
    FROM student_score s JOIN student_absence a ON s.student_id = a.student_id)
SELECT band, count(*) AS n_students, avg(avg_score) AS mean_score FROM j GROUP BY band"""


@query
def score_absence_regression(t: SchoolTables) -> DataFrame:
    """Per subject, least-squares line of students' mean score on their absence rate."""
    v = valid_current_scores(t, "student_id", "subject")
    v = v.where(F.col("student_id").isNotNull() & F.col("subject").isin(*SUBJECTS))
    means = v.groupBy("student_id", "subject").agg(F.avg("score").alias("y"))
    j = means.join(student_absence(t).select("student_id", F.col("absence_rate").alias("x")), "student_id")
    x, y = F.col("x"), F.col("y")
    g = j.groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
        F.regr_avgx(y, x).alias("mx"), F.regr_avgy(y, x).alias("my"),
        differs(x).alias("ok"), differs(y).alias("scores_differ"))
    ok = F.col("ok")
    slope = F.col("sxy") / F.col("sxx")
    return g.select(
        "subject", "n_students",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & F.col("scores_differ"), F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy"))).alias("r2"),
    )


SCORE_ABSENCE_REGRESSION_SQL = f"""
WITH {CURRENT_ATTENDANCE_CTE}, {CURRENT_ASSESSMENTS_CTE}, {STUDENT_ABSENCE_CTE},
m AS (
    SELECT student_id, subject, avg(score) AS y FROM current_assessments
    WHERE student_id IS NOT NULL AND score BETWEEN 0 AND 100 AND subject IN ('Math', 'English', 'Science')
    GROUP BY student_id, subject),
j AS (SELECT m.subject, m.y, a.absence_rate AS x FROM m JOIN student_absence a ON m.student_id = a.student_id),
g AS (
    SELECT subject, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
           regr_avgx(y, x) AS mx, regr_avgy(y, x) AS my FROM j GROUP BY subject)
SELECT subject, n AS n_students,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM g"""


FALL = (dt.date(2025, 8, 1), dt.date(2025, 12, 31))
SPRING = (dt.date(2026, 3, 1), dt.date(2026, 6, 30))


@query
def score_growth(t: SchoolTables, fall: tuple = FALL, spring: tuple = SPRING) -> DataFrame:
    """Per student and subject, spring mean minus autumn mean (retakes averaged)."""
    v = valid_current_scores(t, "student_id", "subject", "test_date")
    v = v.where(F.col("student_id").isNotNull() & F.col("subject").isin(*SUBJECTS)
                & F.col("test_date").isNotNull())
    d = F.col("test_date")
    g = v.groupBy("student_id", "subject").agg(
        F.avg(F.when(d.between(F.lit(fall[0]), F.lit(fall[1])), F.col("score"))).alias("fall_mean"),
        F.avg(F.when(d.between(F.lit(spring[0]), F.lit(spring[1])), F.col("score"))).alias("spring_mean"))
    g = g.where(F.col("fall_mean").isNotNull() & F.col("spring_mean").isNotNull())
    return g.withColumn("growth", F.col("spring_mean") - F.col("fall_mean"))


SCORE_GROWTH_SQL = f"""
WITH {CURRENT_ASSESSMENTS_CTE}, g AS (
    SELECT student_id, subject,
           avg(score) FILTER (WHERE test_date BETWEEN DATE '2025-08-01' AND DATE '2025-12-31') AS fall_mean,
           avg(score) FILTER (WHERE test_date BETWEEN DATE '2026-03-01' AND DATE '2026-06-30') AS spring_mean
    FROM current_assessments
    WHERE student_id IS NOT NULL AND score BETWEEN 0 AND 100 AND subject IN ('Math', 'English', 'Science')
      AND test_date IS NOT NULL
    GROUP BY student_id, subject)
SELECT *, spring_mean - fall_mean AS growth FROM g
WHERE fall_mean IS NOT NULL AND spring_mean IS NOT NULL"""


@query
def school_rankings(t: SchoolTables) -> DataFrame:
    """Schools ranked within their district by mean valid score (dense rank, best first)."""
    per_student = score_sums(valid_current_scores(t, "student_id"))
    j = per_student.join(t.students.select("student_id", "school_id"), "student_id")
    j = joins.with_schools(j, t.schools, "inner")
    g = j.groupBy("school_id", "school_name", "district").agg(
        mean_from_sums().alias("avg_score"), F.sum("n_scores").alias("n_scores"))
    g = g.where(F.col("n_scores") > 0)
    w = Window.partitionBy("district").orderBy(F.desc("avg_score"))
    return g.withColumn("district_rank", F.dense_rank().over(w).cast("int"))


SCHOOL_RANKINGS_SQL = f"""
WITH {CURRENT_ASSESSMENTS_CTE}, g AS (
    SELECT sc.school_id, sc.school_name, sc.district, avg(a.score) AS avg_score, count(*) AS n_scores
    FROM current_assessments a JOIN students s ON a.student_id = s.student_id
    JOIN schools sc ON s.school_id = sc.school_id
    WHERE a.score BETWEEN 0 AND 100 GROUP BY sc.school_id, sc.school_name, sc.district)
SELECT *, CAST(dense_rank() OVER (PARTITION BY district ORDER BY avg_score DESC) AS INTEGER) AS district_rank
FROM g"""


def _student_attendance_counts(t: SchoolTables) -> DataFrame:
    """Per student: current records with a status and how many are 'present'."""
    cur = current_attendance(t, "student_id", "status")
    cur = cur.where(F.col("student_id").isNotNull() & F.col("status").isNotNull())
    return cur.groupBy("student_id").agg(F.count(F.lit(1)).alias("n_att"),
                                         F.count_if(F.lower("status") == "present").alias("n_present"))


def _student_score_sums(t: SchoolTables) -> DataFrame:
    v = valid_current_scores(t, "student_id").where(F.col("student_id").isNotNull())
    return v.groupBy("student_id").agg(F.count(F.lit(1)).alias("n_sc"),
                                       F.sum(F.col("score").cast("long")).alias("s_sc"))


@query
def school_report_card(t: SchoolTables, score_threshold: float = AT_RISK_SCORE) -> DataFrame:
    """One row per school: enrolment, EL share, mean valid score, at-risk count, attendance rate.

    A school's students are the distinct ids of student rows naming it, so a
    student stored with two schools counts in both; each student's results
    count once per school.
    """
    members = t.students.select("school_id", "student_id",
                                (F.lower("ell_status") == "yes").alias("is_el"))
    members = members.where(F.col("school_id").isNotNull() & F.col("student_id").isNotNull())
    members = members.groupBy("school_id", "student_id").agg(
        F.max(F.coalesce("is_el", F.lit(False))).alias("is_el"))
    j = members.join(_student_score_sums(t), "student_id", "left").join(
        _student_attendance_counts(t), "student_id", "left")
    own_mean = ratio("s_sc", "n_sc")
    g = j.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.avg(F.col("is_el").cast("double")).alias("el_share"),
        ratio(F.sum("s_sc"), F.sum("n_sc")).alias("avg_score"),
        F.count_if(own_mean < score_threshold).alias("n_at_risk"),
        ratio(F.sum("n_present"), F.sum("n_att")).alias("attendance_rate"),
    )
    out = t.schools.select("school_id", "school_name").join(g, "school_id", "left")
    return out.select("school_id", "school_name",
                      F.coalesce("n_students", F.lit(0)).cast("long").alias("n_students"),
                      "el_share", "avg_score",
                      F.coalesce("n_at_risk", F.lit(0)).cast("long").alias("n_at_risk"),
                      "attendance_rate")


SCHOOL_REPORT_CARD_SQL = f"""
WITH {CURRENT_ATTENDANCE_CTE}, {CURRENT_ASSESSMENTS_CTE},
m AS (
    SELECT school_id, student_id, bool_or(coalesce(lower(ell_status) = 'yes', false)) AS is_el
    FROM students WHERE school_id IS NOT NULL GROUP BY school_id, student_id),
sc AS (
    SELECT student_id, count(*) AS n_sc, sum(score) AS s_sc FROM current_assessments
    WHERE student_id IS NOT NULL AND score BETWEEN 0 AND 100 GROUP BY student_id),
att AS (
    SELECT student_id, count(*) AS n_att, count(*) FILTER (WHERE lower(status) = 'present') AS n_present
    FROM current_attendance WHERE student_id IS NOT NULL AND status IS NOT NULL GROUP BY student_id),
g AS (
    SELECT m.school_id, count(*) AS n_students, avg(CAST(m.is_el AS DOUBLE)) AS el_share,
           sum(sc.s_sc)::DOUBLE / sum(sc.n_sc) AS avg_score,
           count(*) FILTER (WHERE sc.s_sc::DOUBLE / sc.n_sc < 70) AS n_at_risk,
           sum(att.n_present)::DOUBLE / sum(att.n_att) AS attendance_rate
    FROM m LEFT JOIN sc ON m.student_id = sc.student_id LEFT JOIN att ON m.student_id = att.student_id
    GROUP BY m.school_id)
SELECT s.school_id, s.school_name, coalesce(g.n_students, 0) AS n_students, g.el_share, g.avg_score,
       coalesce(g.n_at_risk, 0) AS n_at_risk, g.attendance_rate
FROM schools s LEFT JOIN g ON s.school_id = g.school_id"""


@query
def district_summary(t: SchoolTables) -> DataFrame:
    """Per district: schools, distinct students, mean valid score and attendance rate."""
    schools = t.schools.select("school_id", "district")
    members = t.students.select("student_id", "school_id").where(F.col("student_id").isNotNull())
    members = members.join(schools, "school_id").select("district", "student_id").distinct()
    j = members.join(_student_score_sums(t), "student_id", "left").join(
        _student_attendance_counts(t), "student_id", "left")
    g = j.groupBy("district").agg(
        F.count(F.lit(1)).alias("n_students"),
        ratio(F.sum("s_sc"), F.sum("n_sc")).alias("avg_score"),
        ratio(F.sum("n_present"), F.sum("n_att")).alias("attendance_rate"))
    d = schools.groupBy("district").agg(F.count(F.lit(1)).alias("n_schools"))
    out = joins.join_null_safe(d, g, ["district"], "left")
    return out.select("district", "n_schools", F.coalesce("n_students", F.lit(0)).cast("long").alias("n_students"),
                      "avg_score", "attendance_rate")


DISTRICT_SUMMARY_SQL = f"""
WITH {CURRENT_ATTENDANCE_CTE}, {CURRENT_ASSESSMENTS_CTE},
m AS (SELECT DISTINCT sc.district, s.student_id FROM students s JOIN schools sc ON s.school_id = sc.school_id),
sc AS (
    SELECT student_id, count(*) AS n_sc, sum(score) AS s_sc FROM current_assessments
    WHERE student_id IS NOT NULL AND score BETWEEN 0 AND 100 GROUP BY student_id),
att AS (
    SELECT student_id, count(*) AS n_att, count(*) FILTER (WHERE lower(status) = 'present') AS n_present
    FROM current_attendance WHERE student_id IS NOT NULL AND status IS NOT NULL GROUP BY student_id),
g AS (
    SELECT m.district, count(*) AS n_students, sum(sc.s_sc)::DOUBLE / sum(sc.n_sc) AS avg_score,
           sum(att.n_present)::DOUBLE / sum(att.n_att) AS attendance_rate
    FROM m LEFT JOIN sc ON m.student_id = sc.student_id LEFT JOIN att ON m.student_id = att.student_id
    GROUP BY m.district),
d AS (SELECT district, count(*) AS n_schools FROM schools GROUP BY district)
SELECT d.district, d.n_schools, coalesce(g.n_students, 0) AS n_students, g.avg_score, g.attendance_rate
FROM d LEFT JOIN g ON d.district IS NOT DISTINCT FROM g.district"""


@query
def student_percentile_in_school(t: SchoolTables) -> DataFrame:
    """Percent rank of each student's mean valid score among peers of the same school and grade."""
    peers = t.students.select("student_id", "school_id", "grade_level").distinct()
    j = peers.join(student_scores(t), "student_id")
    ranked = percent_rank_in_group(j, ["school_id", "grade_level"], "avg_score")
    return ranked.select("student_id", "school_id", "grade_level", "avg_score", "pct_rank")


STUDENT_PERCENTILE_IN_SCHOOL_SQL = f"""
WITH {CURRENT_ASSESSMENTS_CTE}, {STUDENT_SCORE_CTE},
p AS (SELECT DISTINCT student_id, school_id, grade_level FROM students)
SELECT p.student_id, p.school_id, p.grade_level, s.avg_score,
       percent_rank() OVER (PARTITION BY p.school_id, p.grade_level ORDER BY s.avg_score) AS pct_rank
FROM p JOIN student_score s ON p.student_id = s.student_id"""


@query
def subgroup_gap_by_school(t: SchoolTables) -> DataFrame:
    """Per school and subject, mean valid-range score of English learners minus the others."""
    a = t.assessments.select("student_id", "subject", "score").where(
        is_valid_score("score") & F.col("subject").isNotNull())
    per_student = score_sums(a, by=["subject"])
    s = t.students.select("student_id", "school_id", "ell_status").where(F.col("ell_status").isNotNull())
    s = joins.with_schools(s, t.schools, "inner", columns=("school_name",))
    j = per_student.join(s, "student_id").withColumn("label", lenient_label("ell_status", *EL_LABELS))
    is_el = F.col("label") == EL_LABELS[0]
    g = j.groupBy("school_name", "subject").agg(
        F.sum(F.when(is_el, F.col("n_scores")).otherwise(0)).alias("n_el"),
        F.sum(F.when(~is_el, F.col("n_scores")).otherwise(0)).alias("n_non_el"),
        ratio(F.sum(F.when(is_el, F.col("sum_score"))), F.sum(F.when(is_el, F.col("n_scores")))).alias("el_mean"),
        ratio(F.sum(F.when(~is_el, F.col("sum_score"))),
              F.sum(F.when(~is_el, F.col("n_scores")))).alias("non_el_mean"))
    return g.select("school_name", "subject", F.col("n_el").cast("long").alias("n_el"),
                    F.col("n_non_el").cast("long").alias("n_non_el"), "el_mean", "non_el_mean",
                    (F.col("el_mean") - F.col("non_el_mean")).alias("gap"))


SUBGROUP_GAP_BY_SCHOOL_SQL = f"""
WITH {ASSESSMENTS_ENRICHED_CTE}, l AS (
    SELECT school_name, subject, score, lower(ell_status) = 'yes' AS is_el FROM assessments_enriched
    WHERE score BETWEEN 0 AND 100 AND school_name IS NOT NULL AND subject IS NOT NULL
      AND ell_status IS NOT NULL),
g AS (
    SELECT school_name, subject, count(*) FILTER (WHERE is_el) AS n_el,
           count(*) FILTER (WHERE NOT is_el) AS n_non_el,
           avg(score) FILTER (WHERE is_el) AS el_mean, avg(score) FILTER (WHERE NOT is_el) AS non_el_mean
    FROM l GROUP BY school_name, subject)
SELECT *, el_mean - non_el_mean AS gap FROM g"""


@query
def score_corrections_audit(t: SchoolTables) -> DataFrame:
    """Results re-sent with later versions: version count, first and final score, changed flag.

    Exact repeats are one version: rows equal in assessment_id and
    recorded_at are copies, so versions are distinct (id, recorded_at) pairs.
    """
    a = t.assessments.select("assessment_id", "recorded_at", "score")
    versions = a.groupBy("assessment_id", "recorded_at").agg(F.max("score").alias("score"))
    g = versions.groupBy("assessment_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min_by("score", "recorded_at").alias("first_score"),
        F.max_by("score", "recorded_at").alias("final_score"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("final_recorded_at"))
    g = g.where(F.col("n_versions") > 1)
    return g.withColumn("changed", ~F.col("first_score").eqNullSafe(F.col("final_score")))


SCORE_CORRECTIONS_AUDIT_SQL = """
WITH v AS (SELECT DISTINCT assessment_id, recorded_at, score FROM assessments)
SELECT assessment_id, count(*) AS n_versions, arg_min_null(score, recorded_at) AS first_score,
       arg_max_null(score, recorded_at) AS final_score, min(recorded_at) AS first_recorded_at,
       max(recorded_at) AS final_recorded_at,
       arg_min_null(score, recorded_at) IS DISTINCT FROM arg_max_null(score, recorded_at) AS changed
FROM v GROUP BY assessment_id HAVING count(*) > 1"""


def english_learners(students: DataFrame) -> DataFrame:
    """``(student_id, el)``: true if any of a student's rows says yes, else false if any says anything."""
    return students.where("ell_status is not null").groupBy("student_id").agg(
        F.bool_or(F.lower("ell_status") == "yes").alias("el"))


@query
def subgroup_gap_trend(t: SchoolTables) -> DataFrame:
    """Per subject and test month, mean valid scores of English learners and others, and their gap."""
    v = valid_current_scores(t, "student_id", "subject", "test_date").where("subject is not null and test_date is not null")
    sums = v.groupBy("student_id", "subject", month_text("test_date").alias("month")).agg(
        F.sum("score").alias("s"), F.count(F.lit(1)).alias("n"))
    el, total, n = F.col("el"), F.col("s"), F.col("n")

    def of(group, value):
        return F.sum(F.when(group, value).otherwise(0))

    g = sums.join(english_learners(t.students), "student_id").groupBy("subject", "month").agg(
        of(el, n).alias("n_el"), of(~el, n).alias("n_non_el"),
        F.try_divide(of(el, total), of(el, n)).alias("el_mean"),
        F.try_divide(of(~el, total), of(~el, n)).alias("non_el_mean"))
    return g.withColumn("gap", F.col("el_mean") - F.col("non_el_mean"))
