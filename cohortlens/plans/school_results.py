"""School results for readers outside: publication with small groups hidden, and value added."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numbers import round_half_even
from cohortlens.operators.stats import differs
from cohortlens.plans.outcomes import SCORE_GROWTH_SQL, english_learners, score_growth, valid_current_scores
from cohortlens.plans.sqltext import CURRENT_ASSESSMENTS_CTE
from cohortlens.sources.tables import SchoolTables, query


@query
def public_results_release(t: SchoolTables, min_students: int = 10) -> DataFrame:
    """Mean valid scores per school, subject and English-learner group, small groups hidden.

    A group of fewer than ``min_students`` is hidden together with its counterpart, as it would
    follow from that and the total; with a small total, everything is hidden.
    """
    sums = valid_current_scores(t, "student_id", "subject").where("subject is not null").groupBy(
        "student_id", "subject").agg(F.sum("score").alias("total"), F.count(F.lit(1)).alias("n"))
    schools = t.students.where("school_id is not null").select("student_id", "school_id").distinct()
    own = F.when(F.col("el"), "EL").otherwise("Non-EL")
    rows = sums.join(english_learners(t.students), "student_id").join(schools, "student_id").withColumn(
        "student_group", F.explode(F.array(F.lit("All"), own)))
    g = rows.groupBy("school_id", "subject", "student_group").agg(
        F.count(F.lit(1)).alias("n_students"), (F.sum("total") / F.sum("n")).alias("mean_score"))
    small, whole = F.col("n_students") < min_students, F.col("student_group") == "All"
    together = Window.partitionBy("school_id", "subject")                       # at most three rows
    hidden = F.bool_or(small & whole).over(together) | (~whole & F.bool_or(small).over(together))
    g = g.withColumn("is_suppressed", hidden)
    return g.select("school_id", "subject", "student_group",
                    *[F.when(~F.col("is_suppressed"), F.col(c)).alias(c) for c in ("n_students", "mean_score")],
                    "is_suppressed")


PUBLIC_RESULTS_RELEASE_SQL = f"""
WITH {CURRENT_ASSESSMENTS_CTE},
el AS (SELECT student_id, CASE WHEN bool_or(lower(ell_status) = 'yes') THEN 'EL' ELSE 'Non-EL' END AS own
       FROM students WHERE ell_status IS NOT NULL GROUP BY student_id),
r AS (SELECT s.school_id, a.subject, a.student_id, a.score, el.own FROM current_assessments a
      JOIN el ON a.student_id = el.student_id
      JOIN (SELECT DISTINCT student_id, school_id FROM students WHERE school_id IS NOT NULL) s
        ON a.student_id = s.student_id
      WHERE a.score BETWEEN 0 AND 100 AND a.subject IS NOT NULL),
g AS (SELECT school_id, subject, coalesce(own, 'All') AS student_group, count(DISTINCT student_id) AS n,
             avg(score) AS m
      FROM r GROUP BY GROUPING SETS ((school_id, subject), (school_id, subject, own))),
h AS (SELECT school_id, subject, max(n) < 10 AS all_small, min(n) < 10 AS any_small FROM g GROUP BY school_id, subject),
s AS (SELECT g.*, all_small OR (any_small AND student_group <> 'All') AS hidden FROM g JOIN h USING (school_id, subject))
SELECT school_id, subject, student_group, CASE WHEN NOT hidden THEN n END AS n_students,
       CASE WHEN NOT hidden THEN m END AS mean_score, hidden AS is_suppressed FROM s"""


@query
def school_value_added(t: SchoolTables) -> DataFrame:
    """How far students' spring scores lie above what their autumn scores predict, per school and subject.

    The prediction is a straight line per subject, so a school's mean prediction is the line at
    its mean autumn score, and only one row per school and subject meets the lines.
    """
    points = score_growth.on_tables(t)
    x, y = F.col("fall_mean"), F.col("spring_mean")
    lines = points.groupBy("subject").agg(
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.when(differs(x), F.regr_sxy(y, x) / F.regr_sxx(y, x)).otherwise(0.0).alias("slope"))
    schools = t.students.select("student_id", "school_id").distinct()
    g = points.join(schools, "student_id", "left").groupBy("school_id", "subject").agg(
        F.count(F.lit(1)).alias("n_students"), F.avg(x).alias("fall_mean"), F.avg(y).alias("spring_mean"))
    g = g.join(lines, "subject").withColumn("expected_mean", F.expr("my + slope * (fall_mean - mx)"))
    return g.select("school_id", "subject", "n_students", "fall_mean", "spring_mean", "expected_mean",
                    round_half_even(F.col("spring_mean") - F.col("expected_mean"), 2).alias("value_added"))


SCHOOL_VALUE_ADDED_SQL = f"""
WITH points AS ({SCORE_GROWTH_SQL}),
lines AS (SELECT subject, avg(spring_mean) AS my, min(fall_mean) = max(fall_mean) AS constant,
                 regr_slope(spring_mean, fall_mean) AS slope, regr_intercept(spring_mean, fall_mean) AS intercept
          FROM points GROUP BY subject),
p AS (SELECT s.school_id, p.*, CASE WHEN constant THEN my ELSE intercept + slope * fall_mean END AS expected
      FROM points p JOIN lines USING (subject)
      LEFT JOIN (SELECT DISTINCT student_id, school_id FROM students) s ON p.student_id = s.student_id)
SELECT school_id, subject, count(*) AS n_students, avg(fall_mean) AS fall_mean, avg(spring_mean) AS spring_mean,
       avg(expected) AS expected_mean, round_even(avg(spring_mean) - avg(expected), 2) AS value_added
FROM p GROUP BY school_id, subject"""
