"""Score distributions: summaries, chart points, box plots and outliers.

Every statistic starts from results counted per (student, subject, score):
the large pass over the results is a plain hash aggregate, the student and
school joins move one row per student and distinct score, and the exact
quartiles then see one entry per group and distinct score.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_text
from cohortlens.functions.labels import EL_LABELS, SPED_LABELS, lenient_label, strict_label
from cohortlens.operators import joins, stats
from cohortlens.plans.outcomes import valid_current_scores
from cohortlens.plans.sqltext import ASSESSMENTS_ENRICHED_CTE, round_half_even_sql
from cohortlens.sources.tables import SchoolTables, query



def lenient_groups() -> dict:
    """Presentation labels: any non-null value other than 'yes' is a non-member."""
    return {"EL_flag": lenient_label("ell_status", *EL_LABELS),
            "SPED_flag": lenient_label("special_ed_flag", *SPED_LABELS)}


def strict_groups() -> dict:
    """Dashboard labels: only clear yes/no values are labelled."""
    return {"EL_flag": strict_label("ell_status", *EL_LABELS),
            "SPED_flag": strict_label("special_ed_flag", *SPED_LABELS)}


def score_counts(t: SchoolTables, keys: list[str], labels: dict | None = None,
                 with_null_scores: bool = False) -> DataFrame:
    """Results per (keys..., score) over the enriched results, as ``_w``.

    Null scores are left out unless ``with_null_scores`` (needed when a
    null must make its group's statistics null).
    """
    per_student = t.shared("scores_per_student", lambda: (
        t.assessments.select("student_id", "subject", "score")
        .groupBy("student_id", "subject", "score").agg(F.count(F.lit(1)).alias("_w"))))
    if not with_null_scores:
        per_student = per_student.where(F.col("score").isNotNull())
    s = t.students.select("student_id", "grade_level", "school_id", "ell_status", "special_ed_flag")
    j = per_student.join(s, "student_id", "left")
    if "school_name" in keys:
        j = joins.with_schools(j, t.schools, "left", columns=("school_name",))
    j = j.withColumns({k: v for k, v in (labels or lenient_groups()).items() if k in keys})
    return j.groupBy(*keys, "score").agg(F.sum("_w").alias("_w"))


def score_summary(t: SchoolTables, group: str, digits: int | None = 2, nulls: str = "skip") -> DataFrame:
    """Summary statistics of scores per (group, subject).

    ``nulls="skip"`` summarises the non-null scores; ``"propagate"`` makes every
    statistic of a group holding a null score null, as summaries computed
    without removing missing values would.  Groups of only null scores appear
    in "propagate" mode only.
    """
    counts = score_counts(t, [group, "subject"], with_null_scores=nulls == "propagate")
    return stats.summary_stats(counts, [group, "subject"], "score", digits=digits, nulls=nulls)


@query
def score_summary_by_el(t: SchoolTables, nulls: str = "skip") -> DataFrame:
    """n, mean, quartiles, min and max of scores per (EL group, subject), 2 decimals."""
    return score_summary(t, "EL_flag", nulls=nulls)


@query
def score_summary_by_sped(t: SchoolTables, nulls: str = "skip") -> DataFrame:
    """n, mean, quartiles, min and max of scores per (SPED group, subject), 2 decimals."""
    return score_summary(t, "SPED_flag", nulls=nulls)


@query
def score_summary_by_grade(t: SchoolTables, nulls: str = "skip") -> DataFrame:
    """n, mean, quartiles, min and max of scores per (grade, subject), 2 decimals."""
    return score_summary(t, "grade_level", nulls=nulls)


@query
def score_summary_by_school(t: SchoolTables, nulls: str = "skip") -> DataFrame:
    """n, mean, quartiles, min and max of scores per (school name, subject), 2 decimals."""
    return score_summary(t, "school_name", nulls=nulls)


_LENIENT_SQL = {
    "EL_flag": "CASE WHEN lower(ell_status) = 'yes' THEN 'EL' WHEN ell_status IS NOT NULL THEN 'Non-EL' END",
    "SPED_flag": ("CASE WHEN lower(special_ed_flag) = 'yes' THEN 'SPED' "
                  "WHEN special_ed_flag IS NOT NULL THEN 'Non-SPED' END"),
    "grade_level": "grade_level",
    "school_name": "school_name",
}


def _summary_sql(group: str, digits: int | None = 2) -> str:
    def r(expr):
        return f"round_even({expr}, {digits})" if digits is not None else expr
    mean = round_half_even_sql("sum(score)", "count(score)", digits) if digits is not None else "avg(score)"
    return f"""
WITH {ASSESSMENTS_ENRICHED_CTE}, g AS (
    SELECT {_LENIENT_SQL[group]} AS {group}, subject, score FROM assessments_enriched WHERE score IS NOT NULL)
SELECT {group}, subject, count(*) AS n, {mean} AS mean,
       {r('quantile_cont(score, 0.5)')} AS median, {r('quantile_cont(score, 0.25)')} AS q1,
       {r('quantile_cont(score, 0.75)')} AS q3, CAST(min(score) AS DOUBLE) AS min,
       CAST(max(score) AS DOUBLE) AS max
FROM g GROUP BY {group}, subject"""


SCORE_SUMMARY_BY_EL_SQL = _summary_sql("EL_flag")
SCORE_SUMMARY_BY_SPED_SQL = _summary_sql("SPED_flag")
SCORE_SUMMARY_BY_GRADE_SQL = _summary_sql("grade_level")
SCORE_SUMMARY_BY_SCHOOL_SQL = _summary_sql("school_name")


@query
def score_stat_points(t: SchoolTables, group: str = "EL_flag") -> DataFrame:
    """Unrounded q1, median, q3, min and max per (group, subject) in long form, mean alongside.

    ``group`` is ``EL_flag``, ``SPED_flag``, ``grade_level`` or ``school_name``.
    """
    summary = score_summary(t, group, digits=None)
    return stats.stat_points(summary, [group, "subject"])


SLIDE_GROUPS = ("EL_flag", "SPED_flag", "grade_level", "school_name")


@query
def slide_boxplot_data(t: SchoolTables) -> DataFrame:
    """Box, whiskers, mean and display order behind the box plots by EL, SPED, grade and school.

    One row per grouping, level and subject, nothing rounded; ``position`` orders the known
    levels of a grouping, grades by number and others by code point.
    """
    parts = []
    for group in SLIDE_GROUPS:
        counts = score_counts(t, [group, "subject"])
        box = stats.boxplot_stats(counts, [group, "subject"], "score")
        ends = counts.groupBy(group, "subject").agg(
            (F.sum(F.col("score").cast("long") * F.col("_w")) / F.sum("_w")).alias("mean"),
            F.min("score").cast("double").alias("min"), F.max("score").cast("double").alias("max"))
        place = F.when(F.col(group).isNotNull(), F.dense_rank().over(Window.orderBy(F.col(group).asc_nulls_last())))
        levels = counts.select(group).distinct().select(group, place.alias("position"))    # one row per level
        rows = joins.join_null_safe(joins.join_null_safe(box, ends, [group, "subject"]), levels, [group])
        parts.append(rows.select(
            F.lit(group).alias("grouping"), F.col(group).cast("string").alias("level"), "subject", "position", "n",
            "mean", "min", "lower_whisker", "q1", "median", "q3", "upper_whisker", "max"))
    return functools.reduce(DataFrame.union, parts)


SCORE_STAT_POINTS_SQL = f"""
WITH s AS ({_summary_sql('EL_flag', None)})
SELECT EL_flag, subject, mean, 'q1' AS stat, q1 AS value FROM s
UNION ALL SELECT EL_flag, subject, mean, 'median', median FROM s
UNION ALL SELECT EL_flag, subject, mean, 'q3', q3 FROM s
UNION ALL SELECT EL_flag, subject, mean, 'min', min FROM s
UNION ALL SELECT EL_flag, subject, mean, 'max', max FROM s"""


def boxplot(t: SchoolTables, label: str) -> DataFrame:
    keys = ["subject", "grade_level", label]
    counts = score_counts(t, keys, strict_groups())
    return stats.boxplot_stats(counts, keys, "score")


@query
def boxplot_stats_by_el(t: SchoolTables) -> DataFrame:
    """Quartiles and whiskers per (subject, grade, strict EL label)."""
    return boxplot(t, "EL_flag")


@query
def boxplot_stats_by_sped(t: SchoolTables) -> DataFrame:
    """Quartiles and whiskers per (subject, grade, strict SPED label)."""
    return boxplot(t, "SPED_flag")


_STRICT_SQL = {
    "EL_flag": "CASE WHEN lower(ell_status) = 'yes' THEN 'EL' WHEN lower(ell_status) = 'no' THEN 'Non-EL' END",
    "SPED_flag": ("CASE WHEN lower(special_ed_flag) = 'yes' THEN 'SPED' "
                  "WHEN lower(special_ed_flag) = 'no' THEN 'Non-SPED' END"),
}


def _boxplot_sql(label: str) -> str:
    return f"""
WITH {ASSESSMENTS_ENRICHED_CTE}, g AS (
    SELECT assessment_id, student_id, subject, grade_level, {_STRICT_SQL[label]} AS {label}, score
    FROM assessments_enriched WHERE score IS NOT NULL),
q AS (
    SELECT subject, grade_level, {label}, count(*) AS n, quantile_cont(score, 0.25) AS q1,
           quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q3
    FROM g GROUP BY subject, grade_level, {label}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)"""


def _boxplot_stats_sql(label: str) -> str:
    return _boxplot_sql(label) + f"""
SELECT f.subject, f.grade_level, f.{label}, f.n,
       least(f.q1, min(g.score) FILTER (WHERE g.score BETWEEN f.lo AND f.hi)) AS lower_whisker,
       f.q1, f.median, f.q3,
       greatest(f.q3, max(g.score) FILTER (WHERE g.score BETWEEN f.lo AND f.hi)) AS upper_whisker
FROM f JOIN g ON f.subject IS NOT DISTINCT FROM g.subject
    AND f.grade_level IS NOT DISTINCT FROM g.grade_level AND f.{label} IS NOT DISTINCT FROM g.{label}
GROUP BY f.subject, f.grade_level, f.{label}, f.n, f.q1, f.median, f.q3"""


BOXPLOT_STATS_BY_EL_SQL = _boxplot_stats_sql("EL_flag")
BOXPLOT_STATS_BY_SPED_SQL = _boxplot_stats_sql("SPED_flag")


@query
def boxplot_outliers(t: SchoolTables) -> DataFrame:
    """Results strictly outside the box-plot fences of their (subject, grade, EL) group."""
    keys = ["subject", "grade_level", "EL_flag"]
    fenced = stats.boxplot_fences(score_counts(t, keys, strict_groups()), keys, "score")
    outside = fenced.where(~F.col("score").between(F.col("lower_fence"), F.col("upper_fence"))).select(*keys, "score")
    rows = joins.with_students(t.assessments.select("assessment_id", "student_id", "subject", "score"),
                               t.students.select("student_id", "grade_level", "ell_status"), "left")
    rows = rows.where(F.col("score").isNotNull()).withColumn("EL_flag", strict_groups()["EL_flag"])
    return joins.join_null_safe(rows, outside, [*keys, "score"]).select("assessment_id", "student_id", "subject", "grade_level", "EL_flag", "score")


BOXPLOT_OUTLIERS_SQL = _boxplot_sql("EL_flag") + """
SELECT g.assessment_id, g.student_id, g.subject, g.grade_level, g.EL_flag, g.score
FROM g JOIN f ON f.subject IS NOT DISTINCT FROM g.subject
    AND f.grade_level IS NOT DISTINCT FROM g.grade_level AND f.EL_flag IS NOT DISTINCT FROM g.EL_flag
WHERE g.score < f.lo OR g.score > f.hi"""


@query
def approx_score_quartiles_by_school(t: SchoolTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of scores per school name (rank error about n / accuracy).

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, so memory does not grow with the number of results; each
    quartile is a score that occurs in the group.
    """
    a = t.assessments.select("student_id", "score").where(F.col("score").isNotNull())
    s = joins.with_schools(t.students.select("student_id", "school_id"), t.schools, "inner",
                           columns=("school_name",))
    j = a.join(s, "student_id").where(F.col("school_name").isNotNull())
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    g = j.groupBy("school_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("school_name", "n", F.col("_q")[0].cast("double").alias("q1"),
                    F.col("_q")[1].cast("double").alias("median"),
                    F.col("_q")[2].cast("double").alias("q3"))


@query
def score_window_summary(t: SchoolTables) -> DataFrame:
    """n, mean, quartiles, min and max of valid current scores per test month and subject (2 decimals).

    Results are taken in their latest version with a score from 0 to 100 and
    a test date; the test month ('yyyy-MM') stands for the testing window.
    """
    v = valid_current_scores(t, "subject", "test_date").where(F.col("test_date").isNotNull())
    v = v.withColumn("test_month", month_text("test_date"))
    counts = stats.value_counts(v, ["test_month", "subject"], "score")
    return stats.summary_stats(counts, ["test_month", "subject"], "score", digits=2)


SCORE_WINDOW_SUMMARY_SQL = f"""
WITH c AS (SELECT * FROM assessments
           QUALIFY row_number() OVER (PARTITION BY assessment_id ORDER BY recorded_at DESC) = 1),
g AS (SELECT strftime(test_date, '%Y-%m') AS test_month, subject, score FROM c
      WHERE score BETWEEN 0 AND 100 AND test_date IS NOT NULL)
SELECT test_month, subject, count(*) AS n, {round_half_even_sql('sum(score)', 'count(score)', 2)} AS mean,
       round_even(quantile_cont(score, 0.5), 2) AS median, round_even(quantile_cont(score, 0.25), 2) AS q1,
       round_even(quantile_cont(score, 0.75), 2) AS q3, CAST(min(score) AS DOUBLE) AS min,
       CAST(max(score) AS DOUBLE) AS max
FROM g GROUP BY test_month, subject"""
