"""Per-student feature rows and their correlation matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators import stats
from cohortlens.plans.sqltext import ASSESSMENTS_ENRICHED_CTE
from cohortlens.sources.tables import SchoolTables, query

SUBJECTS = ("English", "Math", "Science")
FEATURES = (*SUBJECTS, "EL", "SPED", "Grade")


def subject_pivot(assessments: DataFrame, subjects=SUBJECTS) -> DataFrame:
    """One row per student, the mean score of each subject in its own column.

    The subject list is fixed, so the pivot is a single aggregation with one
    conditional mean per subject and no job to discover the values.
    """
    a = assessments.where(F.col("student_id").isNotNull() & F.col("score").isNotNull()
                          & F.col("subject").isin(*subjects))
    return a.groupBy("student_id").agg(
        *[F.avg(F.when(F.col("subject") == s, F.col("score"))).alias(s) for s in subjects])


@query
def subject_score_pivot(t: SchoolTables) -> DataFrame:
    """Mean score per student and subject (exact subject spelling), one column per subject."""
    return subject_pivot(t.assessments.select("student_id", "subject", "score"))


SUBJECT_SCORE_PIVOT_SQL = """
SELECT student_id, avg(score) FILTER (WHERE subject = 'English') AS English,
       avg(score) FILTER (WHERE subject = 'Math') AS Math,
       avg(score) FILTER (WHERE subject = 'Science') AS Science
FROM assessments
WHERE student_id IS NOT NULL AND score IS NOT NULL AND subject IN ('English', 'Math', 'Science')
GROUP BY student_id"""


def yes_no_code(column: str) -> Column:
    """1 for a clear yes, 0 for a clear no, else null."""
    low = F.lower(column)
    return F.when(low == "yes", 1).when(low == "no", 0)


@query
def first_student_attributes(t: SchoolTables) -> DataFrame:
    """Per student, the first known EL code, SPED code and grade across the results.

    Every result of a student sees the same student rows, so the first known value is the
    smallest one stored for the student; the results only say which students appear.
    """
    students = t.assessments.select("student_id").where(F.col("student_id").isNotNull()).distinct()
    codes = t.students.groupBy("student_id").agg(
        F.min(yes_no_code("ell_status")).cast("int").alias("EL"),
        F.min(yes_no_code("special_ed_flag")).cast("int").alias("SPED"),
        F.min("grade_level").cast("int").alias("Grade"))
    return students.join(codes, "student_id", "left")


FIRST_STUDENT_ATTRIBUTES_SQL = f"""
WITH {ASSESSMENTS_ENRICHED_CTE}, l AS (
    SELECT assessment_id, student_id, grade_level,
           CASE WHEN lower(ell_status) = 'yes' THEN 1 WHEN lower(ell_status) = 'no' THEN 0 END AS EL_num,
           CASE WHEN lower(special_ed_flag) = 'yes' THEN 1 WHEN lower(special_ed_flag) = 'no' THEN 0 END AS SPED_num
    FROM assessments_enriched WHERE student_id IS NOT NULL)
SELECT student_id,
       CAST(arg_min(EL_num, (assessment_id, EL_num)) FILTER (WHERE EL_num IS NOT NULL) AS INTEGER) AS EL,
       CAST(arg_min(SPED_num, (assessment_id, SPED_num)) FILTER (WHERE SPED_num IS NOT NULL) AS INTEGER) AS SPED,
       CAST(arg_min(grade_level, (assessment_id, grade_level)) FILTER (WHERE grade_level IS NOT NULL) AS INTEGER)
           AS Grade
FROM l GROUP BY student_id"""


def feature_matrix(t: SchoolTables) -> DataFrame:
    pivot = subject_score_pivot.on_tables(t)
    attrs = first_student_attributes.on_tables(t)
    return pivot.join(attrs, "student_id", "left").select("student_id", *FEATURES)


@query
def student_feature_matrix(t: SchoolTables) -> DataFrame:
    """Subject means per student with the first known EL, SPED and grade codes."""
    return feature_matrix(t)


STUDENT_FEATURE_MATRIX_SQL = f"""
WITH p AS ({SUBJECT_SCORE_PIVOT_SQL}), f AS ({FIRST_STUDENT_ATTRIBUTES_SQL})
SELECT p.student_id, p.English, p.Math, p.Science, f.EL, f.SPED, f.Grade
FROM p LEFT JOIN f ON p.student_id = f.student_id"""


@query
def correlation_matrix(t: SchoolTables) -> DataFrame:
    """Pearson r of every pair of student features over students having both values."""
    return stats.pairwise_correlation(feature_matrix(t), list(FEATURES))


def _corr_sql() -> str:
    pairs = []
    for x in FEATURES:
        for y in FEATURES:
            r = (f"CASE WHEN regr_sxx({y}, {x}) > 0 THEN 1.0 END" if x == y else
                 f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                 f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")
            pairs.append(f"SELECT '{x}' AS var_x, '{y}' AS var_y, {r} AS r FROM m")
    return f"WITH m AS ({STUDENT_FEATURE_MATRIX_SQL})\n" + "\nUNION ALL ".join(pairs)


CORRELATION_MATRIX_SQL = _corr_sql()
