"""Joins of the facts to the student and school dimensions.

No join here carries a broadcast hint: ``students`` grows with the data, and
Spark's size-based planning (file statistics, then adaptive runtime sizes)
broadcasts a side only while it is under ``autoBroadcastJoinThreshold`` and
otherwise falls back to a sort-merge join whose skewed partitions adaptive
execution splits.  Equality joins never match null keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.schemas import ASSESSMENT_COLUMNS, ATTENDANCE_COLUMNS, STUDENT_COLUMNS

STUDENT_ATTRS = [c for c in STUDENT_COLUMNS if c != "student_id"]


def with_students(fact: DataFrame, students: DataFrame, how: str = "left") -> DataFrame:
    """Attach the student row(s) of each fact row; repeated student rows multiply."""
    return fact.join(students, "student_id", how)


def with_schools(df: DataFrame, schools: DataFrame, how: str = "left",
                 columns: Sequence[str] = ("school_name", "district")) -> DataFrame:
    """Attach school name and district by ``school_id``."""
    return df.join(schools.select("school_id", *columns), "school_id", how)


def students_attendance(students: DataFrame, attendance: DataFrame) -> DataFrame:
    """Inner join: attendance records paired with their students."""
    j = students.join(attendance, "student_id", "inner")
    return j.select(*STUDENT_COLUMNS, *[c for c in ATTENDANCE_COLUMNS if c != "student_id"])


def students_assessments(students: DataFrame, assessments: DataFrame) -> DataFrame:
    """Inner join: results paired with their students."""
    j = students.join(assessments, "student_id", "inner")
    return j.select(*STUDENT_COLUMNS, *[c for c in ASSESSMENT_COLUMNS if c != "student_id"])


def students_schools_assessments(students: DataFrame, schools: DataFrame,
                                 assessments: DataFrame) -> DataFrame:
    """Inner joins: results with student and school; unknown schools drop out."""
    j = with_schools(students, schools, "inner").join(assessments, "student_id", "inner")
    return j.select(*STUDENT_COLUMNS, "school_name", "district",
                    *[c for c in ASSESSMENT_COLUMNS if c != "student_id"])


def assessments_with_students_schools(assessments: DataFrame, students: DataFrame,
                                      schools: DataFrame) -> DataFrame:
    """Every result, with its student and that student's school (left joins)."""
    j = with_schools(with_students(assessments, students, "left"), schools, "left")
    return j.select(*ASSESSMENT_COLUMNS, *STUDENT_ATTRS, "school_name", "district")


def attendance_with_students_schools(attendance: DataFrame, students: DataFrame,
                                     schools: DataFrame | None = None) -> DataFrame:
    """Every attendance record with its student and, if given, school (left joins)."""
    j = with_students(attendance, students, "left")
    extra = []
    if schools is not None:
        j = with_schools(j, schools, "left")
        extra = ["school_name", "district"]
    return j.select(*ATTENDANCE_COLUMNS, *STUDENT_ATTRS, *extra)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null (group keys may be null)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def not_in(df: DataFrame, parents: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NOT IN the parent keys, with SQL semantics.

    A plain anti join differs from ``NOT IN`` on nulls: one null parent key
    makes ``NOT IN`` unknown for every row (nothing is returned), and a null
    child key is returned only when there are no parents at all.  The anti
    join does the bulk of the work as a distributed join; two scalar
    aggregates over the parent keys supply the null guard.
    """
    keys = parents.select(F.col(parent_key or key).alias(key))
    n_parents = keys.agg(F.count(F.lit(1))).scalar()
    n_null = keys.agg(F.count_if(F.col(key).isNull())).scalar()
    kept = df.join(keys, key, "left_anti").select(*df.columns)
    return kept.where((n_parents == 0) | ((n_null == 0) & F.col(key).isNotNull()))
