"""Per-student partial aggregates of the facts.

Reports that group facts by a student attribute (school, grade, label) first
reduce the fact to one row per student (and per extra key) and only then join
the student dimension.  The join then moves per-student rows instead of every
record, and a student holding a large share of the records (such as a
placeholder id) collapses to one row per map task before any shuffle.  The
results equal those of joining first: the joined rows of a student are its
records repeated once per matching student row, so sums and counts multiply
the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attendance_counts(attendance: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Record counts per student (and ``by``) by status class."""
    status = F.col("status")
    low = F.lower(status)
    return attendance.groupBy("student_id", *by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(status).alias("n_status"),
        F.count_if(low == "absent").alias("n_absent"),
        F.count_if(low == "tardy").alias("n_tardy"),
        F.count_if(low == "present").alias("n_present"),
        F.count_if(status == "Present").alias("n_present_exact"),
    )


def score_sums(assessments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Result rows, non-null scores and their sum per student (and ``by``)."""
    score = F.col("score")
    return assessments.groupBy("student_id", *by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(score).alias("n_scores"),
        F.sum(score.cast("long")).alias("sum_score"),
    )


def mean_from_sums(sum_col: str = "sum_score", n_col: str = "n_scores"):
    """Mean rebuilt from summed partial sums and counts (null when no values)."""
    return F.try_divide(F.sum(sum_col).cast("double"), F.sum(n_col).cast("double"))


def in_even_tasks(df: DataFrame, *keys: str, task_rows: int = 1_000_000) -> DataFrame:
    """``df`` dealt out by ``keys``, about ``task_rows`` rows to a task, for grouping by keys that are nearly all different.

    The number of tasks follows the number of rows, so the memory of one does not grow with the table.
    """
    return df.repartition(max(1, -(-df.count() // task_rows)), *keys)
