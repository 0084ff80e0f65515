"""Periods of steady attendance per school, and the weeks in which the rate moved to a new lasting level."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.roster import dedup_roster
from cohortlens.plans.school_days import split_trusted
from cohortlens.sources.tables import SchoolTables, query

LEVEL = "school_id long, week_start date, last_week date, n_records long, present_rate double"


def steady_runs(records: Sequence[int], present: Sequence[int], penalty: float) -> list[int]:
    """Where the runs start that cost least; week i has ``records[i]`` records, ``present[i]`` of them present.

    A run costs ``penalty`` and the squared distances of its weeks' rates from its own rate, weighted by records and
    divided by the variance p (1 - p) of one record.  The weeks' own squares are in every choice alike, so the least cost is
    the greatest sum of K^2 / N over runs with K present of N records, less the penalties.  Fractions make
    ties exact: they go to fewer runs, then to earlier cuts.
    """
    n, k = sum(records), sum(present)
    price = Fraction(penalty) * Fraction(k, n) * (1 - Fraction(k, n))
    if not price and k in (0, n):
        return [0]
    best = [(Fraction(0), 0, ())]                                   # of the first i weeks: gain, -runs, starts
    for end in range(1, len(records) + 1):
        top, n, k = None, 0, 0
        for start in range(end - 1, -1, -1):
            n, k = n + records[start], k + present[start]
            gain, runs, starts = best[start]
            gain += Fraction(k * k, n) - price
            if top is None or (gain, runs - 1) > top[:2] or ((gain, runs - 1) == top[:2] and (*starts, start) < top[2]):
                top = gain, runs - 1, (*starts, start)
        best.append(top)
    return list(best[-1][2])


def attendance_levels(weeks: DataFrame, penalty: float = 20) -> DataFrame:
    """One row per run of steady weeks from ``(school_id, week, n, present)``, which has one row per school and week."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("week")
        school, week, n, present = (table.column(c).to_pylist() for c in ("school_id", "week", "n", "present"))
        starts = steady_runs(n, present, penalty)
        rows = [(a, b, sum(n[a:b]), sum(present[a:b])) for a, b in zip(starts, [*starts[1:], len(n)])]
        return pa.table({"school_id": pa.array([school[0]] * len(rows), pa.int64()),
                         "week_start": pa.array([week[a] for a, _, _, _ in rows], pa.date32()),
                         "last_week": pa.array([week[b - 1] for _, b, _, _ in rows], pa.date32()),
                         "n_records": pa.array([total for _, _, total, _ in rows], pa.int64()),
                         "present_rate": pa.array([k / total for _, _, total, k in rows], pa.float64())})

    return weeks.groupBy("school_id").applyInArrow(run, LEVEL)


@query
def attendance_level_changes(t: SchoolTables, penalty: float = 20) -> DataFrame:
    """Every school's year as periods of steady attendance; a school that never changed has one."""
    trusted, _ = split_trusted(t.attendance, t.students)
    schools = dedup_roster(t.students).where("school_id is not null").select("student_id", "school_id")
    weeks = trusted.join(schools, "student_id").groupBy("school_id", F.trunc("date", "week").alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "Present").alias("present"))
    return attendance_levels(weeks, penalty)
