"""Alerts for students who were absent on three recorded days in a row, kept current from the attendance stream."""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.schemas import ATTENDANCE
from cohortlens.session import job_dir, shared_dir
from cohortlens.sinks.merge import BUCKETS, merge_rows, overwrite_partitions, path_exists
from cohortlens.sources.tables import table_path
from cohortlens.streaming.feeds import run_batches, stream_source

UNMATCHED_SCANS = 99999999
ALERT = "student_id long, alerted_at timestamp, first_day date, last_day date"
GROUP_ROWS = 100_000


def alert_rows(rows: Iterator[tuple], days: int) -> Iterator[tuple]:
    """``(student, time, first day, last day)`` of each alert; ``rows`` are sorted by student, time and record.

    A row is ``(student, time, date, absent)``.  Rows of one time take effect together.  An alert is due when a
    student's latest ``days`` dates are all marked absent and were not a moment before.
    """
    student = time = None
    absent, latest, before = {}, [], False

    def due() -> bool:
        return len(latest) == days and all(absent[d] for d in latest)

    for who, at, date, is_absent in rows:
        if (who, at) != (student, time):
            if student is not None and due() and not before:
                yield student, time, latest[0], latest[-1]
            if who != student:
                absent, latest = {}, []
            before = due()
            student, time = who, at
        if date not in absent:
            bisect.insort(latest, date)
            del latest[:-days]
        absent[date] = is_absent
    if student is not None and due() and not before:
        yield student, time, latest[0], latest[-1]


def absence_alerts(history: DataFrame, days: int = 3) -> DataFrame:
    """``(student_id, alerted_at, first_day, last_day)`` over all rows of the students in ``history``.

    Students are dealt into groups of about ``GROUP_ROWS`` rows; one student has a few rows per school day.
    """
    groups = max(1, history.count() // GROUP_ROWS)
    rows = history.select("student_id", F.unix_micros("recorded_at").alias("at"), "attendance_id", "date",
                          (F.lower("status") == "absent").alias("absent"))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("student_id", "at", "attendance_id")])
        columns = [table.column(c) for c in ("student_id", "at", "date", "absent")]
        columns[2] = columns[2].cast(pa.int32())
        found = list(zip(*alert_rows(zip(*(c.to_pylist() for c in columns)), days))) or [[]] * 4
        types = pa.int64(), pa.int64(), pa.int32(), pa.int32()
        student, at, first, last = (pa.array(values, kind) for values, kind in zip(found, types))
        return pa.table({"student_id": student, "alerted_at": at.cast(pa.timestamp("us", "UTC")),
                         "first_day": first.cast(pa.date32()), "last_day": last.cast(pa.date32())})

    return rows.groupBy(F.pmod(F.xxhash64("student_id"), F.lit(groups))).applyInArrow(run, ALERT)


def watch_absences(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
                   buckets: int | None = None) -> DataFrame:
    """Stream attendance and keep ``out_dir/alerts`` current: each alert once.

    A batch adds its rows to the records of their students, which are stored in buckets by student, and writes the
    alerts of the touched buckets anew from all that is known there.  Repeated deliveries, late rows and a
    batch that runs again after a stop therefore change nothing that they should not, and the result depends on the rows
    alone.  Rows without student, date or status, and unmatched scans, are left out.
    """
    shared_dir(spark)
    history, alerts = f"{out_dir}/history", f"{out_dir}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.drop("comment").dropna().where(F.col("student_id") != UNMATCHED_SCANS)
        known = merge_rows(rows, history, "student_id", lambda both: both.distinct(), buckets)
        touched = known.select(*BUCKETS).distinct()                     # named in the table even if left without alerts
        first = touched.first()
        if first is not None:
            bucket = F.pmod(F.xxhash64("student_id"), F.lit(first[0])).cast("int")
            found = absence_alerts(known).withColumns({BUCKETS[0]: F.lit(first[0]), BUCKETS[1]: bucket})
            overwrite_partitions(found.unionByName(touched, allowMissingColumns=True), alerts, list(BUCKETS))

    run_batches(stream_source(spark, source, ATTENDANCE, max_files_per_trigger), handle, f"{out_dir}/_checkpoint", "absence_alerts")
    if not path_exists(spark, alerts):
        return spark.createDataFrame([], ALERT)
    found = spark.read.schema(ALERT).parquet(alerts).where(F.col("student_id").isNotNull())
    return found.select("student_id", "alerted_at", "first_day", "last_day")


def absence_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every alert for a student absent on three recorded days in a row, from the attendance stream."""
    source = table_path(root, "attendance")
    return watch_absences(spark, source, job_dir(spark, "absence_alert_stream", source))


ABSENCE_ALERT_STREAM_SQL = """
WITH a AS (SELECT DISTINCT attendance_id, student_id, date, recorded_at, lower(status) = 'absent' AS absent FROM attendance
           WHERE student_id <> 99999999 AND date IS NOT NULL AND status IS NOT NULL),
t AS (SELECT DISTINCT student_id, recorded_at AS seen FROM a),
d AS (SELECT t.student_id, t.seen, a.date, max_by(a.absent, (a.recorded_at, a.attendance_id)) AS absent
      FROM t JOIN a ON a.student_id = t.student_id AND a.recorded_at <= t.seen GROUP BY ALL),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY student_id, seen ORDER BY date DESC) <= 3),
s AS (SELECT student_id, seen, min(date) AS first_day, max(date) AS last_day, count(*) = 3 AND bool_and(absent) AS due
      FROM l GROUP BY ALL),
b AS (SELECT *, lag(due, 1, false) OVER (PARTITION BY student_id ORDER BY seen) AS before FROM s)
SELECT student_id, seen AS alerted_at, first_day, last_day FROM b WHERE due AND NOT before"""
