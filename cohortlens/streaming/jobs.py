"""The streaming jobs: attendance landing, daily counts and score validation.

Each job reads its table as a file stream with the declared schema, processes
micro-batches idempotently (see ``feeds``), keeps its progress in a
checkpoint under the shared folder, and returns the final table as a batch
DataFrame once all available input has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import MICROS_PER_DAY, day_start_micros
from cohortlens.functions.labels import is_valid_score
from cohortlens.schemas import ASSESSMENT_COLUMNS, ASSESSMENTS, ATTENDANCE, ATTENDANCE_COLUMNS
from cohortlens.session import job_dir, shared_dir
from cohortlens.sinks.merge import BUCKETS, merge_latest, overwrite_partitions, path_exists
from cohortlens.sources.tables import table_path
from cohortlens.streaming.feeds import BATCH, land_new_rows, landed, run_batches, stream_source

DELIVERY_KEY = ("attendance_id", "recorded_at")
LATE_AFTER_DAYS = 4


def land_attendance(spark: SparkSession, source: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct attendance row once to ``out_dir/landing``; return the landing."""
    shared_dir(spark)
    landing = f"{out_dir}/landing"

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_new_rows(batch, batch_id, landing, DELIVERY_KEY, "recorded_at")

    stream = stream_source(spark, source, ATTENDANCE, max_files_per_trigger)
    run_batches(stream, handle, f"{out_dir}/_checkpoint", "attendance_landing")
    return landed(spark, landing, ATTENDANCE_COLUMNS)


def attendance_stream_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the attendance feed as an append-only table, each distinct row exactly once."""
    source = table_path(root, "attendance")
    return land_attendance(spark, source, job_dir(spark, "attendance_stream_landing", source))


ATTENDANCE_STREAM_LANDING_SQL = "SELECT DISTINCT * FROM attendance"


def is_late(days_after: int = LATE_AFTER_DAYS):
    """recorded_at after 00:00 UTC of date plus ``days_after`` days."""
    return F.unix_micros("recorded_at") > day_start_micros("date") + days_after * MICROS_PER_DAY


def daily_counts(rows: DataFrame) -> DataFrame:
    """Per date: records and how many are present, absent, tardy or other."""
    low = F.lower("status")
    g = rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(low == "present").alias("n_present"),
        F.count_if(low == "absent").alias("n_absent"),
        F.count_if(low == "tardy").alias("n_tardy"))
    return g.withColumn("n_other", F.col("n_records") - F.col("n_present") - F.col("n_absent") - F.col("n_tardy"))


def count_attendance_days(spark: SparkSession, source: str, out_dir: str,
                          max_files_per_trigger: int | None = None,
                          late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Stream attendance into per-day counts; late and undated rows go to a side table.

    Each batch's new distinct rows are split: rows with a date, recorded no
    later than ``late_after_days`` days after it, are counted into a per-batch
    delta of day counts; the rest are written to the side table.  Both are
    written under the batch id, so replays do not double count, and the
    returned table sums the deltas, so it depends only on the distinct rows.

    A feed that arrives in ``recorded_at`` order can bring no counted row for
    a day once it has delivered a record later than the day's cut-off (any
    later row for that day would be late), so each batch also appends the
    days it closes, with their counts, to ``final``: every day is emitted
    there once.  The returned sums stay exact even for out-of-order feeds.
    """
    shared_dir(spark)
    landing, deltas, side = f"{out_dir}/landing", f"{out_dir}/day_deltas", f"{out_dir}/late_rows"
    final = f"{out_dir}/final"
    cols = ["n_records", "n_present", "n_absent", "n_tardy", "n_other"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = land_new_rows(batch, batch_id, landing, DELIVERY_KEY, "recorded_at")
        counted = new.where(F.col("date").isNotNull() & ~is_late(late_after_days))
        set_aside = new.where(F.col("date").isNull() | is_late(late_after_days))
        delta = daily_counts(counted).withColumn(BATCH, F.lit(batch_id))
        progress = new.agg(F.max("recorded_at").alias("progress")).withColumn(BATCH, F.lit(batch_id))
        overwrite_partitions(delta.unionByName(progress, allowMissingColumns=True), deltas, [BATCH])
        overwrite_partitions(set_aside.select(*ATTENDANCE_COLUMNS, BATCH), side, [BATCH])
        history = spark.read.parquet(deltas).where(F.col(BATCH) <= batch_id)
        seen_until = history.agg(F.max("progress")).scalar()
        totals = history.where(F.col("date").isNotNull()).groupBy("date").agg(
            *[F.sum(c).cast("long").alias(c) for c in cols])
        cutoff = F.unix_micros(seen_until) > day_start_micros("date") + late_after_days * MICROS_PER_DAY
        closed = totals.where(cutoff).withColumn(BATCH, F.lit(batch_id))
        if path_exists(spark, final):
            emitted = spark.read.schema(closed.schema).parquet(final).where(F.col(BATCH) < batch_id)
            closed = closed.join(emitted.select("date"), "date", "left_anti")
        overwrite_partitions(closed, final, [BATCH])

    stream = stream_source(spark, source, ATTENDANCE, max_files_per_trigger)
    run_batches(stream, handle, f"{out_dir}/_checkpoint", "daily_attendance")
    d = spark.read.parquet(deltas).where(F.col("date").isNotNull())
    out = d.groupBy("date").agg(*[F.sum(c).cast("long").alias(c) for c in cols])
    return out.where(F.col("n_records") > 0)


DAILY_ATTENDANCE_STREAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM attendance),
c AS (SELECT * FROM d WHERE date IS NOT NULL
      AND NOT (epoch_us(recorded_at) > epoch_us(CAST(date AS TIMESTAMP)) + 4 * 86400000000))
SELECT date, count(*) AS n_records, count(*) FILTER (WHERE lower(status) = 'present') AS n_present,
       count(*) FILTER (WHERE lower(status) = 'absent') AS n_absent,
       count(*) FILTER (WHERE lower(status) = 'tardy') AS n_tardy,
       count(*) - count(*) FILTER (WHERE lower(status) = 'present')
                - count(*) FILTER (WHERE lower(status) = 'absent')
                - count(*) FILTER (WHERE lower(status) = 'tardy') AS n_other
FROM c GROUP BY date"""


def daily_attendance_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-day attendance counts from the attendance stream, late rows set aside."""
    source = table_path(root, "attendance")
    return count_attendance_days(spark, source, job_dir(spark, "daily_attendance_stream", source))


def invalid_reason():
    """Why a current result is quarantined, or null when it is valid."""
    return (F.when(F.col("score").isNull(), "null score")
            .when(~is_valid_score("score"), "score out of range")
            .when(F.col("subject").isNull(), "null subject")
            .when(F.col("test_date").isNull(), "null test_date"))


def validate_assessments(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Stream results, keep the current version of each, split valid from quarantined.

    Each batch is merged into a current table bucketed by assessment_id (the
    latest ``recorded_at`` wins).  The touched buckets of a checked table,
    the current rows with a quarantine ``reason`` (null when valid), are then
    rewritten whole from the merged rows.  Valid results and the quarantine
    are the two halves of that one table, so every id sits in exactly one of
    them and a later version moves it when its validity changes.  Returns
    ``(valid, quarantine)``.
    """
    shared_dir(spark)
    current, checked_path = f"{out_dir}/current", f"{out_dir}/checked"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merged = merge_latest(batch.select(*ASSESSMENT_COLUMNS), current, "assessment_id", "recorded_at",
                              buckets)
        overwrite_partitions(merged.withColumn("reason", invalid_reason()), checked_path, list(BUCKETS))

    stream = stream_source(spark, source, ASSESSMENTS, max_files_per_trigger)
    run_batches(stream, handle, f"{out_dir}/_checkpoint", "assessment_validation")
    if not path_exists(spark, checked_path):
        empty = spark.createDataFrame([], ASSESSMENTS)
        return empty, empty.withColumn("reason", F.lit(None).cast("string"))
    checked = spark.read.parquet(checked_path)
    valid = checked.where(F.col("reason").isNull()).select(*ASSESSMENT_COLUMNS)
    quarantine = checked.where(F.col("reason").isNotNull()).select(*ASSESSMENT_COLUMNS, "reason")
    return valid, quarantine


ASSESSMENT_STREAM_VALIDATE_SQL = """
SELECT * FROM assessments
QUALIFY row_number() OVER (PARTITION BY assessment_id ORDER BY recorded_at DESC) = 1
    AND score BETWEEN 0 AND 100 AND subject IS NOT NULL AND test_date IS NOT NULL"""


def assessment_stream_validate(spark: SparkSession, root: str) -> DataFrame:
    """Valid current assessment results from the assessment stream."""
    source = table_path(root, "assessments")
    valid, _ = validate_assessments(spark, source, job_dir(spark, "assessment_stream_validate", source))
    return valid
