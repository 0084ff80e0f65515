"""Results of students who were marked absent on the day of their test, watched over both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions.labels import is_valid_score
from cohortlens.operators.versions import current_versions
from cohortlens.schemas import ASSESSMENTS, ATTENDANCE
from cohortlens.session import job_dir, shared_dir
from cohortlens.sinks.datasets import write_datasets
from cohortlens.sinks.merge import merge_latest, overwrite_partitions, path_exists, read_merged
from cohortlens.sources.tables import table_path
from cohortlens.streaming.feeds import BATCH, run_batches, stream_source

RECORDS = StructType([f for f in ATTENDANCE if f.name != "comment"])


def follow(spark: SparkSession, source: str, schema: StructType, out_dir: str, key: str,
           max_files_per_trigger: int | None = None, buckets: int | None = None) -> DataFrame:
    """Stream ``source`` into a table of the newest version per ``key`` and return it.

    Versions may arrive in any order and more than once.
    """
    target = f"{out_dir}/current"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, target, key, "recorded_at", buckets)

    run_batches(stream_source(spark, source, schema, max_files_per_trigger), handle, f"{out_dir}/_checkpoint", f"current_{key}")
    return read_merged(spark, target, schema) if path_exists(spark, target) else spark.createDataFrame([], schema)


def collect_versions(spark: SparkSession, source: str, schema: StructType, out_dir: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``source`` into a table of everything that arrived and return it, repeats included.

    A batch is written as it comes, without a shuffle, and replaces only what it wrote itself before a stop.
    """
    target = f"{out_dir}/arrived"

    def handle(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn(BATCH, F.lit(batch_id)), target, [BATCH])

    run_batches(stream_source(spark, source, schema, max_files_per_trigger), handle, f"{out_dir}/_arrivals", f"arrived_{name}")
    return read_merged(spark, target, schema) if path_exists(spark, target) else spark.createDataFrame([], schema)


def conflicts_on_test_days(results: DataFrame, attendance: DataFrame) -> DataFrame:
    """Valid results whose student's attendance record of the test day says absent; both tables hold newest versions.

    Of several records for a day the one recorded last counts.  Records are reduced to the students' test days first.
    """
    taken = results.where(is_valid_score("score") & F.col("student_id").isNotNull() & F.col("test_date").isNotNull())
    days = taken.select("student_id", F.col("test_date").alias("date")).distinct()
    records = attendance.where(F.col("status").isNotNull()).join(days, ["student_id", "date"], "left_semi")
    last = records.groupBy("student_id", F.col("date").alias("test_date")).agg(
        F.max_by(F.struct("status", "attendance_id"), F.struct("recorded_at", "attendance_id")).alias("last"))
    absent = last.where(F.lower("last.status") == "absent").select("student_id", "test_date", "last.attendance_id")
    return taken.join(absent, ["student_id", "test_date"]).select(
        "assessment_id", "student_id", "subject", "score", "test_date", "attendance_id")


def watch_test_days(spark: SparkSession, results: str, attendance: str, out_dir: str,
                    max_files_per_trigger: int | None = None, buckets: int | None = None) -> DataFrame:
    """Take in what is new in both feeds, then write the list of open conflicts under ``out_dir``.

    The list follows from the newest versions alone: settled conflicts are gone, whatever order
    the rows came in, and a stop between or within the feeds loses and repeats nothing.
    """
    shared_dir(spark)
    newest = follow(spark, results, ASSESSMENTS, f"{out_dir}/results", "assessment_id", max_files_per_trigger, buckets)
    # By far the larger feed: its newest versions are picked once, when they are needed, and not merged with every batch.
    arrived = collect_versions(spark, attendance, RECORDS, f"{out_dir}/attendance", "attendance", max_files_per_trigger)
    conflicts = conflicts_on_test_days(newest, current_versions(arrived, "attendance_id"))
    paths = write_datasets({"open_conflicts": conflicts}, f"{out_dir}/reports")
    return spark.read.parquet(paths["open_conflicts"])


def test_day_conflict_stream(spark: SparkSession, root: str) -> DataFrame:
    """Open conflicts between test results and attendance, from both streams."""
    source = table_path(root, "assessments")
    return watch_test_days(spark, source, table_path(root, "attendance"), job_dir(spark, "test_day_conflict_stream", source))


TEST_DAY_CONFLICT_STREAM_SQL = """
WITH r AS (SELECT * FROM assessments QUALIFY row_number() OVER (PARTITION BY assessment_id ORDER BY recorded_at DESC) = 1),
a AS (SELECT * FROM attendance QUALIFY row_number() OVER (PARTITION BY attendance_id ORDER BY recorded_at DESC) = 1),
d AS (SELECT * FROM a WHERE status IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY student_id, date ORDER BY recorded_at DESC, attendance_id DESC) = 1)
SELECT r.assessment_id, r.student_id, r.subject, r.score, r.test_date, d.attendance_id
FROM r JOIN d ON d.student_id = r.student_id AND d.date = r.test_date
WHERE r.score BETWEEN 0 AND 100 AND lower(d.status) = 'absent'"""
