"""Streaming jobs: restart from the checkpoint, replayed batches, final tables."""

import pytest
from pyspark.sql import functions as F

import compare
from cohortlens.operators.versions import current_versions
from cohortlens.schemas import ATTENDANCE, ATTENDANCE_COLUMNS
from cohortlens.streaming import jobs
from cohortlens.streaming.feeds import land_new_rows, landed


def split_into_files(spark, df, folder, n):
    """Write ``df`` as ``n`` Parquet files (by a hash of the id), returning their paths."""
    parts = []
    for i in range(n):
        path = f"{folder}/part{i}"
        df.where(F.pmod(F.xxhash64("attendance_id", "recorded_at", "student_id"), F.lit(n)) == i) \
          .coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


@pytest.fixture()
def feed_files(spark, data_dir, tmp_path):
    attendance = spark.read.schema(ATTENDANCE).parquet(f"{data_dir}/odd/attendance.parquet")
    # exact repeats spread across files, so later files re-deliver earlier rows
    doubled = attendance.unionByName(attendance.where(F.col("attendance_id") % 7 == 0))
    return attendance, split_into_files(spark, doubled, str(tmp_path / "parts"), 3)


def move_in(spark, part, source_dir):
    spark.read.parquet(part).write.mode("append").parquet(source_dir)


def test_landing_resumes_without_loss_or_duplicates(spark, feed_files, tmp_path):
    attendance, parts = feed_files
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    move_in(spark, parts[0], source)
    first = jobs.land_attendance(spark, source, out, max_files_per_trigger=1).count()
    for part in parts[1:]:
        move_in(spark, part, source)
    final = jobs.land_attendance(spark, source, out, max_files_per_trigger=1)
    want = attendance.distinct()
    assert 0 < first < final.count()
    assert final.count() == want.count()
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0


def test_replayed_batch_does_not_duplicate(spark, feed_files, tmp_path):
    attendance, parts = feed_files
    landing = str(tmp_path / "landing")
    batch0 = spark.read.parquet(parts[0])
    batch1 = spark.read.parquet(parts[1])
    land_new_rows(batch0, 0, landing, jobs.DELIVERY_KEY, "recorded_at")
    land_new_rows(batch1, 1, landing, jobs.DELIVERY_KEY, "recorded_at")
    land_new_rows(batch1, 1, landing, jobs.DELIVERY_KEY, "recorded_at")
    got = landed(spark, landing, ATTENDANCE_COLUMNS)
    want = batch0.unionByName(batch1).distinct()
    assert got.count() == want.count() == got.distinct().count()


def test_daily_counts_do_not_depend_on_batches(spark, feed_files, tmp_path, data_dir):
    _, parts = feed_files
    source = str(tmp_path / "source")
    for part in parts:
        move_in(spark, part, source)
    split = jobs.count_attendance_days(spark, source, str(tmp_path / "a"), max_files_per_trigger=1)
    whole = jobs.daily_attendance_stream(spark, f"{data_dir}/odd")
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
    side = spark.read.parquet(str(tmp_path / "a" / "late_rows"))
    late = side.where(F.col("date").isNotNull())
    assert late.where(~jobs.is_late()).count() == 0


def test_days_close_once_with_final_counts_in_arrival_order(spark, data_dir, tmp_path):
    attendance = spark.read.schema(ATTENDANCE).parquet(f"{data_dir}/odd/attendance.parquet")
    seconds = F.unix_seconds("recorded_at")
    lo, hi = attendance.select(seconds.alias("s")).approxQuantile("s", [1 / 3, 2 / 3], 0.0)
    source = str(tmp_path / "source")
    for cond in [seconds < lo, (seconds >= lo) & (seconds < hi), seconds >= hi]:
        attendance.where(cond).coalesce(1).write.mode("append").parquet(source)
    out = str(tmp_path / "o")
    whole = jobs.count_attendance_days(spark, source, out, max_files_per_trigger=1)
    final = spark.read.parquet(f"{out}/final").drop("_batch")
    assert final.count() == final.select("date").distinct().count() > 0
    assert final.exceptAll(whole.select(*final.columns)).count() == 0


def test_validation_keeps_one_output_per_id(spark, data_dir, tmp_path):
    source = f"{data_dir}/odd/assessments.parquet"
    valid, quarantine = jobs.validate_assessments(spark, source, str(tmp_path / "v"))
    assessments = spark.read.parquet(source)
    current = current_versions(assessments, "assessment_id", "recorded_at")
    assert valid.count() + quarantine.count() == current.count()
    assert valid.join(quarantine, "assessment_id").count() == 0
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    con = compare.duck(f"{data_dir}/odd")
    assert not compare.diff(valid, con, jobs.ASSESSMENT_STREAM_VALIDATE_SQL)


def test_validation_moves_ids_when_a_correction_arrives(spark, tmp_path):
    import datetime as dt
    from frames import frame
    t0 = dt.datetime(2025, 9, 20, 8, 0)
    first = frame(spark, "assessments", [
        {"assessment_id": 1, "student_id": 5, "subject": "Math", "score": 999, "test_date": dt.date(2025, 9, 15),
         "recorded_at": t0},
        {"assessment_id": 2, "student_id": 5, "subject": "Math", "score": 80, "test_date": dt.date(2025, 9, 15),
         "recorded_at": t0}])
    second = frame(spark, "assessments", [
        {"assessment_id": 1, "student_id": 5, "subject": "Math", "score": 90, "test_date": dt.date(2025, 9, 15),
         "recorded_at": t0 + dt.timedelta(days=2)},
        {"assessment_id": 2, "student_id": 5, "subject": "Math", "score": None, "test_date": dt.date(2025, 9, 15),
         "recorded_at": t0 + dt.timedelta(days=3)}])
    source = str(tmp_path / "src")
    first.write.parquet(source)
    jobs.validate_assessments(spark, source, str(tmp_path / "out"))
    second.write.mode("append").parquet(source)
    valid, quarantine = jobs.validate_assessments(spark, source, str(tmp_path / "out"))
    assert [(r.assessment_id, r.score) for r in valid.collect()] == [(1, 90)]
    assert [(r.assessment_id, r.reason) for r in quarantine.collect()] == [(2, "null score")]
