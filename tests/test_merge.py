"""Keyed merges and partition-replacing exports are order-independent and idempotent."""

from pyspark.sql import functions as F

from cohortlens.operators.versions import current_versions
from cohortlens.plans import exports
from cohortlens.schemas import ATTENDANCE
from cohortlens.sinks.merge import merge_latest, read_merged
from cohortlens.sources.tables import SchoolTables


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_in_any_order_and_twice(spark, data_dir, tmp_path):
    att = spark.read.schema(ATTENDANCE).parquet(f"{data_dir}/odd/attendance.parquet")
    batches = [att.where(F.pmod(F.xxhash64("recorded_at", "status"), F.lit(3)) == i) for i in range(3)]
    want = current_versions(att, "attendance_id", "recorded_at")
    forward, backward = str(tmp_path / "f"), str(tmp_path / "b")
    for b in batches:
        merge_latest(b, forward, "attendance_id", "recorded_at", buckets=8)
    for b in [batches[2], batches[1], batches[1], batches[0]]:
        merge_latest(b, backward, "attendance_id", "recorded_at", buckets=8)
    got_f = read_merged(spark, forward, ATTENDANCE)
    got_b = read_merged(spark, backward, ATTENDANCE)
    assert same_rows(got_f, want)
    assert same_rows(got_b, want)


def test_partitioned_export_replaces_only_present_months(spark, data_dir, tmp_path):
    out = str(tmp_path / "att")
    full = SchoolTables.at(spark, f"{data_dir}/sf0.001")
    first = {r.month: r.n_rows for r in exports.attendance_partitioned_export.on_tables(full, out_dir=out).collect()}
    september = full.attendance.where(F.month("date") == 9)
    part = SchoolTables.of(spark, attendance=september)
    again = {r.month: r.n_rows for r in exports.attendance_partitioned_export.on_tables(part, out_dir=out).collect()}
    assert set(again) == {m for m in first if m and m.endswith("-09")}
    stored = {r.month: r["count"] for r in spark.read.parquet(out).groupBy("month").count().collect()}
    assert stored == first


def test_a_changed_bucket_count_duplicates_nothing(spark, data_dir, tmp_path):
    rows = spark.read.parquet(f"{data_dir}/odd/attendance.parquet")
    target = str(tmp_path / "rebucketed")
    merge_latest(rows, target, "attendance_id", "recorded_at", buckets=8)
    merge_latest(rows.where("attendance_id % 3 = 0"), target, "attendance_id", "recorded_at", buckets=16, file_rows=100)
    merged = spark.read.parquet(target)
    assert merged.count() == merged.select("attendance_id").distinct().count() == \
        rows.select("attendance_id").distinct().count()
    assert merged.select("_bucket").distinct().count() == 8


def test_an_empty_first_batch_leaves_the_target_usable(spark, data_dir, tmp_path):
    rows = spark.read.schema(ATTENDANCE).parquet(f"{data_dir}/odd/attendance.parquet")
    target = str(tmp_path / "late_start")
    empty = SchoolTables.of(spark, attendance=rows.where("false"))
    assert exports.attendance_current_merge.on_tables(empty, out_dir=target).count() == 0
    got = exports.attendance_current_merge.on_tables(SchoolTables.of(spark, attendance=rows), out_dir=target)
    assert same_rows(got, current_versions(rows, "attendance_id", "recorded_at"))
    assert exports.attendance_current_merge.on_tables(empty, out_dir=target).count() == got.count()
    assert exports.attendance_partitioned_export.on_tables(empty, out_dir=str(tmp_path / "none")).collect() == []
