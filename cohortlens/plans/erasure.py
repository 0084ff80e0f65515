"""Removing deleted students from every table that holds their data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.roster import latest_changes
from cohortlens.session import job_dir, stored
from cohortlens.sinks.datasets import write_datasets
from cohortlens.sources.tables import SchoolTables, query
from cohortlens.sources.uploads import clean_lines

STUDENT_TABLES = ("students", "attendance", "assessments", "student_updates")


def lines_without(lines: DataFrame, deleted: DataFrame) -> DataFrame:
    """Upload lines that name none of the ``deleted`` student ids.

    The id stands where line 1 of the file has ``student_id``.  Files without that column keep
    all their lines, and line 1 always stays.
    """
    text = clean_lines(lines)
    names = F.transform(F.split("text", ",", -1), lambda f: F.trim(f))
    headers = text.where("line_no = 1").groupBy("file_name").agg(
        F.max(F.array_position(names, "student_id")).alias("place"))
    field = F.trim(F.split_part("text", F.lit(","), F.col("place").cast("int")))
    named = text.join(headers, "file_name", "left").withColumn(
        "named", F.when((F.col("line_no") != 1) & (F.col("place") > 0), field))
    ids = deleted.select(F.col("student_id").cast("string").alias("named"))
    return named.join(ids, "named", "left_anti").select(lines.columns)


@query
def purge_deleted_students(t: SchoolTables, out_dir: str | None = None) -> DataFrame:
    """Write every table that holds student data without the deleted students; count what went.

    A student is deleted when the latest change says so.  The source tables stay as they are.
    """
    out_dir = out_dir or job_dir(t.spark, "purge_deleted_students", t.source)
    deleted = stored(latest_changes(t.student_updates).where("op = 'delete'").select("student_id"))
    kept = {name: t.get(name).join(deleted, "student_id", "left_anti").select(t.get(name).columns) for name in STUDENT_TABLES}
    kept["upload_lines"] = lines_without(t.upload_lines, deleted)
    paths = write_datasets(kept, out_dir)

    def count(df: DataFrame, name: str, before: bool) -> DataFrame:
        n = F.count(F.lit(1))
        return df.agg(n.alias("n")).select(F.lit(name).alias("table_name"), F.lit(before).alias("before"), "n")

    counts = [part for name, path in paths.items()
              for part in (count(t.get(name), name, True), count(t.spark.read.parquet(path), name, False))]
    n_kept = F.sum(F.when(~F.col("before"), F.col("n")))
    return reduce(DataFrame.union, counts).groupBy("table_name").agg(
        (F.sum(F.when(F.col("before"), F.col("n"))) - n_kept).alias("n_removed"), n_kept.alias("n_kept"))
