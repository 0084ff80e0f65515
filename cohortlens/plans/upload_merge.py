"""Uploaded files merged into the stored tables, with a report of what changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.versions import current_versions
from cohortlens.plans.roster import dedup_roster
from cohortlens.schemas import SCHEMAS
from cohortlens.session import job_dir, stored
from cohortlens.sinks.datasets import write_datasets
from cohortlens.sources import uploads
from cohortlens.sources.tables import SchoolTables, query

LINE = ("file_name", "line_no")


def merge_uploaded(current: DataFrame, uploaded: DataFrame) -> DataFrame:
    """``current`` with the columns of ``uploaded`` replaced where an id was uploaded, and new ids added.

    The first column of both is the id; ``current`` has one row per id.  Of several uploaded rows with one id the
    last line of the last file wins, nulls included.  The column ``upload`` says ``added``, ``changed`` or ``unchanged``,
    and is null for ids that were not uploaded.
    """
    key = current.columns[0]
    columns = [c for c in uploaded.columns if c not in LINE]
    last = uploaded.groupBy(key).agg(F.max(F.struct(*LINE, *columns)).alias("new"))
    both = current.withColumn("old", F.lit(True)).join(last, key, "full")
    is_new = F.col("new").isNotNull()
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"new.{c}")) for c in columns])
    outcome = F.when(is_new, F.when(F.col("old").isNull(), "added").when(same, "unchanged").otherwise("changed"))
    return both.select(key, *[(F.when(is_new, F.col(f"new.{c}")).otherwise(F.col(c)) if c in columns else F.col(c)).alias(c)
                              for c in current.columns[1:]], outcome.alias("upload"))


@query
def uploads_merge(t: SchoolTables, out_dir: str | None = None) -> DataFrame:
    """Merge all uploaded files into students, attendance and assessments, and count what changed in each.

    Writes the merged tables, one row per id, and beside them the uploaded rows without an id.  The stored tables
    stay as they are.
    """
    out_dir = out_dir or job_dir(t.spark, "uploads_merge", t.source)
    lines = stored(uploads.classify(t.upload_lines).where("status = 'loaded'"))
    current = {"students": dedup_roster(t.students).select(SCHEMAS["students"].fieldNames()),
               "attendance": current_versions(t.attendance, "attendance_id"),
               "assessments": current_versions(t.assessments, "assessment_id")}
    frames = {}
    for name, table in current.items():
        rows = uploads.typed_rows(lines, name, also=LINE)
        known = F.col(table.columns[0]).isNotNull()
        frames |= {name: merge_uploaded(table, rows.where(known)), f"{name}_without_id": rows.where(~known)}
    paths = write_datasets(frames, out_dir)
    n = {outcome: F.count_if(F.col("upload") == outcome) for outcome in ("added", "changed", "unchanged")}
    total = F.count(F.lit(1))
    return reduce(DataFrame.union, [t.spark.read.parquet(paths[name]).agg(
        (total - n["added"]).alias("n_stored"), *[count.alias(f"n_{outcome}") for outcome, count in n.items()], total.alias("n_total")).select(
        F.lit(name).alias("table_name"), "*") for name in current])
