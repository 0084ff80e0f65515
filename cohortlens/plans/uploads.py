"""Loading uploaded CSV files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import job_dir, stored
from cohortlens.sinks.merge import path_exists, overwrite_partitions
from cohortlens.sources import uploads
from cohortlens.sources.tables import SchoolTables, query


LOAD = "load"


def ingest_uploads(lines: DataFrame, out_dir: str) -> DataFrame:
    """Append loaded lines to typed tables, quarantine rejected lines, skip loaded files.

    Files not seen before form one load.  Its list of files is written first, then its
    rows under its number in each table, then a mark that it is done.  A run that finds a
    load without the mark repeats it with the same files and replaces what it had
    written, whatever files have arrived since.  Returns the per-file line counts of the
    whole input.
    """
    spark = lines.sparkSession
    register, done = f"{out_dir}/_files", f"{out_dir}/_done"
    classified = uploads.classify(lines)
    files = classified.select("file_name").distinct()
    started = _loads(spark, register)
    if started:
        files = files.join(spark.read.parquet(register), "file_name", "left_anti")
    files = stored(files)
    open_loads = started - _loads(spark, done)
    if not files.isEmpty():
        new = max(started, default=0) + 1
        overwrite_partitions(files.withColumn(LOAD, F.lit(new)), register, [LOAD])
        open_loads.add(new)
    for load in sorted(open_loads):
        own = spark.read.parquet(register).where(F.col(LOAD) == load).select("file_name")
        _write_load(stored(classified.join(own, "file_name", "left_semi")), load, out_dir)
        overwrite_partitions(spark.range(1).withColumn(LOAD, F.lit(load)), done, [LOAD])
    return uploads.file_summary(classified)


def _loads(spark: SparkSession, path: str) -> set[int]:
    """Numbers of the loads listed in a register, one row each after aggregation."""
    if not path_exists(spark, path):
        return set()
    return {r[LOAD] for r in spark.read.parquet(path).select(LOAD).distinct().collect()}


def _write_load(rows: DataFrame, load: int, out_dir: str) -> None:
    number = F.lit(load).alias(LOAD)
    for target in uploads.TARGET_SCHEMAS:
        overwrite_partitions(uploads.typed_rows(rows, target).select("*", number), f"{out_dir}/{target}", [LOAD])
    rejects = rows.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason", number)
    overwrite_partitions(rejects, f"{out_dir}/quarantine", [LOAD])


@query
def csv_upload_ingest(t: SchoolTables, out_dir: str | None = None) -> DataFrame:
    """Parse uploaded CSV lines into typed students, attendance and assessments rows."""
    out_dir = out_dir or job_dir(t.spark, "csv_upload_ingest", t.source)
    return ingest_uploads(t.upload_lines, out_dir)


def _upload_sql() -> str:
    """Reference line classification of the uploads, written independently in SQL."""
    specs = {target: [(f.name, f.dataType.simpleString()) for f in schema.fields]
             for target, schema in uploads.TARGET_SCHEMAS.items()}

    def check(target):
        conds = []
        for i, (name, kind) in enumerate(specs[target], start=1):
            f = f"nullif(fields[{i}], '')"
            if kind in ("bigint", "int"):
                conds.append(f"({f} IS NULL OR (regexp_full_match({f}, '-?[0-9]+') "
                             f"AND try_cast({f} AS {kind.upper()}) IS NOT NULL))")
            elif kind == "date":
                conds.append(f"({f} IS NULL OR (regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                             f"AND try_cast({f} AS DATE) IS NOT NULL))")
        return f"(len(fields) = {len(specs[target])} AND " + " AND ".join(conds or ["true"]) + ")"

    headers = " ".join(f"WHEN text = '{','.join(n for n, _ in cols)}' THEN '{t}'" for t, cols in specs.items())
    valid = " ".join(f"WHEN '{t}' THEN {check(t)}" for t in specs)
    return f"""
WITH l AS (
    SELECT file_name, line_no,
           CASE WHEN line_no = 1 AND starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS text
    FROM (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t0
          FROM upload_lines)),
h AS (SELECT file_name, CASE {headers} END AS target FROM l WHERE line_no = 1),
c AS (
    SELECT l.file_name, h.target, l.line_no, l.text, string_split(l.text, ',') AS fields FROM l
    LEFT JOIN h ON l.file_name = h.file_name),
s AS (
    SELECT file_name, target,
           CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'blank'
                WHEN target IS NOT NULL AND (CASE target {valid} END) THEN 'loaded'
                ELSE 'rejected' END AS status
    FROM c)
SELECT file_name, max(target) AS target, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'loaded') AS n_loaded,
       count(*) FILTER (WHERE status = 'rejected') AS n_rejected,
       count(*) FILTER (WHERE status = 'blank') AS n_blank
FROM s GROUP BY file_name"""


CSV_UPLOAD_INGEST_SQL = _upload_sql()
