"""School totals kept current from the incoming feeds, without recounting what was counted before.

A batch looks up the versions it replaces, takes back what those had counted and adds what the new ones
count.  A student who changes school takes all earlier counts along.  Each batch writes only partitions of
its own number and reads only those of earlier batches, so one that runs again after a stop replaces
its own output.  A delivery that brings nothing newer changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numbers import ratio
from cohortlens.plans.roster import dedup_roster
from cohortlens.schemas import ASSESSMENTS, ATTENDANCE, STUDENT_UPDATES
from cohortlens.session import job_dir, shared_dir, stored
from cohortlens.sinks.merge import overwrite_partitions, path_exists
from cohortlens.sources.tables import read_table, table_path
from cohortlens.streaming.feeds import BATCH, run_batches, stream_source

COUNTS = ("n_records", "n_absent", "n_results", "score_sum")
# What a version says: a record or result counts for its student, a student's own version names the school.
VALUE = "student_id long, school_id long, enrolled boolean, " + ", ".join(f"{c} long" for c in COUNTS)
VERSION = f"kind string, id long, version struct<at: timestamp, number: long, value: struct<{VALUE}>>"
STUDENT_COUNTS = "student_id long, " + ", ".join(f"{c} long" for c in COUNTS)
TOTALS = "school_id long, n_students long, " + ", ".join(f"{c} long" for c in COUNTS)


def versions(rows: DataFrame, kind: str, key: str, at: str | None, number: str | None = None, **value: Column) -> DataFrame:
    """Rows of one feed as ``(kind, id, version)``; of two versions the greater one is the later."""
    fields = [f.split(" ") for f in VALUE.split(", ")]
    told = F.struct(*[value.get(name, F.lit(None)).cast(of).alias(name) for name, of in fields])
    time, order = (F.col(c) if c else F.lit(None) for c in (at, number))
    return rows.select(F.lit(kind).alias("kind"), F.col(key).cast("long").alias("id"), F.struct(
        time.cast("timestamp").alias("at"), order.cast("long").alias("number"), told.alias("value")).alias("version"))


def record_versions(attendance: DataFrame) -> DataFrame:
    given = F.col("status").isNotNull()
    return versions(attendance, "record", "attendance_id", "recorded_at", student_id=F.col("student_id"),
                    n_records=given, n_absent=given & (F.lower("status") == "absent"))


def result_versions(assessments: DataFrame) -> DataFrame:
    valid = F.col("score").between(0, 100)
    return versions(assessments, "result", "assessment_id", "recorded_at", student_id=F.col("student_id"),
                    n_results=valid, score_sum=F.when(valid, F.col("score")))


def student_versions(updates: DataFrame) -> DataFrame:
    return versions(updates.where("changed_at is not null"), "student", "student_id", "changed_at", "change_id",
                    school_id=F.col("school_id"), enrolled=F.coalesce(F.col("op") == "upsert", F.lit(False)))


def latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("kind", "id").agg(F.max("version").alias("version"))


def sums(columns: tuple[str, ...]) -> list[Column]:
    return [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns]


class Ledger:
    """Versions, counts per student and totals per school under one folder, partitioned by batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def before(self, name: str, schema: str, batch_id: int) -> DataFrame:
        rows = self.spark.read.schema(f"{schema}, {BATCH} int").parquet(f"{self.folder}/{name}")
        return rows.where(F.col(BATCH) < batch_id)

    def write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        overwrite_partitions(rows.withColumn(BATCH, F.lit(batch_id)), f"{self.folder}/{name}", [BATCH])

    def start(self, students: DataFrame) -> None:
        """Enter the roster, once: students belong to its schools until a change says otherwise."""
        if path_exists(self.spark, f"{self.folder}/totals/_SUCCESS"):
            return
        roster = dedup_roster(students)
        self.write("versions", versions(roster, "student", "student_id", None, school_id=F.col("school_id"), enrolled=F.lit(True)), -1)
        self.write("counts", self.spark.createDataFrame([], STUDENT_COUNTS), -1)
        nothing = [F.lit(0).cast("long").alias(c) for c in COUNTS]
        self.write("totals", roster.groupBy("school_id").agg(F.count(F.lit(1)).alias("n_students")).select("*", *nothing), -1)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the totals up to date with the rows of one batch."""
        known = self.before("versions", VERSION, batch_id)
        incoming = stored(latest(batch))
        old = latest(known.join(incoming, ["kind", "id"], "left_semi")).withColumnRenamed("version", "old")
        changed = stored(incoming.join(old, ["kind", "id"], "left").where("old is null or version > old"))

        facts = changed.where("kind <> 'student'")
        undone = facts.where("old is not null").select("old.value.student_id", *[(-F.col(f"old.value.{c}")).alias(c) for c in COUNTS])
        counted = facts.select("version.value.student_id", *[f"version.value.{c}" for c in COUNTS]).union(undone)
        counts = stored(counted.where("student_id is not null").groupBy("student_id").agg(*sums(COUNTS)))

        # Students with new counts or a new school leave their old school with all they had and join the new one.
        moved = changed.where("kind = 'student'").select(F.col("id").alias("student_id"), F.col("version.value").alias("new"))
        touched = stored(counts.select("student_id").union(moved.select("student_id")).distinct())
        places = latest(known.where("kind = 'student'").join(touched, F.col("id") == F.col("student_id"), "left_semi"))
        places = touched.join(places.select(F.col("id").alias("student_id"), F.col("version.value").alias("was")), "student_id", "left")
        places = stored(places.join(moved, "student_id", "left").select("student_id", "was", F.coalesce("new", "was").alias("now")))
        had = self.before("counts", STUDENT_COUNTS, batch_id).drop(BATCH).join(touched, "student_id", "left_semi")
        had = stored(had.groupBy("student_id").agg(*sums(COUNTS)))
        parts = [self._share(places, had, "was", -1), self._share(places, had.union(counts).groupBy("student_id").agg(*sums(COUNTS)), "now", 1)]

        self.write("versions", changed.select("kind", "id", "version"), batch_id)
        self.write("counts", counts, batch_id)
        totals = self.before("totals", TOTALS, batch_id).where(F.col(BATCH) == batch_id - 1).drop(BATCH)
        self.write("totals", reduce(DataFrame.union, parts, totals).groupBy("school_id").agg(*sums(("n_students", *COUNTS))), batch_id)

    @staticmethod
    def _share(places: DataFrame, counts: DataFrame, place: str, sign: int) -> DataFrame:
        """What the students enrolled at ``place`` bring to their school, or take away from it."""
        rows = places.where(f"{place}.enrolled").join(counts, "student_id", "left")
        return rows.select(f"{place}.school_id", F.lit(sign).cast("long").alias("n_students"),
                           *[(F.coalesce(c, F.lit(0)) * sign).alias(c) for c in COUNTS])

    def totals(self) -> DataFrame:
        """The newest totals, schools without students left out."""
        rows = self.spark.read.schema(f"{TOTALS}, {BATCH} int").parquet(f"{self.folder}/totals")
        last = rows.agg(F.max(BATCH)).first()[0]
        return rows.where((F.col(BATCH) == last) & (F.col("n_students") > 0)).select(
            "school_id", "n_students", "n_records", "n_absent", "n_results", ratio("score_sum", "n_results").alias("avg_score"))


def watch_schools(students: DataFrame, updates: str, attendance: str, assessments: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the three feeds and keep the totals under ``out_dir`` current; returns them.

    Rows may arrive in any order and more than once.  Records and results of deleted and unknown students
    count nowhere, but are kept for a student who appears later.
    """
    spark = students.sparkSession
    shared_dir(spark)
    ledger = Ledger(spark, out_dir)
    ledger.start(students)
    feeds = [prepare(stream_source(spark, path, schema, max_files_per_trigger)) for prepare, path, schema in (
        (student_versions, updates, STUDENT_UPDATES), (record_versions, attendance, ATTENDANCE), (result_versions, assessments, ASSESSMENTS))]
    run_batches(reduce(DataFrame.union, feeds), ledger.apply, f"{out_dir}/_checkpoint", "school_totals")
    return ledger.totals()


def school_totals_live(spark: SparkSession, root: str) -> DataFrame:
    """Students, attendance and results per school, kept current from the change, attendance and result feeds."""
    feeds = [table_path(root, name) for name in ("student_updates", "attendance", "assessments")]
    return watch_schools(read_table(spark, root, "students"), *feeds, job_dir(spark, "school_totals_live", root))


SCHOOL_TOTALS_LIVE_SQL = """
WITH seed AS (SELECT student_id, school_id FROM students
              QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY first_name DESC NULLS LAST,
                  last_name DESC NULLS LAST, grade_level DESC NULLS LAST, school_id DESC NULLS LAST) = 1),
u AS (SELECT student_id, op, school_id FROM student_updates WHERE changed_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY changed_at DESC, change_id DESC) = 1),
s AS (SELECT student_id, school_id FROM u WHERE op = 'upsert'
      UNION ALL SELECT student_id, school_id FROM seed WHERE student_id NOT IN (SELECT student_id FROM u)),
a AS (SELECT * FROM attendance QUALIFY row_number() OVER (PARTITION BY attendance_id ORDER BY recorded_at DESC) = 1),
r AS (SELECT * FROM assessments QUALIFY row_number() OVER (PARTITION BY assessment_id ORDER BY recorded_at DESC) = 1),
ac AS (SELECT student_id, count(status) AS n, count(*) FILTER (WHERE lower(status) = 'absent') AS b FROM a GROUP BY 1),
rc AS (SELECT student_id, count(*) AS n, sum(score) AS t FROM r WHERE score BETWEEN 0 AND 100 GROUP BY 1)
SELECT school_id, count(*) AS n_students, coalesce(sum(ac.n), 0)::BIGINT AS n_records, coalesce(sum(ac.b), 0)::BIGINT AS n_absent,
       coalesce(sum(rc.n), 0)::BIGINT AS n_results, sum(rc.t)::DOUBLE / sum(rc.n) AS avg_score
FROM s LEFT JOIN ac USING (student_id) LEFT JOIN rc USING (student_id) GROUP BY school_id"""
