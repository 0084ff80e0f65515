"""The student roster: de-duplication, the change feed, history and identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import utc_month
from cohortlens.functions.text import normalize_name
from cohortlens.operators.graph import component_roots, group_links
from cohortlens.operators.sequence import next_event_time
from cohortlens.schemas import STUDENT_COLUMNS
from cohortlens.session import job_dir
from cohortlens.sinks.datasets import write_datasets
from cohortlens.sources.tables import SchoolTables, query

ATTRS = [c for c in STUDENT_COLUMNS if c != "student_id"]


def dedup_roster(students: DataFrame) -> DataFrame:
    """One row per student_id with version counts and deterministic kept values.

    When versions differ, the kept values come from the greatest version,
    comparing the columns in table order with nulls lowest.
    """
    version = F.struct(*ATTRS)
    g = students.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*STUDENT_COLUMNS)).alias("n_versions"),
        F.max(version).alias("_kept"),
    )
    return g.select("student_id", *[F.col("_kept")[c].alias(c) for c in ATTRS],
                    "n_rows", "n_versions", (F.col("n_versions") > 1).alias("is_conflicting"))


def conflicting_versions(students: DataFrame, roster: DataFrame) -> DataFrame:
    """All distinct stored versions of ids held in more than one version."""
    ids = roster.where("is_conflicting").select("student_id")
    return students.distinct().join(ids, "student_id", "left_semi")


@query
def student_roster_dedup(t: SchoolTables, out_dir: str | None = None) -> DataFrame:
    """One row per student id, flagging ids stored in conflicting versions.

    Writes the de-duplicated roster and, for review, every version of each
    conflicting id, then returns the roster as written.
    """
    out_dir = out_dir or job_dir(t.spark, "student_roster_dedup", t.source)
    roster = dedup_roster(t.students)
    paths = write_datasets({"roster": roster,
                            "conflicts": conflicting_versions(t.students, roster)}, out_dir)
    return t.spark.read.parquet(paths["roster"])


STUDENT_ROSTER_DEDUP_SQL = """
WITH v AS (SELECT DISTINCT * FROM students),
k AS (
    SELECT student_id,
           list(struct_pack(first_name := first_name, last_name := last_name, grade_level := grade_level,
                            school_id := school_id, enrollment_status := enrollment_status,
                            ell_status := ell_status, special_ed_flag := special_ed_flag)
                ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, grade_level DESC NULLS LAST,
                         school_id DESC NULLS LAST, enrollment_status DESC NULLS LAST,
                         ell_status DESC NULLS LAST, special_ed_flag DESC NULLS LAST)[1] AS kept
    FROM students GROUP BY student_id),
n AS (SELECT student_id, count(*) AS n_rows FROM students GROUP BY student_id),
c AS (SELECT student_id, count(*) AS n_versions FROM v GROUP BY student_id)
SELECT k.student_id, k.kept.first_name, k.kept.last_name, k.kept.grade_level, k.kept.school_id,
       k.kept.enrollment_status, k.kept.ell_status, k.kept.special_ed_flag,
       n.n_rows, c.n_versions, c.n_versions > 1 AS is_conflicting
FROM k JOIN n ON k.student_id = n.student_id JOIN c ON k.student_id = c.student_id"""


def applicable_changes(updates: DataFrame) -> DataFrame:
    """Changes with a timestamp, each change_id once (a re-delivery is an exact copy)."""
    return updates.where(F.col("changed_at").isNotNull()).dropDuplicates(["change_id"])


def latest_changes(updates: DataFrame) -> DataFrame:
    """The winning change per student: greatest changed_at, then greatest change_id."""
    changes = applicable_changes(updates)
    order = F.struct("changed_at", "change_id")
    g = changes.groupBy("student_id").agg(
        F.max_by(F.struct("op", *ATTRS), order).alias("_c"))
    return g.select("student_id", F.col("_c.op").alias("op"), *[F.col("_c")[c].alias(c) for c in ATTRS])


def apply_changes(students: DataFrame, updates: DataFrame) -> DataFrame:
    """The roster after the change feed: upserts replace or add, deletes remove.

    Students without an applicable change keep their distinct stored rows.
    Applying the same feed again yields the same roster.
    """
    winners = latest_changes(updates)
    untouched = students.distinct().join(winners.select("student_id"), "student_id", "left_anti")
    upserts = winners.where(F.col("op") == "upsert").select(*STUDENT_COLUMNS)
    return untouched.select(*STUDENT_COLUMNS).unionByName(upserts)


@query
def student_changes_apply(t: SchoolTables, out_dir: str | None = None) -> DataFrame:
    """Apply the student change feed (latest change wins) and write the current roster."""
    out_dir = out_dir or job_dir(t.spark, "student_changes_apply", t.source)
    roster = apply_changes(t.students, t.student_updates)
    set_aside = t.student_updates.where(F.col("changed_at").isNull())
    paths = write_datasets({"roster": roster, "set_aside": set_aside}, out_dir)
    return t.spark.read.parquet(paths["roster"])


STUDENT_CHANGES_APPLY_SQL = """
WITH c AS (
    SELECT DISTINCT ON (change_id) * FROM student_updates WHERE changed_at IS NOT NULL ORDER BY change_id),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY changed_at DESC,
                                                           change_id DESC) = 1)
SELECT DISTINCT s.* FROM students s WHERE s.student_id NOT IN (SELECT student_id FROM w)
UNION ALL
SELECT student_id, first_name, last_name, grade_level, school_id, enrollment_status, ell_status,
       special_ed_flag FROM w WHERE op = 'upsert'"""


def history(updates: DataFrame) -> DataFrame:
    """Versioned rows: each upsert is valid from its change until the student's next change.

    Changes are ordered by (changed_at, change_id), not by arrival, so late
    deliveries sort into place.  The next change is found per student and
    day (``operators.sequence``), so no student's whole history is gathered
    into one task.
    """
    changes = applicable_changes(updates)
    h = next_event_time(changes, "student_id", "changed_at", "change_id", out="valid_to")
    h = h.where(F.col("op") == "upsert")
    return h.select("change_id", "student_id", *ATTRS, F.col("changed_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"))


@query
def student_history_scd2(t: SchoolTables, out_dir: str | None = None) -> DataFrame:
    """Type-2 history of student records from the change feed, written as a table."""
    out_dir = out_dir or job_dir(t.spark, "student_history_scd2", t.source)
    paths = write_datasets({"history": history(t.student_updates)}, out_dir)
    return t.spark.read.parquet(paths["history"])


STUDENT_HISTORY_SCD2_SQL = """
WITH c AS (
    SELECT DISTINCT ON (change_id) * FROM student_updates WHERE changed_at IS NOT NULL ORDER BY change_id),
h AS (SELECT *, lead(changed_at) OVER (PARTITION BY student_id ORDER BY changed_at, change_id) AS valid_to
      FROM c)
SELECT change_id, student_id, first_name, last_name, grade_level, school_id, enrollment_status,
       ell_status, special_ed_flag, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM h WHERE op = 'upsert'"""


@query
def student_change_volume(t: SchoolTables) -> DataFrame:
    """Monthly (UTC) number of changes and of distinct students changed, by operation."""
    changes = applicable_changes(t.student_updates.select("change_id", "student_id", "op", "changed_at"))
    return changes.groupBy(utc_month("changed_at").alias("month"), "op").agg(
        F.count(F.lit(1)).alias("n_changes"), F.count_distinct("student_id").alias("n_students"))


STUDENT_CHANGE_VOLUME_SQL = """
WITH c AS (
    SELECT DISTINCT ON (change_id) * FROM student_updates WHERE changed_at IS NOT NULL ORDER BY change_id)
SELECT strftime(timezone('UTC', changed_at), '%Y-%m') AS month, op, count(*) AS n_changes,
       count(DISTINCT student_id) AS n_students
FROM c GROUP BY 1, 2"""


def identity_memberships(students: DataFrame) -> DataFrame:
    """``(student_id, school_id, nf, nl, run)`` for rows that can link: one group per block and grade run.

    Rows link when they share school and normalised names and their grades
    differ by at most one.  Within a block (school, names) the distinct grades
    split into runs of consecutive values; every id with a grade in one run is
    linked to the others through the run, so the run itself is the group and
    no pairs are formed.
    """
    rows = students.select(
        "student_id", "school_id", "grade_level",
        normalize_name("first_name").alias("nf"), normalize_name("last_name").alias("nl"))
    rows = rows.where(F.col("student_id").isNotNull() & F.col("school_id").isNotNull()
                      & F.col("grade_level").isNotNull() & F.col("nf").isNotNull() & F.col("nl").isNotNull())
    grades = rows.select("school_id", "nf", "nl", "grade_level").distinct()
    block = Window.partitionBy("school_id", "nf", "nl").orderBy("grade_level")
    starts = F.when(F.col("grade_level") - F.lag("grade_level").over(block) <= 1, 0).otherwise(1)
    runs = grades.withColumn("_start", starts).withColumn(
        "run", F.sum("_start").over(block.rowsBetween(Window.unboundedPreceding, 0)))
    groups = rows.join(runs.select("school_id", "nf", "nl", "grade_level", "run"),
                       ["school_id", "nf", "nl", "grade_level"])
    return groups.select("student_id", "school_id", "nf", "nl", "run")


@query
def student_identity_clusters(t: SchoolTables) -> DataFrame:
    """Clusters of student ids that probably denote one person (connected components)."""
    nodes = t.students.select(F.col("student_id").alias("node")).where(F.col("node").isNotNull()).distinct()
    links = group_links(identity_memberships(t.students), "student_id", ["school_id", "nf", "nl", "run"])
    comp = nodes.join(component_roots(links), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("student_id"), F.col("component").alias("cluster_id"), "cluster_size")
