"""Keyed merges and partition-replacing writes on plain Parquet folders.

Without a table format that supports MERGE, a keyed upsert is done as a
partition rewrite: the target is partitioned by a hash bucket of the key, a
batch touches only the buckets of its keys, and those buckets are rewritten
with the newest row of every key (dynamic partition overwrite).  Because the
newest row wins whatever the order, applying batches in any order, split in
any way, or twice, gives the same target.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.operators.versions import current_versions
from cohortlens.session import stored

BUCKETS = ("_buckets", "_bucket")        # how many buckets the target has, and a row's own


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def merge_latest(batch: DataFrame, target: str, key: str, order: str, buckets: int | None = None,
                 bucket_rows: int = 5_000_000, file_rows: int = 1_000_000) -> DataFrame:
    """Upsert ``batch`` into the Parquet folder ``target``: the greatest ``order`` per key wins.

    The newest row per key is picked first: each map task keeps only its newest row of a
    key before the shuffle.  See ``merge_rows`` for the rest.
    """
    return merge_rows(batch, target, key, lambda rows: current_versions(rows, key, order), buckets, bucket_rows, file_rows)


def merge_rows(batch: DataFrame, target: str, key: str, keep: Callable[[DataFrame], DataFrame],
               buckets: int | None = None, bucket_rows: int = 5_000_000, file_rows: int = 1_000_000) -> DataFrame:
    """Merge ``batch`` into the Parquet folder ``target``; ``keep`` picks what stays of a bucket's old and new rows.

    Only the buckets present in the batch are read and rewritten.  The first batch with rows fixes the
    number of buckets, by ``buckets`` or one per ``bucket_rows`` rows; it is part of the
    target's folder names, and later batches follow it whatever they ask for.  A bucket
    is written by as many tasks as its rows need, about ``file_rows`` each, so the work
    spreads however far the table outgrows its buckets.

    When the target already exists the merged rows are stored
    first, so the rewrite never reads the files it replaces.  Returns the merged rows of
    the touched buckets with the columns ``BUCKETS`` for outputs derived from the target.
    """
    spark = batch.sparkSession
    cols = batch.columns
    schema = batch.withColumns({name: F.lit(0) for name in BUCKETS}).schema
    stored_row = spark.read.schema(schema).parquet(target).select(BUCKETS[0]).first() if path_exists(spark, target) else None
    existed = stored_row is not None
    if existed:
        buckets = stored_row[0]
    elif buckets is None:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-batch.count() // bucket_rows))
    number = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    incoming = batch.withColumns({BUCKETS[0]: F.lit(buckets), BUCKETS[1]: number})
    if existed:
        touched = incoming.select(BUCKETS[1]).distinct()
        current = spark.read.schema(schema).parquet(target).join(touched, BUCKETS[1], "left_semi").select(*cols, *BUCKETS)
        incoming = incoming.unionByName(current)
    merged = keep(incoming)
    if existed:
        merged = stored(merged)
    files = max(1, -(-incoming.count() // (buckets * file_rows)))
    spread = merged.repartition(buckets * files, *BUCKETS, F.pmod(F.xxhash64(F.lit(1), key), F.lit(files)))
    overwrite_partitions(spread, target, list(BUCKETS))
    return merged if existed else spark.read.schema(schema).parquet(target)


def read_merged(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The merged table without its bucket columns; no rows if only empty batches were merged."""
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())

