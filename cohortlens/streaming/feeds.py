"""Exactly-once landing of a feed, with idempotent micro-batches.

Every micro-batch is written under its batch id with dynamic partition
overwrite, so a batch that is replayed after a failure (written but not yet
committed in the checkpoint) replaces its own earlier output instead of
adding to it.  Repeated deliveries are dropped by an anti join against rows
landed by *earlier* batches only, restricted to the arrival period the batch
covers, so the work per batch does not grow with the landed history and a
replayed batch sees exactly what it saw the first time.  Nothing is kept in
streaming state, so no watermark can drop a row that arrives out of order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.sinks.merge import path_exists, overwrite_partitions

BATCH = "_batch"


def stream_source(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None, max_bytes: int = 4 << 30) -> DataFrame:
    """A streaming read of Parquet files with a declared schema.

    A batch takes about ``max_bytes`` of files, or ``max_files_per_trigger`` files if
    given, so a long backlog runs as many batches of bounded size.

    ``path`` may be a folder that receives new files or a single file; a
    single file is read through a glob that matches only that file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if path.endswith(".parquet"):
        folder, _, name = path.rpartition("/")
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


def land_new_rows(batch: DataFrame, batch_id: int, landing: str, key: Sequence[str],
                  arrival: str) -> DataFrame:
    """Write the rows of one batch not landed before; return them as landed.

    ``key`` identifies a delivery (rows equal in it are copies, so a repeat
    carries the same ``arrival`` timestamp).  Earlier batches are searched
    only within this batch's arrival range: the filter reaches the Parquet
    scan, whose row-group statistics skip the files of other periods, so the
    lookup does not grow with the landed history.  The batch reads only
    earlier batches' partitions and writes only its own.  Copies are dropped
    within the batch by exact row equality.
    """
    spark = batch.sparkSession
    rows = batch.distinct()
    schema = rows.withColumn(BATCH, F.lit(batch_id)).schema
    if path_exists(spark, landing):
        lo, hi = batch.agg(F.min(arrival), F.max(arrival)).first()
        if lo is not None:
            landed = (spark.read.schema(schema).parquet(landing)
                      .where((F.col(BATCH) < batch_id) & F.col(arrival).between(lo, hi))
                      .select(*key))
            rows = rows.join(landed, list(key), "left_anti")
    rows = rows.withColumn(BATCH, F.lit(batch_id)).sortWithinPartitions(arrival)
    overwrite_partitions(rows, landing, [BATCH])
    return spark.read.schema(schema).parquet(landing).where(F.col(BATCH) == batch_id)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                name: str) -> None:
    """Run ``handle`` on every micro-batch of the available input, then stop.

    The checkpoint records finished batches, so a restart resumes after the
    last committed one.
    """
    q = (stream.writeStream.foreachBatch(handle)
         .option("checkpointLocation", checkpoint)
         .queryName(name)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def landed(spark: SparkSession, landing: str, columns: Sequence[str]) -> DataFrame:
    """The landed rows without bookkeeping columns."""
    return spark.read.parquet(landing).select(*columns)
