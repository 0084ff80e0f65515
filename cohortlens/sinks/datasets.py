"""Publishing report tables as named datasets."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_datasets(frames: dict[str, DataFrame], out_dir: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None, concurrency: int = 4,
                   partition_by: Sequence[str] = ()) -> dict[str, str]:
    """Write each frame to ``<out_dir>/run-<time>/<name>``, partitioned by ``partition_by``, and return the paths.

    The run's folder gets its name once every dataset is complete.  Earlier runs stay as
    they are, so results read from them keep working and a failed run changes nothing;
    ``newest_run`` finds the last complete one.  Up to ``concurrency`` independent writes
    are submitted at once, so the scheduler can fill executors that one small job would
    leave idle.
    """
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    base = out_dir.rstrip("/")
    unfinished, finished = f"{base}/_writing-{run}", f"{base}/run-{run}"

    def write(name: str) -> None:
        frames[name].write.format(fmt).options(**(options or {})).partitionBy(*partition_by).save(f"{unfinished}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        for future in [pool.submit(write, name) for name in frames]:
            future.result()
    spark = next(iter(frames.values())).sparkSession
    fs, path = _folder(spark, unfinished)
    if not fs.rename(path, _folder(spark, finished)[1]):
        raise OSError(f"could not name {finished}")
    return {name: f"{finished}/{name}" for name in frames}


def newest_run(spark: SparkSession, out_dir: str) -> str:
    """Folder of the last complete run under ``out_dir``."""
    fs, path = _folder(spark, out_dir)
    runs = [s.getPath().toString() for s in fs.listStatus(path) if s.getPath().getName().startswith("run-")]
    return max(runs)


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def manifest(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet",
             options: dict[str, str] | None = None, with_columns: bool = False) -> DataFrame:
    """``name, n_rows[, n_columns]`` of datasets, counted by reading them back."""
    parts = []
    for name, path in paths.items():
        reader = spark.read.format(fmt)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        df = reader.load(path)
        cols = [F.lit(name).alias("name"), "n_rows"]
        if with_columns:
            cols.append(F.lit(len(df.columns)).alias("n_columns"))
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(*cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
