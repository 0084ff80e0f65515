"""Typed access to the school-records tables.

``SchoolTables`` reads each table on first use with its declared schema (no
inference, every field nullable) and hands out the same DataFrame afterwards,
so one job that reads a table twice plans one scan that Spark can reuse.  The
same object can be built from in-memory DataFrames, which is how jobs are run
on hand-made rows.
"""

from __future__ import annotations

import contextlib
import functools
import uuid
from collections.abc import Callable, Iterator

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession

from cohortlens.schemas import CORE_TABLES, SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table whole, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class SchoolTables:
    """The six tables of one data set, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.source = root or f"in-memory-{uuid.uuid4().hex}"        # outputs of different tables never mix
        self._frames = dict(frames or {})
        self._shared: dict[str, DataFrame] = {}
        self._keep = False

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "SchoolTables":
        return cls(spark, root=root)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "SchoolTables":
        """Tables given as DataFrames, conformed to the declared schemas."""
        return cls(spark, frames={name: conform(df, name) for name, df in frames.items()})

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A derived frame built once and reused by every job on these tables.

        Inside ``keeping()`` it is also persisted, so a job writing several
        outputs computes it once.
        """
        if name not in self._shared:
            df = build()
            if self._keep:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._shared[name] = df
        return self._shared[name]

    @contextlib.contextmanager
    def keeping(self) -> Iterator["SchoolTables"]:
        """Persist shared intermediates for the duration of a multi-output job."""
        self._keep, self._shared = True, {}
        try:
            yield self
        finally:
            for df in self._shared.values():
                df.unpersist()
            self._keep, self._shared = False, {}

    def core(self) -> dict[str, DataFrame]:
        """Name-to-table map of the four core tables."""
        return {name: self.get(name) for name in CORE_TABLES}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns of ``df`` to the declared schema of ``name``."""
    schema = SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def publish(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Register each table as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def query(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Turn a job over ``SchoolTables`` into one over a data folder.

    The returned function takes ``(spark, root, **params)``; the original stays
    reachable as ``.on_tables`` for callers that hold DataFrames already.
    """

    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, **params) -> DataFrame:
        return fn(SchoolTables.at(spark, root), **params)

    run.on_tables = fn
    return run
