"""Small hand-built tables for the tests (rows are made up for the tests)."""

import datetime as dt

from cohortlens.schemas import SCHEMAS
from cohortlens.sources.tables import SchoolTables

T0 = dt.datetime(2025, 9, 1, 8, 0, 0)


def frame(spark, name, rows):
    """A DataFrame of table ``name``; columns missing from a row dict are null."""
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def tables(spark, **rows):
    """SchoolTables over hand-built rows; tables not given are empty."""
    frames = {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return SchoolTables.of(spark, **frames)


def students(*specs):
    """Student rows from (student_id, dict) pairs."""
    return [{"student_id": sid, **attrs} for sid, attrs in specs]
