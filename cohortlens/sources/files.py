"""Header CSV files and JDBC tables as typed DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.schemas import SCHEMAS


# Exact text: outer blanks stay, quotes are doubled, and null differs from an empty value.
CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "nullValue": "\\N",
               "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_table(spark: SparkSession, path: str, name: str, **options: str) -> DataFrame:
    """Read header CSV files of table ``name`` with its declared types.

    Columns are found by their header name, in any order; files without one of the
    table's columns are refused.  A value that does not fit its column becomes null, so that the
    quality checks can report it.  ``options`` add to ``CSV_OPTIONS``, such as ``multiLine`` for
    values with line breaks.
    """
    text = spark.read.options(**(CSV_OPTIONS | options)).csv(path)
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)} of {name}")
    return text.select([text[f.name].try_cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_csv_tables(spark: SparkSession, paths: dict[str, str], **options: str) -> dict[str, DataFrame]:
    """Name-to-table map of CSV tables, one folder or glob per table."""
    return {name: read_csv_table(spark, path, name, **options) for name, path in paths.items()}


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    lower_bound: int, upper_bound: int, num_partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel range queries on a numeric key.

    Each executor task reads one key range, so no single connection carries
    the whole table; the declared schema is then applied by name.
    """
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties or {})
    schema = SCHEMAS.get(table)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
