"""Raw CSV uploads: one row per line of each uploaded file.

Files arrive as lines ``(file_name, line_no, line)``.  Line 1 is the header,
which names the target table; the remaining lines are parsed against that
table's columns without quoting or trimming.  Each line is classified as
loaded, rejected (with a reason) or blank, so the work is a row-parallel
projection plus one join of the lines to their file's header: no file is ever
gathered into one task, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from cohortlens.schemas import STUDENTS, UPLOAD_ASSESSMENTS, UPLOAD_ATTENDANCE

TARGET_SCHEMAS = {
    "students": STUDENTS,
    "attendance": UPLOAD_ATTENDANCE,
    "assessments": UPLOAD_ASSESSMENTS,
}
BOM = "\ufeff"
INTEGER_TEXT = r"\A-?[0-9]+\z"
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines without their trailing CR, and line 1 without a byte-order mark."""
    return lines.withColumn("text", _strip_cr(F.col("line"))).withColumn(
        "text", F.when((F.col("line_no") == 1) & F.col("text").startswith(BOM),
                       F.substring(F.col("text"), F.lit(2), F.length("text"))).otherwise(F.col("text")))


def _field_ok(field: Column, dtype) -> Column:
    """Whether one text field converts to ``dtype``; empty (null) fields always do."""
    if isinstance(dtype, StringType):
        return F.lit(True)
    if isinstance(dtype, (LongType, IntegerType)):
        ok = field.rlike(INTEGER_TEXT) & field.try_cast(dtype).isNotNull()
    elif isinstance(dtype, DateType):
        ok = field.rlike(DATE_TEXT) & field.try_cast(dtype).isNotNull()
    else:
        raise TypeError(dtype)
    return field.isNull() | ok


def _field(i: int) -> Column:
    """Field ``i`` of the split line; an empty field is null."""
    f = F.col("fields")[i]
    return F.when(f != "", f)


def classify(lines: DataFrame) -> DataFrame:
    """Every line with its file's target and a status: header, blank, loaded or rejected.

    Adds ``target``, ``status``, ``reason`` (for rejected lines) and ``fields``.
    """
    cleaned = clean_lines(lines)
    header_of = F.lit(None).cast("string")
    for target, schema in TARGET_SCHEMAS.items():
        header_of = F.when(F.col("text") == ",".join(schema.fieldNames()), target).otherwise(header_of)
    headers = cleaned.where(F.col("line_no") == 1).select("file_name", header_of.alias("target"))
    j = cleaned.join(headers, "file_name", "left").withColumn("fields", F.split("text", ",", -1))
    reason = F.lit(None).cast("string")
    for target, schema in TARGET_SCHEMAS.items():
        r = F.when(F.size("fields") != len(schema), F.lit("field count"))
        for i, field in enumerate(schema.fields):
            r = r.when(~_field_ok(_field(i), field.dataType), F.lit(f"bad {field.name}"))
        reason = F.when(F.col("target") == target, r).otherwise(reason)
    reason = F.when(F.col("target").isNull(), F.lit("unknown header")).otherwise(reason)
    status = (F.when(F.col("line_no") == 1, "header")
              .when(F.col("text") == "", "blank")
              .when(reason.isNull(), "loaded")
              .otherwise("rejected"))
    return j.withColumn("status", status).withColumn("reason", F.when(status == "rejected", reason))


def typed_rows(classified: DataFrame, target: str, also: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Loaded lines of one target as rows of its declared columns, plus the columns ``also`` of the lines."""
    schema = TARGET_SCHEMAS[target]
    rows = classified.where((F.col("status") == "loaded") & (F.col("target") == target))
    return rows.select(*[_field(i).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)],
                       *also)


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: target, all lines, loaded, rejected and blank lines."""
    s = F.col("status")
    return classified.groupBy("file_name").agg(
        F.max("target").alias("target"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(s == "loaded").alias("n_loaded"),
        F.count_if(s == "rejected").alias("n_rejected"),
        F.count_if(s == "blank").alias("n_blank"),
    )
