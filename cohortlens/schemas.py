"""Declared schemas of the school-records tables.

Every field is nullable on purpose: the quality checks exist to report bad
rows, so bad rows must load rather than fail the read.
"""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHOOLS = _schema(
    ("school_id", LongType()),
    ("school_name", StringType()),
    ("district", StringType()),
)

STUDENTS = _schema(
    ("student_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("grade_level", IntegerType()),
    ("school_id", LongType()),
    ("enrollment_status", StringType()),
    ("ell_status", StringType()),
    ("special_ed_flag", StringType()),
)

ATTENDANCE = _schema(
    ("attendance_id", LongType()),
    ("student_id", LongType()),
    ("date", DateType()),
    ("status", StringType()),
    ("recorded_at", TimestampType()),
    ("comment", StringType()),
)

ASSESSMENTS = _schema(
    ("assessment_id", LongType()),
    ("student_id", LongType()),
    ("subject", StringType()),
    ("score", IntegerType()),
    ("test_date", DateType()),
    ("recorded_at", TimestampType()),
)

STUDENT_UPDATES = _schema(
    ("change_id", LongType()),
    ("student_id", LongType()),
    ("op", StringType()),
    ("changed_at", TimestampType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("grade_level", IntegerType()),
    ("school_id", LongType()),
    ("enrollment_status", StringType()),
    ("ell_status", StringType()),
    ("special_ed_flag", StringType()),
)

UPLOAD_LINES = _schema(
    ("line_id", LongType()),
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

# Columns of the CSV uploads: students files carry all eight student columns,
# attendance files the first four attendance columns and assessments files the
# first five assessment columns.
UPLOAD_ATTENDANCE = _schema(*[(f.name, f.dataType) for f in ATTENDANCE.fields[:4]])
UPLOAD_ASSESSMENTS = _schema(*[(f.name, f.dataType) for f in ASSESSMENTS.fields[:5]])

SCHEMAS = {
    "schools": SCHOOLS,
    "students": STUDENTS,
    "attendance": ATTENDANCE,
    "assessments": ASSESSMENTS,
    "student_updates": STUDENT_UPDATES,
    "upload_lines": UPLOAD_LINES,
}

# The four core tables, in the order the reports list them.
CORE_TABLES = ("schools", "students", "attendance", "assessments")

STUDENT_COLUMNS = STUDENTS.fieldNames()
ATTENDANCE_COLUMNS = ATTENDANCE.fieldNames()
ASSESSMENT_COLUMNS = ASSESSMENTS.fieldNames()
SCHOOL_COLUMNS = SCHOOLS.fieldNames()
