"""Readers: declared schemas for Parquet and header CSV (CSV rows are made up for the tests)."""

import pytest
from cohortlens.schemas import SCHEMAS
from cohortlens.sources.files import read_csv_table
from cohortlens.sources.tables import SchoolTables


def test_csv_reader_applies_the_declared_schema(spark, tmp_path):
    folder = tmp_path / "students"
    folder.mkdir()
    (folder / "part.csv").write_text(
        "student_id,first_name,last_name,grade_level,school_id,enrollment_status,ell_status,special_ed_flag\r\n"
        "1,Ana,Lee,9,10,Active,Yes,No\r\n"
        "2,Bo,Kim,ten,10,,No,No\r\n", encoding="utf-8")
    df = read_csv_table(spark, str(folder), "students")
    assert df.schema == SCHEMAS["students"]
    rows = df.orderBy("student_id").collect()
    assert [(r.student_id, r.grade_level, r.enrollment_status) for r in rows] == [(1, 9, "Active"), (2, None, None)]


def test_tables_read_whole_with_declared_types(spark, data_dir):
    t = SchoolTables.at(spark, f"{data_dir}/odd")
    for name, schema in SCHEMAS.items():
        df = t.get(name)
        assert [f.name for f in df.schema.fields] == schema.fieldNames()
        assert all(f.nullable for f in df.schema.fields)
    assert t.get("students") is t.students


def test_csv_columns_are_found_by_name(spark, tmp_path):
    from cohortlens.sources.files import read_csv_table
    (tmp_path / "s.csv").write_text('district,school_id,school_name\nN,5," Oak ""x"" "\n\\N,x,""\n', encoding="utf-8")
    got = read_csv_table(spark, str(tmp_path / "s.csv"), "schools").collect()
    assert [tuple(r) for r in got] == [(5, ' Oak "x" ', "N"), (None, "", None)]
    (tmp_path / "bad.csv").write_text("id,school_name,district\n1,a,b\n")
    with pytest.raises(ValueError, match="school_id"):
        read_csv_table(spark, str(tmp_path / "bad.csv"), "schools")
