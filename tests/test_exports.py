"""Export jobs: file formats, null text, manifests and reruns."""

import glob

from cohortlens.plans import exports, quality
from cohortlens.sinks.datasets import newest_run
from cohortlens.sources.tables import SchoolTables


def test_presentation_csv_has_header_and_na(spark, data_dir, tmp_path):
    t = SchoolTables.at(spark, f"{data_dir}/odd")
    out = str(tmp_path / "p")
    first = {r.name: r.n_rows for r in exports.presentation_summary_export.on_tables(t, out_dir=out).collect()}
    again = {r.name: r.n_rows for r in exports.presentation_summary_export.on_tables(t, out_dir=out).collect()}
    assert first == again and len(first) == 8
    files = glob.glob(f"{newest_run(spark, out)}/el_summary/*.csv".removeprefix("file:"))
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "EL_flag,subject,n,mean,median,q1,q3,min,max"
    assert len(lines) == first["el_summary"] + 1
    assert any(line.startswith("NA,") for line in lines[1:])


def test_workbook_manifest_counts_written_rows(spark, data_dir, tmp_path):
    t = SchoolTables.at(spark, f"{data_dir}/sf0.001")
    out = str(tmp_path / "w")
    manifest = {r.name: (r.n_rows, r.n_columns) for r in exports.workbook_report_export.on_tables(t, out_dir=out).collect()}
    assert manifest["Students"] == (t.students.count(), 8)
    assert manifest["Assessment_Merged"][1] == 17
    assert spark.read.parquet(f"{newest_run(spark, out)}/Attendance_Merged").count() == manifest["Attendance_Merged"][0]


def test_quality_report_keeps_offending_rows(spark, data_dir, tmp_path):
    t = SchoolTables.at(spark, f"{data_dir}/odd")
    out = str(tmp_path / "q")
    report = {r.check_name: r.n_found for r in quality.run_checks(t, out).collect()}
    assert len(report) == 5
    assert spark.read.parquet(f"{newest_run(spark, out)}/invalid_scores").count() == report["invalid_scores"] > 0
    assert t.assessments.count() == spark.read.parquet(f"{data_dir}/odd/assessments.parquet").count()
