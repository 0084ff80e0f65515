"""CSV upload parsing, quarantine and reruns (all lines are made up for the tests)."""

from cohortlens.plans.uploads import ingest_uploads
from cohortlens.sources import uploads
from frames import frame

STUDENT_HEADER = "student_id,first_name,last_name,grade_level,school_id,enrollment_status,ell_status,special_ed_flag"
ATT_HEADER = "attendance_id,student_id,date,status"


def lines(spark, files):
    rows, line_id = [], 0
    for name, texts in files.items():
        for no, text in enumerate(texts, start=1):
            rows.append({"line_id": line_id, "file_name": name, "line_no": no, "line": text})
            line_id += 1
    return frame(spark, "upload_lines", rows)


FILES = {
    "students_a.csv": ["\ufeff" + STUDENT_HEADER + "\r",
                       "1,Ana,Lee,9,100,Active,Yes,No\r",
                       "2,Bo,Kim,,100,,No,No\r",
                       "N/A,Cy,Ng,10,100,Active,No,No\r",
                       "3,Di,Ox,10,100,Active,No\r",
                       "4, Ed,Po,11,100,Active,No,No\r",
                       "5,Fa,Qu,99999999999,100,Active,No,No\r",
                       "\r"],
    "attendance_b.csv": [ATT_HEADER,
                         "10,1,2025-09-01,Present",
                         "11,1,03/09/2025,Absent",
                         "12,1,2025-02-30,Absent",
                         "13,-1,2025-09-02,",
                         ""],
    "other.csv": ["a,b,c", "1,2,3", ""],
}


def test_classification_counts(spark):
    summary = {r.file_name: r for r in uploads.file_summary(uploads.classify(lines(spark, FILES))).collect()}
    s, a, o = summary["students_a.csv"], summary["attendance_b.csv"], summary["other.csv"]
    assert (s.target, s.n_lines, s.n_loaded, s.n_rejected, s.n_blank) == ("students", 8, 3, 3, 1)
    assert (a.target, a.n_lines, a.n_loaded, a.n_rejected, a.n_blank) == ("attendance", 6, 2, 2, 1)
    assert (o.target, o.n_loaded, o.n_rejected, o.n_blank) == (None, 0, 1, 1)


def test_typed_rows_and_rerun(spark, tmp_path):
    out = str(tmp_path / "ingest")
    df = lines(spark, FILES)
    first = ingest_uploads(df, out).collect()
    second = ingest_uploads(df, out).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    students = spark.read.parquet(f"{out}/students").orderBy("student_id").collect()
    # text fields are not trimmed, so a space after a comma stays in the name
    assert [(r.student_id, r.first_name, r.grade_level, r.enrollment_status) for r in students] == [
        (1, "Ana", 9, "Active"), (2, "Bo", None, None), (4, " Ed", 11, "Active")]
    att = spark.read.parquet(f"{out}/attendance").orderBy("attendance_id").collect()
    assert [(r.attendance_id, r.student_id, r.status) for r in att] == [(10, 1, "Present"), (13, -1, None)]
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == 6
    reasons = {r.reason for r in quarantine.collect()}
    assert reasons == {"field count", "bad student_id", "bad grade_level", "bad date", "unknown header"}


def test_line_break_at_the_end_is_no_number(spark):
    rows = lines(spark, {"a.csv": [ATT_HEADER, "1,2\r,2025-09-01,x", "1,2,2025-09-01\r,x", "1,2,2025-09-01,x"]})
    assert [r.n_loaded for r in uploads.file_summary(uploads.classify(rows)).collect()] == [1]


def test_a_stopped_load_is_repeated_with_its_own_files(spark, tmp_path, monkeypatch):
    from cohortlens.plans import uploads as jobs
    out, write = str(tmp_path / "stopped"), jobs._write_load

    def stop_late(*args):
        write(*args)
        raise RuntimeError("stopped")

    first = {"students_a.csv": FILES["students_a.csv"]}
    monkeypatch.setattr(jobs, "_write_load", stop_late)
    try:
        ingest_uploads(lines(spark, first), out)
    except RuntimeError:
        pass
    monkeypatch.setattr(jobs, "_write_load", write)
    for _ in range(2):
        ingest_uploads(lines(spark, FILES), out)
    assert spark.read.parquet(f"{out}/students").count() == 3
    assert spark.read.parquet(f"{out}/attendance").count() == 2
