"""Trusted records, missing days, transfers, publication and erasure on small made-up tables."""

import datetime as dt

from cohortlens.plans import erasure, school_results
from cohortlens.sources.tables import SchoolTables
from frames import T0, tables

DAY = dt.timedelta(days=1)
MONDAY = dt.date(2025, 9, 1)


def record(i, student, status="Present", day=0, seen=0):
    return {"attendance_id": i, "student_id": student, "date": None if day is None else MONDAY + day * DAY,
            "status": status, "recorded_at": T0 + seen * DAY}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_small_groups_are_hidden_with_their_counterpart(spark):
    people = [{"student_id": i, "school_id": 1 if i < 6 else 2, "ell_status": "Yes" if i in (0, 6, 7) else "No"}
              for i in range(10)]
    results = [{"assessment_id": i, "student_id": i, "subject": "Math", "score": 50 + i, "recorded_at": T0} for i in range(10)]
    t = tables(spark, students=people, assessments=results)
    assert rows(school_results.public_results_release.on_tables(t, min_students=2)) == sorted([
        (1, "Math", "All", 6, 52.5, False), (1, "Math", "EL", None, None, True), (1, "Math", "Non-EL", None, None, True),
        (2, "Math", "All", 4, 57.5, False), (2, "Math", "EL", 2, 56.5, False), (2, "Math", "Non-EL", 2, 58.5, False)], key=str)
    assert all(r.is_suppressed for r in school_results.public_results_release.on_tables(t, min_students=7).collect())


def test_value_added_without_differences_in_autumn(spark):
    def pair(s, spring):
        return [{"assessment_id": 2 * s + k, "student_id": s, "subject": "Math", "score": score, "test_date": day,
                 "recorded_at": T0} for k, (score, day) in enumerate([(70, MONDAY), (spring, dt.date(2026, 5, 4))])]

    t = tables(spark, students=[{"student_id": 1, "school_id": 1}], assessments=pair(1, 80) + pair(2, 60))
    assert rows(school_results.school_value_added.on_tables(t)) == sorted([
        (1, "Math", 1, 70.0, 80.0, 70.0, 10.0), (None, "Math", 1, 70.0, 60.0, 70.0, -10.0)], key=str)


def test_deleted_students_leave_every_table(spark, tmp_path):
    lines = {"a.csv": ["\ufeffattendance_id,student_id\r", "1, 1 \r", "1,2", "2,11", "", "1"], "b.csv": ["name", "1"],
             "c.csv": ["attendance_id,student_id", "5,1\r"]}
    t = tables(spark, students=[{"student_id": 1}, {"student_id": 2}, {"student_id": 2}],
               attendance=[record(1, 1), record(2, 2), record(3, None)],
               assessments=[{"assessment_id": 1, "student_id": 1, "recorded_at": T0}],
               student_updates=[{"change_id": 1, "student_id": 1, "op": "upsert", "changed_at": T0},
                                {"change_id": 2, "student_id": 1, "op": "delete", "changed_at": T0},
                                {"change_id": 3, "student_id": 2, "op": "delete", "changed_at": None}],
               upload_lines=[{"line_id": 100 * f + i, "file_name": name, "line_no": i, "line": line}
                             for f, (name, text) in enumerate(lines.items()) for i, line in enumerate(text, 1)])
    assert rows(erasure.purge_deleted_students.on_tables(t, out_dir=str(tmp_path))) == [
        ("assessments", 1, 0), ("attendance", 1, 2), ("student_updates", 2, 1), ("students", 1, 2), ("upload_lines", 2, 8)]
    [run] = tmp_path.glob("run-*")
    again = SchoolTables.of(spark, **{p.name: spark.read.parquet(str(p)) for p in run.iterdir() if p.is_dir()})
    assert {r.n_removed for r in erasure.purge_deleted_students.on_tables(again).collect()} == {0}
