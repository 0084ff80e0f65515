"""Joins, labels and reports whose whole results are worked out by hand from one small made-up set of tables.

Student 2 is stored twice, so their rows count twice; student 3 is at an unknown school.
"""

import datetime as dt

import pytest

from cohortlens.plans import enrichment, metrics, quality
from frames import tables

MON, TUE = dt.date(2025, 9, 1), dt.date(2025, 9, 2)
AL = {"student_id": 1, "grade_level": 9, "school_id": 1, "enrollment_status": "Active", "ell_status": "Yes", "special_ed_flag": "No"}
BO = {"student_id": 2, "grade_level": 10, "school_id": 1, "ell_status": "NO", "special_ed_flag": " Yes"}
CY = {"student_id": 3, "school_id": 99, "enrollment_status": "", "special_ed_flag": "yes"}
RECORDS = [(1, 1, MON, "Absent"), (2, 1, MON, "TARDY"), (3, 2, MON, "absent "), (4, 2, TUE, None), (5, 7, MON, "Absent"),
           (6, None, MON, "Present"), (7, None, MON, "Present"), (8, 3, TUE, "tardy")]
RESULTS = [(1, 1, "Math", 50), (2, 1, "Math", 51), (3, 2, "math", 100), (4, 2, "Math", None), (5, 3, "Math", 0),
           (6, 1, "Math", 101), (7, 8, "Math", 90)]


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark, students=[AL, BO, BO, CY], schools=[{"school_id": 1, "school_name": "Ash"}, {"school_id": 2, "school_name": "Oak"}],
                  attendance=[dict(zip(("attendance_id", "student_id", "date", "status"), r)) for r in RECORDS],
                  assessments=[dict(zip(("assessment_id", "student_id", "subject", "score"), r)) for r in RESULTS])


AL_LABELS, BO_LABELS = (1, 9, "EL", "Non-SPED", 1, 0), (2, 10, "Non-EL", None, 0, None)
REPORTS = {
    "attendance_cube": (metrics.attendance_cube, [
        (1, 9, 0, 2, 1, 1, 2), (1, 10, 0, 4, 0, 0, 2), (None, None, 0, 3, 1, 0, 3), (99, None, 0, 1, 0, 1, 1),
        (1, None, 1, 6, 1, 1, 4), (None, None, 1, 3, 1, 0, 3), (99, None, 1, 1, 0, 1, 1),
        (None, 9, 2, 2, 1, 1, 2), (None, 10, 2, 4, 0, 0, 2), (None, None, 2, 4, 1, 1, 4), (None, None, 3, 10, 2, 2, 8)]),
    "attendance_status_by_grade": (metrics.attendance_status_by_grade, [
        (9, "Absent", 1), (9, "TARDY", 1), (10, "absent ", 2), (10, None, 2), (None, "Absent", 1), (None, "Present", 2), (None, "tardy", 1)]),
    "attendance_rates_by_el": (metrics.attendance_rates_by_el, [
        ("EL", "avg_absent", 0.5), ("EL", "avg_tardy", 0.5), ("Non-EL", "avg_absent", 0.0), ("Non-EL", "avg_tardy", 0.0),
        (None, "avg_absent", 0.25), (None, "avg_tardy", 0.25)]),
    "score_histogram_by_school": (metrics.score_histogram_by_school, [("Ash", "0-50", 1), ("Ash", "51-60", 1), ("Ash", "91-100", 2)]),
    "avg_score_by_grade_subject": (metrics.avg_score_by_grade_subject, [(9, "Math", 202 / 3), (10, "math", 100.0), (10, "Math", None)]),
    "avg_score_by_school_grade_subject": (metrics.avg_score_by_school_grade_subject, [
        ("Ash", 9, "Math", 202 / 3), ("Ash", 10, "math", 100.0), ("Ash", 10, "Math", None)]),
    "duplicate_attendance": (quality.duplicate_attendance, [(1, MON, 2), (None, MON, 2)]),
    "score_bins": (enrichment.score_bins, [
        (1, 50, "0-50"), (2, 51, "51-60"), (3, 100, "91-100"), (4, None, None), (5, 0, None), (6, 101, None), (7, 90, "81-90")]),
    "subgroup_labels_strict": (enrichment.subgroup_labels_strict, [
        *[(i, *AL_LABELS) for i in (1, 2, 6)], *[(i, *BO_LABELS) for i in (3, 3, 4, 4)],
        (5, 3, None, None, "SPED", None, 1), (7, 8, None, None, None, None, None)]),
}


@pytest.mark.parametrize("name", REPORTS)
def test_whole_report(t, name):
    report, want = REPORTS[name]
    assert sorted(map(tuple, report.on_tables(t).collect()), key=str) == sorted(want, key=str)


def test_joins_keep_the_rows_they_promise(t):
    ids = lambda df, column: sorted(r[column] for r in df.collect())
    assert ids(enrichment.join_students_attendance.on_tables(t), "attendance_id") == [1, 2, 3, 3, 4, 4, 8]
    assert ids(enrichment.join_students_assessments.on_tables(t), "assessment_id") == [1, 2, 3, 3, 4, 4, 5, 6]
    assert ids(enrichment.join_students_schools_assessments.on_tables(t), "assessment_id") == [1, 2, 3, 3, 4, 4, 6]
    assert ids(quality.missing_required_fields.on_tables(t), "student_id") == [2, 2, 3]
    flags = {(r["attendance_id"], r["absent_flag"], r["tardy_flag"]) for r in enrichment.attendance_with_students.on_tables(t).collect()}
    assert flags == {(1, 1, 0), (2, 0, 1), (3, 0, 0), (4, 0, 0), (5, 1, 0), (6, 0, 0), (7, 0, 0), (8, 0, 1)}
