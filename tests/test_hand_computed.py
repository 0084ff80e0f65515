"""Report values worked out by hand from small made-up tables."""

import datetime as dt

import pytest

from cohortlens.operators.stats import pairwise_correlation
from cohortlens.plans import attendance, distributions, metrics, outcomes
from frames import T0, tables

DAY = dt.timedelta(days=1)
SCHOOLS = [{"school_id": 1, "school_name": "Ash", "district": "N"}, {"school_id": 2, "school_name": "Oak", "district": "N"}]
STUDENTS = [
    {"student_id": 1, "first_name": "Al", "last_name": "Ray", "grade_level": 9, "school_id": 1, "ell_status": "Yes"},
    {"student_id": 2, "first_name": "Bo", "last_name": "Kim", "grade_level": 10, "school_id": 1, "ell_status": "No"},
    {"student_id": 3, "first_name": "Cy", "last_name": "Ode", "grade_level": 9, "school_id": 2, "ell_status": None},
]


def result(i, student, score, subject="Math", day=dt.date(2025, 9, 10), seen=T0):
    return {"assessment_id": i, "student_id": student, "subject": subject, "score": score, "test_date": day,
            "recorded_at": seen}


def record(i, student, status, day=dt.date(2025, 9, 1), seen=T0):
    return {"attendance_id": i, "student_id": student, "date": day, "status": status, "recorded_at": seen}


@pytest.fixture(scope="module")
def t(spark):
    return tables(
        spark, schools=SCHOOLS, students=STUDENTS,
        assessments=[result(1, 1, 60), result(2, 1, 70), result(3, 2, 90), result(4, 3, 50, "English"),
                     result(4, 3, 80, "English", seen=T0 + DAY), result(5, 9, 10), result(6, 2, None), result(7, 2, 999)],
        attendance=[record(1, 1, "Present"), record(2, 1, "Absent"), record(3, 2, "present"), record(4, 9, "Present"),
                    record(5, 3, "Tardy", seen=T0 + DAY), record(6, 3, "Absent", seen=T0 + 2 * DAY),
                    record(6, 3, "Present", seen=T0 + 9 * DAY), record(7, None, "Absent", seen=T0 + 5 * DAY),
                    record(8, 1, "Present", day=None)])


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_plain_means(t):
    assert rows(metrics.attendance_rate_by_school.on_tables(t)) == {(1, 0.5), (2, 1 / 3)}
    assert rows(metrics.at_risk_students.on_tables(t)) == {(1, "Al", "Ray", 65.0), (3, "Cy", "Ode", 65.0)}
    assert rows(metrics.avg_score_by_ell_status.on_tables(t)) == {("Yes", 65.0), ("No", 544.5), (None, 65.0)}
    assert rows(metrics.avg_score_by_name_and_school.on_tables(t)) == {
        ("Al", "Ray", "Ash", 65.0), ("Bo", "Kim", "Ash", 544.5), ("Cy", "Ode", "Oak", 65.0)}
    assert rows(metrics.student_summary_view.on_tables(t)) == {
        (1, "Al", "Ray", "Ash", 65.0), (2, "Bo", "Kim", "Ash", 544.5), (3, "Cy", "Ode", "Oak", 65.0)}


def test_school_levels(t):
    assert rows(metrics.category_levels.on_tables(t, column="school_name")) == {("Ash", 1), ("Oak", 2)}


def test_late_records_count_at_first_arrival(t):
    assert rows(attendance.late_record_share_by_school.on_tables(t)) == {
        (1, "2025-09", 3, 0, 0.0), (2, "2025-09", 2, 1, 0.5), (None, "2025-09", 2, 1, 0.5)}


def test_gap_trend(t):
    assert rows(outcomes.subgroup_gap_trend.on_tables(t)) == {("Math", "2025-09", 2, 1, 65.0, 90.0, -25.0)}


def test_slide_boxes(t):
    got = {(r.grouping, r.level, r.subject): (r.position, r.n, r["mean"], r.q1, r.median) for r in
           distributions.slide_boxplot_data.on_tables(t).collect()}
    assert got["EL_flag", "EL", "Math"] == (1, 2, 65.0, 62.5, 65.0)
    assert got["EL_flag", None, "English"] == (None, 2, 65.0, 57.5, 65.0)
    assert got["grade_level", "9", "English"][0] == 1 and got["grade_level", "10", "Math"][0] == 2
    assert got["school_name", "Oak", "English"][0] == 2
    assert got["school_name", None, "Math"] == (None, 1, 10.0, 10.0, 10.0)


def test_early_warning_and_growth(spark):
    spring = dt.date(2026, 5, 4)
    t = tables(spark, schools=SCHOOLS, students=STUDENTS,
               assessments=[result(1, 1, 60), result(2, 1, 75, day=spring), result(3, 2, 90)],
               attendance=[record(i, 2, "Absent" if i == 0 else "Present") for i in range(10)])
    growth = {r.student_id: r.asDict() for r in outcomes.score_growth.on_tables(t).collect()}
    assert list(growth) == [1] and 15.0 in growth[1].values()
    assert {r.student_id for r in outcomes.early_warning_list.on_tables(t).collect()} == {1, 2}


def test_constant_columns_have_no_correlation(spark):
    df = spark.range(0, 490, 1, 10).selectExpr("id % 7 * 1.1D as a", "0.1D as b", "if(id < 5, 0.3D, null) as c")
    got = {(r.var_x, r.var_y): r.r for r in pairwise_correlation(df, ["a", "b", "c"]).collect()}
    assert got["a", "a"] == 1.0
    assert {v for k, v in got.items() if k != ("a", "a")} == {None}


def test_regression_needs_different_absence_rates(spark):
    students = range(1, 197)
    t = tables(spark, attendance=[record(100 * s + k, s, "Absent" if k % 3 == 0 else "Present") for s in students for k in range(3)],
               assessments=[result(s, s, 40 + s % 50) for s in students])
    [r] = outcomes.score_absence_regression.on_tables(t).collect()
    assert (r.n_students, r.slope, r.intercept, r.r2) == (196, None, None, None)
