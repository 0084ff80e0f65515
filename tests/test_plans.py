"""Physical plans: JVM-only evaluation, pushed-down filters and pruned scans."""

import pytest

from cohortlens.plans import attendance, distributions, metrics, outcomes, quality


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    metrics.attendance_rate_by_school, metrics.score_cube, distributions.score_summary_by_el,
    distributions.boxplot_outliers, attendance.absence_streaks, outcomes.school_report_card,
    quality.orphan_attendance,
])
def test_no_python_evaluation(spark, data_dir, fn):
    text = plan_text(fn(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(quality.invalid_scores(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [Or(LessThan(score,0),GreaterThan(score,100))]" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(metrics.at_risk_students(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<student_id:bigint,score:int>" in text
    assert "recorded_at" not in text


def test_facts_are_reduced_before_the_student_join(spark, data_dir):
    df = metrics.attendance_totals_by_grade(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join")
    assert "Aggregate [student_id" in plan[join_at:]


def test_current_versions_limit_before_the_shuffle(spark, data_dir):
    text = plan_text(attendance.chronic_absenteeism(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("fn", [
    metrics.attendance_rates_by_school, distributions.boxplot_outliers, outcomes.district_summary,
])
def test_no_join_hints(spark, data_dir, fn):
    analyzed = fn(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in analyzed and "broadcast" not in analyzed.lower()
