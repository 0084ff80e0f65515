"""Hand-computed cases for the rules on nulls, case, rounding, quantiles and bins."""

import datetime as dt

import pytest

from cohortlens.functions.labels import lenient_label, score_bin, status_flag, strict_label
from cohortlens.operators import stats
from cohortlens.plans import attendance, distributions, enrichment, features, metrics, quality
from frames import T0, tables


def col_values(df, col, order=None):
    rows = df.orderBy(order).collect() if order else df.collect()
    return [r[col] for r in rows]


def test_strict_and_lenient_labels(spark):
    df = spark.createDataFrame([(1, "YES"), (2, "no"), (3, "Unknown"), (4, None)], "i int, v string")
    strict = df.select("i", strict_label("v", "EL", "Non-EL").alias("x"))
    lenient = df.select("i", lenient_label("v", "EL", "Non-EL").alias("x"))
    assert col_values(strict, "x", "i") == ["EL", "Non-EL", None, None]
    assert col_values(lenient, "x", "i") == ["EL", "Non-EL", "Non-EL", None]


def test_status_flags_null_rules(spark):
    df = spark.createDataFrame([(1, "ABSENT"), (2, "Present"), (3, None)], "i int, s string")
    zero = df.select("i", status_flag("s", "absent", True).alias("x"))
    keep = df.select("i", status_flag("s", "absent", False).alias("x"))
    assert col_values(zero, "x", "i") == [1, 0, 0]
    assert col_values(keep, "x", "i") == [1, 0, None]


def test_attendance_rate_counts_only_exact_present(spark):
    t = tables(spark, students=[{"student_id": 1, "school_id": 10}],
               attendance=[{"attendance_id": i, "student_id": 1, "status": s, "recorded_at": T0}
                           for i, s in enumerate(["Present", "present", "Tardy", None])])
    out = metrics.attendance_rate_by_school.on_tables(t).collect()
    assert [(r.school_id, r.attendance_rate) for r in out] == [(10, 0.25)]


def test_grade_counts_drop_or_keep_null(spark):
    t = tables(spark, students=[{"student_id": 1, "grade_level": 9}, {"student_id": 2, "grade_level": 9},
                                {"student_id": 3}])
    per_grade = {r.grade_level: r.total_students for r in metrics.students_per_grade.on_tables(t).collect()}
    dist = {r.grade_level: r.n for r in metrics.grade_distribution.on_tables(t).collect()}
    assert per_grade == {9: 2}
    assert dist == {9: 2, None: 1}


def test_attendance_rates_skip_or_propagate_nulls(spark):
    t = tables(spark, students=[{"student_id": 1, "grade_level": 9}],
               attendance=[{"attendance_id": i, "student_id": 1, "status": s, "recorded_at": T0}
                           for i, s in enumerate(["Absent", "Present", None])])
    skip = {r.type: r.value for r in metrics.attendance_rates_by_grade.on_tables(t).collect()}
    prop = {r.type: r.value for r in metrics.attendance_rates_by_grade.on_tables(t, nulls="propagate").collect()}
    assert skip["avg_absent"] == 0.5
    assert prop["avg_absent"] is None


@pytest.mark.parametrize("parents,expected", [
    ([1, 2], [9]),
    ([1, None], []),
    ([], [1, 9, None]),
])
def test_orphans_follow_not_in(spark, parents, expected):
    t = tables(spark, students=[{"student_id": p} for p in parents],
               attendance=[{"attendance_id": i, "student_id": c, "recorded_at": T0}
                           for i, c in enumerate([1, 9, None])])
    got = [r.student_id for r in quality.orphan_attendance.on_tables(t).collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == expected


def scored(spark, scores, student=1, subject="Math"):
    return [{"assessment_id": i, "student_id": student, "subject": subject, "score": s, "recorded_at": T0}
            for i, s in enumerate(scores)]


def test_quartiles_interpolate_linearly(spark):
    t = tables(spark, students=[{"student_id": 1, "ell_status": "No"}],
               assessments=scored(spark, [1, 2, 4, 10]))
    r = distributions.score_summary_by_el.on_tables(t).collect()[0]
    assert (r.q1, r.median, r.q3) == (1.75, 3.0, 5.5)


def test_mean_rounds_half_to_even(spark):
    t = tables(spark, students=[{"student_id": 1, "ell_status": "No"}],
               assessments=scored(spark, [77] * 5 + [76] * 3))
    r = distributions.score_summary_by_el.on_tables(t).collect()[0]
    assert r.mean == 76.62


def test_score_bins_are_right_closed(spark):
    df = spark.createDataFrame([(s,) for s in [0, 1, 50, 51, 60, 100, 101]], "s int")
    got = [r.b for r in df.select(score_bin("s").alias("b")).collect()]
    assert got == [None, "0-50", "0-50", "51-60", "51-60", "91-100", None]


def test_first_attributes_skip_nulls_and_take_the_smaller(spark):
    t = tables(spark, students=[{"student_id": 1, "ell_status": None, "grade_level": 10},
                                {"student_id": 1, "ell_status": "YES", "special_ed_flag": "Yes", "grade_level": 9},
                                {"student_id": 1, "special_ed_flag": "no"}, {"student_id": 3, "grade_level": 9}],
               assessments=[{"assessment_id": 1, "student_id": 1}, {"assessment_id": 2, "student_id": 2},
                            {"assessment_id": 3}, {"assessment_id": 4, "student_id": 1}])
    got = {r.student_id: (r.EL, r.SPED, r.Grade) for r in features.first_student_attributes.on_tables(t).collect()}
    assert got == {1: (1, 0, 9), 2: (None, None, None)}


def test_correlation_is_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 5.0), (3.0, 4.0), (None, 9.0), (8.0, None)], "a double, b double")
    r = {(x.var_x, x.var_y): x.r for x in stats.pairwise_correlation(df, ["a", "b"]).collect()}
    assert r[("a", "b")] == pytest.approx(0.720577, abs=1e-6)
    assert r[("b", "a")] == r[("a", "b")]
    assert r[("a", "a")] == 1.0


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0)], "a double, b double")
    r = {(x.var_x, x.var_y): x.r for x in stats.pairwise_correlation(df, ["a", "b"]).collect()}
    assert r[("a", "b")] is None
    assert r[("b", "b")] is None


def test_kpis_print_figures_as_text(spark):
    t = tables(spark, students=[{"student_id": i, "ell_status": v, "special_ed_flag": "No"}
                                for i, v in enumerate(["Yes", "No", "YES", " Yes"])],
               assessments=scored(spark, [70, 75]))
    got = {r.Metric: r.Value for r in metrics.overview_kpis.on_tables(t).collect()}
    assert got == {"Total Students": "4", "Average Score": "72.5", "% EL": "25%", "% SPED": "0%"}


def test_kpis_null_when_no_denominator(spark):
    t = tables(spark, students=[{"student_id": 1}])
    got = {r.Metric: r.Value for r in metrics.overview_kpis.on_tables(t).collect()}
    assert got["% EL"] is None and got["Average Score"] is None and got["Total Students"] == "1"


def test_whiskers_stay_outside_the_box(spark):
    t = tables(spark, students=[{"student_id": 1, "ell_status": "no", "grade_level": 9}],
               assessments=scored(spark, [0, 100, 100, 100]))
    box = distributions.boxplot_stats_by_el.on_tables(t).collect()[0]
    assert (box.q1, box.lower_whisker, box.upper_whisker) == (75.0, 75.0, 100.0)
    outliers = distributions.boxplot_outliers.on_tables(t).collect()
    assert [r.score for r in outliers] == [0]


def test_at_risk_is_strictly_below_threshold(spark):
    t = tables(spark, students=[{"student_id": 1}, {"student_id": 2}],
               assessments=scored(spark, [69, 71], 1) + [
                   {**r, "assessment_id": r["assessment_id"] + 10} for r in scored(spark, [69, 70], 2)])
    got = [(r.student_id, r.avg_score) for r in metrics.at_risk_students.on_tables(t).collect()]
    assert got == [(2, 69.5)]


def test_repeated_student_rows_leave_means_unchanged(spark):
    t = tables(spark, students=[{"student_id": 1, "first_name": "A"}] * 3,
               assessments=scored(spark, [60, 65], 1))
    got = [(r.student_id, r.avg_score) for r in metrics.at_risk_students.on_tables(t).collect()]
    assert got == [(1, 62.5)]


def test_namesakes_merge_by_name_but_not_in_view(spark):
    t = tables(spark,
               schools=[{"school_id": 1, "school_name": "North"}],
               students=[{"student_id": 1, "first_name": "Ana", "last_name": "Lee", "school_id": 1},
                         {"student_id": 2, "first_name": "Ana", "last_name": "Lee", "school_id": 1}],
               assessments=scored(spark, [60], 1) + [{**scored(spark, [80], 2)[0], "assessment_id": 9}])
    by_name = metrics.avg_score_by_name_and_school.on_tables(t).collect()
    view = metrics.student_summary_view.on_tables(t).collect()
    assert [r.avg_score for r in by_name] == [70.0]
    assert sorted(r.avg_score for r in view) == [60.0, 80.0]
    assert spark.table("student_summary").count() == 2


def test_invalid_scores_and_statuses(spark):
    t = tables(spark, assessments=scored(spark, [-1, 0, 100, 101, None]),
               students=[{"student_id": i, "enrollment_status": s}
                         for i, s in enumerate(["Active", "active", None, "Active ", ""])])
    assert sorted(r.score for r in quality.invalid_scores.on_tables(t).collect()) == [-1, 101]
    bad = sorted(r.enrollment_status for r in quality.invalid_enrollment_status.on_tables(t).collect())
    assert bad == ["", "Active ", "active"]


def test_pivot_averages_retakes(spark):
    t = tables(spark, assessments=scored(spark, [60, 80]))
    r = features.subject_score_pivot.on_tables(t).collect()[0]
    assert (r.Math, r.English, r.Science) == (70.0, None, None)


def test_absence_streaks_follow_recorded_days(spark):
    days = [(dt.date(2025, 9, d), s) for d, s in
            [(1, "Absent"), (2, "absent"), (4, "ABSENT"), (5, "Present"), (8, "Absent"), (9, "Absent"),
             (10, "Absent")]]
    rows = [{"attendance_id": i, "student_id": 1, "date": d, "status": s, "recorded_at": T0}
            for i, (d, s) in enumerate(days)]
    # a superseded version of the Present day: the later version says Absent
    rows.append({"attendance_id": 3, "student_id": 1, "date": dt.date(2025, 9, 5), "status": "Absent",
                 "recorded_at": T0 + dt.timedelta(days=1)})
    t = tables(spark, attendance=rows)
    r = attendance.absence_streaks.on_tables(t).collect()[0]
    assert (r.longest_streak, r.streak_start, r.streak_end) == (7, dt.date(2025, 9, 1), dt.date(2025, 9, 10))


def test_absence_streak_ties_take_earliest(spark):
    days = [(1, "Absent"), (2, "Present"), (3, "Absent")]
    rows = [{"attendance_id": i, "student_id": 1, "date": dt.date(2025, 9, d), "status": s, "recorded_at": T0}
            for i, (d, s) in enumerate(days)]
    r = attendance.absence_streaks.on_tables(tables(spark, attendance=rows)).collect()[0]
    assert (r.longest_streak, r.streak_start) == (1, dt.date(2025, 9, 1))


def test_enriched_joins_keep_every_fact_row(spark):
    t = tables(spark, students=[{"student_id": 1, "school_id": 5}] * 2,
               schools=[{"school_id": 5, "school_name": "S"}],
               assessments=scored(spark, [50, 60]) + [{"assessment_id": 7, "student_id": None,
                                                       "recorded_at": T0}])
    rows = enrichment.assessments_enriched.on_tables(t).collect()
    assert len(rows) == 2 * 2 + 1


def test_score_summary_propagates_null_scores(spark):
    t = tables(spark, students=[{"student_id": 1, "ell_status": "No"}, {"student_id": 2, "ell_status": "Yes"}],
               assessments=scored(spark, [70, None, 80], 1)
               + [{**r, "assessment_id": r["assessment_id"] + 10} for r in scored(spark, [60, 90], 2)])
    skip = {r.EL_flag: r for r in distributions.score_summary_by_el.on_tables(t).collect()}
    prop = {r.EL_flag: r for r in distributions.score_summary_by_el.on_tables(t, nulls="propagate").collect()}
    assert (skip["Non-EL"].n, skip["Non-EL"].mean) == (2, 75.0)
    assert prop["Non-EL"].mean is None and prop["Non-EL"].median is None
    assert (prop["EL"].n, prop["EL"].mean) == (2, 75.0)


def test_kpis_propagate_null_scores(spark):
    t = tables(spark, students=[{"student_id": 1, "ell_status": "Yes"}, {"student_id": 2}],
               assessments=scored(spark, [70, None]))
    skip = {r.Metric: r.Value for r in metrics.overview_kpis.on_tables(t).collect()}
    prop = {r.Metric: r.Value for r in metrics.overview_kpis.on_tables(t, nulls="propagate").collect()}
    assert (skip["Average Score"], skip["% EL"]) == ("70", "100%")
    assert (prop["Average Score"], prop["% EL"]) == (None, None)


def test_tasks_follow_the_number_of_rows(spark):
    from cohortlens.operators.preagg import in_even_tasks
    pairs = spark.range(1000).selectExpr("id % 500 as student_id", "id % 2 as date")
    for rows, tasks in ((1000, 1), (100, 10), (10, 100)):
        dealt = in_even_tasks(pairs, "student_id", "date", task_rows=rows)
        assert dealt.rdd.getNumPartitions() == tasks
        assert dealt.groupBy("student_id", "date").count().where("count = 2").count() == 500


def test_repeated_pairs_are_counted_after_one_shuffle(spark):
    t = tables(spark, attendance=[{"student_id": s, "date": T0.date()} for s in (1, 1, 2, None, None)])
    found = quality.duplicate_attendance.on_tables(t)
    assert sorted((r.student_id or 0, r["count"]) for r in found.collect()) == [(0, 2), (1, 2)]
    plan = t.spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "simple")
    plan = plan.split("Initial Plan")[-1]
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
