"""Property tests on generated rows (the rows are made up for the tests)."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.functions.labels import score_bin
from cohortlens.operators import stats
from cohortlens.operators.sequence import next_event_time
from cohortlens.plans import metrics
from cohortlens.sources.tables import SchoolTables
from frames import T0, tables

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

events = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 4 * 24 * 60), st.integers(0, 1000)),
                  min_size=1, max_size=40, unique_by=lambda e: e[2])


@SETTINGS
@given(rows=events)
def test_next_event_matches_brute_force(spark, rows):
    data = [(k, T0 + dt.timedelta(minutes=m // 3 * 3), cid) for k, m, cid in rows]
    df = spark.createDataFrame(data, "k int, ts timestamp, cid int")
    got = {r.cid: r.next_ts for r in next_event_time(df, "k", "ts", "cid").collect()}
    for k, ts, cid in data:
        later = sorted((t, c) for kk, t, c in data if kk == k and (t, c) > (ts, cid))
        assert got[cid] == (later[0][0] if later else None)


@SETTINGS
@given(scores=st.lists(st.integers(-5, 105), min_size=1, max_size=60))
def test_quartiles_match_linear_interpolation(spark, scores):
    df = spark.createDataFrame([(1, s) for s in scores], "g int, score int")
    r = stats.summary_stats(stats.value_counts(df, ["g"], "score"), ["g"], "score").collect()[0]
    q1, med, q3 = np.percentile(scores, [25, 50, 75])
    assert (r.q1, r.median, r.q3) == tuple(float(x) for x in (q1, med, q3))
    assert r.min <= r.q1 <= r.median <= r.q3 <= r.max
    assert r.n == len(scores)


@SETTINGS
@given(scores=st.lists(st.one_of(st.none(), st.integers(-10, 110)), max_size=60))
def test_bins_cover_exactly_the_valid_range(spark, scores):
    df = spark.createDataFrame([(s,) for s in scores], "score int")
    binned = df.select(score_bin("score").alias("b")).where(F.col("b").isNotNull()).count()
    assert binned == sum(1 for s in scores if s is not None and 0 < s <= 100)


@SETTINGS
@given(parts=st.integers(1, 7), seed=st.integers(0, 10_000))
def test_results_do_not_depend_on_partitioning(spark, parts, seed):
    rng = np.random.default_rng(seed)
    students = [{"student_id": i, "first_name": f"n{i % 3}", "last_name": "x", "school_id": i % 4}
                for i in range(12)] * 2
    results = [{"assessment_id": j, "student_id": int(rng.integers(0, 14)), "subject": "Math",
                "score": int(rng.integers(0, 101)), "recorded_at": T0} for j in range(80)]
    t = tables(spark, students=students, assessments=results)
    base = sorted(map(tuple, metrics.at_risk_students.on_tables(t).collect()))
    shuffled = SchoolTables.of(spark, students=t.students.repartition(parts),
                               assessments=t.assessments.repartition(parts))
    assert sorted(map(tuple, metrics.at_risk_students.on_tables(shuffled).collect())) == base
