"""Approximate queries stay within their stated error of the exact answer."""

from pyspark.sql import functions as F

from cohortlens.plans import attendance, distributions
from cohortlens.plans.metrics import ASSESSMENTS_ENRICHED_CTE
import compare


def test_distinct_students_per_day_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = {r.date: r.n_students_est for r in attendance.approx_distinct_students_per_day(spark, root).collect()}
    a = spark.read.parquet(f"{root}/attendance.parquet").where("date IS NOT NULL AND student_id IS NOT NULL")
    exact = {r.date: r.n for r in a.groupBy("date").agg(F.count_distinct("student_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())


def test_quartiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {r.school_name: r for r in distributions.approx_score_quartiles_by_school(spark, root).collect()}
    con = compare.duck(root)
    rows = con.execute(f"""WITH {ASSESSMENTS_ENRICHED_CTE}
        SELECT school_name, list(score ORDER BY score) FROM assessments_enriched
        WHERE score IS NOT NULL AND school_name IS NOT NULL GROUP BY school_name""").fetchall()
    assert set(got) == {name for name, _ in rows}
    for name, scores in rows:
        r, n = got[name], len(scores)
        assert r.n == n and r.q1 <= r.median <= r.q3
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in scores
            # the ranks a value holds run from the count below it to the count not above it
            below = sum(1 for s in scores if s < q)
            upto = sum(1 for s in scores if s <= q)
            assert below <= p * n + 0.01 * n and upto >= p * n - 0.01 * n
