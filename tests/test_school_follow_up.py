"""Live totals, absence groups, attendance levels, make-up tests and merged uploads on small made-up tables."""

import datetime as dt
import itertools
import random
from fractions import Fraction

import pytest
from cohortlens.plans.attendance_levels import attendance_level_changes, steady_runs
from cohortlens.plans.make_up_tests import missing_test_results
from cohortlens.plans.upload_merge import merge_uploaded, uploads_merge
from cohortlens.streaming.totals import Ledger, watch_schools
from frames import T0, frame, tables

DAY = dt.timedelta(days=1)
MONDAY = dt.date(2025, 9, 1)


def record(i, student, status="Absent", day=0, seen=0):
    return {"attendance_id": i, "student_id": student, "date": None if day is None else MONDAY + day * DAY,
            "status": status, "recorded_at": T0 + seen * DAY}


def result(i, student, score=50, subject="Math", on=dt.date(2025, 9, 9), seen=0):
    return {"assessment_id": i, "student_id": student, "subject": subject, "score": score, "test_date": on,
            "recorded_at": T0 + seen * DAY}


def change(i, student, op, school, seen):
    return {"change_id": i, "student_id": student, "op": op, "school_id": school,
            "changed_at": None if seen is None else T0 + seen * DAY}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


FEEDS = {
    "student_updates": [change(1, 1, "upsert", 6, 3), change(2, 1, "upsert", 7, 5), change(3, 2, "delete", 5, 4),
                        change(4, 9, "upsert", None, 1), change(5, 3, "delete", 5, None), change(6, 4, "delete", 5, 2),
                        change(7, 4, "upsert", 5, 2)],
    "attendance": [record(1, 1), record(1, 1, "Present", seen=2), record(2, 2), record(3, 3, "ABSENT"), record(4, 3, None),
                   record(5, 3), record(5, 4, seen=1), record(6, 9, "Tardy"), record(7, 8), record(8, None), record(8, 1, seen=1)],
    "assessments": [result(1, 1, 80), result(2, 1, 101), result(2, 1, 90, seen=1), result(3, 3, 70), result(3, 3, -1, seen=2),
                    result(4, 2, 10), result(5, 4, None)],
}
TOTALS = sorted([(5, 2, 2, 2, 0, None), (7, 1, 2, 1, 2, 85.0), (None, 1, 1, 0, 0, None)], key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_totals_follow_feeds_in_any_order(spark, tmp_path, seed):
    rng = random.Random(seed)
    roster = frame(spark, "students", [{"student_id": i, "school_id": 5} for i in (1, 2, 3, 4)])
    paths = [str(tmp_path / name) for name in FEEDS]
    waiting = {name: rng.sample(feed, len(feed)) + feed[:2] for name, feed in FEEDS.items()}   # some rows come twice
    for part in range(3):                                                                   # and the job restarts in between
        for name, feed in waiting.items():
            frame(spark, name, feed[part::3]).repartition(2).write.mode("append").parquet(str(tmp_path / name))
        got = watch_schools(roster, *paths, str(tmp_path / "out"), max_files_per_trigger=1)
    assert rows(got) == TOTALS
    assert rows(watch_schools(roster, *paths, str(tmp_path / "out"))) == TOTALS


def test_a_batch_applied_again_changes_nothing(spark, tmp_path):
    from cohortlens.streaming.totals import record_versions, result_versions, student_versions
    ledger = Ledger(spark, str(tmp_path))
    ledger.start(frame(spark, "students", [{"student_id": i, "school_id": 5} for i in (1, 2, 3, 4)]))
    feeds = [prepare(frame(spark, name, FEEDS[name])) for name, prepare in (
        ("student_updates", student_versions), ("attendance", record_versions), ("assessments", result_versions))]
    for number, feed in enumerate([*feeds, feeds[1]]):
        ledger.apply(feed, number)
        ledger.apply(feed, number)                          # as after a stop before the batch was marked as done
    assert rows(ledger.totals()) == TOTALS


def test_steady_runs_cost_least():
    rng = random.Random(3)

    def cost(starts, n, k, penalty):
        p = Fraction(sum(k), sum(n))
        total = Fraction(0)
        for a, b in zip(starts, [*starts[1:], len(n)]):
            rate = Fraction(sum(k[a:b]), sum(n[a:b]))
            total += penalty + sum(m * (Fraction(j, m) - rate) ** 2 for m, j in zip(n[a:b], k[a:b])) / (p * (1 - p))
        return total

    for _ in range(150):
        n = [rng.choice([1, 2, 4, 10]) for _ in range(rng.randint(1, 7))]
        k = [rng.choice([0, m // 2, m]) for m in n]
        penalty = rng.choice([0, 1, 2])
        cuts = [(0, *c) for size in range(len(n)) for c in itertools.combinations(range(1, len(n)), size)]
        want = [0] if sum(k) in (0, sum(n)) else list(min(cuts, key=lambda c: (cost(c, n, k, penalty), len(c), c)))
        assert steady_runs(n, k, penalty) == want


def test_level_changes_of_schools(spark):
    def week(school, number, present, first):
        return [record(first + i, 100 * school + i, "Present" if i < present else "absent", 7 * number + 2) for i in range(50)]

    facts = [r for w in range(8) for r in week(1, w, 48 if w < 5 else 30, 1000 * w)]            # school 1 drops in its sixth week
    facts += [r for w in range(8) for r in week(2, w, 45 + w % 2, 1000 * w + 500)]
    students = [{"student_id": 100 * s + i, "school_id": s} for s in (1, 2) for i in range(50)]
    got = rows(attendance_level_changes.on_tables(tables(spark, attendance=facts, students=students)))
    at = lambda w: MONDAY + 7 * w * DAY
    assert got == sorted([(1, at(0), at(4), 250, 0.96), (1, at(5), at(7), 150, 0.6), (2, at(0), at(7), 400, 0.91)], key=str)


def test_owed_tests(spark):
    autumn, october, spring = dt.date(2025, 9, 9), dt.date(2025, 10, 9), dt.date(2026, 1, 9)
    results = [result(i, i, subject=" math", on=autumn) for i in range(1, 5)] + [result(10 + i, i, on=spring) for i in range(1, 4)]
    results += [result(20, 5, on=october), result(21, 6, 101, on=autumn), result(22, 7, on=None), result(23, 4, 60, None)]
    school = [record(i, i, None) for i in range(1, 9)] + [record(10 + i, i, day=130) for i in (1, 4, 5)]
    school += [record(30, 99999999), record(31, 77)]
    students = [{"student_id": i, "school_id": 5} for i in (*range(1, 8), 99999999)] + [{"student_id": 8}]
    got = rows(missing_test_results.on_tables(tables(spark, assessments=results, attendance=school, students=students)))
    assert got == sorted([(4, "math", "2026-01", 5), (5, "math", "2026-01", 5), (6, "math", "2025-09", 5), (7, "math", "2025-09", 5),
                          (8, "math", "2025-09", None)], key=str)


def test_uploads_replace_and_add(spark, tmp_path):
    files = {"a.csv": ["attendance_id,student_id,date,status", "1,1,2025-09-01,Absent", "2,2,2025-09-01,Present", "3,3,2025-09-02,",
                       ",4,2025-09-02,Tardy", "x,1,2025-09-01,Absent"],
             "b.csv": ["attendance_id,student_id,date,status", "3,3,,Tardy", "3,3,2025-09-02,Tardy", "4,,,"]}
    lines = [{"line_id": 10 * len(name) + i, "file_name": name, "line_no": i + 1, "line": line} for name, own in files.items() for i, line in enumerate(own)]
    stored = [record(1, 1, "Present") | {"comment": "kept"}, record(2, 2, "Absent"), record(2, 2, "Present", seen=1), record(5, 5)]
    t = tables(spark, upload_lines=lines, attendance=stored, students=[{"student_id": 1}] * 2)
    assert rows(uploads_merge.on_tables(t, out_dir=str(tmp_path / "out"))) == [
        ("assessments", 0, 0, 0, 0, 0), ("attendance", 3, 2, 1, 1, 5), ("students", 1, 0, 0, 0, 1)]
    run, = (tmp_path / "out").iterdir()
    merged = spark.read.parquet(str(run / "attendance"))
    got = {r["attendance_id"]: (r["student_id"], r["date"], r["status"], r["comment"]) for r in merged.collect()}
    assert got == {1: (1, MONDAY, "Absent", "kept"), 2: (2, MONDAY, "Present", None), 3: (3, MONDAY + DAY, "Tardy", None),
                   4: (None, None, None, None), 5: (5, MONDAY, "Absent", None)}
    assert [r["student_id"] for r in spark.read.parquet(str(run / "attendance_without_id")).collect()] == [4]
    new = merged.where("upload is not null").selectExpr("attendance_id", "student_id", "date", "status", "'a' as file_name", "1 as line_no")
    again = merge_uploaded(merged.drop("upload"), new)
    assert again.where("upload <> 'unchanged'").isEmpty() and rows(again.drop("upload")) == rows(merged.drop("upload"))
