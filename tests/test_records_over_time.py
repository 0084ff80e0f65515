"""Replayed reports, absence alerts and misspelt registrations on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.operators.spelling import misspelt_pairs
from cohortlens.plans import absence_periods, past_reports, registrations
from cohortlens.streaming.alerts import watch_absences
from cohortlens.streaming.conflicts import watch_test_days
from frames import T0, frame, tables

DAY = dt.timedelta(days=1)
MONDAY = dt.date(2025, 9, 1)


def record(i, student, status="Absent", day=0, seen=0):
    return {"attendance_id": i, "student_id": student, "date": None if day is None else MONDAY + day * DAY,
            "status": status, "recorded_at": T0 + seen * DAY}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reports_stay_as_they_were_known(spark):
    def change(i, op, school, seen):
        return {"change_id": i, "student_id": 1, "op": op, "school_id": school,
                "changed_at": None if seen is None else T0 + seen * DAY}

    t = tables(spark, students=[{"student_id": 1, "school_id": 5}, {"student_id": 2, "school_id": 5}],
               student_updates=[change(1, "upsert", 6, 31), change(2, "upsert", 7, 35), change(3, "delete", 7, 65), change(4, "upsert", 8, None)],
               attendance=[record(1, 1, "Present"), record(1, 1, "Absent", seen=40), record(2, 2, "PRESENT"), record(2, None, "Present", seen=70),
                           record(3, 9, "Tardy", day=30, seen=33), record(4, 1, None), record(5, 1, day=None, seen=70)])
    assert rows(past_reports.attendance_report_as_known.on_tables(t)) == sorted([
        ("2025-09", 5, "2025-09", 2, 2, 1.0),
        ("2025-10", 7, "2025-09", 1, 0, 0.0), ("2025-10", 5, "2025-09", 1, 1, 1.0), ("2025-10", None, "2025-10", 1, 0, 0.0),
        ("2025-11", None, "2025-09", 1, 0, 0.0), ("2025-11", None, "2025-10", 1, 0, 0.0)], key=str)
    assert rows(past_reports.attendance_report_as_known.on_tables(tables(spark))) == []


def test_misspelt_names_equal_brute_force(spark):
    import itertools
    names = ["", "a", "b", "ab", "ba", "abc", "acb", "bac", "cab", "abcd", "abdc", "aabb", "abab", "é", "éa", "aé", "žab", "zab", "aaaa", "aaa"]

    def edits(x):
        letters = set("".join(names))
        for i in range(len(x) + 1):
            yield from (x[:i] + c + x[i:] for c in letters)
            if i < len(x):
                yield x[:i] + x[i + 1:]
                yield from (x[:i] + c + x[i + 1:] for c in letters)
            if i < len(x) - 1:
                yield x[:i] + x[i + 1] + x[i] + x[i + 2:]

    table = spark.createDataFrame([(n, s) for n in names for s in (1, 2)] + [("a", 1)], "name string, school long")
    want = sorted((s, a, b) for a, b in itertools.permutations(names, 2) if b in set(edits(a)) for s in (1, 2))
    assert sorted(map(tuple, misspelt_pairs(table, "name", ["school"]).collect())) == want


def test_likely_duplicates_and_their_common_days(spark):
    def person(i, first, last="Novák", grade=9, school=1):
        return {"student_id": i, "first_name": first, "last_name": last, "grade_level": grade, "school_id": school}

    t = tables(spark, students=[person(1, "Anna"), person(2, " ANA "), person(3, "Anna"), person(4, "Anna", "Nvoák", 10), person(4, "Ana"),
                                person(5, "Ana", "Novak"), person(6, "Ana", school=2), person(7, "Anna", grade=11), person(8, None),
                                person(9, "Ana", grade=None), person(10, "Ana", school=None)],
               attendance=[record(1, 1, "present"), record(2, 2, "Present"), record(3, 2, "Present"), record(4, 1, "Present", day=1),
                           record(5, 2, "Present", day=1), record(5, 2, "Absent", day=1, seen=1), record(6, 1, "Present", day=None)])
    assert rows(registrations.likely_duplicate_students.on_tables(t)) == [
        (1, 2, 1), (1, 4, 0), (2, 3, 0), (2, 5, 0), (3, 4, 0), (4, 5, 0), (4, 7, 0)]


def test_alerts_do_not_depend_on_the_order_of_files(spark, tmp_path):
    facts = [*(record(10 + d, 1, "absent", day=d, seen=d) for d in range(5)),               # one alert, on the third day
             *(record(20 + d, 2, "ABSENT", day=d, seen=d) for d in (0, 1, 2)), record(29, 2, "Present", day=3, seen=2),
             *(record(30 + d, 3, "Absent", day=d, seen=9) for d in (0, 2)), record(39, 3, "Absent", day=1, seen=12),   # a late entry
             *(record(40 + d, 4, "Present" if d == 1 else "Absent", day=d, seen=d) for d in range(3)),
             record(41, 4, "Absent", day=1, seen=20), record(41, 4, "Present", day=1, seen=21), record(41, 4, "Absent", day=1, seen=22),
             *(record(50 + d, 99999999, day=d) for d in range(3)), record(60, None), record(61, 1, None), record(62, 1, day=None)]
    table = frame(spark, "attendance", facts + facts[:4])
    want = sorted([(1, T0 + 2 * DAY, MONDAY, MONDAY + 2 * DAY), (3, T0 + 12 * DAY, MONDAY, MONDAY + 2 * DAY),
                   (4, T0 + 20 * DAY, MONDAY, MONDAY + 2 * DAY), (4, T0 + 22 * DAY, MONDAY, MONDAY + 2 * DAY)], key=str)
    for order in (F.asc("recorded_at"), F.desc("recorded_at")):
        source, out = str(tmp_path / f"in-{order}"), str(tmp_path / f"out-{order}")
        parts = table.orderBy(order).collect()
        for at in range(0, len(parts), 7):                                              # a restart after every few files
            spark.createDataFrame(parts[at:at + 7], table.schema).coalesce(1).write.mode("append").parquet(source)
            got = watch_absences(spark, source, out, max_files_per_trigger=1, buckets=3)
        assert rows(got) == want
        assert rows(watch_absences(spark, source, out)) == want


def test_settled_conflicts_leave_the_list(spark, tmp_path):
    def result(i, student, score=50, day=0, seen=0):
        return {"assessment_id": i, "student_id": student, "subject": "Math", "score": score,
                "test_date": None if day is None else MONDAY + day * DAY, "recorded_at": T0 + seen * DAY}

    first = ([result(1, 1), result(2, 2), result(3, 3), result(4, 4, 101), result(5, 5, day=None), result(6, 6, day=1)],
             [record(1, 1), record(2, 2), record(3, 3, "ABSENT"), record(4, 3, "Present", seen=1), record(5, 4), record(6, 5), record(7, 6, "Present", day=1)])
    second = ([result(2, 2, 50, seen=2), result(2, 2, 50, seen=2), result(4, 4, 99, seen=1)],
              [record(1, 1, "Present", seen=3), record(7, 6, "Absent ", day=1, seen=4), record(8, 2, None, seen=5)])
    for order in ((first, second), (second, first)):
        folder = tmp_path / f"order-{order[0] is first}"
        for results, records in order:
            for name, facts in (("assessments", results), ("attendance", records)):
                frame(spark, name, facts).coalesce(1).write.mode("append").parquet(str(folder / name))
            got = watch_test_days(spark, str(folder / "assessments"), str(folder / "attendance"), str(folder / "out"), buckets=2)
            if results is first[0] and order[0] is first:
                assert {r["assessment_id"] for r in got.collect()} == {1, 2}
        assert rows(got) == [(2, 2, "Math", 50, MONDAY, 2), (4, 4, "Math", 99, MONDAY, 5)]


def test_records_are_stored_as_they_arrive(spark, tmp_path):
    from cohortlens.schemas import ATTENDANCE
    from cohortlens.streaming.conflicts import collect_versions
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    first, second = [record(1, 1), record(1, 1, "Present", seen=1)], [record(1, 1), record(2, 2)]
    for part in (first, second):
        frame(spark, "attendance", part).write.mode("append").parquet(source)
        got = collect_versions(spark, source, ATTENDANCE, out, "attendance")
    assert rows(got) == rows(frame(spark, "attendance", first + second))
    batches = sorted(p.name for p in (tmp_path / "out" / "arrived").glob("_batch=*"))
    assert batches == ["_batch=0", "_batch=1"]                 # the second left the first as it was


def test_distinct_absentees_of_any_period(spark, data_dir, tmp_path):
    from cohortlens.plans.attendance import current_attendance
    from cohortlens.sources.tables import SchoolTables
    t = SchoolTables.at(spark, f"{data_dir}/sf0.01")
    got = {(r[0], r[1]): r[2] for r in absence_periods.distinct_absentees_by_period.on_tables(t, out_dir=str(tmp_path)).collect()}
    absent = {(r[0], r[1]) for r in current_attendance(t, "student_id", "date", "status").where(
        "lower(status) = 'absent' and date is not null and student_id is not null").select("student_id", "date").collect()}
    months = sorted({f"{day:%Y-%m}" for _, day in absent})
    assert sorted(got) == [(a, b) for a in months for b in months if a <= b]
    for (a, b), estimate in got.items():
        exact = len({student for student, day in absent if a <= f"{day:%Y-%m}" <= b})
        assert abs(estimate - exact) <= 0.05 * exact
    week = len({student for student, day in absent if MONDAY <= day <= MONDAY + 6 * DAY})
    assert abs(absence_periods.absentees_between(absence_periods.daily_absentees(t), MONDAY, MONDAY + 6 * DAY) - week) <= 0.05 * week
    assert absence_periods.distinct_absentees_by_period.on_tables(tables(spark)).collect() == []


def test_students_who_leave_early_are_not_good_attenders(spark):
    def days(student, marks):
        return [record(100 * student + d, student, "Absent" if m == "A" else "Present", day=d) for d, m in enumerate(marks)]

    t = tables(spark, students=[{"student_id": i, "grade_level": 9} for i in range(1, 5)] + [{"student_id": 99999999}],
               attendance=[*days(1, "AAPP"), *days(2, "PPAA"), *days(3, "PP"), *days(4, "PPPPA"), *days(5, "AA"), *days(99999999, "AAA")])
    assert rows(absence_periods.time_to_chronic_absence.on_tables(t, limit=2)) == [
        (9, 2, 4, 1, 0.75), (9, 4, 2, 1, 0.375), (None, 2, 1, 1, 0.0)]
