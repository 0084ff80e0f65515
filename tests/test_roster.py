"""Roster jobs: identity clusters against a brute-force union-find, and the change feed."""

import datetime as dt
import re

from cohortlens.plans import roster
from cohortlens.sources.tables import SchoolTables
from frames import tables


def norm(s):
    return None if s is None else re.sub(r"\s+", " ", s.strip()).lower()


def brute_force_clusters(rows):
    ids = sorted({r.student_id for r in rows if r.student_id is not None})
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    usable = [r for r in rows if r.student_id is not None and r.school_id is not None
              and r.grade_level is not None and r.first_name is not None and r.last_name is not None]
    for i, a in enumerate(usable):
        for b in usable[i + 1:]:
            if (a.school_id == b.school_id and norm(a.first_name) == norm(b.first_name)
                    and norm(a.last_name) == norm(b.last_name) and abs(a.grade_level - b.grade_level) <= 1):
                ra, rb = find(a.student_id), find(b.student_id)
                parent[max(ra, rb)] = min(ra, rb)
    comp = {i: find(i) for i in ids}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {i: (comp[i], sizes[comp[i]]) for i in ids}


def test_identity_clusters_match_brute_force(spark, data_dir):
    t = SchoolTables.at(spark, f"{data_dir}/odd")
    want = brute_force_clusters(t.students.collect())
    got = {r.student_id: (r.cluster_id, r.cluster_size)
           for r in roster.student_identity_clusters.on_tables(t).collect()}
    assert got == want


def test_identity_clusters_close_transitively(spark):
    rows = [{"student_id": 1, "first_name": "Ana ", "last_name": "Lee", "grade_level": 9, "school_id": 7},
            {"student_id": 2, "first_name": "ana", "last_name": "LEE", "grade_level": 10, "school_id": 7},
            {"student_id": 3, "first_name": "Ana", "last_name": "Lee", "grade_level": 11, "school_id": 7},
            {"student_id": 4, "first_name": "Ana", "last_name": "Lee", "grade_level": 13, "school_id": 7},
            {"student_id": 4, "first_name": "Bo", "last_name": "Kim", "grade_level": 12, "school_id": 8},
            {"student_id": 5, "first_name": "Bo", "last_name": "Kim", "grade_level": 11, "school_id": 8},
            {"student_id": 6, "first_name": "Cy", "last_name": "Ng", "school_id": 8}]
    got = {r.student_id: (r.cluster_id, r.cluster_size)
           for r in roster.student_identity_clusters.on_tables(tables(spark, students=rows)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2), 6: (6, 1)}


def test_changes_apply_latest_wins_whatever_the_arrival(spark, tmp_path):
    t0 = dt.datetime(2025, 9, 1)
    students = [{"student_id": 1, "first_name": "Old"}, {"student_id": 2, "first_name": "Gone"},
                {"student_id": 3, "first_name": "Same"}, {"student_id": 3, "first_name": "Same"}]
    updates = [
        {"change_id": 11, "student_id": 1, "op": "upsert", "changed_at": t0 + dt.timedelta(days=2),
         "first_name": "New"},
        {"change_id": 10, "student_id": 1, "op": "upsert", "changed_at": t0 + dt.timedelta(days=1),
         "first_name": "Mid"},
        {"change_id": 12, "student_id": 2, "op": "delete", "changed_at": t0},
        {"change_id": 12, "student_id": 2, "op": "delete", "changed_at": t0},
        {"change_id": 13, "student_id": 9, "op": "upsert", "changed_at": t0, "first_name": "Added"},
        {"change_id": 14, "student_id": 9, "op": "delete", "changed_at": None},
    ]
    t = tables(spark, students=students, student_updates=updates)
    got = sorted((r.student_id, r.first_name)
                 for r in roster.student_changes_apply.on_tables(t, out_dir=str(tmp_path / "r")).collect())
    assert got == [(1, "New"), (3, "Same"), (9, "Added")]
    again = roster.apply_changes(roster.apply_changes(t.students, t.student_updates), t.student_updates)
    assert sorted((r.student_id, r.first_name) for r in again.collect()) == got


def test_history_places_late_changes_by_time(spark, tmp_path):
    t0 = dt.datetime(2025, 9, 1)
    updates = [
        {"change_id": 2, "student_id": 1, "op": "upsert", "changed_at": t0 + dt.timedelta(days=5)},
        {"change_id": 1, "student_id": 1, "op": "upsert", "changed_at": t0},
        {"change_id": 3, "student_id": 1, "op": "delete", "changed_at": t0 + dt.timedelta(days=9)},
        {"change_id": 4, "student_id": 2, "op": "upsert", "changed_at": t0},
    ]
    t = tables(spark, student_updates=updates)
    rows = {r.change_id: (r.valid_from, r.valid_to, r.is_current)
            for r in roster.student_history_scd2.on_tables(t, out_dir=str(tmp_path / "h")).collect()}
    assert rows == {1: (t0, t0 + dt.timedelta(days=5), False),
                    2: (t0 + dt.timedelta(days=5), t0 + dt.timedelta(days=9), False),
                    4: (t0, None, True)}
