"""Recall and exact ranks against brute force."""

import numpy as np

from cohortlens.llm.neighbours import nearest


def brute(rows, asked, k):
    out = {}
    for q in asked:
        scores = [(-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def test_recall_and_ranks(spark):
    draw = np.random.default_rng(3)
    rows = {i: v.tolist() for i, v in enumerate(draw.normal(size=(1500, 16)).astype(np.float32))}
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16),
           (2004, [1.0] * 3), (None, [1.0] * 16), (2005, [float("inf")] * 16)]
    for i in range(1500, 1800):                                    # one vector that many rows share
        rows[i] = rows[7]
    table = spark.createDataFrame([(i, v, "x") for i, v in list(rows.items()) + odd],
                                  "vec_id long, embedding array<float>, bucket string")
    got = nearest(table, table.where("vec_id % 20 = 0"), k=20, chunk=200).collect()
    want = brute(rows, [i for i in rows if i % 20 == 0], 20)
    hits = 0
    for q, best in want.items():
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [r for r, _, _ in mine] == list(range(1, 21))
        assert [(-s, i) for _, i, s in mine] == sorted((-s, i) for _, i, s in mine)
        assert all(abs(s - np.dot(rows[q], rows[i])) < 1e-9 and i != q for _, i, s in mine)
        hits += len({i for i, _ in best} & {i for _, i, _ in mine})
    assert hits >= 0.9 * 20 * len(want)
    assert {r["query_id"] for r in got} == set(want)


def test_few_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.9, 0.1]), (20, [1.0, 0.0])], "vec_id long, embedding array<double>")
    got = nearest(table, table.where("vec_id = 20")).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got] == [(20, 1, 1, 1.0), (20, 2, 2, 0.9)]
    assert nearest(table.where("false"), table.where("false")).collect() == []


def test_recall_with_vectors_of_different_length(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::3] *= 10
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest(table, table.where("vec_id % 20 = 0"), k=20).collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert sum(r["vec_id"] in best[r["query_id"] // 20] for r in got) >= 0.9 * 300 * 20


def test_all_candidates_of_a_small_table(spark):
    draw = np.random.default_rng(8)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(draw.normal(size=(15, 64)))],
                                  "vec_id long, embedding array<double>")
    got = nearest(table, table, k=20).collect()
    assert sorted((r["query_id"], r["rank"]) for r in got) == [(q, r) for q in range(15) for r in range(1, 15)]
