"""Removed passages against brute force over all runs."""

import random
import re
from collections import Counter

import pytest

from cohortlens.llm.repeated_passages import COVERS, drop_repeated_passages


def plain(texts, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    runs = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - length + 1) if runs[tuple(w[i:i + length])] > 1 for k in range(length)}
        out.append((" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return out


def test_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("length", [1, 4, 12, 35])
def test_matches_brute_force(spark, length):
    rng = random.Random(length)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passages = [text(n) for n in (length - 1, length, length, length + 1, length + 40)]
    texts = [None, "", " \n\t ", "same", "same", "spin " * 200, " x " * 3, text(20_000)]
    texts += [passages[-1]] * 2 + [passages[1] + " " + passages[2] + "\n" + passages[1]]
    texts += ["\n".join([text(rng.randrange(90)), rng.choice(passages), text(rng.randrange(5))]) for _ in range(60)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, part int"), length).collect()
    want = plain(texts, length)
    assert sorted((r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in got) == \
        [(i, *w) for i, w in enumerate(want)]


def test_null_ids_and_repeated_rows(spark):
    rows = [(None, "a b c d")] * 2 + [(1, "a b c e")]
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in got) == [("1", "e"), ("None", ""), ("None", "")]


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
