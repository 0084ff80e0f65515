"""Components of similar texts against comparing all pairs (texts are made up for the tests)."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm.jaccard import set_keys, shingle_sets, similar_components


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def plain(rows, length, percent):
    sets = [shingles(t, length) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    smallest = {}
    for (i, _), r in zip(rows, root):
        if i is not None:
            smallest[r] = min(i, smallest.get(r, i))
    return sorted(((i, len(s), smallest.get(r) if s else i) for (i, _), s, r in zip(rows, sets, root)), key=str)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    out = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 300))) for _ in range(150)]
    line = " ".join(rng.choices(vocabulary, k=12))                      # a line that many texts share
    out += [" ".join([*rng.choices(vocabulary, k=rng.randint(0, 40)), line]) for _ in range(80)]
    for size, copies, most in ((40, 120, 4), (150, 150, 12), (14, 60, 1), (9, 20, 1), (400, 30, 30)):
        base = rng.choices(vocabulary, k=size)                          # copies are often similar to the base text alone
        out += [edited(rng, base, rng.randint(0, most)) for _ in range(copies)]
    return out


@pytest.mark.parametrize("length, percent, few", [(4, 85, 48), (4, 85, 1), (5, 80, 6), (1, 60, 3)])
def test_equals_comparing_all_pairs(spark, texts, length, percent, few):
    rows = list(enumerate(texts, 10))
    rows += [(i, texts[170]) for i in range(2000, 2200)] + [(5, texts[300].upper()), (None, texts[20]), (None, texts[301]),
             (3000, None), (3001, ""), (3002, " \t"), (3003, "one two"), (3004, "ONE  two"), (12, texts[2]), (None, None)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, set int, component string")
    got = similar_components(docs.repartition(6), words=length, percent=percent, few=few, pair_rows=50)
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows, length, percent)


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(2)
    for size in (7, 13, 20, 30, 60, 200, 1000):
        for _ in range(60):
            base = rng.integers(0, 2**63, size * 2).astype(np.uint64)
            differ = int(15 * 2 * size / 185)
            away = int(rng.integers(0, differ + 1))
            a, b = base[:size], np.concatenate([base[away:size], base[size:size + differ - away]])
            sets = [np.sort(a), np.sort(b)]
            keys, owner = set_keys(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 85)
            both = len(np.intersect1d(a, b))
            if a.tolist() != b.tolist() and 100 * both >= 85 * (len(a) + len(b) - both):
                assert set(keys[owner == 0]) & set(keys[owner == 1])


def test_empty_table_and_long_text(spark):
    docs = spark.createDataFrame([(1, "long words " * 60_000), (2, "LONG words " * 60_000)], "doc_id long, text string")
    assert sorted(map(tuple, similar_components(docs).collect())) == [(1, 2, 1), (2, 2, 1)]
    assert similar_components(docs.where("false")).collect() == []
    hashes, starts = shingle_sets(pa.array([], pa.string()), 4)
    assert len(hashes) == 0 and starts.tolist() == [0]
