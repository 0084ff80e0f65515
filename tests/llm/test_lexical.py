"""Best documents of each item against plain scoring of all documents (texts are made up for the tests)."""

import math
import random
import re
from collections import Counter

from cohortlens.llm.lexical import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    N, L = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items.items():
        scored = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * N // max(L, 1)
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, r, s[3], -s[0]) for r, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def test_equals_scoring_every_document(spark):
    rng = random.Random(4)
    words = ["the", "Ünder", "É", "x9", "a_b", "rare-%d", "of", "ÄB"] + [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, weights=[60, 20, 9, 5, 5, 4, 50, 3] + [2] * 60, k=rng.randint(1, 80))).replace(
        "%d", str(i))) for i in range(500)]
    docs += [(i, docs[3][1]) for i in range(500, 800)] + [(900, None), (901, ""), (902, " -- "), (None, docs[5][1]), (7, docs[7][1]),
                                                         (903, "the w1 " * 40_000)]
    rng.shuffle(docs)
    items = {i: " ".join(rng.choices(words, k=rng.randint(1, 12))) for i in range(30)} | {
        50: None, 51: "", 52: "unheard", None: "W5, w6!", 53: docs[3][1] or "w7"}
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, item string").repartition(5)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items.items()] + [(0, items[0], 1)], "item_id long, text string, rank int")
    got = sorted(map(tuple, ranked_documents(table, asked, k=10).collect()), key=str)
    assert got == plain(docs, items, 10)
    assert sorted(map(tuple, ranked_documents(table, asked, k=10, block_terms=40).collect()), key=str) == got


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "words")], "item_id string, text string")
    assert ranked_documents(docs.where("false"), items).collect() == []
    assert ranked_documents(docs, items.where("false")).collect() == []
    assert [tuple(r)[:3] for r in ranked_documents(docs, items).collect()] == [("a", 1, 1)]
