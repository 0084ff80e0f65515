"""Contained items against brute force over shingle sets."""

import random

import pytest

from cohortlens.llm import decontamination
from cohortlens.llm.decontamination import contained_items, without_items


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("most_shipped", [0, decontamination.MOST_SHIPPED])
def test_matches_brute_force(spark, monkeypatch, most_shipped):
    monkeypatch.setattr(decontamination, "MOST_SHIPPED", most_shipped)
    rng = random.Random(2)
    text = lambda n: " ".join(f"W{rng.randrange(3000)}" for _ in range(n))
    items = [(i, text(rng.choice([5, 6, 9, 20, 60]))) for i in range(40)] + [(90, "too short"), (91, None), (None, text(9))]
    docs = [(i, text(rng.randrange(400))) for i in range(60)] + [(70, None), (71, ""), (72, "w1")]
    for i in range(100, 190):
        words = rng.choice(items[:40])[1].split()
        for _ in range(rng.choice([0, 0, 1, 2])):                  # some copies are altered, some beyond the limit
            words[rng.randrange(len(words))] = "other"
        docs.append((i, text(rng.randrange(300)) + "\n" + " \t".join(words).lower() + " " + text(5)))
    docs += [(None, items[3][1]), (5000, text(50_000) + " " + items[-1][1])]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    want = set()
    for doc, doc_text in docs:
        for item, item_text in items:
            wanted = shingles(item_text)
            if wanted and len(wanted & shingles(doc_text)) / len(wanted) >= 0.8:
                want.add((doc, item))
    got = contained_items(table, tests).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(got) == len(want) > 50
    kept = without_items(table, tests)
    assert kept.columns == table.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(
        str(d) for d, _ in docs if d not in {d for d, _ in want})


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert contained_items(docs.where("false"), items).collect() == []
    assert without_items(docs, items.where("false")).count() == 1
