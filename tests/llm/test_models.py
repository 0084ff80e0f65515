"""Language and quality models: held-out accuracy, odd texts, empty tables (texts are made up for the tests)."""

import random

import pyarrow as pa
import pytest

from cohortlens.llm.language import detect_language, train_language
from cohortlens.llm.logistic import scores
from cohortlens.llm.quality import score_quality, train_quality, word_features

SYLLABLES = {"aa": "ka lo mi ten dor".split(), "bb": "szu prz ick ow ny".split(), "cc": "tion ment ing th er".split()}


def word(rng, lang):
    return "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))


def sentence(rng, lang, n):
    return " ".join(word(rng, lang) for _ in range(n)).capitalize() + "."


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, rng.randint(3, 60)), lang) for i in range(400) for lang in [rng.choice("abc") * 2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language(docs.where("doc_id < 200"), most_terms=300)
    odd = [(900, None, "aa"), (901, "", None), (902, "123 !!! \n", "bb"), (903, "KALOMI ten " * 20_000, None), (None, "tionment", "x")]
    table = docs.where("doc_id >= 200").union(spark.createDataFrame(odd, docs.schema))
    got = {r["doc_id"]: r for r in detect_language(table, model).collect()}
    assert sum(got[i]["lang_pred"] == lang for i, _, lang in rows[200:]) >= 196
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert got[903]["lang_pred"] == "aa" and got[None]["lang_pred"] == "cc"
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = train_language(docs.where("false"))
    assert {r["lang_pred"] for r in detect_language(docs, nothing).collect()} == {"und"}


@pytest.fixture(scope="module")
def judged():
    rng = random.Random(2)
    good = [(i, sentence(rng, "cc", rng.randint(5, 80)), 1) for i in range(300)]
    spoil = [lambda w: w + "$$$", lambda w: w.upper() + "!!", lambda w: "spam"]
    bad = [(i, " ".join(spoil[i % 3](word(rng, "cc")) for _ in range(30)), 0) for i in range(300, 450)]
    return good + bad


def test_quality_of_unseen_texts(spark, judged):
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in judged], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, q) for i, _, q in judged] + [(1, None)], "doc_id long, quality int")
    weights = train_quality(docs, labels, usable=labels["doc_id"] % 2 == 0)
    assert (weights == train_quality(docs.repartition(7), labels, usable=labels["doc_id"] % 2 == 0)).all()
    got = {r["doc_id"]: r["score"] for r in score_quality(docs, weights).collect()}
    held = [(got[i] >= 0.5) == (q == 1) for i, _, q in judged if i % 2]
    assert sum(held) >= 0.97 * len(held)
    odd = spark.createDataFrame([(1, None, 2.0), (2, " ", 2.0), (3, "fine words " * 50_000, 2.0)], "doc_id long, text string, score double")
    rows = {r["doc_id"]: r["score"] for r in score_quality(odd, weights).collect()}
    assert rows[1] == rows[2] == 0.5 and 0 <= rows[3] <= 1
    assert (train_quality(docs, labels.where("quality = 1")) == 0).all()


def test_scores_are_sparse_dot_products(judged):
    import numpy as np
    texts = pa.array([t for _, t, _ in judged[:20]])
    weights = np.random.default_rng(0).normal(size=1 << 18)
    at, values, starts = word_features(texts)
    want = [1 / (1 + np.exp(-weights[at[a:b]] @ values[a:b])) for a, b in zip(starts, starts[1:])]
    assert np.allclose(scores(weights, (at, values, starts)), want)


def test_rare_classes_survive_a_small_sample(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, "cc" if i % 600 else "aa", 40), "cc" if i % 600 else "aa") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    new = spark.createDataFrame([(i, sentence(rng, lang, 30)) for i, lang in enumerate(["aa", "cc"] * 20)], "doc_id long, text string")
    model = train_language(docs, most_rows=100, most_terms=400)
    found = {r["doc_id"]: r["lang_pred"] for r in detect_language(new, model).collect()}
    assert sum(found[i] == ("aa", "cc")[i % 2] for i in range(40)) >= 38
    labels = docs.selectExpr("doc_id", "cast(lang = 'cc' as int) as quality")
    scored = {r["doc_id"]: r["score"] for r in score_quality(new, train_quality(docs, labels, most_rows=100)).collect()}
    assert sum(scored[i] for i in range(0, 40, 2)) < 0.6 * sum(scored[i] for i in range(1, 40, 2))
