"""The steps from documents to token files on a small data folder."""

import os

import corpus_pipeline


def test_steps_keep_the_columns_and_take_effect(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, root).cache()
        assert kept.columns == docs.columns and 0 < kept.count() < before, name
        docs, before = kept, kept.count()
    assert docs.select("doc_id").distinct().count() == before > 500


def test_run_writes_the_mix(spark, data_dir):
    got = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001")).orderBy("start").collect()
    assert got and [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:i]) for i in range(len(got))]


def test_documents_without_an_id_are_mixed_one_by_one(spark):
    rows = [(None, f"w{i} " * 10, "en", "a", 40) for i in range(60)] + [(None, "", "en", "a", 0)]
    rows += [(i, f"v{i} " * 10, "en", "b", 40) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = [r["source"] for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    assert (got.count("a"), got.count("b")) == (40, 80)             # weights 1 and 2 over 120 equal documents


def test_one_copy_stays_whatever_the_ids(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(50)) for name in "abcde"}
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "c"), (3, "c"), (3, "d"), (None, "e"), (7, "e")]
    docs = spark.createDataFrame([(i, texts[t], "en", "s", 9) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.keep_one_copy(spark, docs, "").collect()
    assert sorted((r["text"][0], r["doc_id"]) for r in got) == [("a", 1), ("b", None), ("c", 2), ("d", 3), ("e", 7)]
