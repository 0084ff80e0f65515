"""Language of texts by word frequencies, with shorter and shorter n-grams for unseen words.

A known word adds the logarithm of its frequency in each language.  An unseen word is
scored by its longest character n-grams that are known: by their mean if any n-gram
of a length is, else by those one character shorter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import sampled, slices, split_words
from cohortlens.session import stored

NOT_LETTERS = r"[^\pL]+"
LONGEST = 5
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log frequencies by language of words (n = 0) and n-grams of each length up to ``LONGEST``."""

    languages: list[str]
    terms: dict[int, pa.Array]
    logs: dict[int, np.ndarray]


def clean_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Different lower-case words without marks, the number of each word of the texts, and text starts."""
    words, starts = split_words(texts)
    coded = words.dictionary_encode()
    plain = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), NOT_LETTERS, "").dictionary_encode()
    codes = plain.indices.to_numpy(zero_copy_only=False)
    return plain.dictionary, codes[coded.indices.to_numpy(zero_copy_only=False)] if len(codes) else codes, starts


def ngrams(words: pa.Array, length: int) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """For each place, the words long enough and their n-grams there; a blank marks both ends of a word."""
    padded = pc.binary_join_element_wise("", words, "", " ")
    sizes = pc.utf8_length(padded).to_numpy(zero_copy_only=False)
    row = np.arange(len(words))
    place = 0
    while len(row := row[sizes[row] >= place + length]):
        yield row, pc.utf8_slice_codeunits(padded.take(pa.array(row)), place, place + length)
        place += 1


def train_language(docs: DataFrame, most_rows: int = 20_000, most_terms: int = 60_000, id_col: str = "doc_id",
                   text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Frequencies learnt from texts with a non-null language.

    About ``most_rows`` labelled documents, chosen by a hash of their id, are counted; a rare language keeps a thousand,
    or all if it has fewer.  Of the words and of the n-grams of each length the ``most_terms`` most frequent are kept, and
    an eighth as many of each language.  This bounds the model whatever the size of the corpus.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("key"))
    known = sampled(known, "lang", "key", most_rows).drop("key")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            langs = batch.column("lang").dictionary_encode()
            of_text = langs.indices.to_numpy(zero_copy_only=False)
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                words, codes, _ = clean_words(batch.column("text").filter(pa.array(of_text == number)))
                times = np.bincount(codes, minlength=len(words))
                filled = np.flatnonzero((times > 0) & (pc.utf8_length(words).to_numpy(zero_copy_only=False) > 0))
                words, times = words.take(pa.array(filled)), times[filled]
                parts = [(0, words, times)] + [(n, grams, times[row]) for n in range(1, LONGEST + 1)
                                               for row, grams in ngrams(words, n)]
                size = np.array([len(t) for _, t, _ in parts])
                table = pa.table({"n": np.repeat(np.array([n for n, _, _ in parts], np.int32), size),
                                  "term": pa.concat_arrays([t for _, t, _ in parts]),
                                  "times": np.concatenate([k for _, _, k in parts]).astype(np.int64)})
                table = table.group_by(["n", "term"]).aggregate([("times", "sum")])
                yield from pa.table({"lang": pa.array([lang] * len(table), pa.string()), "n": table.column("n"),
                                     "term": table.column("term"), "times": table.column("times_sum")}).to_batches()

    counts = known.mapInArrow(count, "lang string, n int, term string, times long")
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    wide = stored(counts.groupBy("n", "term").agg(
        F.sum("times").alias("all"),
        *[F.sum(F.when(F.col("lang") == lang, F.col("times")).otherwise(0)).alias(f"l{i}")
          for i, lang in enumerate(languages)]))
    model = LanguageModel(languages, {}, {})
    for n in range(LONGEST + 1):
        held = wide.where(F.col("n") == n)
        rows = held.orderBy(F.desc("all"), "term").limit(most_terms)
        for i in range(len(languages)):
            rows = rows.union(held.where(F.col(f"l{i}") > 0).orderBy(F.desc(f"l{i}"), "term").limit(most_terms // 8))
        rows = rows.distinct().toArrow()
        times = np.stack([rows.column(f"l{i}").to_numpy() for i in range(len(languages))], 1) + 0.5 \
            if languages else np.zeros((0, 0))
        model.terms[n] = pa.concat_arrays(rows.column("term").chunks) if len(rows) else pa.array([], pa.string())
        model.logs[n] = np.log(times / times.sum(axis=0)).astype(np.float32)
    return model


def predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language of each text and its share of the likelihood."""
    words, codes, starts = clean_words(texts)
    logs = _word_logs(model, words)
    sizes = np.diff(starts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    sums = np.stack([np.bincount(text, logs[codes, i], minlength=len(sizes)) for i in range(len(model.languages))], 1)
    spelt = pc.greater(pc.utf8_length(words), 0).to_numpy(zero_copy_only=False)
    letters = np.bincount(text, spelt[codes], minlength=len(sizes)) > 0
    best = sums.argmax(axis=1)
    chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
    names = np.array(model.languages, object)
    return np.where(letters, names[best], UNKNOWN), np.where(letters, chance, 0.0)


def _word_logs(model: LanguageModel, words: pa.Array) -> np.ndarray:
    """Each word's score by language; words without letters add nothing."""
    logs = np.zeros((len(words), len(model.languages)), np.float32)
    place = pc.fill_null(pc.index_in(words, value_set=model.terms[0]), -1).to_numpy(zero_copy_only=False)
    logs[place >= 0] = model.logs[0][place[place >= 0]]
    open_rows = np.flatnonzero((place < 0) & (pc.utf8_length(words).to_numpy(zero_copy_only=False) > 0))
    for n in range(LONGEST, 0, -1):
        if not len(open_rows):
            break
        sums, known = np.zeros((len(open_rows), len(model.languages))), np.zeros(len(open_rows))
        for row, grams in ngrams(words.take(pa.array(open_rows)), n):
            place = pc.fill_null(pc.index_in(grams, value_set=model.terms[n]), -1).to_numpy(zero_copy_only=False)
            row, place = row[place >= 0], place[place >= 0]
            sums[row] += model.logs[n][place]
            known[row] += 1
        found = known > 0
        logs[open_rows[found]] = sums[found] / known[found][:, None]
        open_rows = open_rows[~found]
    return logs


def detect_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` per row; ``und`` with score 0 for texts without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            lang, score = predict(shared.value, batch.column("text")) if shared.value.languages else \
                ([UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lang, pa.string()), pa.array(score)],
                                             ["id", "lang_pred", "score"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
