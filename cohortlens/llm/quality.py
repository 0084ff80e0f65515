"""Quality of documents by a linear model over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import logistic
from cohortlens.llm.text import hash_words, sampled, slices, split_words

# A run of marks inside or around a word counts as a word of its own.
MARKS = r"([^\pL\pN\s]+)"


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words and word pairs of each text, a text's start and end included.

    A pair of equal words counts as one feature whatever the word, so that senseless
    repetition shows in words never seen before.  Likewise a word in capitals counts as such.
    """
    words, starts = split_words(texts)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    parts, part_starts = split_words(pc.replace_substring_regex(coded.dictionary, MARKS, r" \1 "))
    shapes = pc.if_else(pc.and_(pc.utf8_is_upper(parts), pc.greater(pc.utf8_length(parts), 1)), 1, 0)
    hashes = hash_words(parts)
    size = np.diff(part_starts)[codes]
    token = np.arange(size.sum()) + np.repeat(part_starts[codes] - (np.cumsum(size) - size), size)
    keys, upper = hashes[token], shapes.to_numpy(zero_copy_only=False).astype(bool)[token]
    starts = np.concatenate([[0], np.cumsum(size)])[starts]
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    after = np.roll(keys, -1)
    pair = (keys * np.uint64(0x9E3779B97F4A7C15) + after) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)
    pair[keys == after] = 1
    inside = np.append(text[1:] == text[:-1], False)[:len(text)]
    every = np.concatenate([keys, pair[inside], np.full(upper.sum(), 2, np.uint64)])
    owner = np.concatenate([text, text[inside], text[upper]])
    order = np.argsort(owner, kind="stable")
    return logistic.distinct_features(every[order], np.searchsorted(owner[order], np.arange(len(starts))))


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most_rows: int = 20_000,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> np.ndarray:
    """Weights that tell texts labelled 1 from texts labelled 0.

    ``labels`` gives ``label_col`` by document id; only ids for which ``usable`` holds are
    learnt from.  At most about ``most_rows`` labelled documents, chosen by a hash of
    their id, are used, so that training takes the same time at every size; a rare label keeps
    a thousand documents, or all if it has fewer.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = known.select(F.col(id_col).alias("key"), F.col(label_col).alias("label"))
    known = sampled(known, "label", "key", most_rows)
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    return logistic.fit(texts.join(F.broadcast(known), "key"), word_features)


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the chance of label 1 in a new column; one half for null and blank texts."""
    model = docs.sparkSession.sparkContext.broadcast(weights)
    fields = [f for f in docs.schema.fields if f.name != name]
    schema = docs.select(*[F.col(f"`{f.name}`") for f in fields]).withColumn(name, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, 1 << 20):
            found = logistic.scores(model.value, word_features(batch.column(text_col)))
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in fields], pa.array(found)],
                                             schema.names)

    return docs.mapInArrow(run, schema)
