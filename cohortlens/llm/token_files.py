"""Documents as token ids in binary files, in id order, and back.

The files are Parquet, so that Spark writes them whole or not at all to any store.
A row holds the ids of several whole documents as Simple-8b words, with the offsets
of its blocks, and the documents' ids and lengths.  Files follow each other in
ascending order of the document id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm import simple8b
from cohortlens.llm.text import slices

# Text that starts or ends with a blank or holds two in a row, in any script.
LOOSE_BLANKS = r"^[\s\v\pZ\x{85}]|[\s\v\pZ\x{85}]$|[\s\v\pZ\x{85}]{2}"


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", file_bytes: int = 64 << 20) -> None:
    """Write the token ids of every text, each followed by ``end_id``, in ascending document id.

    ``tokenizer_file`` is a byte-level BPE file that every executor can read.  Null and
    blank texts are encoded like any other (null as empty), documents with a null id come
    first, and repeated rows are written as often as they occur.
    """
    session = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    files = max(int(session.conf.get("spark.sql.shuffle.partitions")), -(-size // file_bytes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_file)
        file, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", 8 << 20):
            ids, counts = encoder.encode(batch.column("text"), end_id)
            words, offsets, escapes = simple8b.encode(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([file], pa.int32()), pa.array([before]), pa.array([len(ids)]),
                 pa.array([batch.column("id").to_pylist()], pa.list_(batch.column("id").type)),
                 pa.array([counts.tolist()], pa.list_(pa.int64())),
                 *[pa.array([part.tobytes()], pa.binary()) for part in (words, offsets, escapes)]],
                ["file", "before", "n_ids", "docs", "lengths", "words", "offsets", "escapes"])
            before += len(ids)

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange(
        files, "id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(run, f"file int, before long, n_ids long, docs array<{kind}>, lengths array<long>, "
                            "words binary, offsets binary, escapes binary").write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` per document written by ``write_tokens``.

    ``start`` counts the ids of all documents before it; ``ids`` holds the document's
    ids as little-endian 32-bit integers.
    """
    rows = spark.read.parquet(path)
    kind = rows.schema["docs"].dataType.elementType.simpleString()
    sizes = rows.groupBy("file").agg(F.sum("n_ids").alias("size"))          # one row per file
    bases = sizes.select("file", (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = {name: batch.column(name)[row] for name in batch.schema.names}
                words, offsets, escapes = (np.frombuffer(part[name].as_buffer(), kind) for name, kind in
                                           (("words", np.uint64), ("offsets", np.int64), ("escapes", np.uint64)))
                ids = simple8b.decode(words, offsets, escapes, part["n_ids"].as_py()).astype("<u4")
                counts = part["lengths"].values.to_numpy()
                ends = np.cumsum(counts)
                cuts = pa.array(np.concatenate([[0], ends * 4]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["docs"].values, pa.array(ends - counts + part["before"].as_py() + part["base"].as_py()),
                     pa.array(counts), pa.Array.from_buffers(
                         pa.binary(), len(counts), [None, cuts.buffers()[1], pa.py_buffer(ids)])],
                    ["doc_id", "start", "n_tokens", "ids"])

    # The bases are a dozen bytes per file of many megabytes, so they fit anywhere the files are listed.
    return rows.join(F.broadcast(bases), "file").mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids binary")


class Encoder:
    """Token ids of texts, with the ids of words met before kept for reuse.

    The tokenizer never joins a blank to the text before it.  A text without
    neighbouring blanks can thus be cut before each space, and each different piece needs
    encoding once.  Other texts are encoded whole.
    """

    def __init__(self, file: str, most_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(file)
        self.most_words = most_words
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)          # ids whose text starts with a space
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.words, self.ids, self.counts = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each closed by ``end_id``, and how many each text has."""
        texts = pc.fill_null(texts, "")
        loose = pc.match_substring_regex(texts, LOOSE_BLANKS).to_numpy(zero_copy_only=False)
        pieces = pc.split_pattern(pc.if_else(pa.array(loose), "", texts), " ")
        sizes = pc.list_value_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.cumsum(sizes) - sizes
        inner = np.ones(sizes.sum(), bool)
        inner[first] = False
        flat = pieces.flatten()
        heads = self._whole(pc.if_else(pa.array(loose), texts, flat.take(pa.array(first))).to_pylist())
        coded = flat.filter(pa.array(inner)).dictionary_encode()
        known, at, counts = self._pieces(coded.dictionary)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        # Every text is its head, its other pieces and the end mark.
        source = np.concatenate([known, *heads, [end_id]]).astype(np.uint32)
        head_counts = np.array([len(h) for h in heads], np.int64)
        begin, length = np.empty(len(inner), np.int64), np.empty(len(inner), np.int64)
        begin[first], length[first] = len(known) + np.cumsum(head_counts) - head_counts, head_counts
        begin[inner], length[inner] = at[codes], counts[codes]
        ends = first + sizes
        begin, length = np.insert(begin, ends, len(source) - 1), np.insert(length, ends, 1)
        out = np.arange(length.sum()) + np.repeat(begin - (np.cumsum(length) - length), length)
        return source[out], np.add.reduceat(length, first + np.arange(len(first))) if len(first) else sizes

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of ``" " + word`` for different words: all ids, each word's first place and its count."""
        place = pc.index_in(words, value_set=self.words)
        new = words.filter(pc.is_null(place))
        ids, counts = [], []
        for at in range(0, len(new), 10_000):
            part = new.slice(at, 10_000).to_pylist()
            found = np.array(self._whole([" " + " ".join(part)])[0], np.uint32)
            starts = np.flatnonzero(self.opens[found])
            ids.append(found)
            counts.append(np.diff(np.append(starts, len(found))))
        new_ids, new_counts = np.concatenate([*ids, []]).astype(np.uint32), np.concatenate([*counts, []]).astype(np.int64)
        known_ids, known_counts = np.concatenate([self.ids, new_ids]), np.concatenate([self.counts, new_counts])
        row = place.to_numpy(zero_copy_only=False).astype(np.float64)
        missing = np.isnan(row)
        row[missing] = len(self.words) + np.arange(missing.sum())
        row = row.astype(np.int64)
        if len(self.words) < self.most_words:
            self.words, self.ids, self.counts = pa.concat_arrays([self.words, new]), known_ids, known_counts
        return known_ids, (np.cumsum(known_counts) - known_counts)[row], known_counts[row]


_encoders: dict[str, Encoder] = {}


def encoder_for(file: str) -> Encoder:
    """The worker process's encoder for a tokenizer file, so that later tasks find its words."""
    if file not in _encoders:
        _encoders[file] = Encoder(file)
    return _encoders[file]
