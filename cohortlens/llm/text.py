"""Words of Arrow text columns, worked on for many texts at once.

A word is a longest run of characters other than space and the ASCII control
blanks (tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def one_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column of a batch or table as a single array."""
    if isinstance(column, pa.ChunkedArray):
        return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks) \
            if column.num_chunks else pa.array([], column.type)
    return column


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts end to end, and where each text's words start (one more entry than texts).

    Null and blank texts have no words.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten()
    blank = pc.equal(words, "")
    if pc.any(blank).as_py():                   # a blank text splits into one empty word
        starts = np.concatenate([[0], np.cumsum(counts)])
        counts[np.searchsorted(starts, np.flatnonzero(blank.to_numpy(zero_copy_only=False)), "right") - 1] = 0
        words = words.filter(pc.invert(blank))
    return words, np.concatenate([[0], np.cumsum(counts)])


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word, computed once per different word."""
    coded = words.dictionary_encode()
    known = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in coded.dictionary.to_pylist()),
                        dtype=np.uint64, count=len(coded.dictionary))
    return known[coded.indices.to_numpy(zero_copy_only=False)] if len(known) else known


def run_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` word hashes that follow each start."""
    factor = np.uint64(0x9E3779B97F4A7C15)
    out = np.zeros(len(starts), np.uint64)
    for k in range(length):
        out = out * factor + hashes[starts + k]
    out ^= out >> np.uint64(32)
    return out * factor


def owners(starts: np.ndarray) -> np.ndarray:
    """For each word the number of its text."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def sampled(rows: DataFrame, group: str, key: str, most_rows: int, least_rows: int = 1000) -> DataFrame:
    """About ``most_rows`` of ``rows``, chosen by a hash of ``key``; every value of ``group`` keeps ``least_rows`` if it has them.

    A rare value thus stays in the sample however many rows the others have.
    """
    sizes = {row[0]: row[1] for row in rows.groupBy(group).count().collect()}
    share = most_rows / max(1, sum(sizes.values()))
    cuts = {value: int(min(1.0, max(share, least_rows / size)) * (1 << 30)) for value, size in sizes.items()}
    if not cuts:
        return rows
    limit = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair])[F.col(group)]
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < limit)
