"""Removal of passages that occur more than once, found through difference-cover anchors.

A passage counts as repeated if some run of ``length`` words in it occurs again,
in any document or the same one.  Comparing all runs would move one hash per word.
Instead shorter anchor runs are hashed, and only at positions whose remainder
modulo a period lies in a difference cover.  Any two positions reach cover positions
after a common shift below the period, so two equal runs always hold an equal anchor
at the same place.  Full runs are hashed only around anchors that occur again, and
are removed where the full run occurs again.

Documents are dealt into parts of bounded text, and a part sends each hash once
however often it holds it.  A very common passage thus costs one entry per part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import hash_words, one_array, owners, run_hashes, split_words

# Difference covers by period: every remainder is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

TASK_BYTES = 64 << 20                   # text per task, so that tasks grow in number and not in size


def drop_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                           part_bytes: int = 8 << 20) -> DataFrame:
    """``(id, text, n_words, n_removed)`` per row of ``docs``, repeated runs taken out of ``text``.

    A word goes if any run of ``length`` words covering it also starts at another place
    of the input; all copies go.  Runs do not cross documents and are judged on the
    input, not on what is left.  The kept words are joined by one space.  Null and blank
    texts, and texts shorter than a run, lose nothing; a text without words comes back empty.
    """
    session = docs.sparkSession
    partitions = int(session.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(partitions, -(-size // part_bytes))
    period = max(p for p in COVERS if p <= max(1, 2 * length // 3))
    anchor = length - period + 1
    buckets = max(partitions, size // (32 << 20))
    tasks = max(partitions, size // TASK_BYTES)
    kind = docs.schema[id_col].dataType.simpleString()

    texts = docs.select(F.pmod(F.xxhash64(id_col, text_col), F.lit(parts)).alias("part"),
                        F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def send_anchors(key, table):
        hashes, starts = _hashed_words(table)
        at, found = _anchors(hashes, starts, period, anchor)
        return _messages(key[0].as_py(), found, buckets)

    def send_runs(key, table, repeated):
        hashes, starts = _hashed_words(table)
        at, found = _anchors(hashes, starts, period, anchor)
        at = at[_isin(found, repeated)]
        near = _covered(at - period + 1, period, len(hashes), starts)      # runs that hold a repeated anchor
        at = _run_starts(starts, length)
        return _messages(key[0].as_py(), run_hashes(hashes, at[near[at]], length), buckets)

    def cut(key, table, repeated):
        words, starts = split_words(one_array(table.column("text")))
        at = _run_starts(starts, length)
        gone = np.zeros(len(words), bool)
        if repeated.num_rows:
            found = _isin(run_hashes(hash_words(words), at, length), repeated)
            gone = _covered(at[found], length, len(words), starts)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[starts])
        kept = np.diff(starts) - removed
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)]), pa.int32()),
                                         words.filter(pa.array(~gone)))
        return pa.table({"id": table.column("id"), "text": pc.binary_join(lists, " "),
                         "n_words": np.diff(starts), "n_removed": removed})

    grouped = texts.repartition(tasks, "part").groupBy("part")
    anchors = _sent_twice(grouped.applyInArrow(send_anchors, MESSAGE), tasks)
    runs = _sent_twice(grouped.cogroup(anchors.groupBy("part")).applyInArrow(send_runs, MESSAGE), tasks)
    out = grouped.cogroup(runs.groupBy("part")).applyInArrow(
        cut, f"id {kind}, text string, n_words long, n_removed long")
    return out.withColumnRenamed("id", id_col).withColumnRenamed("text", text_col)


MESSAGE = "bucket long, part long, hashes binary, again binary"


def _hashed_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words, starts = split_words(one_array(table.column("text")))
    return hash_words(words), starts


def _run_starts(starts: np.ndarray, length: int) -> np.ndarray:
    """Places where a run of ``length`` words fits into its document."""
    place = np.arange(starts[-1])
    return place[place + length <= starts[1:][owners(starts)]]


def _anchors(hashes: np.ndarray, starts: np.ndarray, period: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchor runs at cover positions of each document."""
    at = _run_starts(starts, length)
    cover = np.isin(np.arange(period), COVERS[period])
    at = at[cover[(at - starts[owners(starts)[at]]) % period]]
    return at, run_hashes(hashes, at, length)


def _covered(begin: np.ndarray, length: int, total: int, starts: np.ndarray) -> np.ndarray:
    """Which places lie in [begin, begin + length); places before the first one are cut off."""
    edge = np.zeros(total + length + 1, np.int64)
    np.add.at(edge, np.maximum(begin, 0), 1)
    np.add.at(edge, begin + length, -1)
    return np.cumsum(edge)[:total] > 0


def _messages(part: int, hashes: np.ndarray, buckets: int) -> pa.Table:
    """A part's different hashes, one row per bucket of the hash range, marked if the part has them twice."""
    hashes, counts = np.unique(hashes, return_counts=True)
    cuts = np.searchsorted(hashes, np.arange(buckets + 1, dtype=np.uint64) * np.uint64(2**64 // buckets))
    cuts[-1] = len(hashes)
    filled = [(b, lo, hi) for b, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if hi > lo]
    again = counts > 1
    return pa.table({
        "bucket": pa.array([b for b, _, _ in filled], pa.int64()),
        "part": pa.array([part] * len(filled), pa.int64()),
        "hashes": pa.array([hashes[lo:hi].tobytes() for _, lo, hi in filled], pa.binary()),
        "again": pa.array([np.packbits(again[lo:hi]).tobytes() for _, lo, hi in filled], pa.binary())})


def _sent_twice(messages: DataFrame, tasks: int) -> DataFrame:
    """``(part, hashes)``: of each part's hashes those that it has twice or another part has too."""

    def run(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist()]
        again = [np.unpackbits(np.frombuffer(a, np.uint8), count=len(h)).astype(bool)
                 for a, h in zip(table.column("again").to_pylist(), sent)]
        hashes, again = np.concatenate(sent), np.concatenate(again)
        order = np.argsort(hashes)
        same = np.diff(hashes[order]) == 0
        again[order[1:]] |= same
        again[order[:-1]] |= same
        ends = np.cumsum([len(h) for h in sent])[:-1]
        found = [h[a].tobytes() for h, a in zip(sent, np.split(again, ends))]
        return pa.table({"part": table.column("part"), "hashes": pa.array(found, pa.binary())})

    return messages.repartition(tasks, "bucket").groupBy("bucket").applyInArrow(run, "part long, hashes binary")


def _isin(hashes: np.ndarray, repeated: pa.Table) -> np.ndarray:
    """Which hashes are among the repeated ones."""
    known = np.frombuffer(b"".join(repeated.column("hashes").to_pylist()), np.uint64)
    if not len(known):
        return np.zeros(len(hashes), bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
