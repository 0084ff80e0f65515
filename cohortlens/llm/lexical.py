"""Ranked lexical search with the Best Position Algorithm.

Every term has an impact list: the documents that hold it, by falling impact on the score.
For one item the lists of its terms are read from the top, side by side.  A document
met in one list is looked up directly in all others, which gives its whole score and marks
its places there as seen.  A list's best position is the last one before its first
unseen place; a document not met so far can add at most the impact that follows it.  Once those impacts
together stay strictly below the k-th best score, no other document can enter the result, not
even by a tie.  Places seen through direct access count, so the bound falls faster than
one taken from the last places read.

The corpus is cut by document: every task holds the lists of some documents at a time and carries its best
scores on from one such part to the next, so that later parts stop early.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.text import owners, slices, split_words
from cohortlens.session import stored

# What each byte becomes: ASCII letters in lower case, digits and all bytes of other characters as they are, the rest blank.
BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256)], np.uint8)


@dataclass
class Items:
    """The different terms of a block of items, and each item's terms by their numbers."""

    terms: pa.Array
    of_item: list[np.ndarray]
    weights: np.ndarray | None = None
    documents: int = 0
    words: int = 0


def term_texts(texts: pa.Array) -> pa.Array:
    """The texts with their terms in lower case and a blank for every other character; null texts are empty."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    plain = BYTES[np.frombuffer(data, np.uint8)].tobytes() if data is not None and data.size else b""
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, pa.py_buffer(plain)], 0, texts.offset)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", block_terms: int = 500_000) -> DataFrame:
    """``(item, rank, id, score)``: the ``k`` documents with the highest score above 0 for each item.

    A term is a run of letters and digits; characters beyond ASCII count as letters.  A term's weight grows with its
    rarity, its impact with its frequency in the document, less so in long ones; all in whole numbers, so that
    equal documents score the same.  Equal scores go by ascending id, nulls last.  Rows of
    ``items`` with one id, null included, are one item with the terms of all their texts.  Every row of
    ``docs`` is a document, also with a null or repeated id; null texts have no terms.  An item without a term in any
    document has no rows.

    Items are searched in blocks of about ``block_terms`` terms, which bounds what each task is sent.
    """
    kinds = items.schema[item_col].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    asked = stored(items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).mapInArrow(
        _item_terms, f"item {kinds[0]}, term string").distinct())
    blocks = max(1, -(-asked.count() // block_terms))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = [_search_block(rows, asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), k, kinds)
             for block in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, starts = split_words(term_texts(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(owners(starts))), words], ["item", "term"])


def _search_block(docs: DataFrame, asked: DataFrame, k: int, kinds: tuple[str, str]) -> DataFrame:
    """The best documents of a block of items: count the terms, then search the impact lists."""
    context = docs.sparkSession.sparkContext
    names, items = _load(asked)
    sent = context.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            yield count_terms(sent.value.terms, batch)

    held = stored(docs.mapInArrow(count, f"id {kinds[1]}, n long, terms array<int>, times array<int>"))
    total = held.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holders = held.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(items.terms), np.int64)
    frequency[holders.column("term").to_numpy()] = holders.column("count").to_numpy()
    items.weights = np.floor(1000 * np.log((2 * total[0] + 2) / (2 * frequency + 1))).astype(np.int64)
    items.documents, items.words = total[0], total[1] or 0
    ready = context.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            if batch.num_rows:
                best = search_part(ready.value, batch, k, best)
        if best is not None:
            yield from best.to_batches()

    number = {name: i for i, name in enumerate(names.to_pylist())}
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = held.mapInArrow(search, f"item int, id {kinds[1]}, score long").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k)
    named = docs.sparkSession.createDataFrame(list(zip(number.values(), number)), f"item int, name {kinds[0]}")
    return best.join(F.broadcast(named), "item").select(F.col("name").alias("item"), "rank", "id", "score")


def _load(asked: DataFrame) -> tuple[pa.Array, Items]:
    """Item ids and the terms of a block of items."""
    table = asked.toArrow().combine_chunks()
    terms = pc.unique(table.column("term")) if len(table) else pa.array([], pa.string())
    items = table.column("item").combine_chunks().dictionary_encode(null_encoding="encode")
    items = items.chunk(0) if isinstance(items, pa.ChunkedArray) else items
    codes = items.indices.to_numpy(zero_copy_only=False)
    places = pc.index_in(table.column("term"), value_set=terms).to_numpy()
    order = np.argsort(codes, kind="stable")
    cuts = np.searchsorted(codes[order], np.arange(1, len(items.dictionary)))
    return items.dictionary, Items(terms, np.split(places[order], cuts) if len(order) else [])


def count_terms(terms: pa.Array, batch: pa.RecordBatch) -> pa.RecordBatch:
    """``(id, n, terms, times)``: each text's number of terms, and how often it holds which of ``terms``."""
    words, starts = split_words(term_texts(batch.column("text")))
    coded = words.dictionary_encode()
    known = pc.fill_null(pc.index_in(coded.dictionary, value_set=terms), -1).to_numpy(zero_copy_only=False)
    place = known[coded.indices.to_numpy(zero_copy_only=False)].astype(np.int64) if len(words) else np.zeros(0, np.int64)
    held = place >= 0
    keys, times = np.unique(owners(starts)[held] * max(1, len(terms)) + place[held], return_counts=True)
    text, term = np.divmod(keys, max(1, len(terms)))
    cuts = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [batch.column("id"), pa.array(np.diff(starts)), pa.ListArray.from_arrays(cuts, pa.array(term, pa.int32())),
         pa.ListArray.from_arrays(cuts, pa.array(times, pa.int32()))], ["id", "n", "terms", "times"])


class ImpactLists:
    """The impact lists of some documents: places, highest impact first, and direct access by document."""

    def __init__(self, items: Items, batch: pa.RecordBatch):
        sizes = pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False)
        doc = np.repeat(np.arange(batch.num_rows), sizes)
        term = batch.column("terms").flatten().to_numpy().astype(np.int64)
        times = batch.column("times").flatten().to_numpy().astype(np.int64)
        n = batch.column("n").to_numpy()
        damping = 100 - 90 + 90 * n * items.documents // max(1, items.words)
        impact = items.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[doc]))
        order = np.lexsort((-impact, term))
        self.documents = batch.num_rows
        self.doc, self.impact = doc[order], impact[order]
        self.start = np.searchsorted(term[order], np.arange(len(items.terms) + 1))
        by_key = np.argsort(term[order] * self.documents + self.doc)
        self.keys, self.place = (term[order] * self.documents + self.doc)[by_key], by_key

    def look_up(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Place of each document in the list of each term, -1 where it is missing."""
        wanted = terms[:, None] * self.documents + docs
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.place[at], -1)

    def search(self, terms: np.ndarray, k: int, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents, with their scores, that may be among the ``k`` best given the scores ``best`` found before."""
        terms = terms[self.start[terms + 1] > self.start[terms]]
        low, high = self.start[terms], self.start[terms + 1]
        offset = np.concatenate([[0], np.cumsum(high - low)])
        seen, met = np.zeros(offset[-1], bool), np.zeros(self.documents, bool)
        first = np.zeros(len(terms), np.int64)                         # each list's first unseen place
        depth, step, found, scores = 0, max(k, 16), [], []
        best = np.sort(np.concatenate([np.zeros(k, np.int64), best]))[-k:]
        while len(terms):
            reads = [self.doc[a + depth:min(a + depth + step, b)] for a, b in zip(low, high)]
            docs = np.unique(np.concatenate(reads))
            docs = docs[~met[docs]]
            met[docs] = True
            place = self.look_up(terms, docs)
            score = np.where(place >= 0, self.impact[place], 0).sum(axis=0)
            held = place >= 0
            seen[(place - (low - offset[:-1])[:, None])[held]] = True
            found.append(docs)
            scores.append(score)
            best = np.sort(np.concatenate([best, score]))[-k:]
            depth, step = depth + step, step * 2
            bound = 0
            for i, (a, b) in enumerate(zip(offset, offset[1:])):
                rest = seen[a + first[i]:b]
                first[i] += len(rest) if rest.all() else rest.argmin()
                if a + first[i] < b:
                    bound += self.impact[low[i] + first[i]]
            if bound < max(best[0], 1):                                # strictly below the k-th score, or nothing left
                break
        found, scores = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (found, scores))
        top = scores >= max(best[0], 1)
        return found[top], scores[top]


def search_part(items: Items, batch: pa.RecordBatch, k: int, best: pa.Table | None) -> pa.Table:
    """``(item, id, score)`` of each item's ``k`` best documents in ``best`` and the batch."""
    lists = ImpactLists(items, batch)
    known = np.split(best.column("score").to_numpy(), np.searchsorted(
        best.column("item").to_numpy(), np.arange(1, len(items.of_item)))) if best is not None else None
    none = np.zeros(0, np.int64)
    parts = [lists.search(terms, k, none if known is None else known[i]) for i, terms in enumerate(items.of_item)]
    item = np.repeat(np.arange(len(parts), dtype=np.int32), [len(docs) for docs, _ in parts])
    new = pa.table({"item": item, "id": batch.column("id").take(pa.array(np.concatenate([none, *[d for d, _ in parts]]))),
                    "score": np.concatenate([none, *[s for _, s in parts]])})
    both = new if best is None else pa.concat_tables([best, new])
    both = both.sort_by([("item", "ascending"), ("score", "descending"), ("id", "ascending")])
    item = both.column("item").to_numpy()
    return both.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < k))
