"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

The vectors are given one more component that makes them equally long, and queries are
stretched to that length, which turns the largest inner product into the smallest distance.  Every table projects them on a few random
Gaussian directions and cuts each projection into steps; the steps' numbers name a
bucket.  A query looks into its own bucket and into those a step away, in the order of how
likely they hold a near vector: that is judged by the squared distances from the query's
projections to the borders it would have to cross.  What the tables find is ranked by the
exact inner product of the original vectors.

How many buckets are needed depends on the vectors.  The true neighbours of a sample of
queries are therefore found first, and more buckets are visited, then wider ones, until the
tables hold enough of them.  A query that still finds too few rows is compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import stored


class Tables:
    """Random projections of all tables, and the buckets of vectors under them."""

    def __init__(self, size: int, longest: float, tables: int, directions: int, step: float, probes: int, seed: int):
        draw = np.random.default_rng(seed)
        self.longest, self.step, self.probes, self.directions = longest, step * longest, probes, directions
        self.lines = draw.normal(size=(tables, size + 1, directions))
        self.shift = draw.uniform(0, 1, (tables, 1, directions))
        self.moves = np.array(list(product((-1, 0, 1), repeat=directions)))

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Projections of each vector in steps, by table."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.lines / self.step + self.shift

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's own bucket number in every table, one table after the other."""
        return self._number(np.floor(self.places(vectors)).astype(np.int64)).ravel()

    def visited(self, vectors: np.ndarray) -> np.ndarray:
        """The likeliest buckets of each vector in every table: (tables, vectors, probes)."""
        places = self.places(vectors * (self.longest / np.linalg.norm(vectors, axis=1, keepdims=True)))
        own = np.floor(places).astype(np.int64)
        over = places - own
        cost = np.stack([over**2, np.zeros_like(over), (1 - over)**2], axis=-1)       # of going down, staying, going up
        total = sum(cost[:, :, k, :][:, :, self.moves[:, k] + 1] for k in range(self.directions))
        best = np.argsort(total, axis=-1, kind="stable")[:, :, :self.probes]
        return self._number(own[:, :, None, :] + self.moves[best])

    def recall(self, queries: np.ndarray, vectors: np.ndarray) -> float:
        """Share of the pairs of a query and the vector in the same row that share a visited bucket."""
        hits = 0
        for at in range(0, len(queries), 512):
            part = slice(at, at + 512)
            own = self.buckets(vectors[part]).reshape(len(self.lines), -1, 1)
            hits += (self.visited(queries[part]) == own).any(axis=(0, 2)).sum()
        return hits / max(1, len(queries))

    def _number(self, steps: np.ndarray) -> np.ndarray:
        factors = np.int64(0x1E3779B97F4A7C15) ** np.arange(1, self.directions + 1, dtype=np.int64)
        table = np.arange(len(steps)).reshape(-1, *[1] * (steps.ndim - 2))
        return (steps * factors).sum(axis=-1) + table * np.int64(0x3C79AC492BA7B653)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 4, directions: int = 5,
            step: float = 1.5, probes: int = 80, seed: int = 1, id_col: str = "vec_id",
            vector_col: str = "embedding", chunk: int = 1024, least: float = 0.92) -> DataFrame:
    """``(query_id, rank, id, score)``: up to ``k`` rows of ``vectors`` nearest to each query.

    Score is the inner product in double precision, ties go to the smaller id, and a row
    with the query's own id is no candidate.  Rows without an id, and vectors that are null, zero,
    of another length than most or hold nulls or infinities, take no part.  A bucket of any
    size is searched whole: it is cut into chunks of about ``chunk`` vectors, each query visits
    them all, and each gives only its best ``k``.  ``step`` and ``probes`` are where the search starts;
    they grow until a sample of queries finds the share ``least`` of its true neighbours.
    """
    rows, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return _result(vectors.sparkSession, vectors.schema[id_col].dataType.simpleString(), id_col)
    size, total = size["size"], size["count"]
    rows, asked = rows.where(F.size("vector") == size), asked.where(F.size("vector") == size)
    longest = rows.union(asked).agg(F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x * x)))).first()[0]
    pairs = _true_pairs(rows, asked, k, size)
    while True:
        model = Tables(size, longest * (1 + 1e-9), tables, directions, step, probes, seed)
        if not len(pairs[0]) or model.recall(*pairs) >= least:
            break
        if probes < len(model.moves):
            probes = min(len(model.moves), probes * 3 // 2 + 1)
        else:
            step *= 1.25
    kind = rows.schema["id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.tile(np.arange(batch.num_rows), tables)
            yield batch.take(pa.array(at)).append_column("bucket", pa.array(model.buckets(_matrix(batch, size))))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = model.visited(_matrix(part, size))
                at = np.broadcast_to(np.arange(part.num_rows)[None, :, None], found.shape)
                yield part.take(pa.array(at.ravel())).append_column("bucket", pa.array(found.ravel()))

    fields = f"id {kind}, vector array<double>, bucket long"
    held = rows.mapInArrow(index, fields)
    chunks = stored(held.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("chunks")))
    held = held.join(chunks, "bucket").withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int")).drop("chunks")
    asking = asked.mapInArrow(visit, fields).join(chunks, "bucket").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).drop("chunks")

    def search(left, right):
        found = best_of(_matrix(left, size), left.column("id").to_numpy(),
                        _matrix(right, size), right.column("id").to_numpy(), k)
        return pa.table(dict(zip(("query_id", "id", "score"), found)))

    def ranked(asking: DataFrame, held: DataFrame, keys: list[str]) -> DataFrame:
        found = asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(
            search, f"query_id {kind}, id {kind}, score double").distinct()
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    found = stored(ranked(asking, held, ["bucket", "chunk"]))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = stored(asked.join(full, "id", "left_anti"))
    if not short.isEmpty():
        blocks = -(-total // (16 * chunk))
        everywhere = short.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        found = found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(
            ranked(everywhere, dealt, ["block"]))
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _true_pairs(rows: DataFrame, asked: DataFrame, k: int, size: int, most: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of up to ``most`` queries and of their true ``k`` nearest rows, pair by pair."""
    sample = asked.orderBy(F.xxhash64("id"), "id").limit(most).toArrow()
    queries, names = _matrix(sample, size), sample.column("id").to_numpy()
    kind = rows.schema["id"].dataType.simpleString()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            new = pa.table(dict(zip(("query_id", "id", "score"), best_of(
                queries, names, _matrix(batch, size), batch.column("id").to_numpy(), k))))
            kept = new if kept is None else pa.concat_tables([kept, new])
            kept = kept.sort_by([("query_id", "ascending"), ("score", "descending")])
            asker = kept.column("query_id").to_numpy()
            first = np.maximum.accumulate(np.where(np.r_[True, asker[1:] != asker[:-1]], np.arange(len(asker)), 0)) \
                if len(asker) else np.zeros(0, np.int64)
            kept = kept.filter(pa.array(np.arange(len(asker)) - first < k))
        if kept is not None:
            yield from kept.to_batches()

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    true = stored(rows.mapInArrow(best, f"query_id {kind}, id {kind}, score double").withColumn(
        "rank", rank).where(F.col("rank") <= k).select("query_id", "id"))
    near = rows.join(F.broadcast(true.select("id").distinct()), "id", "left_semi").dropDuplicates(["id"]).toArrow()
    vectors = _matrix(near, size)
    place = {name: i for i, name in enumerate(near.column("id").to_pylist())}
    asker = {name: i for i, name in enumerate(sample.column("id").to_pylist())}
    pairs = true.collect()
    return queries[[asker[r["query_id"]] for r in pairs]] if pairs else queries[:0], \
        vectors[[place[r["id"]] for r in pairs]] if pairs else vectors[:0]


def best_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` best vectors of each query: ids of both and the exact score."""
    rows, columns = [], []
    if len(vectors):
        for start in range(0, len(queries), 512):
            scores = queries[start:start + 512] @ vectors.T
            scores[query_ids[start:start + 512, None] == ids] = -np.inf
            bar = np.partition(scores, -k, axis=1)[:, -k, None] if len(vectors) > k else -np.finfo(float).max
            row, column = np.nonzero(scores >= bar - np.abs(bar) * 1e-12)       # all that rounding may have tied
            real = np.isfinite(scores[row, column])
            rows.append(row[real] + start)
            columns.append(column[real])
    row = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    column = np.concatenate(columns) if columns else np.zeros(0, np.int64)
    score = np.zeros(len(row))
    for part in range(queries.shape[1]):                                        # one order of summing for every pair
        score += queries[row, part] * vectors[column, part]
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    top = place < k
    return query_ids[row[top]], ids[column[top]], score[top]


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(id_col).alias("id"), vector.alias("vector")).where("id is not null").where(fit).where(
        F.exists("vector", lambda x: x != 0))


def _matrix(table: pa.Table | pa.RecordBatch, size: int) -> np.ndarray:
    column = table.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(-1, size)


def _result(session, kind: str, id_col: str) -> DataFrame:
    return session.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score double")
