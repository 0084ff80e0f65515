"""Whitening of vectors: their principal components, each scaled to unit variance.

Every partition keeps the eigenvalues and eigenvectors of its own scatter current row by row; the
partitions' spectra are then merged in a tree, a few at a time, by the same kind of update.  The merged
eigenvectors are the basis of a last pass in which every partition sums the products of its centred rows
within that basis.  The eigenvectors of this small matrix (Rayleigh-Ritz) turn the basis into one that is exact to
double precision, whatever the updates have lost.

A task holds a few matrices of the vectors' length squared, and so does the driver.  An update takes time
in proportion to the cube of that length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.spectrum import Spectrum
from cohortlens.session import stored

PART = "part long, matrix binary"
FLAT = 1e-12                        # components with less than this share of the largest variance have none to scale


@dataclass
class Whitening:
    """Mean, variances (falling) and unit directions (columns) of ``count`` vectors, and their total variance."""

    count: int
    mean: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is not null and holds neither nulls nor NaN or infinite entries."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf")))
    return rows.where(F.col(vector_col).isNotNull() & finite)


def fit_whitening(rows: DataFrame, vector_col: str = "embedding", fan_in: int = 8) -> Whitening | None:
    """Principal components of all usable vectors of the most common length; None if there are none."""
    vectors = usable_vectors(rows, vector_col).select(F.col(vector_col).cast("array<double>").alias("vector"))
    common = vectors.groupBy(F.size("vector").alias("size")).count().where("size > 0").orderBy(
        F.desc("count"), "size").first()
    if common is None:
        return None
    size = common["size"]
    vectors = vectors.where(F.size("vector") == size)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Spectrum.empty(size)
        for batch in batches:
            for row in matrix(batch.column("vector"), size):
                known.add(row)
        if known.count:
            yield _part(_pack(known))

    def merge(matrices: list[np.ndarray]) -> np.ndarray:
        known = _unpack(matrices[0], size)
        for other in matrices[1:]:
            known.merge(_unpack(other, size))
        return _pack(known)

    known = _unpack(_folded(vectors.mapInArrow(follow, PART), merge, fan_in), size)
    basis = vectors.sparkSession.sparkContext.broadcast((known.mean, np.linalg.qr(known.vectors)[0]))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, directions = basis.value
        total = np.zeros((size + 1, size))
        for batch in batches:
            centred = (matrix(batch.column("vector"), size) - mean) @ directions
            total += np.vstack([centred.T @ centred, centred.sum(axis=0)])
        yield _part(total)

    sums = _folded(vectors.mapInArrow(project, PART), lambda matrices: np.sum(matrices, axis=0), fan_in)
    sums = sums.reshape(size + 1, size) / known.count
    left = sums[-1]                                               # what the merged mean was off by
    variances, turn = np.linalg.eigh(sums[:-1] - np.outer(left, left))
    mean, directions = basis.value
    return Whitening(known.count, mean + directions @ left, np.maximum(variances[::-1], 0), (directions @ turn)[:, ::-1],
                     float(np.trace(sums[:-1]) - left @ left))


def whiten(rows: DataFrame, model: Whitening | None, components: int = 8, vector_col: str = "embedding",
           name: str = "whitened") -> DataFrame:
    """The usable rows with their first ``components`` whitened coordinates in the new column ``name``.

    There are fewer if the vectors vary in fewer directions, none if all are equal.  Rows whose vectors have another
    length than the model's are left out; without a model no row is left.  A column of that name is replaced.
    """
    rows = usable_vectors(rows, vector_col).drop(name)
    empty = rows.withColumn(name, F.array().cast("array<double>"))
    if model is None:
        return empty.where("false")
    kept = int((model.variances[:components] > FLAT * model.variances[0]).sum())
    scale = model.directions[:, :kept] / np.sqrt(model.variances[:kept])
    sent = rows.sparkSession.sparkContext.broadcast((model.mean, scale))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, scale = sent.value
        for batch in batches:
            found = (matrix(batch.column(vector_col), len(mean)) - mean) @ scale
            cuts = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * scale.shape[1])
            yield batch.append_column(name, pa.ListArray.from_arrays(cuts, pa.array(found.ravel())))

    return rows.where(F.size(vector_col) == len(model.mean)).mapInArrow(run, empty.schema)


def identity_error(whitened: DataFrame) -> float | None:
    """Largest entry by which the covariance of ``whitened`` coordinates differs from the identity."""
    size = whitened.agg(F.max(F.size("whitened"))).first()[0]
    if not size:
        return None
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _folded(parts: DataFrame, fold: Callable[[list[np.ndarray]], np.ndarray], fan_in: int) -> np.ndarray:
    """One matrix from those of all partitions, ``fan_in`` at a time."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        found = fold([np.frombuffer(m) for m in table.column("matrix").to_pylist()])
        part = table.column("part")[0].as_py()
        return pa.table({"part": [part // fan_in], "matrix": [found.tobytes()]})

    parts = stored(parts)
    while parts.count() > 1:
        parts = stored(parts.groupBy(F.floor(F.col("part") / fan_in)).applyInArrow(run, PART))
    return np.frombuffer(parts.first()["matrix"])


def _part(found: np.ndarray) -> pa.RecordBatch:
    part = TaskContext.get().partitionId()
    return pa.RecordBatch.from_pydict({"part": [part], "matrix": [found.tobytes()]})


def _pack(known: Spectrum) -> np.ndarray:
    return np.concatenate([[known.count], known.mean, known.values, known.vectors.ravel()])


def _unpack(packed: np.ndarray, size: int) -> Spectrum:
    return Spectrum(int(packed[0]), packed[1:size + 1], packed[size + 1:2 * size + 1],
                    packed[2 * size + 1:].reshape(size, size))
