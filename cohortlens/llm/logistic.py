"""Sparse logistic regression trained with follow-the-regularised-leader updates.

Examples are lists of hashed feature numbers with values.  Training runs in shards
that each see every class, and the shards' weights are averaged.  The whole model is
one vector of ``2 ** BITS`` weights.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import slices

BITS = 18


class Leader:
    """Per-coordinate FTRL-proximal state of one shard."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.001, l2: float = 0.01):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.pull = np.zeros(1 << BITS)             # sum of gradients, corrected for the weights they were taken at
        self.squares = np.zeros(1 << BITS)          # sum of squared gradients

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        rate = (self.beta + np.sqrt(self.squares[at])) / self.alpha + self.l2
        return np.where(np.abs(pull) > self.l1, (np.sign(pull) * self.l1 - pull) / rate, 0.0)

    def learn(self, at: np.ndarray, values: np.ndarray, label: float, importance: float = 1.0) -> None:
        """One update from an example's different features."""
        weights = self.weights(at)
        slope = importance * (chance(weights @ values) - label) * values
        grown = np.sqrt(self.squares[at] + slope**2) - np.sqrt(self.squares[at])
        self.pull[at] += slope - grown / self.alpha * weights
        self.squares[at] += slope**2


def chance(score):
    return 1 / (1 + np.exp(-np.clip(score, -35, 35)))


Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def fit(examples: DataFrame, features: Features, epochs: int = 3, shards: int = 4) -> np.ndarray:
    """Weights from rows of ``(key, text, label)``; labels are 0 and 1, rows with a null label are left out.

    ``features`` turns texts into feature numbers, their values, and where each text's
    features start.  Classes weigh the same in total.  The result does not depend on how
    rows are stored.  Without both labels the weights are zero, so every score is one half.
    """
    rows = examples.where("label in (0, 1)").select("key", "text", F.col("label").cast("double").alias("label"))
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(totals) < 2:
        return np.zeros(1 << BITS, np.float32)
    weight = {label: sum(totals.values()) / 2 / n for label, n in totals.items()}

    def run(table):
        table = table.sort_by([("mix", "ascending"), ("key", "ascending"), ("text", "ascending")])
        learnt = []
        for batch in slices(table.combine_chunks().to_batches(), "text", 1 << 20):
            at, values, starts = features(batch.column("text"))
            learnt.append((at.astype(np.int32), values.astype(np.float32), starts, batch.column("label").to_pylist()))
        leader = Leader()
        for _ in range(epochs):
            for at, values, starts, labels in learnt:
                for label, lo, hi in zip(labels, starts, starts[1:]):
                    leader.learn(at[lo:hi], values[lo:hi], label, weight[label])
        return pa.table({"weights": pa.array([leader.weights().astype("<f4").tobytes()], pa.binary())})

    mixed = rows.withColumn("mix", F.xxhash64("key", "text", F.lit(7)))
    found = mixed.groupBy(F.pmod("mix", F.lit(shards))).applyInArrow(run, "weights binary").collect()
    return np.mean([np.frombuffer(r["weights"], "<f4") for r in sorted(found)], axis=0).astype(np.float32)


def distinct_features(keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different feature numbers with values that damp repeats and have length one per text."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    both, counts = np.unique(text.astype(np.int64) << BITS | (keys & np.uint64((1 << BITS) - 1)).astype(np.int64),
                             return_counts=True)
    text, values = both >> BITS, np.sqrt(counts)
    length = np.sqrt(np.bincount(text, values**2, minlength=len(starts) - 1))
    return both & (1 << BITS) - 1, values / length[text], np.searchsorted(text, np.arange(len(starts)))


def scores(weights: np.ndarray, features: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Chance of label 1 per text; one half for a text without features."""
    at, values, starts = features
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return chance(np.bincount(text, weights[at] * values, minlength=len(starts) - 1))
