"""Eigenvalues and eigenvectors of a scatter matrix, kept current while rows come in.

Adding ``v v'`` to a matrix with known eigenvalues d and eigenvectors Q moves the eigenvalues to
the roots of the secular equation 1 + sum(z**2 / (d - x)) = 0 with z = Q'v, one root between any two
neighbours of d.  Directions that v does not touch, and all but one of those that share an eigenvalue,
stay as they are and are left out beforehand (deflation).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Spectrum:
    """Number and mean of the rows seen, and the eigenvalues (ascending) and eigenvectors of their scatter."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> "Spectrum":
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, row: np.ndarray) -> None:
        """Take in one row: the mean moves, and the centred row is added to the scatter."""
        self._combine(1, row)

    def merge(self, other: "Spectrum") -> None:
        """Take in all rows of another spectrum: its eigenpairs one by one, then the distance of the means."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = add_outer(self.values, self.vectors, np.sqrt(value) * vector)
        self._combine(other.count, other.mean)

    def _combine(self, count: int, mean: np.ndarray) -> None:
        if not count:
            return
        apart, total = mean - self.mean, self.count + count
        self.values, self.vectors = add_outer(
            self.values, self.vectors, np.sqrt(self.count * count / total) * apart)
        self.mean = self.mean + apart * (count / total)
        self.count = total


def add_outer(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``vectors diag(values) vectors' + row row'``."""
    z = vectors.T @ row
    scale = max(values[-1], z @ z)
    if not scale:
        return values, vectors
    tiny = 8 * np.finfo(float).eps * scale
    vectors = vectors.copy()
    for i in np.flatnonzero(np.diff(values) <= tiny):                      # turn equal directions until one holds all of z
        length = np.hypot(z[i], z[i + 1])
        if length:
            c, s = z[i + 1] / length, z[i] / length
            left, right = vectors[:, i].copy(), vectors[:, i + 1].copy()
            vectors[:, i], vectors[:, i + 1] = c * left - s * right, s * left + c * right
            z[i], z[i + 1] = 0, length
    moving = np.flatnonzero(np.abs(z) * np.sqrt(scale) > tiny)
    if len(moving):
        values = values.copy()
        values[moving], turn = secular(values[moving], z[moving])
        vectors[:, moving] = vectors[:, moving] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def secular(d: np.ndarray, z: np.ndarray, most_steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(d) + z z'`` for ascending different ``d`` and ``z`` without zeros.

    Each root is sought as its distance from the nearer end of its interval, so that no digits are lost.  A step
    replaces the sums left and right of the root by simple fractions with the same value and slope; where
    that leaves the interval, it is halved.
    """
    n, squares = len(d), z * z
    width = np.append(np.diff(d), squares.sum())
    if n == 1:
        return d + squares, np.ones((1, 1))
    rows = np.arange(n)
    gaps = d - d[:, None]                                                  # gaps[i, j] = d[j] - d[i]
    middle = 1 + (squares / (gaps - width[:, None] / 2)).sum(axis=1)
    near = np.where((middle >= 0) | (rows == n - 1), rows, rows + 1)       # the end that the root is closer to
    gaps = d - d[near][:, None]
    low = np.where(near == rows, 0, -width / 2)
    high = np.where(near == rows, np.where(rows == n - 1, width, width / 2), 0)
    root = (low + high) / 2
    a, b = np.minimum(rows, n - 2), np.minimum(rows, n - 2) + 1            # the two poles each step goes by
    left = rows[None, :] <= a[:, None]
    side = np.where(rows < n - 1, 1, -1)                                   # the last root lies beyond both of its poles
    for _ in range(most_steps):
        apart = gaps - root[:, None]
        terms = squares / apart
        slopes = terms / apart
        value = 1 + terms.sum(axis=1)
        done = np.abs(value) <= 4 * n * np.finfo(float).eps * (1 + np.abs(terms).sum(axis=1))
        if done.all():
            break
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        slope_left = np.where(left, slopes, 0).sum(axis=1)
        slope = slopes.sum(axis=1)
        da, db = apart[rows, a], apart[rows, b]
        p = value - da * slope_left - db * (slope - slope_left)
        q = ((da + db) * value - da * db * slope) * side
        r = da * db * value
        under = np.sqrt(np.maximum(q * q - 4 * p * r, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = side * np.where(q <= 0, (q - under) / (2 * p), 2 * r / (q + under))
        new = root + step
        inside = (new > low) & (new < high)
        new = np.where(done, root, np.where(inside, new, (low + high) / 2))
        still = np.abs(new - root) <= 2 * np.finfo(float).eps * np.abs(root)
        root = new
        if still.all():
            break
    apart = gaps - root[:, None]                                           # apart[i, j] = d[j] - value[i]
    # The row for which these values are exact; with it the vectors are orthogonal to working precision.
    between = d - d[:, None]
    between[rows, rows] = 1
    exact = np.exp(np.log(np.abs(apart)).sum(axis=0) - np.log(np.abs(between)).sum(axis=0))
    turn = np.copysign(np.sqrt(exact), z) / apart
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    return d[near] + root, turn.T
