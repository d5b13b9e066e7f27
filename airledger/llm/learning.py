"""Small linear models fitted on a bounded sample of labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, at_most: tuple[int, int]
) -> DataFrame:
    """Texts of labelled documents, at most ``at_most[c]`` of each class c (label 0 and 1).

    Documents are taken in order of a hash of their id, so reruns agree. Rows
    without a label or a text are left out. Returns (doc_id, label, text).
    """
    known = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label"))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    parts = [known.filter(F.col("label") == c).orderBy(*order).limit(at_most[c]) for c in (0, 1)]
    chosen = F.broadcast(parts[0].unionByName(parts[1]).dropDuplicates(["doc_id"]))
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull())
    return texts.join(chosen, "doc_id").select("doc_id", "label", "text")


@dataclass
class Rows:
    """Sparse feature rows: row i holds ``index[starts[i]:starts[i + 1]]`` with ``value``."""

    index: np.ndarray
    value: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def dot(self, weights: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.index) + 1)
        np.cumsum(weights[self.index] * self.value, out=total[1:])
        return np.diff(total[self.starts])

    def transposed_dot(self, row_values: np.ndarray, size: int) -> np.ndarray:
        spread = np.repeat(row_values, np.diff(self.starts))
        return np.bincount(self.index, weights=spread * self.value, minlength=size)

    def take(self, keep: np.ndarray) -> "Rows":
        chosen = np.repeat(keep, np.diff(self.starts))
        lengths = np.diff(self.starts)[keep]
        return Rows(self.index[chosen], self.value[chosen], np.concatenate([[0], np.cumsum(lengths)]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(
    rows: Rows, target: np.ndarray, size: int, steps: int = 120, rate: float = 0.5, l2: float = 1e-6
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression, fitted by full-batch adaptive gradient steps.

    Both classes weigh the same, however many rows each has.
    """
    weights, bias = np.zeros(size), 0.0
    seen, bias_seen = np.full(size, 1e-12), 1e-12
    share = np.where(target > 0, 0.5 / max(target.sum(), 1), 0.5 / max((1 - target).sum(), 1))
    for _ in range(steps):
        error = (sigmoid(rows.dot(weights) + bias) - target) * share
        gradient = rows.transposed_dot(error, size) + l2 * weights
        seen += gradient**2
        bias_seen += error.sum() ** 2
        weights -= rate * gradient / np.sqrt(seen)
        bias -= rate * error.sum() / np.sqrt(bias_seen)
    return weights, bias


def fit_calibration(scores: np.ndarray, target: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities (Newton steps, smoothed targets)."""
    good, bad = target.sum(), len(target) - target.sum()
    aim = np.where(target > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([scores, np.ones_like(scores)], axis=1)
    line = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ line)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        line -= np.linalg.solve(curve, x.T @ (p - aim) + 1e-4 * line)
    return float(line[0]), float(line[1])
