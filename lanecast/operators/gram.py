"""Least squares with a penalty, solved from one distributed matrix of products.

The products of all pairs of inputs, summed over the rows, hold everything a linear fit needs. They
take one pass, whatever the number of penalties or selections of inputs that are then tried.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.operators.blocks import map_matrices, packed


@dataclass
class LinearFit:
    """A linear function of standardised inputs. A robust fit also has the scale of its errors."""

    coefficients: list[float]
    intercept: float
    scale: float = 1.0


@dataclass
class Products:
    """Sums of products between the inputs, the target and a constant one."""

    features: list[str]
    sums: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, features: list[str], target: str) -> Products:
        """One pass over rows whose inputs are about centred; missing inputs count as zero."""
        blocks = packed(rows, [F.col(n) for n in [*features, target]])
        return cls.of_blocks(blocks, features, [0.0] * len(features))

    @classmethod
    def of_blocks(cls, blocks: DataFrame, features: list[str], centres: list[float]) -> Products:
        """One pass over packed inputs, followed by the target. Inputs count less their centre, missing ones as zero."""
        size = len(features) + 2
        middle = np.array([*centres, 0.0])[:, None]

        def multiply(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((size, size))
            for matrix in matrices:
                if np.isnan(matrix[-1]).any():
                    raise ValueError("the target of a fit is missing")
                x = matrix - middle
                x[np.isnan(x)] = 0.0
                x = np.vstack([x, np.ones(x.shape[1])])
                sums += x @ x.T
            yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], names=["sums"])

        # A few kilobytes per task.
        parts = map_matrices(blocks, multiply, "sums binary").toArrow().column(0)
        total = sum((np.frombuffer(p.as_py()).reshape(size, size) for p in parts), np.zeros((size, size)))
        return cls(list(features), total)

    def standardised(self) -> tuple[Products, list[float], list[float]]:
        """The products of the inputs less their mean, over their population deviation; then means and deviations.

        Inputs that don't vary are only centred: their deviation counts as one.
        """
        n, k = self.sums[-1, -1], len(self.features)
        if not n:
            return self, [0.0] * k, [1.0] * k
        means = self.sums[:k, -1] / n
        variances = np.diag(self.sums)[:k] / n - means**2
        deviations = np.sqrt(np.where(variances > 0, variances, 1.0))
        change = np.diag([*(1 / deviations), 1.0, 1.0])
        change[:k, -1] = -means / deviations
        return Products(self.features, change @ self.sums @ change.T), means.tolist(), deviations.tolist()

    def ridge(self, features: list[str], alpha: float) -> LinearFit:
        """Minimises the sum of squared errors plus `alpha` times the squared weights, the intercept not among them.

        Directions in which the chosen inputs don't vary, but for rounding, get no weight. Without rows all is 0.
        """
        at = [self.features.index(name) for name in features]
        n = self.sums[-1, -1]
        if not n:
            return LinearFit([0.0] * len(at), 0.0)
        means, target_mean = self.sums[at, -1] / n, self.sums[-2, -1] / n
        spread = self.sums[np.ix_(at, at)] - n * np.outer(means, means)
        along = self.sums[at, -2] - n * means * target_mean
        values, vectors = np.linalg.eigh(spread)
        varies = values > max(values.max(initial=0.0), n) * len(at) * np.finfo(float).eps
        shares = np.where(varies, vectors.T @ along / np.where(varies, values + alpha, 1.0), 0.0)
        weights = vectors @ shares
        return LinearFit(weights.tolist(), float(target_mean - means @ weights))
