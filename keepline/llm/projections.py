"""Low-dimensional Gaussian (2-stable) random projections, and the chi-square test for terminating a search early.

The ratio of two vectors' squared projected distance to their true squared distance follows a chi-square distribution
with one degree of freedom per projection (Sun, Wang, Qin, Zhang and Lin, 2014).
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Allows for floating-point error in distances between unit vectors, so that tied candidates are not pruned.
ROUNDING_TOLERANCE = 1e-12


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile for ``dof`` degrees of freedom, or infinity for a probability of 1.

    Uses bisection on the series expansion of the incomplete gamma function.
    """
    if probability >= 1:
        return math.inf

    def cdf(value: float) -> float:
        shapes = (dof / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class Projection:
    """A random projection that reduces maximum inner product search to Euclidean nearest neighbour search.

    Candidates are divided by ``max_norm`` and augmented with one coordinate that gives them unit length. Queries are
    normalised and have 0 in that coordinate. Before projection, the squared distance between the two is then
    2 - 2 * inner product / (``max_norm`` * query norm).
    """

    directions: np.ndarray
    max_norm: float
    critical_value: float

    @classmethod
    def draw(
        cls,
        dimensions: int,
        num_projections: int,
        max_norm: float,
        confidence: float,
        seed: int,
    ) -> Self:
        directions = np.random.default_rng(seed).standard_normal(
            (dimensions + 1, num_projections)
        )
        return cls(
            directions, max_norm, chi_square_quantile(confidence, num_projections)
        )

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert the vectors to a zero-padded float64 matrix with one row per vector."""
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros((len(vectors), len(self.directions) - 1))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return matrix

    def of_candidates(self, matrix: np.ndarray) -> np.ndarray:
        scaled = matrix / self.max_norm
        extra_coordinate = np.sqrt(
            np.maximum(1 - np.square(scaled).sum(axis=1, keepdims=True), 0)
        )
        return scaled @ self.directions[:-1] + extra_coordinate * self.directions[-1]

    def of_queries(self, matrix: np.ndarray) -> np.ndarray:
        return (
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        ) @ self.directions[:-1]

    def reach(self, query_norm: float, score: float) -> float:
        """Return the squared projected distance beyond which a candidate is pruned as unlikely to attain ``score``."""
        return self.critical_value * (
            max(2 - 2 * score / (self.max_norm * query_norm), 0) + ROUNDING_TOLERANCE
        )
