"""Locality-sensitive hashing of unit vectors by quantised Gaussian projections.

Implements the p-stable LSH scheme of Datar, Immorlica, Indyk and Mirrokni (2004). Vectors and
directions are rounded to a fixed-point grid on which their products are exact, so bucket
assignments are deterministic across machines and independent of batching.
"""

import math
from dataclasses import dataclass, field

import numpy as np

SKETCH_BITS = 128

_WIDTH_PER_DISTANCE = 4
_RANDOM_COLLISIONS = 64
_GRID_SCALE = 2.0**16


@dataclass(frozen=True)
class StableHashing:
    """LSH tables that bucket vectors by quantising random projections in steps of ``width``."""

    width: float
    projections: int
    tables: int
    max_sketch_distance: int
    seed: int
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def planned(
        cls, num_vectors: int, cosine: float, recall: float, seed: int
    ) -> "StableHashing":
        """Choose parameters that achieve ``recall`` for pairs with similarity exactly ``cosine``.

        The guarantee holds for any number of vectors. Larger datasets get finer buckets, limiting
        each vector to a few dozen random collisions per table, and more tables to preserve recall.
        """
        distance = max(math.sqrt(2 - 2 * cosine), 0.01)
        width = _WIDTH_PER_DISTANCE * distance
        p_near, p_random = (
            _collision_probability(width / d) for d in (distance, math.sqrt(2))
        )
        projections = max(
            math.ceil(math.log(_RANDOM_COLLISIONS / max(num_vectors, 1), p_random)), 1
        )
        tables = math.ceil(math.log(1 - recall, 1 - p_near**projections))
        # Allow six standard deviations above the expected Hamming distance of such a pair.
        hamming_mean = SKETCH_BITS * math.acos(cosine) / math.pi
        hamming_std = math.sqrt(hamming_mean * (1 - hamming_mean / SKETCH_BITS))
        return cls(
            width,
            projections,
            tables,
            math.ceil(hamming_mean + 6 * hamming_std) + 1,
            seed,
        )

    def buckets(self, vectors: np.ndarray, tables: slice = slice(None)) -> np.ndarray:
        """Return the bucket ID of each vector in each selected hash table."""
        directions, offsets, multipliers, _ = self._draw(vectors.shape[1])
        projected = (
            _normalize_and_quantize(vectors)
            @ directions[tables].reshape(-1, vectors.shape[1]).T
        )
        cells = (
            projected.reshape(len(vectors), -1, self.projections) / self.width
            + offsets[tables]
        )
        return np.einsum(
            "vtp,tp->vt", np.floor(cells).astype(np.int64), multipliers[tables]
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return SimHash sketches from independent projections, as two 64-bit words per vector."""
        signs = (
            _normalize_and_quantize(vectors) @ self._draw(vectors.shape[1])[-1].T > 0
        )
        return np.packbits(signs, axis=1).view(np.int64)

    def _draw(self, dimension: int) -> tuple[np.ndarray, ...]:
        if dimension not in self._drawn:
            rng = np.random.default_rng([self.seed, dimension])
            shape = self.tables, self.projections
            self._drawn.clear()
            self._drawn[dimension] = (
                np.rint(rng.normal(size=(*shape, dimension)) * _GRID_SCALE)
                / _GRID_SCALE,
                # Add integer offsets so that cell indices differ between tables.
                rng.random(shape) + rng.integers(1, 1000, shape),
                rng.integers(0, 1 << 63, shape),
                np.rint(rng.normal(size=(SKETCH_BITS, dimension)) * _GRID_SCALE)
                / _GRID_SCALE,
            )
        return self._drawn[dimension]


def _normalize_and_quantize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return np.rint(vectors / norms * _GRID_SCALE) / _GRID_SCALE


def _collision_probability(ratio: float) -> float:
    """Return the collision probability for one projection; ``ratio`` is cell width / distance."""
    correction = math.sqrt(2 / math.pi) / ratio * -math.expm1(-ratio * ratio / 2)
    return math.erf(ratio / math.sqrt(2)) - correction
