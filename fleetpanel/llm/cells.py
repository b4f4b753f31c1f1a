"""Locality-sensitive hashing (LSH) of unit vectors, tuned on a bounded sample.

A vector's bucket is the index of its nearest random direction (Terasawa and Tanaka, 2007). Each
band uses independent directions, giving a similar pair another chance to collide. Embeddings often
share a common direction, which would skew bucket sizes, so vectors are centred before hashing.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil, log

import numpy as np

from fleetpanel.llm.binary_codes import QuantizedVectors

# Above this many buckets, the key combines the nearest direction from each of several sets.
_MAX_DIRECTIONS = 1024

# Coordinates are rounded to integers at this scale, and direction components are +1 or -1. This
# makes dot products exact, so bucket keys are deterministic across machines and batches.
_SCALE = 4096

_COSINE_GRID = 1 - np.linspace(1, 0, 17) ** 2


def _collision_probabilities(n_directions: int) -> np.ndarray:
    """Estimate the probability of sharing a nearest direction at each cosine in `_COSINE_GRID`."""
    base, noise = np.random.default_rng(0).standard_normal(
        (2, 4000, n_directions), np.float32
    )
    correlated = (
        cosine * base + (1 - cosine**2) ** 0.5 * noise
        for cosine in _COSINE_GRID.tolist()
    )
    probabilities = [
        np.mean(other.argmax(axis=1) == base.argmax(axis=1)) for other in correlated
    ]
    return np.maximum(probabilities, 1 / n_directions)


@dataclass(frozen=True)
class LshBands:
    """LSH parameters for one run. Only vectors of ``n_dimensions`` use ``centre``; others use 0."""

    n_bands: int = 1
    n_sets: int = 0
    n_directions: int = 1
    n_dimensions: int = 0
    centre: np.ndarray | float = 0.0
    seed: int = 0

    @classmethod
    def plan(
        cls,
        sample: np.ndarray,
        n_buckets: float,
        threshold: float,
        recall: float,
        seed: int,
    ) -> LshBands:
        """Plan bands of ``n_buckets`` where pairs at ``threshold`` collide with probability ``recall``.

        Centring closer to the ``sample`` mean reduces bucket skew, but lowers the similarity of
        close pairs, which requires more bands. The chosen centre gives the fewest candidate pairs.
        """
        n_sets = ceil(log(n_buckets, _MAX_DIRECTIONS))
        base_plan = cls(
            8, n_sets, ceil(n_buckets ** (1 / n_sets)), sample.shape[1], seed=seed
        )
        codes = QuantizedVectors.of(sample, seed)
        collision_probs = _collision_probabilities(base_plan.n_directions) ** n_sets
        rotated = codes.levels * codes.steps[:, None]

        def evaluate_centre(mean_fraction: float) -> tuple[float, LshBands]:
            centred_plan = replace(
                base_plan, centre=mean_fraction * rotated.mean(axis=0)
            )
            squared_norms = (
                np.square(rotated - centred_plan.centre).sum(axis=1).clip(1e-9, 1)
            )
            miss_probs = 1 - np.interp(
                1 - (1 - threshold) / squared_norms, _COSINE_GRID, collision_probs
            ).clip(0, 0.99)
            n_bands = 1
            while np.mean(miss_probs**n_bands) > 1 - recall:
                n_bands = ceil(1.05 * n_bands)
            bucket_sizes = map(
                np.bincount,
                replace(centred_plan, n_sets=1).keys(codes, sample.shape[1]).T,
            )
            collision_rate = (
                np.mean([sizes @ (sizes - 1) for sizes in bucket_sizes])
                / len(sample) ** 2
            )
            return n_bands * max(collision_rate**n_sets, 1 / n_buckets), replace(
                centred_plan, n_bands=n_bands
            )

        return min(
            map(evaluate_centre, (0, 0.5, 0.7, 0.85, 1)),
            key=lambda candidate: candidate[0],
        )[1]

    def keys(
        self, codes: QuantizedVectors, n_dimensions: int, n_bands: int | None = None
    ) -> np.ndarray:
        """Return each vector's bucket key for every band, or for the first ``n_bands``."""
        centre = self.centre if n_dimensions == self.n_dimensions else 0.0
        points = np.rint(
            _SCALE * (codes.levels * codes.steps[:, None] - centre)
        ).astype(np.float32)
        keys = np.zeros(
            (len(points), self.n_bands if n_bands is None else n_bands), np.int64
        )
        rng = np.random.default_rng([self.seed, 2])
        for band in np.arange(keys.shape[1]).repeat(self.n_sets if len(points) else 0):
            signs = rng.integers(
                2, size=(points.shape[1], self.n_directions), dtype=bool
            )
            directions = signs * np.float32(2) - 1
            keys[:, band] = keys[:, band] * self.n_directions + (
                points @ directions
            ).argmax(axis=1)
        return keys
