"""Binary quantization of unit vectors, with an unbiased estimator of cosine similarity.

This follows Gao and Long, "RaBitQ" (2024). Each vector is randomly rotated and encoded as its sign
bits. Its correction factor is the cosine similarity between the rotated vector and its code. The
dot product of a code with another vector, divided by that factor, is an unbiased estimate of the
two vectors' cosine similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def random_rotation(n_dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random rotation, with output dimensions padded to a multiple of 64."""
    n_bits = -(-n_dimensions // 64) * 64
    q, r = np.linalg.qr(
        np.random.default_rng([seed, 0]).standard_normal((n_bits, n_dimensions))
    )
    return (q * np.sign(np.diag(r))).T


class QuantizedVectors(NamedTuple):
    """Packed sign bits, correction factor and int8 query representation of each vector.

    ``levels`` times ``steps`` reconstructs the rotated vector, up to a known residual.
    The levels use stochastic rounding, which keeps the estimates unbiased.
    """

    signs: np.ndarray
    levels: np.ndarray
    factors: np.ndarray
    steps: np.ndarray
    residuals: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray, seed: int) -> QuantizedVectors:
        rotated = unit_vectors @ random_rotation(unit_vectors.shape[1], seed)
        n_bits = rotated.shape[1]
        steps = np.abs(rotated).max(axis=1) / 126
        dither = np.random.default_rng([seed, 1]).random(n_bits)
        levels = np.floor(rotated / steps[:, None] + dither)
        factors = np.abs(rotated).sum(axis=1) / np.sqrt(n_bits)
        residuals = np.linalg.norm(rotated - levels * steps[:, None], axis=1)
        scalars = (values.astype(np.float32) for values in (factors, steps, residuals))
        return cls(np.packbits(rotated > 0, axis=1), levels.astype(np.int8), *scalars)

    def estimates(self) -> np.ndarray:
        """Estimate pairwise cosine similarities from each row's code and each column's levels."""
        signs = np.unpackbits(self.signs, axis=1).astype(np.float32) * 2 - 1
        signs /= self.factors[:, None] * signs.shape[1] ** 0.5
        return signs @ (self.levels * self.steps[:, None]).T

    def could_reach(self, threshold: float, z_score: float) -> np.ndarray:
        """Flag pairs whose upper confidence bound is at least ``threshold`` in both directions.

        The estimation error depends on the components of the code and of the query vector that are
        orthogonal to the encoded vector. The latter shrinks as the vectors become more similar.
        """
        orthogonal_norms = np.sqrt(np.maximum(1 - self.factors**2, 0))
        std_errors = (
            orthogonal_norms * ((1 - threshold**2) / (self.levels.shape[1] - 1)) ** 0.5
        )
        margins = (z_score * std_errors + self.residuals.max()) / self.factors
        is_candidate = self.estimates() >= (threshold - margins)[:, None]
        return is_candidate & is_candidate.T
