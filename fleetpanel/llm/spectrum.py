"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Adding ``z z'`` to a diagonal matrix moves its eigenvalues ``d`` to the roots of the secular
equation ``1 + sum(z**2 / (d - x)) = 0`` (Bunch, Nielsen and Sorensen, 1978). The eigenvectors
are computed from the roots in a way that preserves orthogonality (Gu and Eisenstat, 1994).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fleetpanel.llm import ragged

_ROUNDING_TOLERANCE = 8 * np.finfo(float).eps
_MAX_ITERATIONS = 100


def _secular_distances(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``poles - root`` with one row per root, given ascending poles and positive weights.

    Each root lies between consecutive poles and is computed as a shift from the nearer one, which
    keeps even the smallest distance accurate. Each iteration approximates the terms on each side
    by a single pole and solves the resulting quadratic, falling back to bisection if the step
    leaves the root's bracket.
    """
    gaps = np.append(np.diff(poles), 2 * weights.sum())
    is_below = np.tri(len(poles), dtype=bool)
    use_upper_pole = (
        1 + (weights / (poles - poles[:, None] - gaps[:, None] / 2)).sum(axis=1) < 0
    )
    use_upper_pole[-1] = False
    shifted_poles = poles - poles[np.arange(len(poles)) + use_upper_pole, None]
    left = -gaps * use_upper_pole
    right = gaps * ~use_upper_pole
    low, high, shift = left, right, (left + right) / 2
    for _ in range(_MAX_ITERATIONS):
        distances = shifted_poles - shift[:, None]
        terms = weights / distances
        residual = 1 + terms.sum(axis=1)
        is_unconverged = np.abs(residual) > _ROUNDING_TOLERANCE * (
            1 + np.abs(terms).sum(axis=1)
        )
        if not is_unconverged.any():
            break
        low = np.where(residual < 0, shift, low)
        high = np.where(residual > 0, shift, high)
        slopes = terms / distances
        below = (slopes * is_below).sum(axis=1)
        above = (slopes * ~is_below).sum(axis=1)
        quadratic = residual - (left - shift) * below - (right - shift) * above
        below = below * (left - shift) ** 2
        above = above * (right - shift) ** 2
        linear = quadratic * (left + right) + below + above
        constant = below * right + above * left
        sqrt_discriminant = np.sqrt(np.abs(linear**2 - 4 * quadratic * constant))
        with np.errstate(divide="ignore", invalid="ignore"):
            solutions = 2 * constant / (linear + sqrt_discriminant), (
                linear - sqrt_discriminant
            ) / (2 * quadratic)
        estimate = np.where(linear > 0, *solutions)
        estimate = np.where(
            (low < estimate) & (estimate < high), estimate, (low + high) / 2
        )
        shift = np.where(is_unconverged, estimate, shift)
    return distances


def _deflate(values: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Return the indices of eigenpairs the update changes. Modifies ``vectors`` and ``z`` in place.

    The basis for a repeated eigenvalue is arbitrary, so a Householder reflection is applied to
    leave only its last eigenvector affected by the update.
    """
    z_norm = np.linalg.norm(z)
    tolerance = _ROUNDING_TOLERANCE * max(values[-1], z_norm**2)
    active = np.flatnonzero(np.abs(z) * z_norm > tolerance)
    for first, last in zip(
        *ragged.find_true_runs(np.diff(values[active]) <= tolerance, [])
    ):
        group = active[first : last + 1]
        reflector = z[group]
        signed_norm = np.copysign(np.linalg.norm(z[group]), z[group[-1]])
        reflector[-1] += signed_norm
        reflector /= np.linalg.norm(reflector)
        vectors[:, group] -= 2 * np.outer(vectors[:, group] @ reflector, reflector)
        z[group[:-1]], z[group[-1]] = 0, -signed_norm
    return active[z[active] != 0]


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, direction: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add ``direction``'s outer product; return ascending eigenvalues and column eigenvectors."""
    values, vectors, z = values.copy(), vectors.copy(), direction @ vectors
    active = _deflate(values, vectors, z)
    if len(active):
        poles, z = values[active], z[active]
        distances = _secular_distances(poles, z**2)
        # The computed roots are exact for a slightly perturbed z, so use that z instead.
        spacings = poles - poles[:, None] + np.eye(len(poles))
        z = np.copysign(np.sqrt(np.abs(distances / spacings).prod(axis=0)), z)
        rotation = z / distances
        rotation /= np.linalg.norm(rotation, axis=1, keepdims=True)
        values[active] = poles - distances.diagonal()
        vectors[:, active] = vectors[:, active] @ rotation.T
    order = values.argsort(kind="stable")
    return values[order], vectors[:, order]


class Spectrum(NamedTuple):
    """The count and sum of a set of vectors, and the eigenpairs of their centred scatter matrix."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, n_dimensions: int) -> Spectrum:
        return cls(
            0, np.zeros(n_dimensions), np.zeros(n_dimensions), np.eye(n_dimensions)
        )

    def _joined(self, n: int, total: np.ndarray, directions: np.ndarray) -> Spectrum:
        """Merge a batch whose scatter matrix is the sum of the outer products of ``directions``.

        An extra rank-one update corrects for the difference between the two means.
        """
        values, vectors = self.values, self.vectors
        mean_correction = (total / n - self.total / max(self.n, 1)) * (
            self.n * n / (self.n + n)
        ) ** 0.5
        for direction in (*directions, mean_correction):
            values, vectors = rank_one_update(values, vectors, direction)
        return Spectrum(self.n + n, self.total + total, values, vectors)

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        """Return the spectrum updated with ``rows``.

        The QR factor R of the centred rows has the same scatter, in at most one row per dimension.
        """
        centred = rows - rows[0]
        centred -= centred.mean(axis=0)
        return self._joined(
            len(rows), rows.sum(axis=0), np.linalg.qr(centred, mode="r")
        )

    def merged(self, other: Spectrum) -> Spectrum:
        return self._joined(
            other.n, other.total, (other.vectors * np.sqrt(other.values)).T
        )
