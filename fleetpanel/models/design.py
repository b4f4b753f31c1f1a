"""A factorized design matrix that computes regression sums without materializing every example.

Each target day is paired with the 20 preceding forecast origins. Most features depend only on the
day or only on the origin, and are stored once. Pair weights are pre-aggregated, so summing products
over all pairs costs little more than summing over the days.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from fleetpanel.operators.moments import as_matrix, as_vector

# Sized so that a batch's features fit in one CPU core's cache.
_EXAMPLES_PER_BATCH = 1024


@dataclass(frozen=True)
class DesignMatrix:
    """A design matrix with one example per (label, link), where ``links`` indexes into ``states``.

    The features of label i and link j are ``own[i]``, ``states[links[i, j]]`` and ``paired[i, j]``,
    in that order. Weights and residuals have the shape of ``links``. Multiple coefficient vectors
    or weight sets may be stacked along a leading axis, which is preserved in the results.
    """

    labels: np.ndarray
    own: np.ndarray
    states: np.ndarray
    links: np.ndarray
    paired: np.ndarray
    is_validation: bool

    @property
    def share(self) -> float:
        """The per-example training weight. Weights sum to 1 per label, or 0 for validation data."""
        return 0.0 if self.is_validation else 1 / self.links.shape[1]

    @cached_property
    def shares(self) -> np.ndarray:
        return np.full(self.links.shape, self.share)

    @cached_property
    def _pair_lines(self) -> np.ndarray:
        """The paired features as a matrix with one row per feature and one column per example."""
        return np.moveaxis(self.paired, 2, 0).reshape(
            self.paired.shape[2], self.links.size
        )

    def _by_block(self, values: np.ndarray) -> list[np.ndarray]:
        own_end = self.own.shape[1]
        state_end = self.own.shape[1] + self.states.shape[1]
        return [
            values[..., :own_end],
            values[..., own_end:state_end],
            values[..., state_end:],
        ]

    def mapped(
        self, func: Callable[..., np.ndarray], *feature_args: np.ndarray
    ) -> DesignMatrix:
        """Return a copy with ``func`` applied to each feature block and its ``feature_args``."""
        blocks = self.own, self.states, self.paired
        own, states, paired = map(func, blocks, *map(self._by_block, feature_args))
        return replace(self, own=own, states=states, paired=paired)

    def standardized(
        self, means: np.ndarray, inverse_scales: np.ndarray
    ) -> DesignMatrix:
        """Standardize features, mean-impute missing values and prepend an intercept column."""

        def standardize(
            x: np.ndarray, mean: np.ndarray, inverse_scale: np.ndarray
        ) -> np.ndarray:
            z = x - mean
            z *= inverse_scale
            np.copyto(z, 0.0, where=np.isnan(x))
            return z

        design = self.mapped(standardize, means, inverse_scales)
        return replace(design, own=np.vstack([np.ones(len(self.own)), design.own.T]).T)

    def errors(self, coefficients: np.ndarray) -> np.ndarray:
        own_coefs, state_coefs, paired_coefs = self._by_block(coefficients)
        residuals = (-state_coefs @ self.states.T).take(self.links, axis=-1)
        residuals -= (paired_coefs @ self._pair_lines).reshape(residuals.shape)
        residuals += (self.labels - own_coefs @ self.own.T)[..., None]
        return residuals

    def _totals(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-label, per-state and per-example totals for each weight set."""
        weight_sets = weights if weights.ndim == 3 else weights[None]
        flat_weights = weight_sets.reshape(len(weight_sets), self.links.size)
        links = self.links.ravel()
        per_state = np.array(
            [np.bincount(links, row, len(self.states)) for row in flat_weights]
        )
        return weight_sets @ np.ones(self.links.shape[1]), per_state, flat_weights

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        sums = map(
            np.matmul,
            self._totals(weights),
            (self.own, self.states, self._pair_lines.T),
        )
        return np.hstack([*sums]).reshape(*weights.shape[:-2], -1)

    def _linked_sums(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate the weighted state and paired features.

        Returns their per-label sums and their cross products with each paired feature. Features
        are materialized in small batches of labels and reused across all weight sets.
        """
        states = np.ascontiguousarray(self.states)
        paired = self._pair_lines
        n_sets, (n_labels, n_links), n_states = (
            len(weights),
            self.links.shape,
            states.shape[1],
        )
        per_label = np.empty((n_labels, n_sets, n_states + len(paired)))
        products = np.zeros((n_sets * len(paired), per_label.shape[2]))
        for start in range(
            0, n_labels, batch_size := _EXAMPLES_PER_BATCH // n_links + 1
        ):
            label_slice = slice(start, start + batch_size)
            example_slice = slice(start * n_links, (start + batch_size) * n_links)
            batch_states = states.take(self.links[label_slice], axis=0)
            batch_weights = weights[:, example_slice]
            label_weights = batch_weights.reshape(n_sets, -1, n_links).swapaxes(0, 1)
            per_label[label_slice, :, :n_states] = label_weights @ batch_states
            per_label[label_slice, :, n_states:] = (
                label_weights @ self.paired[label_slice]
            )
            weighted = (batch_weights[:, None] * paired[:, example_slice]).reshape(
                len(products), batch_weights.shape[1]
            )
            products[:, :n_states] += weighted @ batch_states.reshape(
                batch_weights.shape[1], n_states
            )
            products[:, n_states:] += weighted @ paired[:, example_slice].T
        return per_label.swapaxes(0, 1), products.reshape(
            n_sets, len(paired), per_label.shape[2]
        )

    def weighted_gram(self, weights: np.ndarray) -> np.ndarray:
        per_label, per_state, per_example = self._totals(weights)
        linked_sums, products = self._linked_sums(per_example)
        own_end = self.own.shape[1]
        state_end = self.own.shape[1] + self.states.shape[1]
        n_features = state_end + self.paired.shape[2]
        gram = np.empty((len(per_label), n_features, n_features))
        gram[:, :own_end, :own_end] = self.own.T * per_label[:, None] @ self.own
        gram[:, own_end:state_end, own_end:state_end] = (
            self.states.T * per_state[:, None] @ self.states
        )
        gram[:, :own_end, own_end:], gram[:, state_end:, own_end:] = (
            self.own.T @ linked_sums,
            products,
        )
        gram[:, own_end:, :own_end], gram[:, own_end:, state_end:] = (
            gram[:, :own_end, own_end:].mT,
            products.mT,
        )
        return gram.reshape(*weights.shape[:-2], n_features, n_features)


def plain_rows(batch: pa.RecordBatch) -> Iterator[DesignMatrix]:
    """Yield training and validation design matrices with one example per input row.

    The batch must have ``features``, ``label`` and ``is_validation`` columns.
    """
    features = as_matrix(batch["features"])
    labels = as_vector(batch["label"])
    for is_validation in (False, True):
        indices = np.flatnonzero(as_vector(batch["is_validation"]) == is_validation)
        links = np.zeros((len(indices), 1), int)
        paired = np.zeros((len(indices), 1, 0))
        yield DesignMatrix(
            labels[indices],
            features[indices],
            np.zeros((1, 0)),
            links,
            paired,
            is_validation,
        )
