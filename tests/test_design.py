import numpy as np
import pyarrow as pa
import pytest

from fleetpanel.models.design import DesignMatrix
from fleetpanel.operators.moments import compress_matrix, decompressed


@pytest.mark.parametrize("n_labels", [0, 1, 130])
def test_batched_operations_match_dense_design_matrix(n_labels):
    rng = np.random.default_rng(0)
    shape = (n_labels, 20)
    labels = rng.random(n_labels)
    label_features = rng.random((n_labels, 3))
    states = rng.random((50, 4))
    state_idx = rng.integers(50, size=shape)
    pair_features = rng.random((*shape, 2))
    design = DesignMatrix(
        labels, label_features, states, state_idx, pair_features, False
    )
    x = np.concatenate(
        [label_features[:, None].repeat(20, 1), states[state_idx], pair_features], 2
    )
    coefs = rng.random((5, 9))
    weights = rng.random((5, *shape))

    assert np.allclose(
        design.errors(coefs), labels[:, None] - np.einsum("qa,nla->qnl", coefs, x)
    )
    assert np.allclose(
        design.weighted_sum(weights), np.einsum("qnl,nla->qa", weights, x)
    )
    assert np.allclose(
        design.weighted_gram(weights), np.einsum("qnl,nla,nlb->qab", weights, x, x)
    )


def test_matrix_compression_reduces_size_and_is_lossless():
    matrix = np.tile([np.nan, 0.1, -np.inf, 1e300], (700, 1))
    matrix[5] = np.arange(4) / 3
    compressed = compress_matrix(matrix)
    assert len(compressed) < matrix.nbytes / 20
    np.testing.assert_array_equal(decompressed(pa.array([b"x", compressed])[1]), matrix)
