from math import inf, nan

import numpy as np
import pytest

from fleetpanel.llm import components, embeddings
from fleetpanel.llm.binary_codes import QuantizedVectors
from fleetpanel.llm.cells import LshBands
from fleetpanel.llm.embeddings import near_duplicate_vectors
from tests.llm.corpus import connected_components

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosines(rng, vectors, cosines):
    """Return random unit vectors with the given cosine similarities to ``vectors``."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - np.square(cosines)) * orthogonal


def test_estimates_are_unbiased_over_rotations():
    rng = np.random.default_rng(0)
    basis_vector = np.eye(24)[:1]
    pair = np.vstack([basis_vector, vectors_at_cosines(rng, basis_vector, 0.6)])
    estimates = [
        QuantizedVectors.of(pair, seed).estimates()[0, 1] for seed in range(600)
    ]
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.01)


def test_bounds_keep_pairs_at_threshold_and_prune_dissimilar_pairs():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.standard_normal((1000, 64)))
    is_candidate = QuantizedVectors.of(
        np.vstack([vectors, vectors_at_cosines(rng, vectors, 0.9)]), 0
    ).could_reach(0.9, 4.0)
    assert is_candidate[:1000, 1000:].diagonal().all()
    assert np.triu(is_candidate, 1).sum() < 1010


def random_unit_vectors(rng, n, mean_cosine):
    bias = np.sqrt(mean_cosine / (1 - mean_cosine))
    return l2_normalize(rng.standard_normal((n, 64)) + bias)


@pytest.mark.parametrize("n_vectors", [2000, 10**6, 10**9])
@pytest.mark.parametrize("mean_cosine", [0, 0.5])
def test_recall_at_threshold_holds_across_table_sizes(n_vectors, mean_cosine):
    rng = np.random.default_rng(2)
    bands = LshBands.plan(
        random_unit_vectors(rng, 2000, mean_cosine), n_vectors / 512, 0.9, 0.999, 0
    )
    vectors = random_unit_vectors(rng, 2000, mean_cosine)
    keys, neighbor_keys = (
        bands.keys(QuantizedVectors.of(x, 0), 64)
        for x in (vectors, vectors_at_cosines(rng, vectors, 0.9))
    )
    assert (keys == neighbor_keys).any(axis=1).mean() > 0.99


@pytest.mark.parametrize("n_vectors", [20_000, 200_000])
def test_correlated_vectors_do_not_skew_lsh_buckets(n_vectors):
    vectors = random_unit_vectors(np.random.default_rng(4), n_vectors, 0.5)
    bands = LshBands.plan(vectors[:4096], n_vectors / 512, 0.9, 0.999, 0)
    keys = np.vstack(
        [
            bands.keys(QuantizedVectors.of(batch, 0), 64)
            for batch in np.split(vectors, 20)
        ]
    )
    bucket_sizes = np.concatenate([*map(np.bincount, keys.T)])
    assert bucket_sizes.max() <= embeddings.TILE_ROWS and bands.n_bands <= 30


@pytest.mark.parametrize(("cell_rows", "recall"), [(512, 0.999), (30, 0.99999)])
def test_near_duplicates_match_brute_force_with_skewed_buckets(
    spark, monkeypatch, cell_rows, recall
):
    monkeypatch.setattr(embeddings, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(embeddings, "TILE_ROWS", 60)
    monkeypatch.setattr(components, "CROWD_BYTES", 5000)
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.standard_normal((200, 48)))
    vectors = np.vstack(
        [
            base,
            3 * vectors_at_cosines(rng, base[:60], rng.uniform(0.87, 0.99, (60, 1))),
            vectors_at_cosines(rng, base[[70] * 150], rng.uniform(0.97, 1, (150, 1))),
            base[[0] * 50 + [70] * 5],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    roots = connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    expected = [
        (i, n - 1, roots[i], roots[i] == i) for i, n in zip(ids, adjacency.sum(axis=1))
    ]
    vectors_df = spark.createDataFrame(zip(ids, vectors.tolist()), VECTOR_SCHEMA)
    result_df = near_duplicate_vectors(vectors_df, recall=recall)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [
        (23, [-1.0]),
        (23, [-1.0]),
        (None, [-1.0]),
        (30, [1.0] * 700),
        (31, [2.0] * 700),
    ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS vector"
    )
    assert sorted(map(tuple, near_duplicate_vectors(vectors_df).collect())) == [
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        *[(23, 1, 23, True)] * 2,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], VECTOR_SCHEMA)).count() == 0
