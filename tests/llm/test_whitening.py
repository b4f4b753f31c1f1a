from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpanel.llm import whitening
from fleetpanel.llm.spectrum import Spectrum, rank_one_update
from fleetpanel.llm.whitening import Whitening, compute_spectrum

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_whitening(vectors, n_components):
    """Return the PCA-whitened components (up to sign) and their explained variance ratios."""
    centred = vectors - vectors.mean(axis=0)
    eigvals, eigvecs = np.linalg.eigh(centred.T @ centred / len(vectors))
    top_idx = np.argsort(-eigvals)[:n_components]
    return (
        centred @ eigvecs[:, top_idx] / np.sqrt(eigvals[top_idx]),
        eigvals[top_idx] / eigvals.sum(),
    )


def assert_equal_up_to_signs(actual, expected, tolerance=1e-8):
    assert (
        np.abs(actual * np.sign((actual * expected).sum(axis=0)) - expected).max()
        < tolerance
    )


def transform_vectors(model, df):
    rows = df.select("vec_id", model.transform(F.col("embedding"))).collect()
    return [vector for _, vector in sorted(rows)]


def test_rank_one_update_is_exact_for_repeated_or_close_eigenvalues_and_tiny_entries():
    rng = np.random.default_rng(0)
    for _ in range(400):
        n = rng.integers(1, 25)
        eigvals = np.cumsum(
            rng.choice([0, 1e-17, 1e-14, 1e-9, 1, 50], n) * rng.random(n)
        )
        eigvecs = np.linalg.qr(rng.standard_normal((n, n)))[0]
        direction = eigvecs @ (
            rng.choice([0, 1e-18, 1e-13, 1e-6, 1], n) * rng.standard_normal(n)
        )
        direction *= 10.0 ** rng.integers(-4, 5)
        expected = eigvecs * eigvals @ eigvecs.T + np.outer(direction, direction)
        eigvals, eigvecs = rank_one_update(eigvals, eigvecs, direction)
        assert (
            np.abs(eigvecs * eigvals @ eigvecs.T - expected).max()
            <= 1e-13 * eigvals[-1]
        )
        assert np.abs(eigvecs.T @ eigvecs - np.eye(n)).max() < 1e-13
        assert (np.diff(eigvals) >= 0).all()


def test_spectrum_is_independent_of_batch_size():
    rows = np.random.default_rng(1).standard_normal((300, 9)) * np.arange(9) + 1e5
    for n_batches in (1, 7, 300):
        spectrum = Spectrum.empty(9)
        for batch in np.array_split(rows, n_batches):
            spectrum = spectrum.with_rows(batch)
        scatter = spectrum.vectors * spectrum.values @ spectrum.vectors.T
        assert scatter / 300 == pytest.approx(np.cov(rows.T, ddof=0), abs=1e-9)


def test_merging_partitions_with_different_means_matches_full_decomposition(
    spark, monkeypatch, out
):
    monkeypatch.setattr(whitening, "FAN_IN", 3)
    rng = np.random.default_rng(2)
    mixing = (
        np.linalg.qr(rng.standard_normal((30, 30)))[0]
        * np.geomspace(1e3, 1e-2, 30)[:, None]
    )
    vectors = rng.standard_normal((2000, 30)) @ mixing + 1e6
    vectors = vectors[vectors[:, 0].argsort()]
    df = spark.createDataFrame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    df = df.repartitionByRange(11, "vec_id")
    variances = np.linalg.eigvalsh(np.cov(vectors.T, ddof=0))
    unrefined_spectrum = compute_spectrum(df.select("embedding"), 30)
    assert unrefined_spectrum.values / 2000 == pytest.approx(
        variances, rel=1e-9, abs=1e-8
    )

    Whitening.fit(df, 8).save(spark, out)
    model, (expected, variance_ratios) = Whitening.load(
        spark, out
    ), reference_whitening(vectors, 8)
    assert_equal_up_to_signs(np.array(transform_vectors(model, df)), expected)
    assert model.explained == pytest.approx(variance_ratios, rel=1e-10)
    whitened_df = df.withColumn("whitened", model.transform(F.col("embedding")))
    assert (
        model.identity_error(whitened_df)
        < 1e-10
        < 0.1
        < model.identity_error(whitened_df.limit(50))
    )


def test_ignores_invalid_vectors_and_whitens_equal_variance_components(spark):
    valid = [[1.0, 0, 5], [-1.0, 0, 5], [0.0, 1, 5], [0.0, -1, 5]] * 2
    invalid = [
        None,
        [],
        [1.0, None, 2.0],
        [nan, 1.0, 2.0],
        [1.0, -inf, 2.0],
        [1.0] * 50_000,
        [1.0],
    ]
    df = spark.createDataFrame(
        enumerate([[*map(float, v)] for v in valid] + invalid), VECTORS_SCHEMA
    )
    df = df.selectExpr("*", "1 AS vector", "2 AS part", "3 AS length", "4 AS count")
    model = Whitening.fit(df, 8)
    actual = transform_vectors(model, df)
    assert model.n == 8 and actual[8:] == [None] * len(invalid)
    assert model.explained == pytest.approx([0.5, 0.5, 0])
    assert np.cov(np.transpose(actual[:8]), ddof=0) == pytest.approx(np.diag([1, 1, 0]))


def test_identical_vectors_and_empty_input_have_no_variance(spark):
    df = spark.createDataFrame(enumerate([[0.1, 0.7]] * 7), VECTORS_SCHEMA)
    assert transform_vectors(Whitening.fit(df, 8), df) == [[0, 0]] * 7
    empty_model = Whitening.fit(df.limit(0), 8)
    assert empty_model.n == 0 and transform_vectors(empty_model, df) == [None] * 7
