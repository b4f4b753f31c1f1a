import random
from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpanel.llm import maxscore, ragged
from fleetpanel.llm.maxscore import ShardIndex, quantize, top_k

SPARSE_SCHEMA = "id bigint, weights map<bigint, bigint>"


def brute_force(queries, corpus, k, exclude_self):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(weight * row.get(term, 0) for term, weight in query.items()), i)
            for i, row in corpus
            if not (exclude_self and i == query_id)
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def test_sparse_signed_vectors_with_ties_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(maxscore, "SHARD_POSTINGS", 1000)
    monkeypatch.setattr(maxscore, "BLOCK_POSTINGS", 200)
    rng = random.Random(0)
    rows = [
        (
            i,
            {
                t: rng.randint(-2, 1 + t // 4)
                for t in rng.sample(range(25), rng.randint(0, 10))
            },
        )
        for i in rng.sample(range(-999, 999), 600)
    ]
    queries = [*rows[:80], (5000, {77: 3}), (5001, {1: -5})]
    result_df = top_k(
        spark.createDataFrame(queries, SPARSE_SCHEMA),
        spark.createDataFrame(rows, SPARSE_SCHEMA),
        4,
        True,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(
        queries, rows, 4, True
    )


def test_dense_vectors_match_brute_force_and_invalid_rows_are_ignored(spark):
    rng = random.Random(1)
    valid_rows = [(i, [rng.gauss(0, 0.2) for _ in range(16)]) for i in range(200)]
    valid_rows += [valid_rows[50], (200, [0.0] * 16), (201, []), (202, [0.01] * 5000)]
    invalid_rows = [
        (300, None),
        (301, [1.0, None]),
        (302, [nan]),
        (303, [1e30, -inf]),
        (None, [9.0]),
    ]
    vectors_df = spark.createDataFrame(
        valid_rows + invalid_rows, "id bigint, vector array<double>"
    ).select(
        "id", quantize(F.col("vector"), 256).alias("weights"), F.lit(1).alias("shard")
    )
    rows = [
        (i, {j: floor(256 * x) for j, x in enumerate(vector)})
        for i, vector in valid_rows
    ]
    result_df = top_k(vectors_df, vectors_df, 5)
    assert sorted(map(tuple, result_df.collect())) == brute_force(
        dict(rows).items(), rows, 5, False
    )


def test_large_weights_rank_correctly_and_only_output_overflow_raises(
    spark, monkeypatch
):
    monkeypatch.setattr(maxscore, "SHARD_POSTINGS", 100)
    rows = [(i, {0: i % 7, 1: i % 5}) for i in range(60)]
    rows += [
        (60, {0: 256 * 20_000_000}),
        (61, {0: 2**62, 1: 9 - 2**62}),
        (62, {1: -(2**63)}),
    ]
    corpus_df = spark.createDataFrame(rows, SPARSE_SCHEMA)
    queries = [(0, {0: 128, 1: 128}), (1, {1: 3})]
    result_df = top_k(spark.createDataFrame(queries, SPARSE_SCHEMA), corpus_df, 5)
    assert sorted(map(tuple, result_df.collect())) == brute_force(
        queries, rows, 5, False
    )
    with pytest.raises(Exception, match="score does not fit a long"):
        top_k(spark.createDataFrame([(2, {0: 2})], SPARSE_SCHEMA), corpus_df, 5)
    with pytest.raises(Exception, match="weight does not fit a long"):
        spark.range(1, 2).select(quantize(F.array(F.col("id") * 1e30), 256)).collect()


def test_handles_small_and_empty_inputs(spark):
    df = spark.createDataFrame([(1, {0: 2}), (2, {0: -3})], SPARSE_SCHEMA)
    assert sorted(top_k(df, df, 5, True).collect()) == [(1, 1, 2, -6), (2, 1, 1, -6)]
    assert top_k(df, df.limit(0), 5).count() == top_k(df.limit(0), df, 5).count() == 0


def test_low_weight_common_term_is_probed_only_for_top_k_candidates(monkeypatch):
    rows = [{0: 1, 1: 100 + i} if i % 100 == 0 else {0: 1} for i in range(1000)]
    index = ShardIndex(
        np.arange(1000),
        np.array([term for row in rows for term in row]),
        np.array([weight for row in rows for weight in row.values()]),
        ragged.lengths_to_offsets([len(row) for row in rows]),
    )
    probed, original_probe = [], index._probe
    monkeypatch.setattr(
        index,
        "_probe",
        lambda term, candidates: probed.extend(candidates)
        or original_probe(term, candidates),
    )
    ids, scores = index.search(np.array([0, 1]), np.array([1, 1]), 3)
    assert (ids.tolist(), scores.tolist()) == ([900, 800, 700], [1001, 901, 801])
    assert probed == [700, 800, 900]
