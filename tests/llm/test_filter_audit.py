import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from fleetpanel.llm.filter_audit import (
    audit_filters,
    find_failing_ids,
    find_duplicate_ids,
)

DOC_SCHEMA = "doc_id bigint, text string, source string"


def brute_force_audit(doc_groups, failing_ids, good_ids):
    """Compute the expected audit rows from (id, group) pairs and sets of failing and good ids."""
    rows, shapley = [], Counter()
    for group in {group for _, group in doc_groups}:
        ids = [i for i, doc_group in doc_groups if doc_group == group]
        for order in permutations(failing_ids):
            remaining = ids
            for step, name in enumerate(order, 1):
                failed = [i for i in ids if i in failing_ids[name]]
                removed = [i for i in remaining if i in failed]
                remaining = [i for i in remaining if i not in failed]
                n_unique = sum(
                    sum(i in filter_ids for filter_ids in failing_ids.values()) == 1
                    for i in failed
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(failed) - len(removed),
                    n_unique,
                )
                rows.append(
                    (
                        group,
                        ",".join(order),
                        step,
                        *counts,
                        sum(i in good_ids for i in removed),
                    )
                )
                shapley[group, name] += len(removed)
    rows_with_filter = [(row, row[1].split(",")[row[2] - 1]) for row in rows]
    return sorted((*row, shapley[row[0], name], name) for row, name in rows_with_filter)


def test_counts_match_brute_force_for_every_filter_order(spark):
    rng = random.Random(0)
    docs = [(i, None, rng.choice(["hot"] * 4 + ["a", "", None])) for i in range(150)]
    docs += [
        *docs[:9],
        (3, None, "namesake"),
        (900, None, "clean"),
        (None, None, "nameless"),
    ]
    failure_rates = {"short": 0.5, "loud": 0.2, "never": 0, "rude": 0.4}
    failing_ids = {
        name: {i for i in range(160) if rng.random() < p}
        for name, p in failure_rates.items()
    }
    good_ids = set(range(0, 300, 3))

    def make_ids_df(ids):
        rows = [(i, "x") for i in [*ids, *ids, None]]
        return spark.createDataFrame(rows, "doc_id bigint, part string")

    docs_df = spark.createDataFrame(docs, DOC_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS prefix", "3 n_rows"
    )
    failing_dfs = {name: make_ids_df(ids) for name, ids in failing_ids.items()}
    actual = audit_filters(
        docs_df, failing_dfs, {"good": make_ids_df(good_ids)}, F.col("source")
    ).collect()
    doc_groups = [(i, source or "") for i, _, source in docs if i is not None]
    assert sorted(actual) == brute_force_audit(doc_groups, failing_ids, good_ids)


def test_find_ids_handles_null_empty_long_and_duplicate_texts(spark):
    long_text = "word " * 200_000
    texts = [
        (1, ""),
        (2, None),
        (3, long_text),
        (3, long_text),
        (4, long_text),
        (5, long_text + "x"),
        (None, "a"),
    ]
    docs_df = spark.createDataFrame(
        [(*row, None) for row in [*texts, (6, "a"), (7, "A")]], DOC_SCHEMA
    )
    docs_df = docs_df.selectExpr("*", "true AS fails_0", "1 AS digest")
    assert sorted(find_duplicate_ids(docs_df).collect()) == [(2,), (4,)]
    failing_dfs = find_failing_ids(
        docs_df, {"empty": F.length("text") == 0, "x": F.col("text").endswith("x")}
    )
    assert {name: ids_df.collect() for name, ids_df in failing_dfs.items()} == {
        "empty": [(1,)],
        "x": [(5,)],
    }


def test_empty_input_returns_no_rows_and_too_many_filters_raises(spark):
    docs_df = spark.createDataFrame([], DOC_SCHEMA)
    assert audit_filters(
        docs_df, {"copy": find_duplicate_ids(docs_df)}, {}, F.col("source")
    ).isEmpty()
    with pytest.raises(ValueError):
        audit_filters(docs_df, dict.fromkeys("abcdefgh", docs_df), {}, F.col("source"))
