"""Measure each filter's contribution to a pipeline under every possible filter order.

Each filter runs once and is materialized as a table of failing ids. A step's input depends only on
the set of preceding filters (its ``prefix``), not on their order. Counts are therefore computed for
the 2^n prefixes with anti and semi joins, and then looked up for each of the n! orders.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpanel.concurrency import run_in_parallel
from fleetpanel.llm.tasks import column
from fleetpanel.sources.schemas import create_local_df
from fleetpanel.sources.scratch import materialize, materialize_and_cleanup

# The (order, step) table is broadcast, and seven filters already produce 35,280 rows.
MAX_FILTERS = 7

_STEP_KEY = ["part", "prefix", "filter"]


def find_failing_ids(
    docs: DataFrame, conditions: Mapping[str, Column], id_column: str = "doc_id"
) -> dict[str, DataFrame]:
    """Materialize the ids that match each failure condition, scanning the texts only once."""
    flag_columns = [
        condition.alias(f"fails_{i}") for i, condition in enumerate(conditions.values())
    ]
    flags = materialize(docs.select(column(id_column).alias("doc_id"), *flag_columns))
    id_dfs = (flags.filter(name).select("doc_id") for name in flags.columns[1:])
    materialized = run_in_parallel(
        docs.sparkSession, [partial(materialize, ids) for ids in id_dfs]
    )
    return dict(zip(conditions, materialized, strict=True))


def find_duplicate_ids(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Materialize the ids whose text duplicates that of a smaller id. Null text counts as empty."""
    digest = F.unhex(F.sha2(F.coalesce(column(text_column), F.lit("")), 256)).alias(
        "digest"
    )
    digests = materialize(
        docs.select(column(id_column).alias("doc_id"), digest).dropna()
    )
    first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    duplicates = digests.join(
        first_ids.hint("merge"), ["doc_id", "digest"], "left_anti"
    )
    return materialize(duplicates.select("doc_id"))


def _join_without_broadcast(
    df: DataFrame, ids: DataFrame, how: str, *extra_keys: str
) -> DataFrame:
    """Force a sort-merge join: ids compress so well that file size would wrongly trigger a broadcast."""
    return df.join(
        ids.select("doc_id", *extra_keys).hint("merge"), ["doc_id", *extra_keys], how
    )


def _expand_passed_prefixes(
    failed_docs: DataFrame, failing_ids: Mapping[int, DataFrame]
) -> DataFrame:
    """Return one row per document and prefix it passes. Each filter doubles the prefix count."""
    expanded = failed_docs.withColumn("prefix", F.lit(0))
    for bit, ids in failing_ids.items():
        passed = _join_without_broadcast(expanded, ids, "left_anti").withColumn(
            "prefix", F.col("prefix") + bit
        )
        expanded = expanded.unionByName(materialize(passed))
    return expanded


def _step_counts(
    doc_counts: DataFrame,
    failing_ids: Mapping[int, DataFrame],
    labelled_ids: Mapping[str, DataFrame],
) -> DataFrame:
    """Compute the counts per part, prefix and next filter. A prefix is a bitmask of filters."""
    prefixes_by_bit = {
        bit: [mask for mask in range(2 ** len(failing_ids)) if not mask & bit]
        for bit in failing_ids
    }

    def explode_failures(df: DataFrame, bit: int) -> DataFrame:
        failures = _join_without_broadcast(
            df, failing_ids[bit], "left_semi"
        ).withColumn("filter", F.lit(bit))
        return failures.withColumn("prefix", F.explode(F.lit(prefixes_by_bit[bit])))

    def count_rows(
        df: DataFrame, name: str, keys: Sequence[str] = _STEP_KEY
    ) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("n_rows").alias(name))

    def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    # Documents that fail no filter pass every prefix, so they only need counting once.
    all_failing_ids = union_all(failing_ids.values())
    clean_counts = count_rows(
        _join_without_broadcast(doc_counts, all_failing_ids, "left_anti"),
        "kept",
        ["part"],
    )
    failed_docs = materialize(
        _join_without_broadcast(doc_counts, all_failing_ids, "left_semi")
    )
    passed_prefixes = _expand_passed_prefixes(failed_docs, failing_ids)
    failures = union_all(explode_failures(failed_docs, bit) for bit in failing_ids)
    removed = materialize(
        _join_without_broadcast(failures, passed_prefixes, "left_semi", "prefix")
    )
    redundant = _join_without_broadcast(
        failures, passed_prefixes, "left_anti", "prefix"
    )

    steps = [
        F.struct(F.lit(mask), F.lit(bit))
        for bit, prefixes in prefixes_by_bit.items()
        for mask in prefixes
    ]
    steps = F.inline(F.array(*steps).cast("array<struct<prefix: int, filter: int>>"))
    passed_counts = count_rows(
        passed_prefixes.withColumnRenamed("prefix", "passed"),
        "kept",
        ["part", "passed"],
    )
    n_kept = F.when(F.col("passed") == F.col("prefix") + F.col("filter"), F.col("kept"))
    counts = union_all(
        [
            clean_counts.select("*", steps),
            passed_counts.select("*", steps).select(*_STEP_KEY, n_kept.alias("kept")),
            count_rows(removed, "removed"),
            count_rows(redundant, "redundant"),
            *(
                count_rows(_join_without_broadcast(removed, ids, "left_semi"), name)
                for name, ids in labelled_ids.items()
            ),
        ]
    )
    metrics = ["kept", "removed", "redundant", *labelled_ids]
    return counts.groupBy(*_STEP_KEY).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metrics)
    )


def _build_filter_orders(
    spark: SparkSession, filter_bits: Mapping[str, int], separator: str
) -> DataFrame:
    steps = [
        (
            separator.join(order),
            i + 1,
            name,
            sum(map(filter_bits.get, order[:i])),
            filter_bits[name],
        )
        for order in permutations(filter_bits)
        for i, name in enumerate(order)
    ]
    schema = "filter_order string, step int, filter_name string, prefix int, filter int"
    return create_local_df(spark, steps, schema)


def audit_filters(
    docs: DataFrame,
    failing_ids: Mapping[str, DataFrame],
    labelled_ids: Mapping[str, DataFrame],
    part: Column,
    separator: str = ",",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return filter metrics per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``failing_ids`` and ``labelled_ids`` map names to DataFrames with a ``doc_id``. Each row counts
    the part's documents that are ``kept`` after the step, ``removed`` by it, or ``redundant``
    (failing its filter but already removed). ``NAME_lost`` counts the removed documents listed in
    that labelled table. Two metrics do not depend on the filter's position: ``unique_fails`` counts
    documents that fail only this filter, and ``shapley`` sums its removals over all orders, which
    equals its Shapley value times the number of orders.

    A null part is treated as the empty string, and empty input returns no rows. Rows with a null id
    are dropped. Rows that share an id are each counted and fail together. Duplicate, null and
    unknown ids in the id tables have no effect. Other columns, including the text, are not read.
    """
    if not 1 <= len(failing_ids) <= MAX_FILTERS:
        raise ValueError(f"An audit takes from 1 to {MAX_FILTERS} filters")
    spark = docs.sparkSession
    filter_bits = {name: 1 << i for i, name in enumerate(failing_ids)}
    ids_by_loss_metric = {f"{name}_lost": ids for name, ids in labelled_ids.items()}
    doc_counts = docs.groupBy(
        column(id_column).alias("doc_id"),
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
    ).agg(F.count("*").alias("n_rows"))

    def build_report() -> DataFrame:
        ids_by_bit = {
            filter_bits[name]: ids.select("doc_id") for name, ids in failing_ids.items()
        }
        counts = _step_counts(
            materialize(doc_counts.dropna()), ids_by_bit, ids_by_loss_metric
        )
        n_before = F.bit_count("prefix")
        filter_window = Window.partitionBy("part", "filter")
        n_after = len(filter_bits) - 1 - n_before
        n_orders = F.factorial(n_before) * F.factorial(n_after)
        filter_totals = {
            "unique_fails": F.sum(F.when(n_after == 0, F.col("removed"))).over(
                filter_window
            ),
            "shapley": F.sum(n_orders * F.col("removed")).over(filter_window),
        }
        orders = F.broadcast(_build_filter_orders(spark, filter_bits, separator))
        metrics = [
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *ids_by_loss_metric,
            "shapley",
        ]
        by_step = counts.withColumns(filter_totals).join(orders, ["prefix", "filter"])
        return by_step.select("part", "filter_order", "step", *metrics, "filter_name")

    return materialize_and_cleanup(spark, build_report)
