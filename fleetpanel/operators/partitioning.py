"""Partitioning and join utilities for handling data skew and row explosion."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil, floor, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpanel.sources.schemas import create_local_df
from fleetpanel.sources.scratch import materialize

# Lookup tables hold a key and one or two numbers, so this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# A task can sort this many feature store rows in about 400 MB, which avoids spilling.
ROWS_PER_TASK = 1_000_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by(df: DataFrame, keys: Sequence[str], n_rows: int = 0) -> DataFrame:
    """Repartition by ``keys`` at full parallelism before an expensive or row-exploding step.

    Adaptive query execution sizes partitions by input bytes and would otherwise coalesce them.
    ``n_rows``, the step's maximum row count, raises the partition count to keep partitions small.
    """
    return df.repartition(
        max(get_shuffle_partitions(df), ceil(n_rows / ROWS_PER_TASK)), *keys
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame whose size Spark underestimates.

    Spark estimates size from generator input or compressed files and might otherwise broadcast it.
    """
    return df.hint("merge")


def salt(key: str, n_salts: Column | int) -> Column:
    """Hash ``key`` to a deterministic, evenly distributed salt from 0 to ``n_salts - 1``."""
    return F.pmod(F.xxhash64(key), F.lit(n_salts)).cast("int")


def explode_salts(n_salts: Column | int) -> Column:
    """Replicate each row once per `salt` value to match the salted side of a join."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_salts) - 1))


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per join key, for many-to-one joins with potentially skewed data.

    Small tables are broadcast. Larger ones use a salted join to distribute each hot key across
    multiple tasks.
    """

    table: DataFrame
    keys: list[str]
    n_rows: int

    @classmethod
    def of(cls, table: DataFrame, keys: list[str]) -> LookupTable:
        """Create a lookup. This counts ``table``, so it should be materialized or cheap to compute."""
        return cls(table, keys, table.count())

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        if self.n_rows <= MAX_BROADCAST_ROWS:
            return df.join(F.broadcast(self.table), self.keys, how)
        # More salts reduce skew but increase replication; the square root balances the two.
        n_salts = isqrt(get_shuffle_partitions(df)) + 1
        salted_df = df.withColumn("_salt", F.spark_partition_id() % n_salts)
        replicated_df = prevent_broadcast(
            self.table.withColumn("_salt", explode_salts(n_salts))
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    item: str,
    loads: DataFrame | None = None,
    limit: int = 100_000,
) -> DataFrame:
    """Join ``df`` to a large lookup table with one row per key, salting only the hot keys.

    Each hot key is split into buckets of about ``limit`` rows by hashing the ``item`` column.
    ``loads`` optionally provides precomputed row counts per key in an ``n_rows`` column.
    """
    if loads is None:
        loads = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    salt_counts = loads.select(
        *keys, F.ceil(F.col("n_rows") / limit).cast("int").alias("_n_salts")
    )
    hot_keys = LookupTable.of(materialize(salt_counts.filter("_n_salts > 1")), keys)
    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted_df = hot_keys.join_to(df, "left").withColumn("_salt", salt(item, n_salts))
    replicated_df = hot_keys.join_to(lookup_df, "left").withColumn(
        "_salt", explode_salts(n_salts)
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"]).drop(
        "_salt", "_n_salts"
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with global 1-based row numbers in the given order, and its row count.

    To avoid a single-partition window, rows are range-partitioned, sorted and numbered within
    each partition. Only each partition's size and first ID are collected to compute its offset.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_id"), F.count("*")).collect()
    )
    starts = list(accumulate((size for _, _, size in partition_stats), initial=1))
    offsets = [
        (index, start - min_id)
        for (index, min_id, _), start in zip(partition_stats, starts[:-1])
    ]
    offsets_df = create_local_df(df.sparkSession, offsets, "_slice int, _shift bigint")
    numbered_df = sorted_df.join(F.broadcast(offsets_df), "_slice").select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(name)
    )
    return numbered_df, starts[-1] - 1


def exact_quantiles(
    df: DataFrame, value: str, quantiles: Sequence[float]
) -> list[float | None]:
    """Compute exact, linearly interpolated quantiles; each is None if the column has no values.

    Spark's ``percentile`` collects all distinct values in one task. This uses a distributed sort
    instead and collects only the two values adjacent to each quantile. The other columns act as
    tie-breakers, so even a very frequent value is spread across partitions.
    """
    numbered_df, n_rows = number_rows(
        df.dropna(subset=value), [value, *df.columns], "position"
    )
    if not n_rows:
        return [None] * len(quantiles)
    positions = [1 + q * (n_rows - 1) for q in quantiles]
    row_numbers = {
        round_fn(position) for position in positions for round_fn in (floor, ceil)
    }
    values = dict(
        numbered_df.filter(F.col("position").isin(row_numbers))
        .select("position", value)
        .collect()
    )
    return [
        values[floor(p)] + (p % 1) * (values[ceil(p)] - values[floor(p)])
        for p in positions
    ]
