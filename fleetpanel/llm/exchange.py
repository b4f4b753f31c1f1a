"""Aggregate hashes across a corpus and return the results to the texts that contain them.

A corpus has one hash per word, so one row per hash would be many times larger than the text.
Instead, the texts are partitioned into shards of a few megabytes, followed by two shuffles:

1. Each shard sends its distinct hashes to their buckets, packed into one row per bucket.
2. Each bucket groups equal hashes and returns one result byte per hash received.

Hashes are deduplicated within each shard, so frequent hashes do not skew the buckets.
"""

from abc import ABC, abstractmethod
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpanel.llm import ragged
from fleetpanel.llm.tasks import Columns, map_cogroups, map_groups
from fleetpanel.operators.partitioning import LookupTable, number_rows, salt
from fleetpanel.sources.scratch import materialize

# Target bytes of input text per shard and per bucket, and the per-row overhead.
SHARD_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
ROW_BYTES = 64


class Shard(ABC):
    """The distinct hashes of a set of rows. Implementations must not depend on row order.

    A hash has two independent halves: ``route`` selects the bucket, and ``key`` identifies the hash
    within it. Bucket size stays constant as the corpus grows, and so does the collision probability.
    """

    key_type: type
    value_type: type
    routes: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    @staticmethod
    @abstractmethod
    def answer(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one result byte per value. Values come in one run per hash, ordered by shard."""

    @abstractmethod
    def finish(self, answers: np.ndarray) -> Columns:
        """Build the shard's output rows from the result byte for each of its hashes."""


def _num_partitions(df: DataFrame, n_bytes: int, partition_bytes: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism, ceil(n_bytes / partition_bytes)
    )


def assign_shards(df: DataFrame, key_column: str, n_bytes: int) -> DataFrame:
    """Add a ``shard`` column to ``n_bytes`` of rows by hashing a key, which must not be skewed."""
    return df.withColumn(
        "shard", salt(key_column, _num_partitions(df, n_bytes, SHARD_BYTES))
    )


def assign_shards_by_id(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a ``shard`` to rows with an ``id`` and binary ``text``; also return their total bytes.

    Rows with the same id share a shard unless the id is skewed. Skewed ids are spread over
    dedicated shards, whose numbers are negative and increase in (id, text) order.
    """
    row_bytes = F.zeroifnull(F.length("text")) + ROW_BYTES
    is_skewed = (F.sum(row_bytes) - F.max(row_bytes) > SHARD_BYTES).alias("is_crowded")
    id_sizes = df.groupBy("id").agg(F.sum(row_bytes).alias("n_bytes"), is_skewed)
    totals = dict(id_sizes.groupBy("is_crowded").sum("n_bytes").collect())
    n_bytes = sum(totals.values())
    skewed_bytes = totals.get(True, 0)
    if not skewed_bytes:
        return assign_shards(df, "id", n_bytes), n_bytes

    skewed_ids = materialize(id_sizes.filter("is_crowded").drop("n_bytes"))
    flagged = LookupTable.of(skewed_ids, ["id"]).join_to(df, "left")
    # A unique tiebreaker lets range partitioning split even identical rows.
    skewed = flagged.filter("is_crowded").withColumn(
        "repeat", F.monotonically_increasing_id()
    )
    skewed, n_rows = number_rows(
        materialize(skewed), ["id", "text", "repeat"], "number"
    )
    rows_per_shard = ceil(n_rows * SHARD_BYTES / skewed_bytes)
    shard = (
        F.floor((F.col("number") - n_rows - 1) / rows_per_shard)
        .cast("int")
        .alias("shard")
    )
    unskewed = assign_shards(
        flagged.filter("is_crowded IS NULL"), "id", n_bytes - skewed_bytes
    )
    return (
        unskewed.drop("is_crowded").unionByName(skewed.select(*df.columns, shard)),
        n_bytes,
    )


def exchange_hashes(
    shards: DataFrame,
    n_bytes: int,
    kind: type[Shard],
    schema: StructType | str,
    **shard_kwargs
) -> DataFrame:
    """Run the hash exchange over ``n_bytes`` of sharded rows and return the shards' output.

    Each ``shard`` is built as ``kind(rows, **shard_kwargs)``, and its `finish` gives the output.
    """
    n_buckets = _num_partitions(shards, n_bytes, BUCKET_BYTES)

    def build_shard(table: pa.Table) -> tuple[Shard, np.ndarray, np.ndarray]:
        shard = kind(table, **shard_kwargs)
        buckets = (shard.routes % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = buckets.argsort(kind="stable")
        return shard, order, buckets[order]

    def build_requests(table: pa.Table):
        shard, order, buckets = build_shard(table)
        offsets = ragged.find_equal_runs(buckets)
        yield (
            np.full(len(offsets) - 1, table["shard"][0].as_py()),
            buckets[offsets[:-1]],
            ragged.to_binary(
                shard.keys.astype(kind.key_type, copy=False)[order], offsets
            ),
            ragged.to_binary(
                shard.values.astype(kind.value_type, copy=False)[order], offsets
            ),
        )

    def build_responses(table: pa.Table):
        table = table.sort_by("shard")
        keys, offsets = ragged.from_binary(table["keys"], kind.key_type)
        values, _ = ragged.from_binary(table["values"], kind.value_type)
        order = keys.argsort(kind="stable")
        answers = np.empty(len(keys), np.uint8)
        answers[order] = kind.answer(values[order], ragged.find_equal_runs(keys[order]))
        yield table["shard"], table["bucket"], ragged.to_binary(answers, offsets)

    def finalize_shard(table: pa.Table, shard_responses: pa.Table) -> Columns:
        shard, order, _ = build_shard(table)
        answers = np.empty(len(order), np.uint8)
        answers[order] = ragged.from_binary(
            shard_responses.sort_by("bucket")["answers"]
        )[0]
        return shard.finish(answers)

    # Both uses of the shards read the same shuffle files, so the texts are shuffled only once.
    requests = map_groups(
        shards,
        ["shard"],
        build_requests,
        "shard int, bucket int, keys binary, values binary",
    )
    responses = map_groups(
        requests, ["bucket"], build_responses, "shard int, bucket int, answers binary"
    )
    return map_cogroups(shards, responses, ["shard"], finalize_shard, schema)
