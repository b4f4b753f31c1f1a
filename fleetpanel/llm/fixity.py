"""Audit replicas of a WARC archive with Merkle trees.

Records are the leaves. They are hashed in order into fixed offset ranges, which roll up to a root
per file. Files are grouped by a hash of their name and roll up to the replica's root. Corruption
only changes a leaf's ancestors, so an audit compares roots and descends only where hashes differ.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpanel.llm.warc import read_records
from fleetpanel.sources.scratch import materialize, materialize_and_cleanup

# Each node has about 2**FAN_OUT_BITS children.
FAN_OUT_BITS = 8


def _tree_path(number: Column, max_value: int) -> list[Column]:
    """Return the child indices from the root to ``number`` in a tree sized for ``max_value``."""
    shifts = reversed(range(0, max_value.bit_length(), FAN_OUT_BITS))
    return [
        F.shiftright(number, shift).bitwiseAND((1 << FAN_OUT_BITS) - 1)
        for shift in shifts
    ]


def _parent() -> Column:
    return F.slice("branch", 1, F.size("branch") - 1)


def _build_parent_level(nodes: DataFrame) -> DataFrame:
    child = F.struct(F.element_at("branch", -1).alias("step"), "sha256")
    return nodes.groupBy("replica", _parent().alias("branch")).agg(
        F.sha2(F.to_json(F.sort_array(F.collect_list(child))), 256).alias("sha256"),
        F.bool_and("intact").alias("intact"),
    )


@dataclass(frozen=True)
class MerkleForest:
    """Identically shaped Merkle trees, one per replica, stored as a DataFrame per level, roots first.

    Each node has its ``replica``, its ``branch`` (the path from the root), its ``sha256``, and a
    flag for whether its whole subtree is ``intact``.
    """

    replicas: list[str]
    levels: list[DataFrame]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        replicas: Mapping[str, str],
        range_bytes: int = 1 << 16,
    ) -> MerkleForest:
        """Build the trees, reading and hashing each named replica's directory once."""
        scans = (
            read_records(spark, directory, keep_blocks=False).withColumn(
                "replica", F.lit(name)
            )
            for name, directory in replicas.items()
        )
        leaves = materialize(reduce(DataFrame.union, scans).drop("block"))
        n_files, max_offset = leaves.agg(
            F.count_distinct("file"), F.max("offset")
        ).first()
        branch = [
            *_tree_path(F.xxhash64("file"), n_files >> FAN_OUT_BITS),
            F.xxhash64("file"),
            *_tree_path(
                F.expr(f"offset div {range_bytes}"), (max_offset or 0) // range_bytes
            ),
            F.col("offset"),
        ]
        levels = [leaves.withColumn("branch", F.array(*branch))]
        for _ in branch:
            levels.insert(0, materialize(_build_parent_level(levels[0])))
        return cls(list(replicas), levels)

    def roots(self) -> DataFrame:
        """Return each replica's root, to store for later audits. Empty replicas have no root."""
        return self.levels[0].drop("branch")

    def _disputed(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes that differ between replicas or are corrupt in all of them."""
        branch_window = Window.partitionBy("branch")
        is_consistent = (
            F.count_if("intact").over(branch_window) == len(self.replicas)
        ) & (F.min("sha256").over(branch_window) == F.max("sha256").over(branch_window))
        return materialize(
            nodes.withColumn("agreed", is_consistent)
            .filter("NOT agreed")
            .drop("agreed")
        )

    def descend(self) -> list[DataFrame]:
        """Return the mismatched or corrupt nodes per level, descending only into their children."""
        mismatches = [self._disputed(self.levels[0])]
        if mismatches[0].isEmpty():
            return [level.limit(0) for level in self.levels]
        for level in self.levels[1:]:
            parents = mismatches[-1].select(F.col("branch").alias("parent")).distinct()
            mismatches.append(
                self._disputed(
                    level.join(parents, _parent() == F.col("parent"), "semi")
                )
            )
        return mismatches

    def findings(self) -> DataFrame:
        """Return the findings described in `audit_replicas`."""
        leaves = self.descend()[-1]
        replica_names = F.array(*map(F.lit, self.replicas))
        occurrence_window = Window.partitionBy("replica", "file", "name").orderBy(
            "offset"
        )
        records = (
            leaves.filter("intact")
            .withColumn("name", F.coalesce("record_id", "sha256"))
            .withColumn("turn", F.row_number().over(occurrence_window))
        )
        record_key = ["file", "name", "turn"]
        votes = F.array(
            F.count("*").over(Window.partitionBy(*record_key, "sha256")),
            F.count("*").over(Window.partitionBy(*record_key, "sha256", "offset")),
            -F.array_position(replica_names, F.col("replica")),
        )
        copy_struct = F.struct("replica", "offset", "length", "sha256", "url")
        consensus = (
            records.withColumn("votes", votes)
            .groupBy(*record_key)
            .agg(
                F.max_by(copy_struct, "votes").alias("good"),
                F.map_from_entries(
                    F.collect_list(F.struct("replica", copy_struct))
                ).alias("copies"),
            )
        )
        replica_copy = F.try_element_at("copies", F.col("replica"))
        problem = (
            F.when(replica_copy.isNull(), "missing")
            .when(replica_copy["sha256"] != F.col("good.sha256"), "altered")
            .when(replica_copy["offset"] != F.col("good.offset"), "moved")
        )
        discrepancies = consensus.withColumn(
            "replica", F.explode(replica_names)
        ).select(
            "replica",
            "file",
            F.coalesce(replica_copy["offset"], "good.offset").alias("offset"),
            replica_copy["length"].alias("length"),
            problem.alias("problem"),
            "good",
        )
        join_keys = ["replica", "file", "offset"]
        corrupt_ranges = leaves.filter("NOT intact").select(
            *join_keys, F.col("length").alias("damaged")
        )
        return corrupt_ranges.join(
            discrepancies.dropna(subset="problem"), join_keys, "full"
        ).select(
            *join_keys,
            F.coalesce("damaged", "length").alias("length"),
            F.nvl2("damaged", F.lit("corrupt"), "problem").alias("problem"),
            "good.url",
            *(
                F.expr(f"good.{name} AS good_{name}")
                for name in ("replica", "offset", "length")
            ),
        )


def audit_replicas(
    spark: SparkSession, replicas: Mapping[str, str], range_bytes: int = 1 << 16
) -> DataFrame:
    """Find integrity problems in an archive's replicas, given as a mapping of name to directory.

    Each finding has a ``replica``, ``file``, ``offset``, ``length`` and one ``problem``: ``corrupt``
    (the bytes are not a valid record), ``missing`` (the record is intact only in other replicas),
    ``altered`` (its content differs from the majority) or ``moved`` (its offset does). Ties go to
    the replica listed first. When an intact copy is known, ``url``, ``good_replica``,
    ``good_offset`` and ``good_length`` identify the repair source.

    Matching replicas, including empty ones, produce no rows. Records of any size are hashed in full.
    Within a file, records that share an id are matched in order, and those without one by content.
    """
    return materialize_and_cleanup(
        spark, lambda: MerkleForest.of(spark, replicas, range_bytes).findings()
    )
