"""Aggregation and forecast reconciliation across the region, spot and series hierarchy."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpanel.config import TARGET
from fleetpanel.functions.numeric import snap_to_zero, fill_null_with_zero
from fleetpanel.operators.partitioning import prevent_broadcast
from fleetpanel.period import Period

REGION, SPOT, LEAF = "region", "spot", "series"
HIERARCHY_COLUMNS = ["region_code", "spot_id", "vehicle_type"]
NODE_COLUMNS = ["unique_id", "level", *HIERARCHY_COLUMNS]
NODE_DAY_KEY = ["unique_id", "level", "ds"]
RECONCILIATION_METHODS = ["bottom_up", "top_down", "middle_out"]


def _is_level(level: str) -> Column:
    return F.col("level") == level


def to_leaf_rows(days: DataFrame, measure: str = TARGET) -> DataFrame:
    """Convert panel rows with known regions to long format: date as ``ds``, measure as ``y``."""
    valid_days = days.dropna(subset=HIERARCHY_COLUMNS)
    return valid_days.withColumns(
        {"ds": F.col("date"), "y": fill_null_with_zero(measure)}
    )


def roll_up(leaves: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Union the leaf rows with their daily sums per spot and per region."""
    parents = leaves.groupingSets(
        [["region_code", "ds"], ["region_code", "spot_id", "ds"]],
        "region_code",
        "spot_id",
        "ds",
    ).agg(*(F.sum(name).alias(name) for name in measures))
    level = F.when(F.isnull("spot_id"), REGION).when(F.isnull("vehicle_type"), SPOT)
    return (
        leaves.select(*HIERARCHY_COLUMNS, "ds", *measures)
        .unionByName(parents, allowMissingColumns=True)
        .select(
            F.concat_ws(
                "/", *(F.col(name).cast("string") for name in HIERARCHY_COLUMNS)
            ).alias("unique_id"),
            level.otherwise(LEAF).alias("level"),
            *HIERARCHY_COLUMNS,
            "ds",
            *measures,
        )
    )


def build_node_histories(leaves: DataFrame, period: Period) -> DataFrame:
    """Build one row per node, with its leaf count ``n_series`` and an array ``y`` of daily values.

    Only nonzero days and the period's last day are shuffled; the latter ensures that no node is
    dropped. Gaps are zero-filled afterwards. Rows for the same series and day are deduplicated
    by taking the maximum.
    """
    is_last_day = F.col("ds") == period.last
    sparse = (
        leaves.filter(period.contains("ds") & ((F.col("y") != 0) | is_last_day))
        .groupBy(*HIERARCHY_COLUMNS, "ds")
        .agg(F.max("y").alias("y"))
    )
    entry = F.struct(F.datediff("ds", period.first).alias("at"), "y")
    nodes = (
        roll_up(
            sparse.withColumn("n_series", is_last_day.cast("long")), ["y", "n_series"]
        )
        .groupBy(*NODE_COLUMNS)
        .agg(
            F.sum("n_series").alias("n_series"),
            F.sort_array(F.collect_list(entry)).alias("seen"),
        )
    )

    def zero_fill_gap(day: Column, index: Column) -> Column:
        prev_offset = F.coalesce(F.get("seen", index - 1)["at"], F.lit(-1))
        return F.concat(
            F.array_repeat(F.lit(0.0), day["at"] - prev_offset - 1), F.array(day["y"])
        )

    return nodes.select(
        *NODE_COLUMNS,
        "n_series",
        F.flatten(F.transform("seen", zero_fill_gap)).alias("y"),
    )


def _sum_within_spot(value: Column, level: str) -> Column:
    """Sum ``value`` over the nodes at ``level``, in a window partitioned by spot and day."""
    return F.sum(F.when(_is_level(level), value)).over(
        Window.partitionBy("region_code", "spot_id", "ds")
    )


def _join_regions(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    # Safe to broadcast: one row per known region and forecast day.
    return nodes.join(F.broadcast(regions), ["region_code", "ds"])


def reconcile_by_shares(nodes: DataFrame, prefixes: Mapping[str, str]) -> DataFrame:
    """Add bottom-up, top-down and middle-out reconciliations of the base forecasts.

    ``prefixes`` maps each base forecast column to the prefix of its three output columns. A
    parent's forecast is allocated to its series in proportion to ``hist_mean``, or equally if the
    parent's ``hist_mean`` is 0.
    """
    parent_cols = [*prefixes, "hist_mean", "n_series"]
    regions = nodes.filter(_is_level(REGION)).select(
        "region_code",
        "ds",
        *(F.col(name).alias(f"{REGION}_{name}") for name in parent_cols),
    )
    spot_cols = {
        f"{SPOT}_{name}": _sum_within_spot(F.col(name), SPOT) for name in parent_cols
    }
    series = _join_regions(
        nodes.withColumns(spot_cols).filter(_is_level(LEAF)), regions
    )

    def disaggregate(parent: str, base_col: str) -> Column:
        hist_share = F.try_divide("hist_mean", f"{parent}_hist_mean")
        return F.col(f"{parent}_{base_col}") * F.coalesce(
            hist_share, 1 / F.col(f"{parent}_n_series")
        )

    method_cols = {}
    for base_col, prefix in prefixes.items():
        method_cols[f"{prefix}bottom_up"] = F.col(base_col)
        method_cols[f"{prefix}top_down"] = disaggregate(REGION, base_col)
        method_cols[f"{prefix}middle_out"] = disaggregate(SPOT, base_col)
    reconciled = roll_up(series.withColumns(method_cols), list(method_cols))
    # Avoid a broadcast: most forecasts are zero, so nodes are far smaller on disk than in memory.
    join_keys = ["unique_id", "ds"]
    return prevent_broadcast(nodes).join(
        reconciled.select(*join_keys, *method_cols), join_keys
    )


def reconcile_least_squares(nodes: DataFrame, base_col: str = "y_base") -> DataFrame:
    """Add ``y_hat``, the least-squares reconciliation of the base forecasts at all levels.

    This is the projection of Hyndman et al. (2011), computed along the tree to avoid building a
    summing matrix. A spot with n series takes a weighted average of its own forecast and their
    sum, with weight n / (n + 1) on its own. The residual between a region and its spots is
    distributed by the same weights, and each spot's adjustment is split equally among its series.
    """
    y = F.col(base_col)
    n = F.col("n_below")
    weight = F.col("weight")
    blended = (
        nodes.withColumns(
            {
                "n_below": _sum_within_spot(F.lit(1), LEAF),
                "sum_below": _sum_within_spot(y, LEAF),
                "own": _sum_within_spot(y, SPOT),
            }
        )
        .withColumn("weight", n / (n + 1))
        .withColumn("blend", weight * F.col("own") + (1 - weight) * F.col("sum_below"))
    )
    residual = F.sum(F.when(_is_level(REGION), y).otherwise(-F.col("blend")))
    region_adjustments = (
        blended.filter(~_is_level(LEAF))
        .groupBy("region_code", "ds")
        .agg((residual / (1 + F.sum(weight))).alias("pull"))
    )
    spot_forecast = F.col("blend") + weight * F.col("pull")
    reconciled = (
        F.when(_is_level(REGION), y - F.col("pull"))
        .when(_is_level(SPOT), spot_forecast)
        .otherwise(y + (spot_forecast - F.col("sum_below")) / n)
    )
    return _join_regions(blended, region_adjustments).select(
        *nodes.columns, snap_to_zero(reconciled, 1e-6).alias("y_hat")
    )
