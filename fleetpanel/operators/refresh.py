"""Incremental refresh of a stored daily panel from a new extract."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpanel.config import PAD_DAYS, PANEL_KEY, SERIES_KEY
from fleetpanel.operators.panel import (
    RENTAL_METRICS,
    Panel,
    build_sparse_panel,
    build_series_grid,
    with_targets,
)
from fleetpanel.operators.partitioning import (
    LookupTable,
    prevent_broadcast,
    repartition_by,
)
from fleetpanel.period import Period
from fleetpanel.sources.scratch import materialize

_COUNT_COLUMNS = ["inventory_est", "vehicle_count", "coupon_count"]
_METRIC_COLUMNS = ["inventory_est", *RENTAL_METRICS]

# Tolerance in KRW, well above the floating-point error caused by summation order.
_REVENUE_TOLERANCE = 1e-3


def _first_affected_day(
    old_period: Period, new_period: Period, new_rentals: DataFrame, pad_days: int
) -> dt.date:
    """Return the earliest date on which stored rows can change, allowing for rental padding."""
    if old_period.start != new_period.start:
        return new_period.start
    earliest = new_rentals.agg(
        F.least(F.min("rental_start"), F.date_add(old_period.last, 1))
    ).first()[0]
    padding = dt.timedelta(pad_days)
    return max(earliest, new_period.start + padding) - padding


def recompute_affected_days(
    stored: DataFrame,
    rentals: DataFrame,
    new_rentals: DataFrame,
    period: Period,
    pad_days: int,
) -> tuple[DataFrame, Period]:
    """Return all potentially new or changed rows, and the period in which stored rows may change.

    Reads only rentals that reach the affected period, plus those from before ``period``, whose
    padding may give a new series initial inventory. The stored panel has no gaps, so ``is_stored``
    is derived from its date range and the series present on its last day.
    """
    old_period = Period.covering(stored)
    refresh_start = _first_affected_day(old_period, period, new_rentals, pad_days)
    affected_period = period.within(start=refresh_start)
    backfill_period = period.within(end=refresh_start - dt.timedelta(1))

    recent_rentals = rentals.filter(
        F.col("rental_end") >= F.date_sub(affected_period.first, pad_days)
    )
    recent_panel = Panel.build(recent_rentals, affected_period, pad_days)
    stored_series = stored.filter(F.col("date") == old_period.last).select(*SERIES_KEY)
    series = materialize(
        build_series_grid(
            stored_series.unionByName(recent_panel.rental_days().select(*SERIES_KEY))
        )
    )
    flagged_series = series.join(
        stored_series.distinct().withColumn("is_stored", F.lit(True)),
        SERIES_KEY,
        "left",
    )
    recomputed_df = recent_panel.of(materialize(flagged_series)).days()

    new_series = series.join(stored_series, SERIES_KEY, "left_anti")
    if backfill_period and (n_new_series := new_series.count()):
        sparse_df = build_sparse_panel(
            rentals.filter(F.col("rental_end") < period.first),
            backfill_period,
            pad_days,
        )
        backfill_df = Panel(new_series, sparse_df, backfill_period, n_new_series).days()
        recomputed_df = recomputed_df.unionByName(backfill_df, allowMissingColumns=True)
    is_stored = F.coalesce(F.col("is_stored") & old_period.contains(), F.lit(False))
    return recomputed_df.withColumn("is_stored", is_stored), affected_period


def _select_nonempty_rows(panel_df: DataFrame) -> DataFrame:
    """Select the keys and metrics of rows with at least one nonzero metric."""
    is_nonempty = F.greatest(*(F.col(name) != 0 for name in _METRIC_COLUMNS))
    return panel_df.filter(is_nonempty).select(*PANEL_KEY, *_METRIC_COLUMNS)


def compute_panel_upserts(
    stored: DataFrame,
    rentals: DataFrame,
    new_rentals: DataFrame,
    period: Period,
    pad_days: int = PAD_DAYS,
) -> DataFrame:
    """Return the upserts that bring ``stored`` up to date with all ``rentals``.

    ``new_rentals`` is the subset of the clean ``rentals`` not yet reflected in the stored panel.
    Most rows are empty in both versions, so only nonempty rows are shuffled for comparison.
    """
    if not period:
        return stored.limit(0).withColumn("merge_action", F.lit("inserted"))
    recomputed_df, affected_period = recompute_affected_days(
        stored, rentals, new_rentals, period, pad_days
    )
    old_df = _select_nonempty_rows(stored.filter(affected_period.contains()))
    old_df = old_df.withColumnsRenamed(
        {name: f"old_{name}" for name in _METRIC_COLUMNS}
    )
    joined_df = _select_nonempty_rows(recomputed_df.filter("is_stored")).join(
        old_df, PANEL_KEY, "full"
    )
    joined_df = joined_df.withColumns(
        {name: F.zeroifnull(name) for name in joined_df.drop(*PANEL_KEY).columns}
    )
    has_changed = (
        F.abs(F.col("total_rev") - F.col("old_total_rev")) > _REVENUE_TOLERANCE
    )
    for name in _COUNT_COLUMNS:
        has_changed |= F.col(name) != F.col(f"old_{name}")
    updates = with_targets(
        joined_df.filter(has_changed).select(*PANEL_KEY, *_METRIC_COLUMNS)
    )
    inserts = recomputed_df.filter("NOT is_stored").drop("is_stored")
    return inserts.withColumn("merge_action", F.lit("inserted")).unionByName(
        updates.withColumn("merge_action", F.lit("updated"))
    )


def unchanged(stored: DataFrame, changes: DataFrame, period: Period) -> DataFrame:
    """Return stored rows not updated by `compute_panel_upserts`, shuffling only updated series."""
    updated_keys = changes.filter(F.col("merge_action") == "updated").select(*PANEL_KEY)
    updated_series = LookupTable.of(
        materialize(updated_keys.select(*SERIES_KEY).distinct()), SERIES_KEY
    )
    candidates = repartition_by(
        updated_series.join_to(stored, "semi"),
        PANEL_KEY,
        updated_series.n_rows * period.n_days,
    )
    unchanged_df = candidates.join(prevent_broadcast(updated_keys), PANEL_KEY, "anti")
    return unchanged_df.unionByName(updated_series.join_to(stored, "anti"))
