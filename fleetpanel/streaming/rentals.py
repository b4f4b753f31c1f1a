"""Streaming queries over incoming billing lines."""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpanel.config import PAD_DAYS, PANEL_KEY, SERIES_KEY
from fleetpanel.functions import money
from fleetpanel.functions.dates import to_year_month
from fleetpanel.operators import inventory, panel, rentals
from fleetpanel.operators.partitioning import LookupTable
from fleetpanel.period import Period
from fleetpanel.sources.schemas import INPUT_SCHEMAS, empty
from fleetpanel.sources.scratch import cached
from fleetpanel.sources.table import Table
from fleetpanel.streaming import runner

# Tables are partitioned by month and key hash bucket, and a batch rewrites only affected partitions.
# Use more buckets for a large fleet to keep each partition at a few hundred megabytes.
N_BUCKETS = 4


def _part(date_col: str, key_cols: list[str], n_buckets: int) -> Column:
    return to_year_month(date_col).cast("long") * n_buckets + F.pmod(
        F.xxhash64(*key_cols), F.lit(n_buckets)
    )


def validate_lines(
    lines: DataFrame, blocked_spots: LookupTable, out: str, every: str | None = None
) -> StreamingQuery:
    """Append valid lines to ``out/clean`` and rejected lines, with a reason, to ``out/quarantine``."""
    spark = lines.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(rentals.judge(batch_df, blocked_spots)) as validated_df:
            Table(spark, f"{out}/clean").append(
                rentals.accepted(validated_df), batch_id
            )
            Table(spark, f"{out}/quarantine").append(
                rentals.get_rejected_lines(validated_df), batch_id
            )

    return runner.start(lines, process_batch, out, every)


def summarize_ingestion(clean_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Return line counts and billed totals per source file and outcome for the `validate_lines` tables."""
    accepted_df = clean_df.select(
        "source_file", F.lit(rentals.ACCEPTED).alias("outcome"), "total_revenue"
    )
    rejected_df = quarantine_df.select(
        "source_file", "reason", money.parse_amount("total_revenue")
    )
    return (
        accepted_df.union(rejected_df)
        .groupBy("source_file", "outcome")
        .agg(
            F.count("*").alias("n_rows"),
            F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("billed"),
        )
    )


def _make_keyed_merge(
    combine: Callable[[DataFrame], DataFrame], key_cols: list[str]
) -> Callable:
    """Build a merge function that combines new and existing rows by key, leaving other rows unchanged."""

    def merge(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        combined_df = combine(new_df.unionByName(old_df.join(new_df, key_cols, "semi")))
        return combined_df.unionByName(old_df.join(new_df, key_cols, "left_anti"))

    return merge


def _update_running_totals(
    table: Table, delta_df: DataFrame, key_cols: list[str], batch_id: int
) -> DataFrame:
    """Add a batch's amounts to the running totals and return the rows for the affected series-days."""
    sum_exprs = [
        F.sum(name).alias(name) for name in delta_df.columns if name not in key_cols
    ]
    merge_totals = _make_keyed_merge(
        lambda df: df.groupBy(*key_cols).agg(*sum_exprs), PANEL_KEY
    )
    table.merge(delta_df, merge_totals, batch_id)
    changed_keys_df = delta_df.select(*PANEL_KEY).distinct()
    return table.read(table.parts_of(delta_df)).join(changed_keys_df, PANEL_KEY, "semi")


def _get_uncounted_days(
    pending_df: DataFrame, processed_period: Period, period: Period
) -> DataFrame:
    """Return the vehicle-days in ``period`` that fall outside ``processed_period``."""
    return panel.vehicle_days(pending_df, period).filter(processed_period.lacks())


def maintain_summary(
    lines: DataFrame,
    blocked_spots: LookupTable,
    out: str,
    every: str | None = None,
    n_buckets: int = N_BUCKETS,
) -> StreamingQuery:
    """Incrementally update revenue, rented vehicles and coupons per series-day in ``out/summary``.

    Totals are stored per vehicle, so each is counted once even if its rentals arrive in different
    batches. The summary covers the reporting period of the extracts received so far. Rentals that
    extend beyond it are buffered in ``out/waiting`` with no expiry, and their remaining days are
    added as the period grows.
    """
    spark = lines.sparkSession
    partition_expr = _part("date", SERIES_KEY, n_buckets)
    vehicle_days = Table(spark, f"{out}/vehicle_days", partition_expr)
    summary = Table(spark, f"{out}/summary", partition_expr)
    pending = Table(spark, f"{out}/waiting")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pending rentals are published last, so a replayed batch starts from the same state.
        metadata = pending.notes()
        if batch_id <= metadata.get("batch_id", -1):
            return
        processed_period = Period.from_texts(metadata.get("period", []))
        period = processed_period.joined(rentals.get_reporting_period(batch_df))
        clean_df = rentals.clean(batch_df, blocked_spots)
        pending_df = pending.read() if metadata else clean_df.limit(0)
        new_days_df = panel.vehicle_days(clean_df, period)
        if period != processed_period:
            new_days_df = new_days_df.union(
                _get_uncounted_days(pending_df, processed_period, period)
            )
        with cached(new_days_df) as delta_df:
            totals_df = _update_running_totals(
                vehicle_days, delta_df, [*PANEL_KEY, "vehicle_id"], batch_id
            )
            with cached(panel.summarize_days(totals_df)) as updates_df:
                summary.upsert(updates_df, PANEL_KEY, batch_id)
        carryover_df = clean_df.union(pending_df)
        carryover_df = carryover_df.filter(
            period.lacks("rental_start") | period.lacks("rental_end")
        )
        pending.replace(carryover_df, period=period.to_texts(), batch_id=batch_id)

    return runner.start(lines, process_batch, out, every)


def read_summary(
    blocked_spots: LookupTable,
    out: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Read the `maintain_summary` results for any date range, defaulting to the processed period."""
    spark = blocked_spots.table.sparkSession
    pending = Table(spark, f"{out}/waiting")
    if not pending.exists():
        empty_df = rentals.clean(empty(spark, INPUT_SCHEMAS["rentals"]), blocked_spots)
        return panel.summarize_days(panel.vehicle_days(empty_df, Period()))
    processed_period = Period.from_texts(pending.notes()["period"])
    period = (
        processed_period.joined(Period(start, start))
        .joined(Period(end, end))
        .within(start, end)
    )
    summary_df = Table(spark, f"{out}/summary").read().filter(period.contains())
    if processed_period.joined(period) == processed_period:
        return summary_df
    return summary_df.unionByName(
        panel.summarize_days(
            _get_uncounted_days(pending.read(), processed_period, period)
        )
    )


def maintain_stays(
    lines: DataFrame,
    blocked_spots: LookupTable,
    out: str,
    every: str | None = None,
    n_buckets: int = N_BUCKETS,
    pad_days: int = PAD_DAYS,
) -> StreamingQuery:
    """Incrementally update vehicle stays in ``out/stays``. A late rental may merge several stays.

    Stays are partitioned by end month, so partitions that precede the start of the earliest new
    stay in their bucket are neither read nor rewritten.
    """
    key_cols = inventory.STAY_KEY
    table = Table(
        lines.sparkSession, f"{out}/stays", _part("end_date", key_cols, n_buckets)
    )
    merge_stays = _make_keyed_merge(
        partial(inventory.merge_intervals, owner=key_cols), key_cols
    )
    start_partition = _part("start_date", key_cols, n_buckets)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stays_df = inventory.stays(rentals.clean(batch_df, blocked_spots), pad_days)
        with cached(stays_df.drop("n_rentals")) as new_df:
            min_partitions = dict(
                new_df.groupBy(start_partition % n_buckets)
                .agg(F.min(start_partition))
                .collect()
            )
            table.merge(
                new_df,
                merge_stays,
                batch_id,
                lambda p: p >= min_partitions.get(p % n_buckets, p + 1),
            )

    return runner.start(lines, process_batch, out, every)


def maintain_alerts(
    lines: DataFrame,
    blocked_spots: LookupTable,
    bands: DataFrame,
    out: str,
    every: str | None = None,
    n_buckets: int = N_BUCKETS,
) -> StreamingQuery:
    """Track series-days with revenue per vehicle outside the prediction interval in ``out/alerts``.

    ``bands`` provides ``inventory_est``, ``y_q10`` and ``y_q90`` per series and day. An alert is
    cleared when later lines bring the value back within the interval.
    """
    spark = lines.sparkSession
    partition_expr = _part("date", SERIES_KEY, n_buckets)
    alert_period = Period.covering(bands)
    revenue = Table(spark, f"{out}/revenue", partition_expr)
    alerts = Table(spark, f"{out}/alerts", partition_expr)
    actual = F.try_divide("total_rev", "inventory_est")
    breach_type = F.when(actual < F.col("y_q10"), "low").when(
        actual > F.col("y_q90"), "high"
    )
    direction = F.when(actual > 0, breach_type).alias("direction")
    alert_cols = [actual.alias("actual"), "y_q10", "y_q90", direction]

    def merge_alerts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return new_df.dropna(subset="direction").unionByName(
            old_df.join(new_df, PANEL_KEY, "left_anti")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = alert_period.spread(
            rentals.clean(batch_df, blocked_spots), "rental_start", "rental_end"
        )
        with cached(
            daily_df.groupBy(*PANEL_KEY).agg(F.sum("daily_rev").alias("total_rev"))
        ) as delta_df:
            totals_df = _update_running_totals(revenue, delta_df, PANEL_KEY, batch_id)
            with cached(
                totals_df.join(bands, PANEL_KEY).select(*PANEL_KEY, *alert_cols)
            ) as updates_df:
                alerts.merge(updates_df, merge_alerts, batch_id)

    return runner.start(lines, process_batch, out, every)
