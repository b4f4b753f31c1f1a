"""Build sliding windows of consecutive days as inputs for sequence models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpanel.config import HISTORY_DAYS, SERIES_KEY, TARGET
from fleetpanel.operators.features import series_window
from fleetpanel.operators.training import TRAIN, VALIDATION, TrainingSet, earns


def collect_series_arrays(
    panel_df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per series with its ``first_day`` and each column as a date-ordered array.

    Each array spans the whole period. Slicing it is much cheaper than a sliding window that
    collects sixty values for every row.
    """
    columns = list(dict.fromkeys(columns))
    sorted_days = F.sort_array(F.collect_list(F.struct("date", *columns))).alias("days")
    arrays_df = panel_df.groupBy(*SERIES_KEY).agg(
        F.min("date").alias("first_day"), sorted_days, *extra_aggs
    )
    return arrays_df.withColumns({name: F.col("days")[name] for name in columns}).drop(
        "days"
    )


def _explode_positions(
    arrays_df: DataFrame, array_col: str, start: int, end_offset: int, date_col: str
) -> DataFrame:
    """Emit a row per 1-based position ``at``, from ``start`` to array size minus ``end_offset``."""
    end = F.size(array_col) - end_offset
    return (
        arrays_df.filter(end >= start)
        .withColumn("at", F.explode(F.sequence(F.lit(start), end)))
        .withColumn(date_col, F.date_add("first_day", F.col("at") - 1))
    )


def build_horizon_frames(
    panel_df: DataFrame,
    training_set: TrainingSet,
    known: Mapping[str, str],
    observed: Sequence[str],
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Build one example per series and forecast origin, with past and future target values.

    ``panel_df`` must cover the training series without date gaps. ``known`` maps known future
    covariates to the names of their horizon arrays; ``observed`` covariates are read at the
    origin. Training examples end on or before the series' last training day, and each series'
    validation example covers the holdout period.
    """
    horizon = training_set.holdout_days
    date = F.col("date")
    position = F.col("at")
    arrays_df = collect_series_arrays(
        panel_df.filter(training_set.period.contains()).withColumn(
            "y", F.when(earns(), F.col(TARGET))
        ),
        ["y", *known, *observed],
        F.min(F.when(earns(), date)).alias("first_earning"),
        F.max(F.when(earns() & (date <= training_set.last_train_day), date)).alias(
            "last_train"
        ),
    )
    split = F.when(F.datediff("last_train", "origin") >= horizon, TRAIN).when(
        F.col("origin") == training_set.last_train_day, VALIDATION
    )
    return (
        _explode_positions(arrays_df, "y", history_days, horizon, "origin")
        .filter(
            (F.datediff("origin", "first_earning") >= history_days - 1)
            & split.isNotNull()
        )
        .select(
            *SERIES_KEY,
            "origin",
            split.alias("split"),
            F.slice("y", position - history_days + 1, history_days).alias("y_history"),
            F.slice("y", position + 1, horizon).alias("y_future"),
            *(
                F.slice(column, position + 1, horizon).alias(name)
                for column, name in known.items()
            ),
            *(F.element_at(column, position).alias(column) for column in observed),
        )
    )


def with_filled_target(panel_df: DataFrame) -> DataFrame:
    """Add ``y_filled`` by forward-filling positive targets and backfilling any leading gap.

    Series with no positive target are dropped.
    """
    positive_target = F.when(earns(), F.col(TARGET))
    window = series_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_target = F.coalesce(
        F.last(positive_target, True).over(cumulative_window),
        F.first(positive_target, True).over(full_window),
    )
    return panel_df.withColumn("y_filled", filled_target).filter(
        F.col("y_filled").isNotNull()
    )


def build_trailing_windows(
    filled_df: DataFrame, feature_aliases: Mapping[str, str], length: int = HISTORY_DAYS
) -> DataFrame:
    """Return each day from `with_filled_target` with its preceding ``length`` days as arrays.

    The target array is ``y_seq``; ``feature_aliases`` maps additional columns to their array names.
    """
    aliases = {"y_filled": "y_seq", **feature_aliases}
    position = F.col("at")
    return _explode_positions(
        collect_series_arrays(filled_df, list(aliases)),
        "y_filled",
        length + 1,
        0,
        "date",
    ).select(
        "date",
        *SERIES_KEY,
        F.element_at("y_filled", position).alias("y_filled"),
        *(
            F.slice(column, position - length, length).alias(name)
            for column, name in aliases.items()
        ),
    )
