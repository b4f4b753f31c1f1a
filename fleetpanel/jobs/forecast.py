"""Jobs that train the main forecaster and run analyses with it."""

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpanel.concurrency import run_in_parallel
from fleetpanel.config import (
    FORECAST_QUANTILES,
    HISTORY_DAYS,
    HORIZON_DAYS,
    MAX_SHIFT,
    MIN_GAIN,
    PANEL_KEY,
    SERIES_KEY,
    TARGET,
)
from fleetpanel.fleet import Fleet
from fleetpanel.functions import metrics
from fleetpanel.jobs.reporting import log, publish, publish_all, report
from fleetpanel.jobs.store import FeatureStore
from fleetpanel.models import evaluation, scenarios
from fleetpanel.models.forecaster import Forecaster
from fleetpanel.operators import allocation, inventory
from fleetpanel.operators.calendar import calendar
from fleetpanel.operators.folds import time_folds
from fleetpanel.operators.partitioning import LookupTable, repartition_by
from fleetpanel.operators.rebalance import rebalance
from fleetpanel.operators.training import (
    TrainingSet,
    actual,
    build_forecaster_inputs,
    is_train,
    profile_panel,
)
from fleetpanel.period import Period
from fleetpanel.sources.scratch import materialize, scratch_scope


def load_daily_inputs(
    store: FeatureStore, series: DataFrame, period: Period
) -> DataFrame:
    """Load the forecaster's daily inputs for the given series over ``period``.

    The series filter is applied when the store is read, to avoid shuffling the other rows.
    """
    series_lookup = LookupTable.of(
        materialize(series.select(*SERIES_KEY).distinct()), SERIES_KEY
    )
    daily_df = store.days_of(series_lookup, period)
    stays = series_lookup.join_to(store.stays(), "semi")
    daily_df = repartition_by(daily_df, PANEL_KEY, series_lookup.n_rows * period.n_days)
    attributes = inventory.compute_inventory_attributes(
        stays, store.fleet.input("vehicles"), period
    )
    return build_forecaster_inputs(
        daily_df, calendar(store.fleet.input("holidays"), period), attributes
    )


def _prepare_inputs_with_history(
    model: Forecaster, store: FeatureStore, series: DataFrame, target_period: Period
) -> DataFrame:
    """Prepare and materialize model inputs for the target period and its lookback window."""
    inputs = load_daily_inputs(
        store, series, target_period.widened(before=HISTORY_DAYS)
    )
    return materialize(model.prepare(inputs))


def _horizon_period(origin: dt.date | None) -> Period:
    return Period.following(origin, HORIZON_DAYS)


def _steps_ahead() -> Column:
    return F.datediff("date", "origin").alias("h")


def fit_forecaster(
    fleet: Fleet,
    store: str,
    model: str,
    max_iterations: int = 1000,
    allow_empty: bool = False,
) -> DataFrame:
    """Fit and save the forecaster, and return the daily inputs of its training series.

    Raises ``ValueError`` if no series meets the minimum coverage, unless ``allow_empty`` is set.
    """
    features = FeatureStore(fleet, store)
    history_period = features.period.within(end=fleet.cutoff)
    training = TrainingSet.select(features.active_days(history_period), fleet.cutoff)
    if not training.period and not allow_empty:
        raise ValueError(
            f"No series in {store} earns on enough days up to {fleet.cutoff}"
        )
    inputs = materialize(load_daily_inputs(features, training.series, training.period))
    report(profile_panel(training.rows(inputs)), f"{model}/training_profile")
    forecaster = Forecaster.fit(
        inputs, features.days(history_period), training, max_iterations
    )
    forecaster.save(model)
    best = forecaster.regression.best[0]
    last = forecaster.regression.last
    log.info(
        "Kept pass %d of %d, loss %.5f",
        best.iteration,
        last.iteration,
        best.validation_loss,
    )
    return inputs


def train_forecaster(
    fleet: Fleet,
    store: str,
    model: str,
    max_iterations: int = 1000,
    allow_empty: bool = False,
) -> DataFrame:
    """Fit and save the forecaster, then reload it and forecast the holdout period."""
    inputs = fit_forecaster(fleet, store, model, max_iterations, allow_empty)
    forecaster = Forecaster.load(fleet.spark, model)
    origin = forecaster.training.last_train_day
    prepared_df = forecaster.prepare(
        inputs.filter(F.datediff(origin, "date") < HISTORY_DAYS)
    )
    targets = (
        forecaster.training.rows(prepared_df)
        .filter(~is_train())
        .withColumn("origin", origin)
    )
    return forecaster.forecast(prepared_df, targets).select(
        *PANEL_KEY, _steps_ahead(), actual(), *FORECAST_QUANTILES
    )


def backtest_forecaster(
    fleet: Fleet,
    store: str,
    model: str,
    out: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Publish one-day-ahead forecasts and per-series errors, by default after the cutoff."""
    forecaster = Forecaster.load(fleet.spark, model)
    features = FeatureStore(fleet, store)
    span = features.period.within(start or fleet.cutoff + dt.timedelta(1), end)
    prepared_df = _prepare_inputs_with_history(
        forecaster, features, forecaster.training.series, span
    )
    forecasts = forecaster.forecast(
        prepared_df, scenarios.next_day_targets(prepared_df, span)
    ).select(
        *SERIES_KEY,
        forecaster.training.time_index(),
        "date",
        actual(),
        F.col(scenarios.MEDIAN).alias("y_hat"),
        *FORECAST_QUANTILES,
    )
    forecasts = publish(forecasts, f"{out}/forecasts")
    publish(evaluation.errors(forecasts, SERIES_KEY), f"{out}/errors")
    return forecasts


def _backtest_fold(features: FeatureStore, fold: int, span: Period) -> DataFrame:
    """Forecast ``span`` with a model trained only on earlier dates."""
    fold_cutoff = (span.start or features.fleet.cutoff) - dt.timedelta(1)
    history_df = features.days(features.period.within(end=fold_cutoff))
    training = TrainingSet.select(history_df, fold_cutoff)
    inputs = materialize(load_daily_inputs(features, training.series, training.period))
    model = Forecaster.fit(inputs, history_df, training)
    by_series = training.rows(inputs).filter(is_train()).groupBy(*SERIES_KEY)
    averages = materialize(by_series.agg(F.avg(TARGET).alias("y_average")))
    prepared_df = _prepare_inputs_with_history(model, features, averages, span)
    origin = F.date_sub("date", F.datediff("date", span.first) % HORIZON_DAYS + 1)
    targets = scenarios.next_day_targets(prepared_df, span).withColumn("origin", origin)
    forecasts = (
        model.forecast(prepared_df, targets)
        .join(averages, SERIES_KEY)
        .withColumn("fold", F.lit(fold))
    )
    return forecasts.select(
        "fold",
        *PANEL_KEY,
        "origin",
        _steps_ahead(),
        actual(),
        "y_average",
        *FORECAST_QUANTILES,
    )


def walk_forward_backtest(
    fleet: Fleet, store: str, out: str, spans: Sequence[Sequence[dt.date]] | None = None
) -> DataFrame:
    """Retrain before each span and forecast it 20 days at a time; publish forecasts and errors.

    Each span is an inclusive (start, end) date pair. ``spans`` defaults to the validation periods
    of the three time-ordered folds.
    """
    features = FeatureStore(fleet, store)
    default_spans = [fold.validation for fold in time_folds(features.period)] or [
        Period()
    ]
    numbered_spans = enumerate(
        [Period(*span) for span in spans] if spans else default_spans, 1
    )
    fold_actions = [
        partial(_backtest_fold, features, *fold_args) for fold_args in numbered_spans
    ]
    with scratch_scope(fleet.spark):
        fold_forecasts = run_in_parallel(fleet.spark, fold_actions)
        forecasts = publish(reduce(DataFrame.union, fold_forecasts), f"{out}/forecasts")
    baseline_wape = metrics.wape("y_true", "y_average").alias("wape_average")
    medians = forecasts.withColumnRenamed(scenarios.MEDIAN, "y_hat")
    publish(
        evaluation.errors(medians, ["fold", *SERIES_KEY], baseline_wape),
        f"{out}/errors",
    )
    return forecasts


def forecaster_importance(fleet: Fleet, store: str, model: str) -> DataFrame:
    """Rank features by importance for one-day-ahead forecasts over all days with revenue."""
    forecaster = Forecaster.load(fleet.spark, model)
    features = FeatureStore(fleet, store)
    period = features.period
    prepared_df = _prepare_inputs_with_history(
        forecaster, features, forecaster.training.series, period
    )
    return scenarios.importance(
        forecaster, prepared_df, scenarios.next_day_targets(prepared_df, period)
    )


def what_if(
    fleet: Fleet, store: str, model: str, column: str, change: float
) -> DataFrame:
    """Forecast the 20 days after the cutoff with and without a change to one numeric feature."""
    scenarios.check_numeric_input(column)
    forecaster = Forecaster.load(fleet.spark, model)
    features = FeatureStore(fleet, store)
    prepared_df = _prepare_inputs_with_history(
        forecaster, features, forecaster.training.series, _horizon_period(fleet.cutoff)
    )
    return scenarios.what_if(
        forecaster, prepared_df, fleet.cutoff, column, change
    ).select(
        *SERIES_KEY,
        forecaster.training.time_index(),
        "dec_idx",
        "date",
        "value_orig",
        "value_cf",
        "pred_orig",
        "pred_cf",
        "uplift",
    )


def cold_start_forecast(fleet: Fleet, store: str, model: str) -> DataFrame:
    """Forecast the 20 days after the cutoff for series unseen in training that have inventory."""
    forecaster = Forecaster.load(fleet.spark, model)
    features = FeatureStore(fleet, store)
    horizon = _horizon_period(fleet.cutoff)
    has_inventory = F.col("inventory_est") > 0
    stocked_series = (
        features.active_days(horizon)
        .filter(has_inventory)
        .select(*SERIES_KEY)
        .distinct()
    )
    unseen_series = stocked_series.join(
        forecaster.training.series, SERIES_KEY, "left_anti"
    )
    prepared_df = _prepare_inputs_with_history(
        forecaster, features, unseen_series, horizon
    )
    targets = scenarios.horizon_targets(prepared_df.filter(has_inventory), fleet.cutoff)
    forecasts = forecaster.forecast(prepared_df, targets)
    train_df = forecaster.training.rows(
        features.active_days(forecaster.training.period)
    ).filter(is_train())
    return (
        scenarios.with_similar_series(forecasts, train_df)
        .filter(F.col("y_similar").isNotNull())
        .select(*PANEL_KEY, actual(), "y_similar", "basis", "y_q10", "y_q50", "y_q90")
    )


def forecast_ahead(fleet: Fleet, store: str, model: str) -> DataFrame:
    """Forecast 20 days past the store's last date, for every series with inventory on that date.

    Weather features come from the forecast bulletins issued up to that date, if any are available.
    """
    forecaster = Forecaster.load(fleet.spark, model)
    features = FeatureStore(fleet, store)
    origin = features.period.end or fleet.cutoff
    stocked_series = features.days(Period(origin, origin)).filter(
        F.col("inventory_est") > 0
    )
    prepared_df = _prepare_inputs_with_history(
        forecaster, features, stocked_series, _horizon_period(origin)
    )
    # Start the calendar early so a run of off-days spanning the store's last date is not truncated.
    horizon_calendar = calendar(
        fleet.input("holidays"),
        _horizon_period(origin).widened(HORIZON_DAYS, HORIZON_DAYS),
    )
    targets = scenarios.future_targets(
        prepared_df, origin, horizon_calendar, fleet.weather_outlook(origin)
    )
    forecasts = forecaster.forecast(prepared_df, targets)
    return forecasts.select(
        *PANEL_KEY, _steps_ahead(), "inventory_est", *FORECAST_QUANTILES
    )


def reallocate_fleet(
    fleet: Fleet,
    store: str,
    model: str,
    out: str,
    min_gain: float = MIN_GAIN,
    max_moves: int | None = None,
    max_shift: int = MAX_SHIFT,
) -> DataFrame:
    """Publish marginal revenue curves, profitable vehicle moves and the resulting allocation."""
    forecaster = Forecaster.load(fleet.spark, model)
    features = FeatureStore(fleet, store)
    planning_day = allocation.planning_day(features.period, fleet.cutoff)
    trained_series_df = forecaster.training.restrict(features.days(planning_day))
    current_inventory = materialize(
        allocation.standing_vehicles(trained_series_df, planning_day)
    )
    candidate_levels = allocation.nearby_levels(current_inventory, max_shift)
    prepared_df = _prepare_inputs_with_history(
        forecaster, features, forecaster.training.series, _horizon_period(fleet.cutoff)
    )
    scores = scenarios.score_levels(
        forecaster, prepared_df, fleet.cutoff, candidate_levels
    )
    scored_levels = materialize(current_inventory.join(scores, SERIES_KEY))
    curves, _ = publish_all(
        out,
        curves=allocation.marginal_curves(scored_levels),
        unscored=current_inventory.join(scored_levels, SERIES_KEY, "left_anti"),
    )

    moves, hit_move_limit = rebalance(curves, min_gain=min_gain, max_moves=max_moves)
    allocation_df, _ = publish_all(
        out,
        allocation=allocation.apply_moves(current_inventory, scored_levels, moves),
        moves=moves,
    )
    summary = allocation_df.agg(
        F.sum("revenue_before").alias("revenue_before"),
        F.sum("revenue_after").alias("revenue_after"),
        F.count_if(F.isnull("revenue_before")).alias("n_unscored"),
        F.lit(hit_move_limit).alias("ended_by_limit"),
    )
    report(summary, f"{out}/summary")
    return allocation_df


def project_plans(fleet: Fleet, store: str, model: str) -> DataFrame:
    """Forecast the daily revenue of each planner's allocation by vehicle type.

    Forecasts are conditional on the series having revenue, so they are weighted by that probability.
    """
    forecaster = Forecaster.load(fleet.spark, model)
    features = FeatureStore(fleet, store)
    plan_lines = allocation.plan_lines(fleet.input("fleet_plans"))
    prepared_df = _prepare_inputs_with_history(
        forecaster, features, plan_lines, _horizon_period(fleet.cutoff)
    )
    scores = scenarios.score_levels(forecaster, prepared_df, fleet.cutoff, plan_lines)
    history_df = features.eventful_days(features.period.within(end=fleet.cutoff))
    revenue_probabilities = scenarios.earning_chances(history_df)
    expected_revenue = scores.join(revenue_probabilities, SERIES_KEY).withColumn(
        "mean_rpv", F.expr("mean_rpv * chance")
    )
    return allocation.plan_totals(
        plan_lines.join(expected_revenue, [*SERIES_KEY, "level"], "left")
    )
