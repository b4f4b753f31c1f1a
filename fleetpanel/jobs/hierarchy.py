"""Reconciled forecasts for regions, spots and series from a stored panel."""

from pyspark.sql import DataFrame

from fleetpanel.config import HORIZON_DAYS, TARGET
from fleetpanel.fleet import Fleet
from fleetpanel.jobs.store import FeatureStore
from fleetpanel.models import nodes
from fleetpanel.operators import hierarchy
from fleetpanel.period import Period


def _build_histories(
    fleet: Fleet, panel: str, measure: str, horizon: int
) -> tuple[DataFrame, Period]:
    if horizon < 1:
        raise ValueError("The horizon must be at least one day")
    store = FeatureStore(fleet, panel)
    daily_df = store.eventful_days(store.period)
    period = store.period
    if "region_code" not in daily_df.columns:
        daily_df = daily_df.join(
            fleet.directory.select("spot_id", "region_code"), "spot_id"
        )
    return (
        hierarchy.build_node_histories(
            hierarchy.to_leaf_rows(daily_df, measure), period
        ),
        period,
    )


def hierarchical_forecast(
    fleet: Fleet, panel: str, horizon: int = HORIZON_DAYS, measure: str = TARGET
) -> DataFrame:
    """Return reconciled naive and ARIMA forecasts from a stored panel or feature store."""
    return nodes.forecast_and_reconcile(
        *_build_histories(fleet, panel, measure, horizon), horizon
    )


def node_arima_models(
    fleet: Fleet, panel: str, horizon: int = HORIZON_DAYS, measure: str = TARGET
) -> DataFrame:
    """Fit a weekly ARIMA model for every region, spot and series of a stored panel."""
    return nodes.fit_arima_models(
        _build_histories(fleet, panel, measure, horizon)[0], horizon
    )


def hierarchical_bands(
    fleet: Fleet, panel: str, horizon: int = HORIZON_DAYS, measure: str = TARGET
) -> DataFrame:
    """Return reconciled forecasts with 95% prediction intervals from a panel or feature store."""
    return nodes.forecast_with_intervals(
        *_build_histories(fleet, panel, measure, horizon), horizon
    )
