"""Week-ahead quantile forecasts of each series' weekly revenue per vehicle."""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpanel.config import SERIES_KEY, TARGET
from fleetpanel.functions.dates import DAYS_PER_YEAR
from fleetpanel.functions.numeric import safe_scale
from fleetpanel.models.quantile import fit_quantiles
from fleetpanel.models.tabular import WEEK_KEY, weekly_examples
from fleetpanel.period import Period
from fleetpanel.sources.scratch import materialize

WEEKLY_QUANTILES = {"y_q10": 0.1, "y_q50": 0.5, "y_q90": 0.9}


def _scale_to_series(value: str) -> Column:
    """Normalize by the series scale and take the signed square root to stabilize variance."""
    return F.signum(value) * F.sqrt(F.abs(value) / F.col("scale"))


def _feature_columns() -> list[Column]:
    angle = F.unix_date("week_end") * (2 * math.pi / DAYS_PER_YEAR)
    return [
        *map(_scale_to_series, ("rpv_lag_1", "rpv_lag_2", "rpv_mean_4", "rpv_mean_12")),
        F.log("scale"),
        F.log("mean_inventory"),
        1 / F.sqrt("mean_inventory"),
        F.log("mean_inventory") - F.log("inventory_lag_1"),
        F.col("stocked_share"),
        F.col("n_holidays"),
        F.col("n_offdays"),
        *(trig_fn(k * angle) for k in (1, 2) for trig_fn in (F.sin, F.cos)),
    ]


def forecast_weekly(
    days: DataFrame, calendar: DataFrame, period: Period, cutoff: dt.date
) -> DataFrame:
    """Forecast each complete week after the cutoff, as of the preceding Sunday.

    The model is trained on complete weeks up to the cutoff, with the last tenth held out for
    early stopping.
    """
    is_history = F.col("week_end") <= cutoff
    mean_abs_target = F.avg(F.when(is_history, F.abs(TARGET))).over(
        Window.partitionBy(*SERIES_KEY)
    )
    weeks = materialize(
        weekly_examples(days, calendar)[0]
        .withColumn("scale", safe_scale(mean_abs_target))
        .filter((F.col("n_days") == 7) & F.col(TARGET).isNotNull())
        .select(
            *WEEK_KEY,
            F.col(TARGET).alias("y_true"),
            "scale",
            F.array(*_feature_columns()).cast("array<double>").alias("features"),
            _scale_to_series(TARGET).alias("label"),
        )
    )
    is_validation = (
        F.datediff(F.lit(cutoff), "week_end") < period.within(end=cutoff).n_days // 10
    )
    examples = weeks.filter(is_history).withColumn("is_validation", is_validation)
    model = fit_quantiles(examples, len(_feature_columns()), WEEKLY_QUANTILES)

    scaled_quantiles = model.predict(model.standardize(F.col("features")))
    quantiles_in_won = F.transform(
        scaled_quantiles, lambda x: x * F.abs(x) * F.col("scale")
    )
    return (
        weeks.filter(F.date_sub("week_end", 6) > cutoff)
        .withColumn("bands", quantiles_in_won)
        .select(
            *WEEK_KEY,
            "y_true",
            *(F.get("bands", i).alias(name) for i, name in enumerate(WEEKLY_QUANTILES)),
        )
    )
