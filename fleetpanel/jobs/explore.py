"""Exploratory data analysis (EDA) report for a feature store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpanel.jobs.reporting import publish_all
from fleetpanel.jobs.store import read_store
from fleetpanel.operators import explore
from fleetpanel.period import Period
from fleetpanel.sources.scratch import materialize


def _to_report_cells(
    df: DataFrame, section: str, row_key: str, col_key: str | None, value_col: str
) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.col(row_key).cast("string").alias("row_key"),
        (F.col(col_key) if col_key else F.lit("")).alias("col_key"),
        F.col(value_col).alias("value"),
    )


def eda_report(spark: SparkSession, store: str, out: str) -> DataFrame:
    """Publish correlations, the weekly trend, weekday means by vehicle type, and holiday means.

    Returns all report cells in long format.
    """
    features = read_store(spark, store)
    totals = materialize(explore.type_day_totals(features))
    correlation, trend, by_weekday, holiday = publish_all(
        out,
        correlation=explore.feature_correlations(features),
        weekly_trend=explore.weekly_trend(totals, Period.covering(totals)),
        type_weekday=explore.type_by_weekday(totals),
        holiday=explore.holiday_means(totals),
    )
    long_form = by_weekday.unpivot("vehicle_type", None, "dow", "mean_rpv").dropna()
    sections = [
        _to_report_cells(correlation, "correlation", "feature_a", "feature_b", "r"),
        _to_report_cells(trend, "weekly_trend", "week_end", None, "mean_rpv"),
        _to_report_cells(long_form, "type_weekday", "vehicle_type", "dow", "mean_rpv"),
        _to_report_cells(holiday, "holiday", "is_holiday", None, "mean_rpv"),
    ]
    return reduce(DataFrame.unionByName, sections)
