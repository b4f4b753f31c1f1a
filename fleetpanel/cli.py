"""Run a job or a predefined query. Spark is configured through spark-submit."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetpanel.config import TRAIN_CUTOFF
from fleetpanel.fleet import Fleet
from fleetpanel.jobs import (
    calendar,
    explore,
    forecast,
    hierarchy,
    ingest,
    land,
    series,
    store,
    streams,
    studies,
    weather,
)
from fleetpanel.jobs.reporting import log, publish
from fleetpanel.plans.catalog import all_queries


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a predefined query on a directory of Parquet inputs."""
    return all_queries()[name](spark, data)


JOBS = [
    ingest.clean_rentals,
    ingest.check_spots,
    ingest.import_weather_files,
    weather.collect_weather,
    weather.store_weather_archive,
    weather.upsert_weather,
    land.site_land_price,
    store.build_feature_store,
    store.import_feature_store,
    store.store_daily_panel,
    store.refresh_daily_panel,
    explore.eda_report,
    calendar.trend_changes,
    calendar.train_day_factor,
    calendar.score_day_factor,
    series.fit_series_model,
    series.rebalance_fleet,
    forecast.train_forecaster,
    forecast.forecast_ahead,
    forecast.backtest_forecaster,
    forecast.walk_forward_backtest,
    forecast.forecaster_importance,
    forecast.what_if,
    forecast.cold_start_forecast,
    forecast.reallocate_fleet,
    forecast.project_plans,
    studies.forward_ablation,
    studies.tune_boosted_model,
    studies.categorical_holdout,
    studies.boosted_baseline,
    studies.label_time_folds,
    studies.tabular_cv,
    studies.weekly_tabular_cv,
    studies.sequence_cv,
    hierarchy.hierarchical_forecast,
    hierarchy.node_arima_models,
    hierarchy.hierarchical_bands,
    streams.stream_rental_ingest,
    streams.stream_daily_summary,
    streams.stream_presence_intervals,
    streams.stream_weather_scores,
    streams.stream_band_alerts,
    query,
]

_DATE = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}

# argparse settings by job parameter name. Each parameter becomes a CLI option of the same name.
_OPTIONS = {
    "out": {"help": "folder for the job's tables"},
    "store": {"help": "location of the feature store"},
    "feather": {"help": "a Feather file, or a folder or glob of them"},
    "panel": {"help": "location of the stored daily panel"},
    "model": {"help": "location of the model"},
    "archive": {"help": "location of the weather archive"},
    "bands": {"help": "location of the stored forecast bands"},
    "template": {"help": "path of a station's file, with {code} for its code"},
    "extract": {"help": "name of the newly arrived extract"},
    "start": {**_DATE, "help": "first date"},
    "end": {**_DATE, "help": "last date"},
    "spans": {
        **_DATE,
        "nargs": 2,
        "action": "append",
        "help": "a first and last date; may repeat",
    },
    "stations": {"type": int, "nargs": "+", "help": "station codes"},
    "year": {"type": int, "help": "year of the published prices"},
    "column": {"help": "numeric model input to change"},
    "change": {"type": float, "help": "amount to add to it"},
    "inputs": {"nargs": "+", "help": "columns to learn from"},
    "measure": {"help": "column to forecast"},
    "horizon": {"type": int, "help": "days to forecast"},
    "test_days": {"type": int, "help": "days to hold out"},
    "n_folds": {"type": int, "help": "number of time-ordered folds"},
    "n_trials": {"type": int, "help": "number of settings to try"},
    "max_broadcast_rows": {
        "type": int,
        "help": "most distinct binned rows to send to each fit",
    },
    "max_iterations": {"type": int, "help": "limit on training passes"},
    "allow_empty": {
        "action": "store_true",
        "help": "store a flat model if nothing can be learned",
    },
    "min_gain": {"type": float, "help": "won per day that a move must gain"},
    "max_moves": {"type": int, "help": "limit on moves per vehicle type"},
    "max_shift": {"type": int, "help": "most vehicles that a series may gain or lose"},
    "within_regions": {"action": "store_true", "help": "keep vehicles in their region"},
    "every": {
        "help": "run for ever, with a batch at this interval, such as '5 minutes'"
    },
    "max_files": {"type": int, "help": "limit on files per batch"},
    "n_buckets": {"type": int, "help": "parts per month in a new stream's tables"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "data": {"help": "folder that holds the inputs as NAME.parquet"},
}

# Options shared by all jobs that read raw inputs, to load some from exports instead of Parquet.
_EXPORT_OPTIONS = {
    "rental_csv": {"help": "glob of the monthly CSV extracts"},
    "spot_csv": {"help": "the spot list as CSV"},
    "holiday_feather": {"help": "the holiday list as a Feather file"},
    "weather_feather": {"help": "a station's Feather file, with {code} for its code"},
    "blocked_ids": {"type": int, "nargs": "*", "help": "ids of the spots to leave out"},
}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_command(subparsers: argparse._SubParsersAction, job: Callable) -> None:
    description = inspect.getdoc(job)
    summary = description.partition("\n")[0].replace("%", "%%")
    subparser = subparsers.add_parser(
        job.__name__.replace("_", "-"), help=summary, description=description
    )
    subparser.set_defaults(job=job)
    source_parameter, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        is_required = parameter.default is parameter.empty
        required_or_default = (
            {"required": True} if is_required else {"default": parameter.default}
        )
        subparser.add_argument(
            _to_cli_flag(parameter.name),
            **required_or_default,
            **_OPTIONS[parameter.name]
        )
    subparser.add_argument(
        "--save", help="publish the result here instead of showing its first rows"
    )
    if source_parameter.name == "fleet":
        input_group = subparser.add_argument_group("inputs")
        input_group.add_argument("--data", **_OPTIONS["data"])
        input_group.add_argument(
            "--cutoff", **_DATE, default=TRAIN_CUTOFF, help="last training date"
        )
        for name, option in _EXPORT_OPTIONS.items():
            input_group.add_argument(_to_cli_flag(name), **option)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetpanel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _add_command(subparsers, job)
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    source = spark = SparkSession.builder.appName("fleetpanel").getOrCreate()
    source_name, *parameters = inspect.signature(options["job"]).parameters
    if source_name == "fleet":
        fleet = Fleet(spark, options["data"], options["cutoff"])
        source = ingest.with_exports(
            fleet, **{name: options[name] for name in _EXPORT_OPTIONS}
        )
    result = options["job"](source, **{name: options[name] for name in parameters})
    if options["save"]:
        publish(result, options["save"])
    else:
        result.show(truncate=False)
