"""Compute land prices from raw XML responses."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from fleetpanel.concurrency import run_in_parallel
from fleetpanel.config import PRICE_YEAR
from fleetpanel.fleet import Fleet
from fleetpanel.jobs.reporting import publish
from fleetpanel.operators import land, responses
from fleetpanel.sources.scratch import materialize


def _parse_and_quarantine(
    fleet: Fleet, name: str, parse: Callable, out: str
) -> DataFrame:
    """Parse a response log, and publish failed and malformed responses to ``out/unusable_NAME``."""
    parsed_df = materialize(responses.clear_parsed_bodies(parse(fleet.input(name))))
    publish(responses.get_invalid_responses(parsed_df), f"{out}/unusable_{name}")
    return parsed_df


def parsed_prices(fleet: Fleet, out: str) -> DataFrame:
    return _parse_and_quarantine(fleet, "price_responses", land.parse_prices, out)


def parsed_parcel_lists(fleet: Fleet, out: str) -> DataFrame:
    return _parse_and_quarantine(
        fleet, "parcel_responses", land.parse_parcel_lists, out
    )


def site_land_price(fleet: Fleet, out: str, year: int = PRICE_YEAR) -> DataFrame:
    """Publish the mean land price around each site, and quarantine invalid responses."""
    parsers = [
        partial(parse, fleet, out) for parse in (parsed_parcel_lists, parsed_prices)
    ]
    parcel_lists, prices = run_in_parallel(fleet.spark, parsers)
    return publish(
        land.site_prices(parcel_lists, land.parcel_prices(prices), year),
        f"{out}/site_prices",
    )
