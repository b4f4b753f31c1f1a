import math

import numpy as np

from fleetpanel.jobs import land as land_jobs
from fleetpanel.operators import land
from fleetpanel.sources.table import Table
from tests.made_up import (
    make_fleet,
    make_input_df,
    make_parcel_body,
    make_price_body,
    response,
)


def test_parses_only_first_price_from_well_formed_xml(spark):
    # Synthetic response bodies; the last few are deliberately malformed.
    expected_prices = {
        make_price_body("\n 120\t", "5"): 120,
        make_price_body("", "5"): None,
        make_price_body("-5"): None,
        make_price_body("9" * 18): 10**18 - 1,
        make_price_body("<![CDATA[7]]>"): 7,
        "<a><!-- <pblntfPclnd>1</pblntfPclnd> --></a>": None,
        '<a><pblntfPclnd unit="won">&#56;</pblntfPclnd></a>': 8,
        "<pblntfPclnd>3</pblntfPclnd>": None,
    }
    malformed = [
        make_price_body("1") + "<more/>",
        make_price_body("1 & 2"),
        "<a><b></a></b>",
        " ",
        "\x00",
    ]
    bodies = [*expected_prices, *malformed]
    responses = [
        response(n, body, pnu=str(n), price_year=2023) for n, body in enumerate(bodies)
    ]
    rows = land.parcel_prices(
        land.parse_prices(make_input_df(spark, "price_responses", responses))
    ).collect()
    assert {bodies[row.response_id]: row.price for row in rows} == expected_prices


def test_site_land_price_uses_requested_year_and_quarantines_invalid_responses(
    spark, out
):
    prices = [
        ("a", 2023, "100"),
        ("b", 2023, "400"),
        ("c", 2023, ""),
        ("a", 2022, "70"),
    ]
    price_responses = [
        response(n, make_price_body(price), pnu=pnu, price_year=year)
        for n, (pnu, year, price) in enumerate(prices)
    ]
    parcel_responses = [
        response(1, make_parcel_body("a", "a", "b", "c", "d"), lat=1.0, lon=1.0),
        response(2, make_parcel_body("b")[:-1], hour=12, lat=1.0, lon=1.0),
    ]
    fleet = make_fleet(
        spark, price_responses=price_responses, parcel_responses=parcel_responses
    )
    assert land_jobs.site_land_price(fleet, out).collect() == [(1, 1, 1, 5, 3, 200)]
    land_jobs.site_land_price(fleet, out, year=2022)
    assert Table(spark, f"{out}/site_prices").read().collect() == [(1, 1, 1, 5, 2, 70)]
    (quarantined,) = Table(spark, f"{out}/unusable_parcel_responses").read().collect()
    assert (quarantined.body, quarantined.problem) == (
        parcel_responses[1]["body"],
        "unreadable_body",
    )


def test_grid_cell_join_matches_brute_force_search(spark):
    rng = np.random.default_rng(1)
    centres = [
        (0.0, 0.0),
        (0.0, 0.0),
        (37.571, 126.976),
        (-33.002, 179.9995),
        (1e300, 1.0),
    ]
    points = [
        (np.array(c) + rng.uniform(-0.002, 0.002, 2)).tolist() for c in centres * 60
    ]
    edge_offsets = (-0.001, 0.001)
    duplicate_points = [centres[2]] * 1000
    points += [
        (lat + a, lon + b)
        for lat, lon in centres
        for a in edge_offsets
        for b in edge_offsets
    ]
    points += duplicate_points + [(-33.002, -179.9999)]
    invalid_coords = [(None, 0.0), (math.nan, math.nan), (math.inf, 0.0)]
    spots = [
        (n, None, None, *centre) for n, centre in enumerate(centres + invalid_coords)
    ]
    parcels = [(str(n), *point) for n, point in enumerate(points + invalid_coords)]

    matches_df = land.find_spot_parcels(
        make_input_df(spark, "spots", spots), make_input_df(spark, "parcels", parcels)
    )
    assert sorted(matches_df.select("spot_id", "pnu").collect()) == sorted(
        (spot, str(parcel))
        for spot, centre in enumerate(centres)
        for parcel, point in enumerate(points)
        if all(c - 0.001 <= p <= c + 0.001 for c, p in zip(centre, point, strict=True))
    )
