"""Test data builders. All plates, amounts, responses and malformed strings are synthetic."""

import datetime as dt
import json
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fleetpanel.fleet import Fleet
from fleetpanel.sources.schemas import INPUT_SCHEMAS, to_ddl

# Ground-truth parameters of the synthetic demand, which the models should recover.
WEEKDAY_DEMAND = (0.9, 0.8, 0.8, 0.85, 1.0, 1.35, 1.3)
HOLIDAY_DEMAND = 1.4
SEASONAL_AMPLITUDE = 0.2

FIRST_DAY = dt.date(2023, 12, 1)
LAST_DAY = dt.date(2025, 2, 28)
REGIONS = ["서울특별시"] * 4 + ["대구광역시", "경상도", "부산광역시", "어딘가"]
DAY_RATES = {"경형": 30_000, "준중형": 45_000, "중형SUV": 80_000}

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}


def day(text: str) -> dt.date:
    """Parse an ISO date. The year defaults to 2023 if omitted, as in ``01-06``."""
    return dt.date.fromisoformat(text if len(text) > 5 else f"2023-{text}")


def at(date: str | dt.date | None, hour: int = 10) -> dt.datetime | None:
    return date and dt.datetime.combine(
        day(date) if isinstance(date, str) else date, dt.time(hour)
    )


def line(
    start="01-10", end=..., amount="10,000", plate="V1", spot=1, label="경형", **changes
):
    """Build a billing line with valid defaults; override fields to create edge cases."""
    return {
        "source_file": "revenue_202301.csv",
        "rental_start": at(start),
        "rental_end": at(start if end is ... else end, 18),
        "total_revenue": amount,
        "vehicle_id": plate,
        "spot_id": spot,
        "vehicle_type": label,
        "is_business": False,
        "insurance_fee": "5,000",
        "coupon_name": None,
    } | changes


def response(number, body, status=200, hour=10, **request_params):
    metadata = {"response_id": number, "fetched_at": at("03-01", hour)}
    return metadata | {"http_status": status, "body": body} | request_params


def make_weather_body(*items) -> str:
    return json.dumps({"response": {"body": {"items": {"item": list(items)}}}})


def make_price_body(*prices) -> str:
    fields = "".join(
        f"<field><pblntfPclnd>{price}</pblntfPclnd></field>" for price in prices
    )
    return f'<?xml version="1.0" encoding="UTF-8"?><response>{fields}</response>'


def make_parcel_body(*parcel_ids) -> str:
    return (
        "<collection>"
        + "".join(f"<lot><pnu>{pnu}</pnu></lot>" for pnu in parcel_ids)
        + "</collection>"
    )


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build the named input as an Arrow table from dicts, or tuples in schema column order."""
    columns = INPUT_SCHEMAS[name]
    records = [
        r if isinstance(r, dict) else dict(zip(columns, r, strict=True)) for r in rows
    ]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist(records, schema)


def make_input_df(spark, name: str, rows):
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(INPUT_SCHEMAS[name])
    )


def make_fleet(spark, rentals=(), **rows_by_table) -> Fleet:
    """Build Fleet from the given rows. Omitted input tables are empty."""
    rows_by_table["rentals"] = rentals
    return Fleet(
        spark,
        **{
            name: make_input_df(spark, name, rows_by_table.get(name, ()))
            for name in INPUT_SCHEMAS
        },
    )


def write_tables(output_dir: Path, rows_by_table: dict) -> str:
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def season(date: dt.date) -> float:
    return 1 - SEASONAL_AMPLITUDE * math.cos(
        2 * math.pi * date.timetuple().tm_yday / 365.25
    )


def _make_dates():
    return [FIRST_DAY + dt.timedelta(n) for n in range((LAST_DAY - FIRST_DAY).days + 1)]


def _make_holidays():
    single_day = [
        "2023-12-25",
        "2024-03-01",
        "2024-04-10",
        "2024-06-06",
        "2024-12-25",
        "2025-01-01",
    ]
    multi_day = {
        "2024-02-09": 4,
        "2024-05-05": 2,
        "2024-09-16": 3,
        "2025-01-28": 3,
        "2025-02-28": 4,
    }
    dates = [
        day(start) + dt.timedelta(n)
        for start, n_days in multi_day.items()
        for n in range(n_days)
    ]
    return [(date, "holiday") for date in [*map(day, single_day), *dates]] + [
        (day(single_day[0]), None)
    ]


def _make_regular_lines(rng, holidays):
    """Yield billing lines. Demand varies by spot and day, and is sublinear in the vehicle count.

    Vehicles are reallocated across spots roughly every quarter. The total stays constant so that
    fleet size is not confounded with seasonality.
    """
    allocations = {
        label: [rng.permutation([1, 2, 3, 4] * 2) for _ in range(6)]
        for label in DAY_RATES
    }
    for spot in range(1, len(REGIONS) + 1):
        for label, rate in DAY_RATES.items():
            base_demand = (
                0.1 if (spot, label) == (2, "중형SUV") else rng.uniform(0.8, 2.5)
            )
            for n, date in enumerate(_make_dates()):
                n_vehicles = allocations[label][n // 85][spot - 1]
                demand_factor = WEEKDAY_DEMAND[date.weekday()] * season(date)
                demand_factor *= HOLIDAY_DEMAND if date in holidays else 1
                for _ in range(rng.poisson(base_demand * n_vehicles**0.5)):
                    yield line(
                        date,
                        amount=f"{rate * demand_factor * rng.lognormal(0, 0.25):,.0f}",
                        plate=f"{label}-{spot}-{rng.integers(n_vehicles)}",
                        spot=spot,
                        label=label,
                        source_file=f"revenue_{date:%Y%m}.csv",
                        coupon_name="welcome" if rng.random() < 0.1 else None,
                    )


def _make_edge_case_lines():
    base_date = "2024-06-10"
    source_file = "revenue_202406.csv"
    amounts = ["0", " 0,0.0 ", "-0", None, "", " ", "-900,000", "1,234.5"]
    amounts += ["12원", "1.2.3", "7\n", "1e3"]
    edge_cases = [
        *({"amount": text} for text in amounts),
        *({"insurance_fee": text} for text in ("0", None, "n/a")),
        *({"coupon_name": text} for text in ("", " ", "NULL", 'a "b",\\\n😀')),
        *({"is_business": flag} for flag in (True, None)),
        *({"spot": spot} for spot in (None, 66, 77)),
        *({"label": label} for label in (None, "경차", "준중형 ")),
        *({"end": end} for end in (None, "2024-06-09", "2024-08-20", "2099-12-31")),
        {"plate": None, "spot": 77, "label": "준중형"},
        {"amount": "-50,000", "spot": 77, "label": "중형SUV"},
        *[{"plate": "twice"}] * 3,
    ]
    lines = [
        line(base_date, source_file=source_file, **overrides)
        for overrides in edge_cases
    ]
    return lines + [
        line(base_date, plate="twice", source_file="revenue_202408.csv"),
        line(None, base_date, source_file=source_file),
        line(base_date, source_file="revenue_202413.csv"),
        line("2023-11-28", spot=88, source_file="revenue_202312.csv"),
        line("2023-11-28", spot=3, label="준중형 ", source_file="revenue_202312.csv"),
        line("2023-08-01", plate="long gone", source_file="revenue_202312.csv"),
        line("2024-12-20", spot=99, label="전기", source_file="revenue_202502.csv"),
    ]


def _make_weather(rng):
    lows = [-5, 30, -20, 0, 0]
    highs = [32, 100, 25, 9, 13]
    rows = [
        (code, date, *rng.uniform(lows, highs).clip(0).round(1).tolist())
        for code in (108, 143, 999)
        for date in _make_dates()
        if rng.random() > 0.02
    ]
    duplicate_date = day("2024-05-01")
    return rows + [
        rows[10],
        (108, duplicate_date, math.nan, None, 3.0, math.inf, 1.0),
        (159, duplicate_date, 20.0, math.nan, 0.0, 1.0, 1.0),
    ]


def _make_bulletins():
    rng = np.random.default_rng(11)
    lows = [-5, 30, 0, 0, 0]
    highs = [32, 100, 25, 9, 13]
    issue_dates = [LAST_DAY + dt.timedelta(n) for n in range(-25, 3)]
    rows = [
        (
            code,
            at(issue_date, 6),
            issue_date + dt.timedelta(lead_days),
            *rng.uniform(lows, highs).tolist(),
        )
        for code in (108, 999)
        for issue_date in issue_dates
        for lead_days in range(1, 21)
    ]
    return rows + [rows[0], (*rows[1][:3], math.nan, None, 3.0, math.inf, 1.0)]


def _make_weather_responses():
    valid_item = {
        "avgTa": "1.5",
        "avgRhm": "60",
        "sumRn": "",
        "avgWs": "3.1",
        "ssDur": "7",
    }
    bodies = [
        make_weather_body(valid_item),
        make_weather_body({}),
        make_weather_body(dict.fromkeys(valid_item, "")),
        make_weather_body(dict.fromkeys(valid_item, None), valid_item),
        make_weather_body(
            valid_item | {"avgTa": -3.25, "avgRhm": " 55 ", "sumRn": "-"}
        ),
        make_weather_body(),
        make_weather_body(valid_item)[:-3],
        "slow down",
        "",
    ]
    rows = [
        response(n, body, region_code=159, obs_date=day("2024-05-01") + dt.timedelta(n))
        for n, body in enumerate(bodies)
    ]
    retry_params = {"region_code": 300, "obs_date": day("2024-07-01")}
    return rows + [
        rows[0],
        response(20, make_weather_body(valid_item), hour=9, **retry_params),
        response(21, make_weather_body(valid_item | {"avgTa": "9"}), **retry_params),
        response(22, make_weather_body(valid_item | {"avgTa": "7"}), **retry_params),
        response(
            23, make_weather_body(valid_item), status=500, hour=11, **retry_params
        ),
        response(24, None, status=None, region_code=300, obs_date=day("2024-07-02")),
    ]


def _make_land_inputs(rng, spots):
    spot_coords = [(lat, lon) for _, _, _, lat, lon in spots[:6] for _ in range(12)]
    points = np.array(spot_coords) + rng.uniform(-0.0015, 0.0015, (len(spot_coords), 2))
    parcels = [(f"{n:019d}", *point) for n, point in enumerate(points.tolist())]
    parcels += [
        ("no place", None, 127.0),
        ("nowhere", math.nan, 127.0),
        ("zero", 0.0, -0.001),
    ]
    raw_prices = [(str(rng.integers(1, 9_000_000)),) for _ in parcels]
    raw_prices[:7] = [(), ("",), ("", "5"), (" 70 ",), ("1,000",), ("0",), ("9" * 19,)]
    price_responses = [
        response(n, make_price_body(*prices), pnu=pnu, price_year=2023 - (n % 9 == 8))
        for n, ((pnu, _, _), prices) in enumerate(zip(parcels, raw_prices, strict=True))
    ]
    retry_params = {"pnu": parcels[10][0], "price_year": 2023, "hour": 12}
    price_responses += [
        price_responses[9],
        response(200, make_price_body("1")[:-4], **retry_params),
        response(201, make_price_body("2"), status=503, **retry_params),
    ]
    parcel_ids = [pnu for pnu, _, _ in parcels]
    raw_parcel_ids = [*parcel_ids[:12], parcel_ids[9], "", f" {parcel_ids[9]}"]
    parcel_responses = [
        response(1, make_parcel_body(*raw_parcel_ids), lat=36.0, lon=127.0),
        response(2, make_parcel_body(*parcel_ids[:3]), hour=9, lat=36.0, lon=127.0),
        response(3, make_parcel_body(), lat=36.1, lon=127.0),
        response(4, "quota & more", lat=36.2, lon=127.0),
    ]
    return {
        "parcels": parcels,
        "price_responses": price_responses,
        "parcel_responses": parcel_responses + parcel_responses[:1],
    }


def tables() -> dict[str, list]:
    rng = np.random.default_rng(7)
    holidays = _make_holidays()
    lines = list(_make_regular_lines(rng, {date for date, _ in holidays}))
    spots = [
        (n, region, f"district {n % 3}", 37 + n / 900, 127.0)
        for n, region in enumerate(REGIONS, 1)
    ]
    spots += [
        spots[0],
        (1, None, "district 9", 1.0, 1.0),
        (None, "서울특별시", None, None, None),
        (55, "서울특별시 ", None, 0.0, 0.0),
    ]
    plates = sorted({(row["vehicle_id"], row["vehicle_type"]) for row in lines})
    earliest_date = day("2018-01-01")
    vehicles = [
        (
            plate,
            label,
            earliest_date + dt.timedelta(int(rng.integers(2400))),
            float(DAY_RATES[label]),
        )
        for plate, label in plates[1:]
    ]
    vehicles += [
        (plates[1][0], None, None, math.inf),
        ("twice", "캠핑형", None, None),
        vehicles[2],
    ]
    plans = [
        (plan, spot, "Compact", count, at("2024-12-01", hour))
        for plan in ("lean", "bold")
        for spot in (1, 2, 3, 4040)
        for count, hour in ((spot % 7, 9), (2, 9), (None, 10), (-1, 11))
    ]
    population = [
        ("서울특별시", f"district {n % 3}", f"quarter {n}", age_band, count)
        for n in range(7)
        for age_band, count in (("20-29", 100 * n), ("20-29", 150), ("30-39", None))
    ]
    return {
        "rentals": lines + _make_edge_case_lines(),
        "spots": spots,
        "blocked_spots": [(66,), (66,), (None,), (12345,)],
        "vehicles": vehicles,
        "fleet_plans": [*plans, ("lean", 1, "Hovercraft", 3, at("2024-12-01"))],
        "holidays": holidays,
        "station_weather": _make_weather(rng),
        "weather_forecasts": _make_bulletins(),
        "population": [
            *population,
            ("대구광역시", "district 2", "quarter 0", "20-29", 40),
        ],
        "weather_responses": _make_weather_responses(),
        **_make_land_inputs(rng, spots),
    }
