"""Key columns, business defaults and model feature groups."""

import datetime as dt

SERIES_KEY = ["spot_id", "vehicle_type"]
PANEL_KEY = ["date", *SERIES_KEY]
STATION_DAY_KEY = ["region_code", "date"]
TARGET = "rev_per_vehicle"

# Temperature (°C), humidity (%), rain (mm), wind (m/s) and sunshine (hours).
WEATHER_MEASURES = ["t", "rh", "p", "w", "s"]

# A vehicle counts toward a spot's inventory for this many days before and after each rental.
PAD_DAYS = 15

# Lookback window and forecast horizon.
HISTORY_DAYS = 60
HORIZON_DAYS = 20

# Train on dates up to the cutoff, using series with revenue on at least this fraction of them.
TRAIN_CUTOFF = dt.date(2024, 12, 31)
MIN_COVERAGE = 0.40

# A move must gain more than MIN_GAIN won per day; a vehicle count changes by at most MAX_SHIFT.
MIN_GAIN = 5000.0
MAX_SHIFT = 2

# Use land prices published for PRICE_YEAR, within BOX_DEGREES degrees of a spot.
PRICE_YEAR = 2023
BOX_DEGREES = 0.001

SEED = 42

# Maps each forecast column to its quantile.
FORECAST_QUANTILES = {
    "y_q10": 0.1,
    "y_q25": 0.25,
    "y_q50": 0.5,
    "y_q75": 0.75,
    "y_q90": 0.9,
}

# Forecaster feature groups. Known features are available for the target date;
# observed features are only available up to the forecast origin.
STATIC_CATEGORICAL_FEATURES = ["spot_id", "vehicle_type", "region_code"]
KNOWN_CATEGORICAL_FEATURES = [
    "dow",
    "week",
    "month",
    "quarter",
    "is_weekend",
    "is_holiday",
]
KNOWN_NUMERIC_FEATURES = [
    "day_to_offday",
    "offday_run",
    "rain_mm_lag1",
    "rh",
    "w",
    "inventory_est",
    "has_inventory",
    "avg_vehicle_age_inv",
    "avg_standard_rate_inv",
]
OBSERVED_NUMERIC_FEATURES = [
    "lag_1",
    "lag_7",
    "lag_28",
    "roll_mean_7",
    "roll_std_7",
    "utilization_7",
    "vehicle_count",
    "coupon_count",
    "coupon_flag_prev1",
    "coupon_count_lag7",
    "coupon_per_vehicle",
    "region_total_rev",
    "region_vehicle_count",
    "region_rev_per_vehicle",
    "region_vehicle_mean_rev",
]
CATEGORICAL_FEATURES = STATIC_CATEGORICAL_FEATURES + KNOWN_CATEGORICAL_FEATURES
NUMERIC_FEATURES = KNOWN_NUMERIC_FEATURES + OBSERVED_NUMERIC_FEATURES
