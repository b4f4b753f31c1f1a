"""Parse, merge and score daily weather observations per station, and find missing data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpanel.config import WEATHER_MEASURES, STATION_DAY_KEY
from fleetpanel.functions.documents import (
    parse_wrapped_json,
    parse_json_number,
    extract_json_fields,
)
from fleetpanel.functions.numeric import finite_or_null
from fleetpanel.functions.weather import DEFAULT_COMFORT, ComfortParams, weather_score
from fleetpanel.operators import responses
from fleetpanel.period import Period

# Maps each measure to (API field, default if missing, default if blank).
# The weather API leaves rainfall blank on dry days.
API_FIELDS = {
    "t": ("avgTa", 0.0, None),
    "rh": ("avgRhm", 0.0, None),
    "p": ("sumRn", 0.0, 0.0),
    "w": ("avgWs", 2.0, 2.0),
    "s": ("ssDur", 0.0, None),
}
_FIRST_ITEM_PATH = "response.body.items.item[0]"


def distinct_means() -> list[Column]:
    """Return aggregations that average each measure's distinct finite values, ignoring duplicates."""
    return [
        F.try_divide(
            F.sum_distinct(finite_or_null(name)), F.count_distinct(finite_or_null(name))
        ).alias(name)
        for name in WEATHER_MEASURES
    ]


def station_days(observations: DataFrame) -> DataFrame:
    """Aggregate the archive by station and day, averaging each measure's distinct values."""
    date = F.col("obs_date").alias("date")
    return observations.groupBy("region_code", date).agg(*distinct_means())


def with_weather_scores(
    weather_df: DataFrame,
    comfort: ComfortParams = DEFAULT_COMFORT,
    include_next_days: bool = False,
) -> DataFrame:
    """Add the driving weather score and the previous calendar day's rainfall to each station-day.

    With ``include_next_days``, also emit lagged rainfall for an unobserved day after an observed one.
    """
    next_day = F.date_add("date", 1).alias("date")
    lagged_rain_df = weather_df.select(
        "region_code", next_day, F.col("p").alias("rain_mm_lag1")
    )
    scored_df = weather_df.withColumn("weather_score", weather_score(comfort=comfort))
    return scored_df.join(
        lagged_rain_df, STATION_DAY_KEY, "full" if include_next_days else "left"
    )


def look_up(
    requests: DataFrame, weather_df: DataFrame, comfort: ComfortParams = DEFAULT_COMFORT
) -> DataFrame:
    """Join measures and scores to the requested station-days; ``has_data`` is false if unmatched."""
    scored_df = weather_df.withColumns(
        {"weather_score": weather_score(comfort=comfort), "has_data": F.lit(True)}
    )
    return requests.join(scored_df, STATION_DAY_KEY, "left").fillna({"has_data": False})


def parse_responses(response_log: DataFrame) -> DataFrame:
    """Parse the five measures from each response's first item into a ``content`` struct."""
    item = F.col("item")
    fields = [field for field, _, _ in API_FIELDS.values()]
    measures = [
        parse_json_number(item[field], missing_default, blank_default).alias(name)
        for name, (field, missing_default, blank_default) in API_FIELDS.items()
    ]
    # Using explode(array(...)) instead of a plain projection stops Spark from re-evaluating the
    # expression for every filter and field that references it.
    return (
        response_log.withColumn(
            "document",
            F.explode(F.array(parse_wrapped_json(responses.successful_body()))),
        )
        .withColumn(
            "item",
            F.explode(
                F.array(extract_json_fields("document", _FIRST_ITEM_PATH, fields))
            ),
        )
        .select(
            *response_log.columns,
            F.when(item.isNotNull(), F.struct(*measures)).alias("content"),
        )
    )


def get_latest_observations(parsed_df: DataFrame) -> DataFrame:
    """Return one observation per station and day, taken from the latest valid response."""
    latest_df = responses.get_latest_valid_responses(
        parsed_df.withColumnRenamed("obs_date", "date"), STATION_DAY_KEY
    )
    return latest_df.select(*STATION_DAY_KEY, *responses.RECENCY_ORDER, "content.*")


def build_station_day_grid(stations: DataFrame, period: Period) -> DataFrame:
    """Generate one row per station and day in the period."""
    return stations.withColumn("date", F.explode(period.days()))


def find_missing_station_days(
    expected_df: DataFrame, available_df: DataFrame, response_log: DataFrame
) -> DataFrame:
    """Return missing station-days with their download attempt count and latest HTTP status."""
    attempts = (
        response_log.select(
            "region_code", "obs_date", *responses.RECENCY_ORDER, "http_status"
        )
        .distinct()
        .groupBy("region_code", F.col("obs_date").alias("date"))
        .agg(
            F.count("*").alias("n_attempts"),
            F.max_by("http_status", F.struct(*responses.RECENCY_ORDER)).alias(
                "last_status"
            ),
        )
    )
    missing_df = expected_df.join(
        available_df.select(*STATION_DAY_KEY).distinct(), STATION_DAY_KEY, "left_anti"
    )
    return missing_df.join(attempts, STATION_DAY_KEY, "left").fillna({"n_attempts": 0})


def get_download_backlog(
    observations: DataFrame,
    response_log: DataFrame,
    stations_in_use: DataFrame,
    period: Period,
) -> DataFrame:
    """Return station-days in the period with no archived observation or valid response.

    Covers both stations currently in use and any that were previously requested.
    """
    requested_stations = response_log.select(
        "region_code", F.lit(False).alias("in_use")
    )
    stations = (
        requested_stations.unionByName(
            stations_in_use.withColumn("in_use", F.lit(True))
        )
        .groupBy("region_code")
        .agg(F.bool_or("in_use").alias("in_use"))
    )
    valid_responses = parse_responses(response_log).filter(F.col("content").isNotNull())
    request_keys = ["region_code", F.col("obs_date").alias("date")]
    available_df = observations.select(*request_keys).unionByName(
        valid_responses.select(*request_keys)
    )
    return find_missing_station_days(
        build_station_day_grid(stations, period), available_df, response_log
    )


def merge_observations(archive: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` into ``archive`` by station-day, replacing whole rows and setting ``merge_action``."""
    existing_df = archive.select(
        *STATION_DAY_KEY, F.struct(*WEATHER_MEASURES).alias("old"), "merge_action"
    )
    incoming_df = new.select(*STATION_DAY_KEY, F.struct(*WEATHER_MEASURES).alias("new"))
    merge_action = F.when(F.isnull("old"), "inserted").when(
        F.isnotnull("new"), "updated"
    )
    return existing_df.join(incoming_df, STATION_DAY_KEY, "full").select(
        *STATION_DAY_KEY,
        *(F.coalesce("new", "old")[name].alias(name) for name in WEATHER_MEASURES),
        F.coalesce(merge_action, "merge_action").alias("merge_action"),
    )
