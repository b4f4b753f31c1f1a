"""Location features for spots and sites: nearby parcels, published land prices and population."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpanel.config import BOX_DEGREES, PRICE_YEAR
from fleetpanel.functions.documents import extract_xml_texts
from fleetpanel.functions.numeric import finite_or_null
from fleetpanel.operators import responses
from fleetpanel.operators.partitioning import (
    LookupTable,
    explode_salts,
    salt,
    get_shuffle_partitions,
)
from fleetpanel.sources.scratch import materialize

COORDINATE_COLUMNS = ["lat", "lon"]
_CELL_KEY = ["cell_lat", "cell_lon"]
_DISTRICT_KEY = ["region_name", "district"]

# Lower bound on the target number of parcels per salt bucket when splitting a grid cell.
_MIN_CHUNK_SIZE = 100


def parse_prices(log: DataFrame) -> DataFrame:
    """Extract the text of each response's price elements into ``content``."""
    return log.withColumn(
        "content", extract_xml_texts(responses.successful_body(), "pblntfPclnd")
    )


def parse_parcel_lists(log: DataFrame) -> DataFrame:
    """Extract each response's parcel numbers into ``content``."""
    return log.withColumn(
        "content", extract_xml_texts(responses.successful_body(), "pnu")
    )


def parcel_prices(parsed: DataFrame) -> DataFrame:
    """Return the price in won per square metre for each parcel and year.

    Uses the first price in the latest valid response.
    """
    digits = F.regexp_extract(F.get("content", 0), r"\A\s*([0-9]{1,18})\s*\z", 1)
    latest = responses.get_latest_valid_responses(parsed, ["pnu", "price_year"])
    return latest.select(
        "pnu", "price_year", "response_id", digits.try_cast("long").alias("price")
    )


def _get_prices_for_year(prices: DataFrame, year: int) -> DataFrame:
    year_prices = prices.filter(F.col("price_year") == year)
    return year_prices.select("pnu", F.col("price").cast("double")).dropna()


def _explode_site_parcels(parsed: DataFrame) -> DataFrame:
    """Explode each site's parcel list. A site with no parcels gets one row with a null ``pnu``."""
    parcel_ids = F.filter("content", lambda text: text != "")
    sites = responses.get_latest_valid_responses(parsed, COORDINATE_COLUMNS)
    return sites.select(
        "response_id", *COORDINATE_COLUMNS, F.explode_outer(parcel_ids).alias("pnu")
    )


def site_parcels(parsed: DataFrame) -> DataFrame:
    """Return the parcels in each site's latest valid response, with their occurrence counts."""
    listings = _explode_site_parcels(parsed).filter(F.col("pnu").isNotNull())
    return listings.groupBy("response_id", *COORDINATE_COLUMNS, "pnu").agg(
        F.count("*").alias("n_listed")
    )


def site_prices(
    parsed: DataFrame, prices: DataFrame, year: int = PRICE_YEAR
) -> DataFrame:
    """Compute the mean price of the parcels listed for each site."""
    return (
        LookupTable.of(materialize(_get_prices_for_year(prices, year)), ["pnu"])
        .join_to(_explode_site_parcels(parsed), "left")
        .groupBy("response_id", *COORDINATE_COLUMNS)
        .agg(
            F.count("pnu").alias("n_listed"),
            F.count("price").alias("n_priced"),
            F.avg("price").alias("land_price"),
        )
    )


def _filter_valid_coordinates(points: DataFrame) -> DataFrame:
    return points.filter(
        finite_or_null("lat").isNotNull() & finite_or_null("lon").isNotNull()
    )


def _bounding_box_join(
    centres: DataFrame, parcels: DataFrame, salt_key: str, delta: float
) -> DataFrame:
    """Join ``centres`` to the parcels within ``delta`` degrees on both axes.

    Coordinates are bucketed into grid cells as wide as a bounding box, which turns the range join
    into an equi-join of each parcel's cell with the roughly four cells that a box overlaps. Skewed
    cells are salted by the parcels' ``salt_key``. The output ``lat`` and ``lon`` are the parcel's.
    """

    def to_cell_index(degrees: Column) -> Column:
        return F.floor(degrees / (2 * delta))

    lower = {axis: F.col(f"centre_{axis}") - delta for axis in COORDINATE_COLUMNS}
    upper = {axis: F.col(f"centre_{axis}") + delta for axis in COORDINATE_COLUMNS}
    boxes = _filter_valid_coordinates(centres).withColumnsRenamed(
        {axis: f"centre_{axis}" for axis in COORDINATE_COLUMNS}
    )
    for axis in COORDINATE_COLUMNS:
        overlapping_cells = F.sequence(
            to_cell_index(lower[axis]), to_cell_index(upper[axis])
        )
        boxes = boxes.withColumn(f"cell_{axis}", F.explode(overlapping_cells))
    points = _filter_valid_coordinates(parcels).withColumns(
        {f"cell_{axis}": to_cell_index(F.col(axis)) for axis in COORDINATE_COLUMNS}
    )

    # A cell is skewed if it holds over a tenth of the average parcel count per shuffle partition.
    # There are at most ten such cells per partition, so the list is safe to broadcast.
    chunk_size = max(
        points.count() / (10 * get_shuffle_partitions(points)), _MIN_CHUNK_SIZE
    )
    salt_counts = points.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / chunk_size).cast("int").alias("n_salts")
    )
    skewed_cells = F.broadcast(salt_counts.filter(F.col("n_salts") > 1))
    n_salts = F.coalesce("n_salts", F.lit(1))
    points = points.join(skewed_cells, _CELL_KEY, "left").withColumn(
        "salt", salt(salt_key, n_salts)
    )
    boxes = boxes.join(skewed_cells, _CELL_KEY, "left").withColumn(
        "salt", explode_salts(n_salts)
    )

    pairs = boxes.drop("n_salts").join(points.drop("n_salts"), [*_CELL_KEY, "salt"])
    for axis in COORDINATE_COLUMNS:
        pairs = pairs.filter(F.col(axis).between(lower[axis], upper[axis]))
    return pairs.drop(*_CELL_KEY, "salt")


def find_spot_parcels(
    directory: DataFrame, parcels: DataFrame, delta: float = BOX_DEGREES
) -> DataFrame:
    """Find all parcels within ``delta`` degrees (inclusive) of each spot on both axes."""
    pairs = _bounding_box_join(
        directory.select("spot_id", *COORDINATE_COLUMNS), parcels, "pnu", delta
    )
    return pairs.select("spot_id", "pnu", *COORDINATE_COLUMNS)


def compute_district_population(population: DataFrame) -> DataFrame:
    """Sum residents per district, taking the maximum for a duplicated neighborhood and age band."""
    deduplicated = population.groupBy(*_DISTRICT_KEY, "neighborhood", "age_band").agg(
        F.max("residents").alias("residents")
    )
    return deduplicated.groupBy(*_DISTRICT_KEY).agg(
        F.sum("residents").alias("residents")
    )


def with_land_price_and_population(
    directory: DataFrame,
    parcels: DataFrame,
    prices: DataFrame,
    population: DataFrame,
    year: int = PRICE_YEAR,
    delta: float = BOX_DEGREES,
) -> DataFrame:
    """Return each spot with the mean land price in its bounding box and its district population.

    Spot coordinates are deduplicated and parcels are pre-aggregated by coordinates, so placeholder
    coordinates on both sides do not cause a many-to-many join explosion.
    """
    parcel_totals = (
        parcels.join(_get_prices_for_year(prices, year), "pnu", "left")
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            F.xxhash64(*COORDINATE_COLUMNS).alias("plot"),
            F.count("*").alias("n_parcels"),
            F.count("price").alias("n_priced"),
            F.sum("price").alias("price_sum"),
        )
    )
    spot_coordinates = directory.select(*COORDINATE_COLUMNS).distinct()
    land_prices = (
        _bounding_box_join(spot_coordinates, materialize(parcel_totals), "plot", delta)
        .groupBy(*(F.col(f"centre_{axis}").alias(axis) for axis in COORDINATE_COLUMNS))
        .agg(
            F.sum("n_parcels").alias("n_parcels"),
            F.sum("n_priced").alias("n_priced"),
            F.try_divide(F.sum("price_sum"), F.sum("n_priced")).alias("land_price"),
        )
    )
    spots_with_prices = LookupTable.of(
        materialize(land_prices), COORDINATE_COLUMNS
    ).join_to(directory, "left")
    return (
        LookupTable.of(compute_district_population(population), _DISTRICT_KEY)
        .join_to(spots_with_prices, "left")
        .fillna(0, ["n_parcels", "n_priced"])
        .select(
            "spot_id",
            *_DISTRICT_KEY,
            "n_parcels",
            "n_priced",
            "land_price",
            "residents",
        )
    )
