"""Exact-match lookups for the Korean labels used by the source systems."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpanel.functions.numeric import ColumnOrName

# Maps the billing system's vehicle class labels to English vehicle types.
VEHICLE_TYPES = {
    "경형": "Microcar",
    "경차": "Microcar",
    "소형": "Subcompact",
    "준중형": "Compact",
    "중형": "Midsize",
    "준대형": "Upper Midsize",
    "대형": "Fullsize",
    "경형SUV": "Micro SUV",
    "소형SUV": "Subcompact SUV",
    "준중형SUV": "Compact SUV",
    "중형SUV": "Midsize SUV",
    "대형SUV": "Fullsize SUV",
    "전기": "Electric",
    "수입차": "Imported",
    "수입": "Imported",
    "수입차_1": "Imported",
    "승합": "Passenger Van",
    "소형트럭": "Small Truck",
    "SUV, RV": "SUV/RV",
    "준중형_HEV": "Compact HEV",
    "중형_HEV": "Midsize HEV",
    "준대형_HEV": "Upper Midsize HEV",
    "소형SUV_HEV": "Subcompact SUV HEV",
    "준중형SUV_HEV": "Compact SUV HEV",
    "중형SUV_HEV": "Midsize SUV HEV",
}

# Maps each province or city to the public code of its weather station.
REGION_STATIONS = {
    "서울특별시": 108,
    "부산광역시": 159,
    "대구광역시": 143,
    "인천광역시": 112,
    "광주광역시": 156,
    "대전광역시": 133,
    "울산광역시": 152,
    "세종특별자치시": 239,
    "경기도": 119,
    "강원특별자치도": 101,
    "제주특별자치도": 184,
    "전라도": 146,
    "충청도": 131,
    "경상도": 143,
}
STATION_CODES = sorted(set(REGION_STATIONS.values()))


def look_up(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is not found."""
    map_column = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_column, key)


def translate_vehicle_type(
    label: ColumnOrName, types: Mapping[str, str] = VEHICLE_TYPES
) -> Column:
    """Translate a label to its English vehicle type, leaving unmapped labels unchanged."""
    return F.coalesce(look_up(label, types), label)


def get_station_code(
    region: ColumnOrName, stations: Mapping[str, int] = REGION_STATIONS
) -> Column:
    """Return the region's weather station code, which is also used as the region code."""
    return look_up(region, stations)
