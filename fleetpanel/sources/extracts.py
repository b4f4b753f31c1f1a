"""Readers for the billing system's CSV exports: monthly rental extracts and the spot list."""

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpanel.sources import files
from fleetpanel.sources.schemas import INPUT_SCHEMAS, to_ddl, require_columns

# Mappings from CSV header to column name for the rental extracts and the spot list.
RENTAL_HEADERS = {
    "운행시작일": "rental_start",
    "운행종료일": "rental_end",
    "총청구요금": "total_revenue",
    "차량번호": "vehicle_id",
    "스팟ID": "spot_id",
    "차량유형": "vehicle_type",
    "BIZ구분": "is_business",
    "면책보험료": "insurance_fee",
    "쿠폰명(관리자)": "coupon_name",
}
SPOT_HEADERS = {
    "스팟ID": "spot_id",
    "지역(시/도)": "region_name",
    "지역(구/군)": "district",
}

# RFC 4180: quotes are escaped by doubling; backslashes and surrounding whitespace are literal.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_extracts(spark: SparkSession, pattern: str) -> DataFrame:
    """All billing lines of the extracts that match a glob such as ``raw/revenue_*.csv``.

    An extract is a CSV file or a folder of CSV parts; its name, without a ``source_file=``
    prefix, becomes ``source_file``. Fields may hold line breaks, so a file cannot be split:
    deliver a large month as a folder. Column order may differ between extracts. Those that
    share an order are read in one scan, and a missing header or an untypable value is an error.
    Parts may be compressed, as in ``revenue_202301.csv/part-0.csv.gz``.
    """
    extract_paths = files.glob_paths(spark, pattern)
    if not extract_paths:
        raise FileNotFoundError(f"No extract matches {pattern}")
    paths_by_layout = defaultdict(list)
    for path in extract_paths:
        is_dir = not files.is_file(spark, path)
        header = _read_header(spark, path, is_dir)
        require_columns(header, RENTAL_HEADERS, path)
        paths_by_layout[header, is_dir].append(path)
    scans = [
        _scan(spark, paths, header, RENTAL_HEADERS, INPUT_SCHEMAS["rentals"])
        .withColumn("source_file", _extract_name(is_dir))
        .withColumnsRenamed(RENTAL_HEADERS)
        .select(*INPUT_SCHEMAS["rentals"])
        for (header, is_dir), paths in paths_by_layout.items()
    ]
    return reduce(DataFrame.unionByName, scans)


def read_spot_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the spot list from CSV. The ``lat`` and ``lon`` columns are optional."""
    header = _read_header(spark, path, not files.is_file(spark, path))
    require_columns(header, SPOT_HEADERS, path)
    column_mapping = SPOT_HEADERS | {"lat": "lat", "lon": "lon"}
    missing_columns = {
        name: F.lit(None).cast("double")
        for name in ("lat", "lon")
        if name not in header
    }
    spots = _scan(spark, [path], header, column_mapping, INPUT_SCHEMAS["spots"])
    return (
        spots.withColumnsRenamed(SPOT_HEADERS)
        .withColumns(missing_columns)
        .select(*INPUT_SCHEMAS["spots"])
    )


def _read_header(spark: SparkSession, path: str, is_dir: bool) -> tuple[str, ...]:
    """Read the header of a file or a directory's first part file. Spark validates the others."""
    part_files = (
        [f"{path}/{name}" for name in files.list_folder(spark, path)]
        if is_dir
        else [path]
    )
    line = files.read_first_line(spark, part_files[0]) if part_files else ""
    return tuple(next(csv.reader([line.removeprefix("\N{BYTE ORDER MARK}")])))


def _scan(
    spark: SparkSession,
    paths: list[str],
    header: Sequence[str],
    column_mapping: Mapping[str, str],
    column_types: Mapping[str, str],
) -> DataFrame:
    schema = to_ddl(
        {
            field: column_types.get(column_mapping.get(field), "string")
            for field in header
        }
    )
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**CSV_DIALECT, **strict_options).csv(paths)


def _extract_name(is_dir: bool) -> Column:
    path_suffix = F.substring_index("_metadata.file_path", "/", -2 if is_dir else -1)
    name = _unescape(F.substring_index(path_suffix, "/", 1))
    prefix = "source_file="
    partition_value = _unescape(F.substr(name, F.lit(len(prefix) + 1)))
    return F.when(name.startswith(prefix), partition_value).otherwise(name)


def _unescape(text: Column) -> Column:
    """Decode percent-encoded text, preserving ``+`` because it is not a space in a path."""
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)
