"""Readers for the holiday list and station weather in Feather (Arrow IPC) format."""

from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.feather
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from fleetpanel.config import WEATHER_MEASURES
from fleetpanel.functions.labels import look_up
from fleetpanel.sources import files
from fleetpanel.sources.schemas import INPUT_SCHEMAS, to_ddl, empty

# Source header to column name mappings for the holiday and station weather files.
HOLIDAY_HEADERS = {"일자": "holiday_date", "휴일명": "holiday_name"}
WEATHER_HEADERS = {
    "date": "obs_date",
    "T": "t",
    "RH": "rh",
    "P": "p",
    "W": "w",
    "S": "s",
}


def read_feather(
    spark: SparkSession,
    paths: list[str],
    headers: Mapping[str, str],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Read, rename and cast the Feather columns in ``headers``, adding each row's source ``path``.

    Each file is decoded by a single task, which suits the small per-station files that use this
    format. Other columns are not decoded, a missing column raises an error, and NaN becomes null.
    """
    schema = StructType.fromDDL(
        to_ddl({name: column_types[name] for name in headers.values()})
    )
    double_cols = [
        field.name for field in schema if isinstance(field.dataType, DoubleType)
    ]
    source_cols = list(headers)
    arrow_schema = to_arrow_schema(schema)

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                source = pa.BufferReader(content.as_buffer())
                table = pyarrow.feather.read_table(source, columns=source_cols).select(
                    source_cols
                )
                table = table.rename_columns(arrow_schema.names).cast(
                    arrow_schema, safe=False
                )
                path_array = pa.repeat(unquote(path.as_py()), table.num_rows)
                yield from table.append_column("path", path_array).to_batches()

    binary_df = spark.read.format("binaryFile").load(paths)
    files_df = binary_df.select(F.col("_metadata.file_path").alias("path"), "content")
    decoded_df = files_df.mapInArrow(decode_files, schema.add("path", "string"))
    return decoded_df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in double_cols}
    )


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    return read_feather(spark, [path], HOLIDAY_HEADERS, INPUT_SCHEMAS["holidays"]).drop(
        "path"
    )


def read_station_files(
    spark: SparkSession, path_template: str, stations: Iterable[int]
) -> tuple[DataFrame, list[int]]:
    """Return the observations for ``stations`` and the codes of any stations without a file.

    ``path_template`` contains a ``{code}`` placeholder, as in ``weather/weather_{code}.feather``.
    Files for other stations are not opened.
    """
    stations = sorted(stations)
    code_by_path = {
        path: code
        for code in stations
        for path in files.glob_paths(spark, path_template.replace("{code}", str(code)))
    }
    missing_codes = [code for code in stations if code not in code_by_path.values()]
    if not code_by_path:
        return empty(spark, INPUT_SCHEMAS["station_weather"]), missing_codes
    df = read_feather(
        spark, list(code_by_path), WEATHER_HEADERS, INPUT_SCHEMAS["station_weather"]
    )
    return (
        df.select(
            look_up("path", code_by_path).alias("region_code"),
            "obs_date",
            *WEATHER_MEASURES
        ),
        missing_codes,
    )
