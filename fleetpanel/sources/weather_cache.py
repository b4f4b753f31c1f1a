"""The cache of collected weather: CSV files per station with the header ``date,T,RH,P,W,S``."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpanel.config import WEATHER_MEASURES, STATION_DAY_KEY
from fleetpanel.sources import files
from fleetpanel.sources.schemas import to_ddl, empty
from fleetpanel.sources.versions import Versions, new_data_folder

_COLUMN_TYPES = {
    "region_code": "int",
    "date": "date",
    **dict.fromkeys(WEATHER_MEASURES, "double"),
}
_CSV_OPTIONS = {"header": True, "dateFormat": "yyyyMMdd"}


class WeatherCache:
    """A versioned weather cache whose manifest maps each station to its data folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._versions = Versions(spark, path)

    def replace_stations(
        self, observations_df: DataFrame, codes: Collection[int] | None
    ) -> None:
        """Overwrite the stations in ``codes`` (all if ``None``), clearing any that have no new rows."""
        manifest = self._versions.newest()
        folder = new_data_folder()
        renamed_df = observations_df.select(
            *STATION_DAY_KEY, *(F.col(m).alias(m.upper()) for m in WEATHER_MEASURES)
        )
        sorted_df = renamed_df.repartition("region_code").sortWithinPartitions(
            *STATION_DAY_KEY
        )
        sorted_df.write.partitionBy("region_code").options(**_CSV_OPTIONS).csv(
            f"{self.path}/{folder}"
        )
        partition_names = files.list_folder(self.spark, f"{self.path}/{folder}")
        updated = {
            name.removeprefix("region_code="): folder for name in partition_names
        }
        existing = {} if codes is None else manifest.get("stations", {})
        retained = {
            code: data_folder
            for code, data_folder in existing.items()
            if int(code) not in codes
        }
        self._versions.publish({"stations": retained | updated}, manifest)

    def read(self, stations: Collection[int] | None = None) -> DataFrame:
        """Read the cached observations, optionally filtered to ``stations``."""
        codes_by_folder: dict[str, list[int]] = {}
        for code, folder in self._versions.required()["stations"].items():
            if stations is None or int(code) in stations:
                codes_by_folder.setdefault(folder, []).append(int(code))
        reader = self.spark.read.schema(to_ddl(_COLUMN_TYPES)).options(**_CSV_OPTIONS)
        dfs = [
            reader.csv(f"{self.path}/{folder}").filter(F.col("region_code").isin(codes))
            for folder, codes in codes_by_folder.items()
        ]
        return reduce(DataFrame.unionByName, dfs, empty(self.spark, _COLUMN_TYPES))
