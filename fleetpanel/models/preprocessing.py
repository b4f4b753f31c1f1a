"""Feature scaling and categorical encoding, fitted on training data and applicable to any rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetpanel.concurrency import run_in_parallel
from fleetpanel.config import CATEGORICAL_FEATURES, SERIES_KEY, TARGET
from fleetpanel.functions.numeric import snap_to_zero, safe_scale, has_multiple_values
from fleetpanel.operators.partitioning import LookupTable, number_rows
from fleetpanel.sources.schemas import create_local_df
from fleetpanel.sources.table import Table

# Aggregating many more columns in one scan is too wide for Spark's whole-stage codegen.
_VALUES_PER_SCAN = 5


@dataclass(frozen=True)
class Standardizer:
    """Z-score scaler with a mean and scale per feature. Features that were not fitted scale to null."""

    statistics: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Mapping[str, Column]) -> Standardizer:
        """Compute each feature's mean and scale (population standard deviation, or 1 if constant).

        ``df`` is scanned once per batch of columns, so it should be materialized.
        """
        features_df = df.select(
            *(value.cast("double").alias(name) for name, value in features.items())
        )

        def build_stats_expr(name: str) -> Column:
            scale = F.when(has_multiple_values(name), F.stddev_pop(name)).otherwise(1.0)
            return F.struct(F.lit(name), F.avg(name), scale)

        def collect_stats(names: Sequence[str]) -> list[Row]:
            n_rows, stats = features_df.agg(
                F.count("*"), F.array(*map(build_stats_expr, names))
            ).first()
            return stats if n_rows else []

        scans = [
            partial(collect_stats, names)
            for names in batched(features, _VALUES_PER_SCAN)
        ]
        return cls._of(chain(*run_in_parallel(df.sparkSession, scans)))

    @classmethod
    def _of(cls, rows: Iterable[Row]) -> Standardizer:
        return cls({name: (mean, scale) for name, mean, scale in rows})

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(name, *stats) for name, stats in self.statistics.items()]
        schema = "name string, mean double, scale double"
        Table(spark, path).replace(create_local_df(spark, rows, schema).coalesce(1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Standardizer:
        return cls._of(Table(spark, path).read().collect())

    def scale(self, name: str, value: Column) -> Column:
        return snap_to_zero(self._z_score(name, value))

    def with_scaled(self, df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
        """Add a ``z_NAME`` column for each feature, standardized as in `scale`.

        Uses two projections: with one, two dozen features generate too much code for the JVM to compile.
        """
        z_scores = {
            f"z_{name}": self._z_score(name, value) for name, value in features.items()
        }
        return df.withColumns(z_scores).withColumns(
            {z: snap_to_zero(F.col(z)) for z in z_scores}
        )

    def unscale(self, name: str, z: Column) -> Column:
        mean, scale = self._literals(name)
        return z * scale + mean

    def _z_score(self, name: str, value: Column) -> Column:
        mean, scale = self._literals(name)
        return (value - mean) / scale

    def _literals(self, name: str) -> list[Column]:
        return [
            F.lit(x).cast("double") for x in self.statistics.get(name, (None, None))
        ]


def to_won(log1p_value: Column) -> Column:
    """Invert ``ln(1 + y)``, clipping at zero because the target cannot be negative."""
    return F.when(log1p_value < 0, 0.0).otherwise(F.expm1(log1p_value))


def normalize_per_series(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the per-series target mean and scale, and the standardized target ``y_z``.

    Statistics come from ``train_df``. Series missing from it fall back to fleet-wide statistics.
    """
    agg_exprs = [
        F.avg(TARGET).alias("y_center"),
        safe_scale(F.stddev_samp(TARGET)).alias("y_scale"),
    ]
    fleet_stats = train_df.agg(*agg_exprs).first().asDict()
    z = (F.col(TARGET) - F.col("y_center")) / F.col("y_scale")
    return (
        df.join(train_df.groupBy(*SERIES_KEY).agg(*agg_exprs), SERIES_KEY, "left")
        .withColumns(
            {
                name: F.coalesce(name, F.lit(value))
                for name, value in fleet_stats.items()
            }
        )
        .withColumn("y_z", snap_to_zero(z))
    )


def fit_category_codes(
    train_df: DataFrame, categories: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Assign 1-based ordinal codes to each categorical column's values, in lexicographic order.

    The result also includes each value's training row count and mean log target, so that models
    can use target encoding instead of the ordinal code.
    """
    strings_df = train_df.select(
        F.log(TARGET).alias("log_y"),
        *(F.col(name).cast("string") for name in categories),
    )
    stats_df = (
        strings_df.unpivot("log_y", list(categories), "category", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("category", "value")
        .agg(F.count("*").alias("n_rows"), F.avg("log_y").alias("mean_log_y"))
    )
    numbered_df, _ = number_rows(stats_df, ["category", "value"], "position")
    offsets_df = F.broadcast(
        numbered_df.groupBy("category").agg(F.min("position").alias("first"))
    )
    code = F.col("position") - F.col("first") + 1
    return numbered_df.join(offsets_df, "category").select(
        *stats_df.columns, code.alias("code")
    )


def encode_categories(
    df: DataFrame,
    codes_df: DataFrame,
    field: str,
    categories: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Add a ``FIELD_CATEGORY`` column from ``codes_df`` for each category. Unseen values map to null."""
    cardinalities = dict(codes_df.groupBy("category").count().collect())
    for name in categories:
        mapping_df = codes_df.filter(F.col("category") == name).select(
            F.col("value").alias("_text"), F.col(field).alias(f"{field}_{name}")
        )
        lookup = LookupTable(mapping_df, ["_text"], cardinalities.get(name, 0))
        keyed_df = df.withColumn("_text", F.col(name).cast("string"))
        df = lookup.join_to(keyed_df, "left").drop("_text")
    return df


def encode(
    df: DataFrame, codes_df: DataFrame, categories: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Add ``code_CATEGORY`` for each category; 0 is reserved for null and unseen values."""
    encoded_df = encode_categories(df, codes_df, "code", categories)
    return encoded_df.fillna(0, [f"code_{name}" for name in categories])
