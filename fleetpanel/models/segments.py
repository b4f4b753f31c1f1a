"""Effects of inventory and vehicle age on revenue per vehicle, by type and by region.

Each segment is fitted by least squares with series and date fixed effects. The series effects are
absorbed locally within each task, which leaves one normal equation per date for each segment.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpanel.config import SERIES_KEY, TARGET
from fleetpanel.functions.numeric import snap_to_zero
from fleetpanel.operators.moments import add_packed, tree_reduce
from fleetpanel.operators.partitioning import LookupTable, salt
from fleetpanel.period import Period
from fleetpanel.sources.scratch import materialize

SEGMENT = ["scope", "segment"]

# Minimum series count, and minimum residual variance of each regressor, needed to report effects.
MIN_SERIES = 5
MIN_VARIANCE = 1e-6

_VARIABLES = ["stock", "age", "y"]
_ROWS_PER_TASK, _PARTS_PER_SUM = 1_000_000, 16


def _date_fixed_effects(df: DataFrame, n_days: int) -> DataFrame:
    """Estimate date fixed effects per segment and variable, controlling for series effects."""
    shape = (n_days, n_days + len(_VARIABLES))

    def build_normal_equations(table: pa.Table) -> pa.Table:
        _, series, counts = np.unique(
            table["series"], return_inverse=True, return_counts=True
        )
        day = table["day"].to_numpy()
        gram = np.diag(np.bincount(day, minlength=n_days)).astype(float)
        for start in range(0, len(counts), 2048):
            in_chunk = (start <= series) & (series < start + 2048)
            incidence = np.zeros((min(len(counts) - start, 2048), n_days))
            incidence[series[in_chunk] - start, day[in_chunk]] = (
                counts[series[in_chunk]] ** -0.5
            )
            gram -= incidence.T @ incidence
        values = (table[name].to_numpy() for name in _VARIABLES)
        demeaned_sums = [
            np.bincount(day, x - (np.bincount(series, x) / counts)[series], n_days)
            for x in values
        ]
        packed = pa.array([np.column_stack([gram, *demeaned_sums]).tobytes()])
        return table.select([*SEGMENT, "part"])[:1].append_column("sums", packed)

    def solve(table: pa.Table) -> pa.Table:
        system = np.frombuffer(table["sums"][0].as_buffer()).reshape(shape)
        # The effects are identified only up to a constant; a tiny ridge makes the solution unique.
        effects = np.linalg.solve(
            system[:, :n_days] + 1e-9 * np.eye(n_days), system[:, n_days:]
        )
        key_columns = {name: pa.repeat(table[name][0], n_days) for name in SEGMENT}
        effect_columns = {
            f"{name}_day": x for name, x in zip(_VARIABLES, effects.T, strict=True)
        }
        return pa.table(key_columns | {"day": np.arange(n_days)} | effect_columns)

    # Salt each segment in proportion to its row count, then tree-reduce the partial equations.
    n_parts = F.ceil(F.count("*") / _ROWS_PER_TASK).cast("int").alias("n_parts")
    part_counts = materialize(df.groupBy(*SEGMENT).agg(n_parts))
    n_segments, max_parts = part_counts.agg(
        F.count("*"), F.zeroifnull(F.max("n_parts"))
    ).first()
    parts = LookupTable(part_counts, SEGMENT, n_segments).join_to(df)
    parts = parts.withColumn("part", salt("series", F.col("n_parts"))).groupBy(
        *SEGMENT, "part"
    )
    key_ddl = "scope string, segment string"
    partials = parts.applyInArrow(
        build_normal_equations, f"{key_ddl}, part int, sums binary"
    )
    summed = tree_reduce(partials, max_parts, add_packed, SEGMENT, _PARTS_PER_SUM)
    return summed.groupBy(*SEGMENT).applyInArrow(
        solve, f"{key_ddl}, day bigint, stock_day double, age_day double, y_day double"
    )


def fit_segment_effects(days: DataFrame, period: Period) -> DataFrame:
    """Estimate inventory and age slopes in won, per vehicle type and per region.

    ``days`` must contain the target, ``inventory_est``, ``avg_vehicle_age_inv`` and
    ``region_code``. Inventory is log-transformed and standard errors are clustered by series.
    Estimates are null where the two effects are not separately identifiable.
    """
    segments = F.expr("map('type', vehicle_type, 'region', string(region_code))")
    observations = materialize(
        days.select(
            "vehicle_type",
            "region_code",
            F.xxhash64(*SERIES_KEY).alias("series"),
            F.datediff("date", period.first).cast("bigint").alias("day"),
            F.log("inventory_est").alias("stock"),
            F.col("avg_vehicle_age_inv").alias("age"),
            F.col(TARGET).alias("y"),
        ).dropna(subset=_VARIABLES)
    )
    exploded = observations.select(
        F.explode(segments).alias(*SEGMENT), "series", "day", *_VARIABLES
    ).dropna()
    date_effects = LookupTable.of(
        materialize(_date_fixed_effects(exploded, period.n_days)), [*SEGMENT, "day"]
    )
    stock, age, y = (F.col(name) - F.col(f"{name}_day") for name in _VARIABLES)
    pairs = {
        "ss": (stock, stock),
        "sa": (stock, age),
        "aa": (age, age),
        "sy": (stock, y),
        "ay": (age, y),
    }
    cross_products = (F.regr_sxy(*pair).alias(name) for name, pair in pairs.items())
    per_series = date_effects.join_to(exploded).groupBy(*SEGMENT, "series")
    per_series = materialize(per_series.agg(F.count("*").alias("n"), *cross_products))
    totals = per_series.groupBy(*SEGMENT).agg(
        *(F.sum(name).alias(f"all_{name}") for name in pairs)
    )
    ss, sa, aa, sy, ay = (F.col(f"all_{name}") for name in pairs)
    determinant = ss * aa - sa * sa

    def solve_2x2(stock_rhs: Column, age_rhs: Column) -> list[Column]:
        numerators = aa * stock_rhs - sa * age_rhs, ss * age_rhs - sa * stock_rhs
        return [F.try_divide(numerator, determinant) for numerator in numerators]

    slopes = solve_2x2(sy, ay)
    influences = solve_2x2(
        F.col("sy") - F.col("ss") * slopes[0] - F.col("sa") * slopes[1],
        F.col("ay") - F.col("sa") * slopes[0] - F.col("aa") * slopes[1],
    )
    residual_variance = F.max(F.try_divide(determinant, F.greatest(ss, aa))) / F.sum(
        "n"
    )
    is_identifiable = (F.count("*") >= MIN_SERIES) & (residual_variance >= MIN_VARIANCE)
    estimates = {}
    for name, slope, influence in zip(
        ("inventory", "age"), slopes, influences, strict=True
    ):
        estimates |= {
            f"{name}_effect": F.max(slope),
            f"{name}_se": F.sqrt(F.sum(influence * influence)),
        }
    by_segment = LookupTable.of(totals, SEGMENT).join_to(per_series).groupBy(*SEGMENT)
    return by_segment.agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_series"),
        *(
            F.when(is_identifiable, snap_to_zero(x, 1e-3)).alias(name)
            for name, x in estimates.items()
        ),
    )
