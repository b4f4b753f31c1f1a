"""Small numeric guards and transforms."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Standard deviations below a thousandth of a won are treated as rounding noise.
MIN_STDDEV = 1e-3


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0 to suppress rounding noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Unlike ``greatest`` and ``least``, preserves nulls."""
    return F.when(
        value.isNotNull(), F.greatest(F.lit(low), F.least(F.lit(high), value))
    )


def safe_scale(stddev: Column) -> Column:
    """Return ``stddev`` as a safe divisor, falling back to 1 if it is null or negligible."""
    return F.when(stddev >= MIN_STDDEV, stddev).otherwise(1.0)


def signed_log(value: Column) -> Column:
    """Return ``sign(x) * ln(1 + |x|)``, compressing large amounts and keeping refunds negative."""
    return F.signum(value) * F.log1p(F.abs(value))


def fill_null_with_zero(value: ColumnOrName) -> Column:
    """Cast a numeric or boolean column to double, replacing null with 0."""
    return F.coalesce(as_column(value).cast("double"), F.lit(0.0))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values. Unlike variance, this is exact."""
    return F.min(value) < F.max(value)


def array_sum(values: ColumnOrName) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def dot(values: ColumnOrName, weights: ColumnOrName) -> Column:
    """Return the dot product of two arrays."""
    return array_sum(F.zip_with(values, weights, lambda value, weight: value * weight))


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal from finite numbers."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")
