"""Calendar tables. With one row per day regardless of fleet size, they are safe to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpanel.period import Period

CALENDAR_COLUMNS = [
    "dow",
    "week",
    "month",
    "quarter",
    "is_holiday",
    "is_weekend",
    "is_offday",
    "offday_run",
]


def _with_consecutive_date_ranges(days: DataFrame, *keys: str) -> DataFrame:
    """Return each distinct date with the start and end of its consecutive range (gaps and islands)."""

    def dates_without_neighbor(offset: int) -> Column:
        return F.array_except(
            "days", F.transform("days", lambda day: F.date_sub(day, offset))
        )

    date_arrays = days.groupBy(*keys).agg(
        F.sort_array(F.collect_set("date")).alias("days")
    )
    bounds = date_arrays.withColumns(
        {"opens": dates_without_neighbor(-1), "closes": dates_without_neighbor(1)}
    )
    ranges = bounds.select(*keys, F.inline(F.arrays_zip("opens", "closes")))
    return ranges.withColumn("date", F.explode(F.sequence("opens", "closes")))


def _holiday_dates(holidays: DataFrame) -> DataFrame:
    return holidays.select(F.col("holiday_date").alias("date"))


def calendar(holidays: DataFrame, period: Period) -> DataFrame:
    """Build the period's date dimension, with date parts and off-day features.

    ``offday_run`` is the length of the run of weekends and holidays containing the date, clipped
    to the period. ``day_to_offday`` counts the days until the next off-day.
    """
    holiday_dates = (
        _holiday_dates(holidays).distinct().withColumn("listed", F.lit(True))
    )
    is_holiday = F.col("listed").isNotNull()
    is_weekend = F.weekday("date") >= 5
    # Extend the date spine by a week so the period's last workdays always have a next off-day.
    days = (
        period.widened(after=7)
        .spine(holidays.sparkSession)
        .join(holiday_dates, "date", "left")
    )
    ranges = _with_consecutive_date_ranges(
        days.withColumn("is_offday", is_holiday | is_weekend), "is_offday"
    )
    run_length = F.datediff(F.least("closes", period.last), "opens") + 1
    days_to_offday = F.datediff("closes", "date") + 1
    return (
        ranges.filter(period.contains())
        .join(holiday_dates, "date", "left")
        .select(
            "date",
            F.weekday("date").alias("dow"),
            F.weekofyear("date").alias("week"),
            F.month("date").alias("month"),
            F.quarter("date").alias("quarter"),
            is_holiday.alias("is_holiday"),
            is_weekend.alias("is_weekend"),
            "is_offday",
            F.when(F.col("is_offday"), run_length).otherwise(0).alias("offday_run"),
            F.when(F.col("is_offday"), 0)
            .otherwise(days_to_offday)
            .alias("day_to_offday"),
        )
    )


def build_holiday_features(
    holidays: DataFrame, period: Period, max_offset: int = 2
) -> DataFrame:
    """Build the holiday features used by the calendar models for each day in the period.

    ``holiday_run`` is the length of the run of listed holidays containing the date; it is neither
    extended by weekends nor clipped to the period. ``holiday_offsets`` holds the date's offset in
    days from each holiday within ``max_offset`` days, positive after the holiday.
    """
    ranges = _with_consecutive_date_ranges(_holiday_dates(holidays))
    offset = F.col("offset")
    features = (
        ranges.withColumn(
            "offset", F.explode(F.sequence(F.lit(-max_offset), F.lit(max_offset)))
        )
        .groupBy(F.date_add("date", offset).alias("date"))
        .agg(
            F.max(F.when(offset == 0, F.datediff("closes", "opens") + 1)).alias(
                "holiday_run"
            ),
            F.sort_array(F.collect_set(offset)).alias("holiday_offsets"),
        )
    )
    return (
        period.spine(holidays.sparkSession)
        .join(features, "date", "left")
        .select(
            "date",
            F.coalesce("holiday_run", F.lit(0)).alias("holiday_run"),
            F.coalesce("holiday_offsets", F.array().cast("array<int>")).alias(
                "holiday_offsets"
            ),
        )
    )
