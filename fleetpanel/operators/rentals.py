"""Validate, clean and audit rental billing lines, and derive the reporting period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpanel.functions import money
from fleetpanel.functions.dates import parse_extract_month
from fleetpanel.functions.labels import VEHICLE_TYPES, translate_vehicle_type
from fleetpanel.operators.partitioning import LookupTable
from fleetpanel.period import Period
from fleetpanel.sources.schemas import INPUT_SCHEMAS

ACCEPTED = "accepted"
RAW_COLUMNS = list(INPUT_SCHEMAS["rentals"])

# Reports skip the initial days of the first extract, which lack rentals that started earlier.
WARM_UP_DAYS = 5


def describe_period(lines: DataFrame) -> DataFrame:
    """Summarize the period and missing month count in one row, based on extract file names."""
    source_files = lines.select("source_file").distinct()
    months = source_files.select(parse_extract_month("source_file").alias("month"))
    first_month = F.min("month")
    last_month = F.max("month")
    n_files = F.count("month")
    start = F.date_add(first_month, WARM_UP_DAYS)
    end = F.last_day(last_month)
    n_missing = F.months_between(last_month, first_month) + 1 - n_files
    return months.agg(
        start.alias("start_date"),
        end.alias("end_date"),
        F.coalesce(F.datediff(end, start) + 1, F.lit(0)).alias("n_days"),
        n_files.cast("int").alias("n_files"),
        F.coalesce(n_missing.cast("int"), F.lit(0)).alias("n_missing_months"),
    )


def get_reporting_period(lines: DataFrame) -> Period:
    summary = describe_period(lines).first()
    return Period(summary.start_date, summary.end_date)


def _validation_outcome(is_blocked: Column) -> Column:
    """Return the first matching rejection reason for a billing line, or ``accepted``."""
    start = F.col("rental_start")
    end = F.col("rental_end")
    return (
        F.when(F.coalesce("is_business", F.lit(True)), "not_personal")
        .when(is_blocked, "blocked_spot")
        .when(money.is_zero("total_revenue"), "zero_amount")
        .when(money.is_zero("insurance_fee"), "zero_fee")
        .when(money.is_malformed_amount("total_revenue"), "bad_amount")
        .when(start.isNull() | end.isNull(), "missing_date")
        .when(
            (end < start) & (end.cast("date") != start.cast("date")), "reversed_dates"
        )
        .when(F.isnull("spot_id") | F.isnull("vehicle_type"), "missing_key")
        .otherwise(ACCEPTED)
    )


def build_blocklist(blocked_spots: DataFrame) -> LookupTable:
    """Build a deduplicated lookup table of blocked spot IDs."""
    spot_ids = blocked_spots.select("spot_id").dropna().distinct()
    return LookupTable.of(spot_ids.withColumn("is_blocked", F.lit(True)), ["spot_id"])


def judge(lines: DataFrame, blocklist: LookupTable) -> DataFrame:
    """Validate each billing line and add the result as ``outcome``."""
    flagged_df = blocklist.join_to(lines, "left")
    return flagged_df.select(
        *lines.columns, _validation_outcome(F.col("is_blocked")).alias("outcome")
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Convert accepted lines to typed rentals, prorating revenue evenly across rental days."""
    start = F.col("rental_start").cast("date")
    end = F.col("rental_end").cast("date")
    rentals = validated_df.filter(F.col("outcome") == ACCEPTED).select(
        "source_file",
        "vehicle_id",
        "spot_id",
        translate_vehicle_type("vehicle_type").alias("vehicle_type"),
        start.alias("rental_start"),
        end.alias("rental_end"),
        money.parse_valid_amount("total_revenue").alias("total_revenue"),
        (F.coalesce("coupon_name", F.lit("")) != "").alias("coupon_flag"),
        (F.datediff(end, start) + 1).alias("rental_days"),
    )
    return rentals.withColumn("daily_rev", F.try_divide("total_revenue", "rental_days"))


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return rejected lines with their raw values and rejection ``reason``."""
    return validated_df.filter(F.col("outcome") != ACCEPTED).withColumnRenamed(
        "outcome", "reason"
    )


def get_invalid_amount_lines(lines: DataFrame, blocklist: LookupTable) -> DataFrame:
    """Return the lines rejected for a non-numeric amount."""
    malformed_df = lines.filter(money.is_malformed_amount("total_revenue"))
    return get_rejected_lines(judge(malformed_df, blocklist)).filter(
        F.col("reason") == "bad_amount"
    )


def clean(lines: DataFrame, blocklist: LookupTable) -> DataFrame:
    """Validate billing lines and return the billable personal rentals."""
    return accepted(judge(lines, blocklist))


def audit_lines(lines: DataFrame, blocklist: LookupTable) -> DataFrame:
    """Count total, duplicate and late lines and sum the billed amount per extract and outcome.

    Totals are aggregated map-side. Only deduplication shuffles full lines, and each task emits
    one row per distinct line. The duplicate count is the total minus the first occurrences.
    """
    dedup_cols = [name for name in RAW_COLUMNS if name != "source_file"]
    first_extract = F.min(F.struct("source_file"))["source_file"].alias("source_file")
    negated_distinct_counts = (
        judge(lines.groupBy(*dedup_cols).agg(first_extract), blocklist)
        .groupBy("source_file", "outcome")
        .agg((-F.count("*")).alias("n_surplus"))
    )
    monthly_totals = (
        judge(lines, blocklist)
        .groupBy(
            "source_file", "outcome", F.trunc("rental_start", "month").alias("month")
        )
        .agg(
            F.count("*").alias("n"),
            F.count("*").alias("n_surplus"),
            F.sum(money.parse_amount("total_revenue")).alias("billed"),
        )
        .unionByName(negated_distinct_counts, allowMissingColumns=True)
    )
    is_late = F.col("month") < parse_extract_month("source_file")
    return monthly_totals.groupBy("source_file", "outcome").agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_surplus").alias("n_repeats"),
        F.sum(F.when(is_late, F.col("n")).otherwise(0)).alias("n_late"),
        F.coalesce(F.sum("billed"), F.lit(0.0)).alias("billed"),
    )


def count_vehicle_labels(lines: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each raw vehicle type label with its translation and occurrence counts."""
    label = F.col("vehicle_type").alias("raw_label")
    occurrences = lines.select(label, F.lit(True).alias("is_rental")).unionByName(
        vehicles.select(label, F.lit(False).alias("is_rental"))
    )
    return (
        occurrences.dropna()
        .groupBy("raw_label")
        .agg(
            translate_vehicle_type("raw_label").alias("vehicle_type"),
            F.col("raw_label").isin(*VEHICLE_TYPES).alias("is_mapped"),
            F.count_if("is_rental").alias("n_rentals"),
            F.count_if(~F.col("is_rental")).alias("n_vehicle_rows"),
        )
    )
