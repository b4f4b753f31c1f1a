"""Process HTTP response logs, which may contain failures, retries, revisions and duplicates.

Parsing adds a ``content`` column, which is null for invalid responses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECENCY_ORDER = ["fetched_at", "response_id"]


def successful_body() -> Column:
    """Return the body for HTTP 200 responses and null otherwise, so errors are never parsed."""
    return F.when(F.col("http_status") == 200, F.col("body"))


def newest(df: DataFrame, request_keys: Sequence[str]) -> DataFrame:
    """Return the latest row per request by ``fetched_at``, breaking ties by highest ``response_id``.

    Uses an aggregate rather than a window so that heavily retried requests are reduced before
    the shuffle.
    """
    value_cols = [name for name in df.columns if name not in request_keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*RECENCY_ORDER)).alias(
        "winner"
    )
    return df.groupBy(*request_keys).agg(latest_row).select(*request_keys, "winner.*")


def get_latest_valid_responses(
    parsed_df: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return the latest valid response for each request."""
    valid_df = parsed_df.filter(F.col("content").isNotNull())
    return newest(
        valid_df.select(*request_keys, *RECENCY_ORDER, "content"), request_keys
    )


def get_invalid_responses(parsed_df: DataFrame) -> DataFrame:
    """Return failed and malformed responses as logged, with the failure reason in ``problem``."""
    status = F.col("http_status")
    failure_reason = F.when(status.isNull(), "timeout").when(status != 200, "failed")
    invalid_df = parsed_df.filter(F.col("content").isNull()).drop("content")
    return invalid_df.withColumn("problem", failure_reason.otherwise("unreadable_body"))


def clear_parsed_bodies(parsed_df: DataFrame) -> DataFrame:
    """Set ``body`` to null where parsing succeeded; only invalid responses need the raw body."""
    return parsed_df.withColumn(
        "body", F.when(F.col("content").isNull(), F.col("body"))
    )
