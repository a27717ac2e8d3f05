"""Sliding-window rate limits per client IP address."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence

from clinimart.functions.dates import time_bucket
from clinimart.functions.text import not_empty
from clinimart.operators.windows import count_in_sliding_window
from clinimart.session import checkpointed

REQUEST_COLUMNS = ("log_id", "ip_address", "created_at")


@dataclass(frozen=True)
class RateLimit:
    """A limit of ``max_requests`` per ``window``. Rejected requests also count towards it."""

    max_requests: int
    window: timedelta = timedelta(seconds=60)

    def __post_init__(self) -> None:
        if self.window <= timedelta(0) or self.window.microseconds:
            raise ValueError("the window must be a positive number of whole seconds")


LOGIN_LIMIT = RateLimit(10)
REQUEST_LIMIT = RateLimit(100)


def extract_requests(logs_df: DataFrame) -> DataFrame:
    """Return the log rows that have an IP address and a timestamp."""
    has_ip_and_timestamp = not_empty("ip_address") & col("created_at").isNotNull()
    return logs_df.filter(has_ip_and_timestamp).select(*REQUEST_COLUMNS)


def check_requests(requests_df: DataFrame, limit: RateLimit) -> DataFrame:
    """Add the per-IP sliding-window ``request_count`` and a ``rejected`` flag to each request.

    Requests with the same timestamp are included in each other's counts.
    """
    counts_df = count_in_sliding_window(
        requests_df, "ip_address", "created_at", limit.window, "request_count"
    )
    return requests_df.join(counts_df, ["ip_address", "created_at"]).select(
        *REQUEST_COLUMNS,
        "request_count",
        (col("request_count") > limit.max_requests).alias("rejected"),
    )


def find_rejected_requests(requests_df: DataFrame, limit: RateLimit) -> DataFrame:
    """Return only the requests that :func:`check_requests` rejects, with their ``request_count``.

    A window overlaps two time buckets of the same length, so if it exceeds the limit, one of them
    must contain more than half the limit. Only requests in or next to such buckets are counted.
    """
    bucketed_df = requests_df.withColumn(
        "slice", time_bucket("created_at", limit.window)
    )
    bucket_counts_df = bucketed_df.groupBy("ip_address", "slice").count()
    hot_buckets_df = bucket_counts_df.filter(2 * col("count") > limit.max_requests)
    candidates_df = checkpointed(
        filter_requests_near_slices(requests_df, hot_buckets_df, limit)
    )
    return check_requests(candidates_df, limit).filter("rejected").drop("rejected")


def filter_requests_near_slices(
    requests_df: DataFrame, buckets_df: DataFrame, limit: RateLimit
) -> DataFrame:
    """Return the requests in or adjacent to the given (ip_address, slice) time buckets."""
    expanded_buckets = explode(sequence(col("slice") - 1, col("slice") + 1)).alias(
        "slice"
    )
    return (
        requests_df.withColumn("slice", time_bucket("created_at", limit.window))
        .join(
            buckets_df.select("ip_address", expanded_buckets),
            ["ip_address", "slice"],
            "left_semi",
        )
        .select(*REQUEST_COLUMNS)
    )
