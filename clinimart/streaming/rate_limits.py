"""Rate limit violations on the audit stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, to_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clinimart.functions.dates import between, in_date_range, time_bucket
from clinimart.security.rate_limits import (
    REQUEST_COLUMNS,
    REQUEST_LIMIT,
    RateLimit,
    find_rejected_requests,
    filter_requests_near_slices,
    extract_requests,
)
from clinimart.sources.ledger import BATCH_COLUMN, Ledger, event_day
from clinimart.sources.warehouse import Warehouse
from clinimart.streaming.batches import get_affected_dates, start_micro_batches

REQUESTS_TABLE = "streamed_requests"
FINDINGS_TABLE = "rate_findings"
VIOLATIONS_TABLE = "rate_violations"
VIOLATION_COLUMNS = """
    log_id bigint, ip_address string, created_at timestamp_ntz, request_count bigint,
    request_date date"""


def flag_violations(
    stream: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    limit: RateLimit = REQUEST_LIMIT,
) -> StreamingQuery:
    """Write each request that exceeds the rate limit, updating counts when late requests arrive."""
    schema = StructType.fromDDL(VIOLATION_COLUMNS)
    warehouse.define(
        VIOLATIONS_TABLE, schema, ["request_date"], overwrite_mode="dynamic"
    )
    process_batch = partial(check_batch, warehouse, limit)
    return start_micro_batches(
        extract_requests(stream), warehouse, VIOLATIONS_TABLE, process_batch, interval
    )


def check_batch(
    warehouse: Warehouse, limit: RateLimit, batch: DataFrame, batch_id: int
) -> None:
    """Recompute request counts for the IP addresses and time windows a micro-batch affects.

    Counts never decrease, so the maximum count recorded for a request is the correct one. Partial
    counts at the boundaries of the recomputed ranges are therefore harmless.
    """
    requests_ledger = Ledger(warehouse, REQUESTS_TABLE, "created_at", event_day)
    findings_ledger = Ledger(warehouse, FINDINGS_TABLE, "created_at", event_day)
    requests_df = new_requests_df = requests_ledger.write(batch_id, batch).drop(
        BATCH_COLUMN
    )
    min_ts, max_ts = new_requests_df.agg(
        F.min("created_at"), F.max("created_at")
    ).first()
    if min_ts is None:
        return
    if (
        history_df := requests_ledger.before(
            batch_id, get_affected_dates(new_requests_df, limit.window)
        )
    ) is not None:
        affected_buckets_df = new_requests_df.select(
            "ip_address", time_bucket("created_at", limit.window).alias("slice")
        )
        in_range_df = history_df.filter(
            between("created_at", min_ts - limit.window, max_ts + limit.window)
        )
        requests_df = new_requests_df.unionByName(
            filter_requests_near_slices(
                in_range_df, affected_buckets_df.distinct(), limit
            )
        )
    violations_df = find_rejected_requests(requests_df, limit)
    _rebuild_daily_partitions(
        warehouse, findings_ledger, findings_ledger.write(batch_id, violations_df)
    )


def read_violations(warehouse: Warehouse) -> DataFrame:
    """Return the violations written so far by :func:`flag_violations`."""
    return warehouse.read(VIOLATIONS_TABLE).drop("request_date")


def _rebuild_daily_partitions(
    warehouse: Warehouse, findings_ledger: Ledger, new_findings_df: DataFrame
) -> None:
    """Rebuild only partitions with new findings, from the ledger so interruptions lose no data."""
    request_date = to_date("created_at")
    if affected_dates := new_findings_df.agg(collect_set(request_date)).first()[0]:
        max_counts_df = (
            findings_ledger.read(new_findings_df)
            .filter(
                in_date_range("created_at", min(affected_dates), max(affected_dates))
                & request_date.isin(affected_dates)
            )
            .groupBy(*REQUEST_COLUMNS, request_date.alias("request_date"))
            .agg(F.max("request_count").alias("request_count"))
        )
        rebalanced_df = max_counts_df.hint("rebalance", "request_date")
        warehouse.overwrite_partitions(VIOLATIONS_TABLE, rebalanced_df, "request_date")
