"""Reports on the data source registry and its usage log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    nullifzero,
    percentile_approx,
    try_divide,
)

from clinimart.arguments import validate_range
from clinimart.functions.dates import within_last
from clinimart.functions.measures import zero_if_null
from clinimart.functions.text import any_contains, equals_ignore_case
from clinimart.operators.columns import apply_equality_filters
from clinimart.operators.ranking import top_n
from clinimart.operators.totals import stack

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
QUANTILE_ACCURACY = 10_000
USAGE_KEYS = ("datasource_id", "operation_type")


def source_summary(sources: DataFrame) -> DataFrame:
    """Count active sources by status. Untested sources are offline; latency 0 means unmeasured."""
    return sources.filter("is_active").agg(
        count("*").alias("total_sources"),
        count_if("is_connected").alias("online_sources"),
        (count("*") - count_if("is_connected")).alias("offline_sources"),
        count_if("is_default").alias("default_sources"),
        avg(nullifzero("latency")).alias("avg_latency"),
    )


def search_sources(
    sources: DataFrame,
    source_type: str | None = None,
    keyword: str | None = None,
    connected: bool | None = None,
    skip: int = 0,
    limit: int = 100,
) -> DataFrame:
    """Return active sources matching the filters: defaults first, then most recently updated."""
    matches = sources.filter("is_active")
    if source_type := (source_type or "").strip():
        matches = matches.filter(equals_ignore_case("source_type", source_type))
    if keyword := (keyword or "").strip():
        matches = matches.filter(
            any_contains(["source_name", "host", "database_name"], keyword)
        )
    if connected is not None:
        matches = matches.filter(col("is_connected").eqNullSafe(True) == connected)
    order = [desc("is_default"), desc("updated_at"), asc("datasource_id")]
    return top_n(matches, order, limit, "list_position", skip).select(
        "list_position",
        "datasource_id",
        "source_name",
        "source_type",
        "host",
        "database_name",
        "is_default",
        "updated_at",
        matches.agg(count("*")).scalar().alias("total"),
    )


def usage_stats(
    usage: DataFrame, now: datetime, days: int = 7, datasource_id: int | None = None
) -> DataFrame:
    """Compute operation counts, success rates and durations per source and operation type.

    Subtotal rows have null keys and are rolled up from the aggregates rather than the raw log.
    The grand total row is always present.
    """
    is_recent = within_last(
        "created_at", timedelta(validate_range("days", days, 1)), now
    )
    aggregated = (
        apply_equality_filters(usage, {"datasource_id": datasource_id})
        .filter(is_recent)
        .groupBy(*USAGE_KEYS)
        .agg(
            count("*").alias("operations"),
            count_if("success").alias("successes"),
            F.sum("duration").alias("duration"),
        )
    )
    placeholder_row = usage.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("duration")
    )
    subtotals = stack([aggregated, placeholder_row])
    for key in USAGE_KEYS:
        subtotals = subtotals.withColumn(key, explode(array(key, lit(None))))
    operations, successes, duration = (
        zero_if_null(F.sum(name)) for name in ("operations", "successes", "duration")
    )
    return subtotals.groupBy(*USAGE_KEYS).agg(
        operations.alias("total_operations"),
        successes.alias("successful_operations"),
        (operations - successes).alias("failed_operations"),
        zero_if_null(try_divide(successes, operations)).alias("success_rate"),
        duration.alias("total_duration"),
        zero_if_null(try_divide(duration, operations)).alias("average_duration"),
    )


def latency_quantiles(usage: DataFrame) -> DataFrame:
    """Estimate median and tail latency per source and operation type using mergeable sketches."""
    percentiles = percentile_approx(
        "duration", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return usage.groupBy(*USAGE_KEYS).agg(
        count("*").alias("operation_count"),
        *[percentiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        F.max("duration").alias("max_duration"),
    )
