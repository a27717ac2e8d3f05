"""Reconcile target tables with their sources, by row count or by content."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from clinimart.functions.conversions import cast_to_string, is_same_type
from clinimart.functions.measures import zero_if_null
from clinimart.functions.names import named
from clinimart.operators.totals import cross_join_summaries, stack
from clinimart.session import run_in_parallel
from clinimart.sources.journal import records
from clinimart.sources.store import TableSource
from clinimart.sync.exporting import SERVING_PREFIX

RECONCILIATION_COLUMNS = """
    source_table string, target_table string, source_rows bigint, target_rows bigint,
    missing_rows bigint, extra_rows bigint"""
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}


def reconcile_pairs(
    source: TableSource,
    target: TableSource,
    prefix: str = SERVING_PREFIX,
    pairs: Mapping[str, str] | None = None,
    source_tables: Sequence[str] | None = None,
    by_content: bool = True,
) -> DataFrame:
    """Return a reconciliation row per source-target pair and per target table without a source.

    Target names come from ``pairs``, defaulting to ``prefix`` plus the source name. Rows are
    matched one to one on all columns: ``missing_rows`` counts unmatched source rows and
    ``extra_rows`` unmatched target rows. Both are null if a table is missing, or if only row
    counts are compared.
    """
    source_names, target_names = (
        {name.lower() for name in store.names()} for store in (source, target)
    )
    table_mapping = {
        name: prefix + name for name in source_tables or source.names()
    } | dict(pairs or {})
    mapped_targets = {name.lower() for name in table_mapping.values()}
    target_only_pairs = [
        (None, name) for name in target.names() if name.lower() not in mapped_targets
    ]

    def compare_tables(pair: tuple[str | None, str]) -> DataFrame:
        source_table, target_table = pair
        dfs = {}
        if source_table and source_table.lower() in source_names:
            dfs["source_rows"] = source.read(source_table)
        if target_table.lower() in target_names:
            dfs["target_rows"] = target.read(target_table)
        if by_content and len(dfs) == 2:
            count_dfs = [_count_unmatched_rows(*dfs.values())]
        else:
            count_dfs = [df.agg(count("*").alias(name)) for name, df in dfs.items()]
        pair_df = records(
            source.spark,
            RECONCILIATION_COLUMNS,
            [{"source_table": source_table, "target_table": target_table}],
        )
        return cross_join_summaries(pair_df, *count_dfs)

    result_dfs = run_in_parallel(
        source.spark, compare_tables, [*table_mapping.items(), *target_only_pairs]
    )
    is_match = (col("source_rows") == col("target_rows")) & (
        zero_if_null("missing_rows") == 0
    )
    status = (
        when(col("source_rows").isNull(), "missing_source")
        .when(col("target_rows").isNull(), "missing_target")
        .when(is_match, "match")
        .otherwise("mismatch")
    )
    return stack(
        [records(source.spark, RECONCILIATION_COLUMNS, []), *result_dfs]
    ).withColumn("status", status)


def reconcile(
    source: TableSource, target: TableSource, source_tables: Sequence[str] | None = None
) -> DataFrame:
    """Compare row counts of same-named source and target tables, and flag discrepancies."""
    return reconcile_pairs(
        source, target, "", None, source_tables, by_content=False
    ).select(
        col("target_table").alias("table_name"),
        "source_rows",
        "target_rows",
        (col("target_rows") - col("source_rows")).alias("difference"),
        "status",
    )


def _count_unmatched_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Count the total and unmatched rows in the source and the target.

    Only a 128-bit hash per distinct row is shuffled, regardless of row width or duplicates.
    """

    def hash_rows(df: DataFrame, other_df: DataFrame, is_source: bool) -> DataFrame:
        digest = _hash_row(df.schema, other_df.schema).alias("digest")
        return df.select(digest, lit(is_source).alias("is_source"))

    source_count = col("left")
    target_count = col("right")
    metrics = {
        "source_rows": source_count,
        "target_rows": target_count,
        "missing_rows": source_count - least(source_count, target_count),
        "extra_rows": target_count - least(source_count, target_count),
    }
    return (
        stack(
            [
                hash_rows(source_df, target_df, True),
                hash_rows(target_df, source_df, False),
            ]
        )
        .groupBy("digest")
        .agg(
            count_if("is_source").alias("left"),
            count_if(~col("is_source")).alias("right"),
        )
        .agg(*(zero_if_null(F.sum(expr)).alias(name) for name, expr in metrics.items()))
    )


def _hash_row(schema: StructType, other_schema: StructType) -> Column:
    """Build a row hash that is comparable across both schemas.

    Columns are matched by name. A missing column is treated as null, and columns whose types
    differ are compared as strings.
    """
    other_types = {field.name.lower(): field.dataType for field in other_schema}
    columns = {}
    for field in schema:
        name, column = field.name.lower(), named(field.name)
        types_match = is_same_type(
            field.dataType, other_types.get(name, field.dataType)
        )
        columns[name] = (
            column if types_match else cast_to_string(column, field.dataType)
        )
    row = struct(*(columns[name].alias(name) for name in sorted(columns)))
    return unhex(md5(to_json(row, LOSSLESS_JSON_OPTIONS)))
