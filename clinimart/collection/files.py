"""Load source files into a warehouse table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from clinimart.collection.run_log import recorded_run
from clinimart.collection.validation import (
    REJECT_REASON_COLUMN,
    LoadCounts,
    write_with_quarantine,
)
from clinimart.functions.text import first_matching_label
from clinimart.sources.deliveries import FILE_NAME_COLUMN, RAW_TEXT_COLUMN, Delivery
from clinimart.sources.warehouse import Warehouse


def collect_files(
    warehouse: Warehouse,
    delivery: Delivery,
    table: str,
    condition: str | None = None,
    rules: Mapping[str, Column] | None = None,
    derived: Mapping[str, Column] | None = None,
    columns: Sequence[str] | None = None,
) -> LoadCounts:
    """Append source rows matching the SQL predicate ``condition`` to a table as one logged run.

    Rows that trigger any of the ``rules`` are quarantined unchanged with the first matching
    reason. Malformed records are always quarantined, regardless of ``condition``. Accepted rows
    get the ``derived`` columns and are projected to ``columns`` (all columns by default).
    """
    config = {
        "path": delivery.path,
        "format": delivery.format,
        "condition": condition,
        "rules": list(rules or ()),
    }
    with recorded_run(warehouse, table, config) as run:
        raw_df = delivery.read(warehouse.spark)
        is_malformed = col(RAW_TEXT_COLUMN).isNotNull()
        enriched_df = raw_df.withColumns(dict(derived or {}))
        run.tally = write_with_quarantine(
            warehouse,
            table,
            run.number,
            enriched_df.withColumn(
                REJECT_REASON_COLUMN,
                first_matching_label({"unparsed": is_malformed, **(rules or {})}),
            ),
            wanted=is_malformed | expr(condition or "true"),
            accepted_columns=columns
            or enriched_df.drop(RAW_TEXT_COLUMN, FILE_NAME_COLUMN).columns,
            rejected_columns=raw_df.columns,
        )
    return run.tally
