import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from clinimart.collection.cleaning import cleaned
from clinimart.marts.snapshot import parse_visits, deduplicate_visits
from clinimart.models.triage import complaints_of
from clinimart.operators import copies
from clinimart.plans.queries import daily_warehouse_run
from clinimart.plans.sql import DAILY_WAREHOUSE_RUN
from clinimart.reports import queries, sql
from clinimart.sources.folder import load_table
from tests.feeds import assert_deduplicated_in_small_partitions, get_partition_sizes
from tests.support import assert_matches_sql, create_df, collect_sorted_tuples


def distinct_visits(feed):
    return deduplicate_visits(parse_visits(feed), ["dt"])


@pytest.mark.parametrize("step", [distinct_visits, cleaned, complaints_of])
def test_deduplication_keeps_partition_sizes_bounded(spark, many_tasks_dir, step):
    assert_deduplicated_in_small_partitions(
        step(load_table(spark, many_tasks_dir, "consultations"))
    )


def test_overview_matches_sql_with_many_input_partitions(spark, many_tasks_dir):
    overview_df = queries.overview_wide(spark, many_tasks_dir)
    assert_matches_sql(overview_df, sql.OVERVIEW_WIDE, many_tasks_dir)


@pytest.mark.parametrize("hot", [-1, None])
def test_hot_key_is_counted_without_partition_skew(spark, monkeypatch, hot):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 1000)
    key = when(col("id") < 2000, col("id")).otherwise(hot)
    df = spark.range(8000, numPartitions=8).select(key.alias("key"))
    partition_sizes = []

    def count_by_key(subset_df):
        partition_sizes.extend(get_partition_sizes(subset_df))
        return subset_df.groupBy("key").count()

    key_counts = collect_sorted_tuples(copies.merge_duplicates(df, "key", count_by_key))
    assert key_counts == [(hot, 6000), *((n, 1) for n in range(2000))]
    assert max(partition_sizes) <= 1000


@pytest.mark.parametrize("copied", [0, 40])
def test_unique_rows_are_not_shuffled(spark, monkeypatch, copied):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 1000)
    df = spark.range(4000, numPartitions=2)
    deduplicated_df = copies.merge_duplicates(
        df.union(df.filter(col("id") < copied)), "id"
    )
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(df)
    row_partitions = collect_sorted_tuples(
        deduplicated_df.withColumn("task", spark_partition_id())
    )
    assert (
        len(
            {
                (row_id // 2000, partition_id)
                for row_id, partition_id in row_partitions[copied:]
            }
        )
        == 2
    )


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_deduplication_handles_hash_collisions_null_keys_and_differing_rows(
    spark, monkeypatch, words
):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(copies, "MARK_WORDS", words)
    unique_rows = [(f"key {n}", n) for n in range(2000)]
    edge_case_rows = [
        ("key 7", None),
        (None, 1),
        (None, 1),
        (None, 2),
        *[("hot", 0)] * 900,
    ]
    df = create_df(
        spark, "word string, bits int", unique_rows + unique_rows[:20] + edge_case_rows
    )
    assert collect_sorted_tuples(
        copies.merge_duplicates(df, "word")
    ) == collect_sorted_tuples(df.distinct())


def test_daily_run_counts_match_sql_with_few_duplicates(spark, few_copies_dir):
    counts_df = daily_warehouse_run(spark, few_copies_dir)
    assert_matches_sql(counts_df, DAILY_WAREHOUSE_RUN, few_copies_dir)
