import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lag,
    lead,
    least,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from clinimart.defaults import NOW
from clinimart.operators import hierarchy, ranking
from clinimart.operators.columns import map_columns
from clinimart.operators.hierarchy import build_lineages, build_root_paths
from clinimart.operators.joins import balanced_cross_join, salted_join
from clinimart.operators.paging import Page, list_latest_records, paginate
from clinimart.operators.ranges import (
    choose_split_column,
    compute_split_points,
    split_by_ranges,
)
from clinimart.operators.snapshots import select_snapshot
from clinimart.operators.totals import stack, with_min_max_scores
from clinimart.operators.windows import with_lag_or_lead
from clinimart.session import checkpointed
from tests.support import create_df, collect_sorted_tuples


@pytest.fixture
def scored(spark):
    """Return a skewed DataFrame with a hot key, null keys, and tied or null scores."""
    rng = random.Random(3)
    rows = [
        (
            row_id,
            rng.choice(["hot"] * 6 + ["a", "z", None]),
            rng.choice([None, 1, 2, 3]),
        )
        for row_id in range(300)
    ]
    return create_df(spark, "id long, key string, score int", rows).repartition(3)


@pytest.mark.parametrize("within", [(), ("key",)])
@pytest.mark.parametrize("blocks", [None, 7])
def test_row_numbers_match_window_function(scored, within, blocks):
    order = [desc("score"), asc("id")]
    window = Window.partitionBy(*within).orderBy(order)
    expected_df = scored.withColumn("n", row_number().over(window))
    assert collect_sorted_tuples(
        ranking.with_row_number(scored, order, "n", within, blocks)
    ) == collect_sorted_tuples(expected_df)


def test_row_numbering_uses_multiple_partitions_for_large_input(spark, as_on_a_cluster):
    row_count = ranking.ONE_TASK_ROWS + 1
    ranked_df = ranking.with_row_number(spark.range(row_count), [desc("id")])
    assert (
        ranked_df.filter(col("ranking") == row_count - col("id")).count() == row_count
    )
    assert (
        ranked_df.groupBy(spark_partition_id().alias("task")).max("ranking").count() > 1
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(
    spark, scored, as_on_a_cluster
):
    ranked_df = ranking.with_row_number(scored, [desc("score"), "id"], blocks=7)
    expected = ranked_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(ranked_df.collect()) == sorted(expected)


def test_top_n_per_key_is_unchanged_above_window_group_limit(scored, settings):
    def collect_top_n():
        return collect_sorted_tuples(
            ranking.top_n_per_key(scored, ["key"], [desc("score"), "id"], 20, skip=25)
        )

    expected = collect_top_n()
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    assert collect_top_n() == expected
    assert sorted(row[-1] for row in expected if row[1] == "hot") == list(range(26, 46))


def test_pagination_returns_each_row_once(spark):
    pages = [
        collect_sorted_tuples(paginate(spark.range(5), [desc("id")], Page(n, 2)))
        for n in (1, 2, 3, 4)
    ]
    assert pages == [
        [(3, 2, 5, 3, True, False), (4, 1, 5, 3, True, False)],
        [(1, 4, 5, 3, True, True), (2, 3, 5, 3, True, True)],
        [(0, 5, 5, 3, False, True)],
        [],
    ]


@pytest.mark.parametrize(("number", "size"), [(0, 10), (1, 0), (1, 101)])
def test_page_rejects_invalid_number_or_size(number, size):
    with pytest.raises(ValueError):
        Page(number, size)


def test_list_latest_records_applies_filter_and_offset_with_nulls_last(spark):
    rows = [(1, "a", NOW), (2, "a", None), (3, "a", NOW), (4, "b", NOW)]
    log_df = create_df(spark, "id long, kind string, created_at timestamp_ntz", rows)
    latest_df = list_latest_records(
        log_df, "id", equals={"kind": "a", "id": None}, skip=1
    )
    assert collect_sorted_tuples(latest_df, "list_position", "id") == [(2, 1), (3, 2)]


def test_map_columns_keeps_source_order_and_ignores_unknown_columns(spark):
    df = create_df(spark, "`a.1` int, b int, c int", [])
    assert map_columns(df, {"c": "z", "a.1": "x", "q": "y"}).columns == ["x", "z"]
    assert map_columns(df, {}).columns == df.columns
    with pytest.raises(ValueError):
        map_columns(df, {"q": "y"})


def test_blank_dt_selects_latest_snapshot(spark):
    df = create_df(
        spark, "n int, dt string", [(1, "20240129"), (2, "20240130"), (3, None)]
    )
    assert collect_sorted_tuples(select_snapshot(df, " "), "n") == [(2,)]
    assert collect_sorted_tuples(select_snapshot(df, "20240129"), "n") == [(1,)]
    assert select_snapshot(df.filter("dt IS NULL")).count() == 1
    assert select_snapshot(df.drop("dt")).count() == 3


def test_min_max_scores_span_0_to_100_and_constant_columns_score_100(spark):
    df = create_df(spark, "x int, y int", [(10, 7), (20, 7), (30, 7)])
    scores_df = with_min_max_scores(df, {"x": "sx", "y": "sy"})
    assert collect_sorted_tuples(scores_df, "sx", "sy") == [
        (0, 100),
        (50, 100),
        (100, 100),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_splits_hot_key(
    spark, scored, as_on_a_cluster, how
):
    lookup_df = create_df(
        spark, "key string, item int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    joined_df = salted_join(scored, lookup_df, "key", "id", how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        scored.join(lookup_df, "key", how)
    )
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert (
        len(
            Counter(
                partition_id for key, partition_id in key_partitions if key == "hot"
            )
        )
        > 2
    )


@pytest.mark.parametrize("following", [False, True])
def test_lag_and_lead_cross_block_boundaries(spark, following):
    rng = random.Random(5)
    rows = [
        (n, rng.choice("aab"), NOW + timedelta(0, rng.randrange(1500)))
        for n in range(120)
    ]
    events_df = create_df(spark, "id long, key string, at timestamp_ntz", rows)
    window = Window.partitionBy("key").orderBy("at", "id")
    expected_col = (lead if following else lag)("id").over(window)
    blocks = ranking.sort_into_blocks(events_df, ["key", "at", "id"], 45)
    actual_df = with_lag_or_lead(
        blocks, "key", ["at", "id"], col("id"), "other", following
    )
    assert collect_sorted_tuples(
        actual_df.drop(ranking.BLOCK_COLUMN)
    ) == collect_sorted_tuples(events_df.withColumn("other", expected_col))


def test_hierarchy_traversal_handles_deep_chains_cycles_and_missing_parents(spark):
    parents = {n: n - 1 if n else None for n in range(130)}
    parents |= {200 + n: 200 + (n + 1) % 7 for n in range(7)}
    parents |= {210: 203, 211: 210, 300: 300, 400: 404, 401: 400}
    nodes_df = create_df(spark, "id long, parent long", parents.items()).withColumn(
        "label", lit("x")
    )

    def get_lineage(node):
        visited = []
        while node in parents and node not in visited:
            visited.append(node)
            node = parents[node]
        return visited

    assert dict(collect_sorted_tuples(build_lineages(nodes_df, "id", "parent"))) == {
        n: get_lineage(n) for n in parents
    }
    assert collect_sorted_tuples(
        build_root_paths(nodes_df, "id", "parent", "label", "/")
    ) == [(n, 0, n, "/".join("x" * (n + 1))) for n in range(130)]


def test_build_lineages_avoids_skew_on_hot_parent(spark, as_on_a_cluster, monkeypatch):
    partition_sizes = []

    def spy_checkpoint(df):
        checkpoint_df = checkpointed(df)
        partition_sizes.extend(
            dict(checkpoint_df.groupBy(spark_partition_id()).count().collect()).values()
        )
        return checkpoint_df

    monkeypatch.setattr(hierarchy, "checkpointed", spy_checkpoint)
    nodes_df = spark.range(4001).withColumn(
        "parent", when(col("id") > 0, lit(0).cast("long"))
    )
    assert (
        build_lineages(nodes_df, "id", "parent").filter("lineage[1] = 0").count()
        == 4000
    )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2 * 4000 / 4


def test_pointer_jumping_avoids_skew_on_hot_parent(spark, as_on_a_cluster, monkeypatch):
    union_inputs = []

    def spy_stack(dfs):
        union_inputs.append(dfs[-1])
        return stack(dfs)

    monkeypatch.setattr(hierarchy, "stack", spy_stack)
    nodes_df = spark.range(4002).withColumn("parent", least(col("id") - 1, lit(1)))
    start_df = create_df(spark, "key string, id long", [("a", 9)])
    ancestors_df = hierarchy.with_ancestors(start_df, nodes_df, "id", "parent")
    assert collect_sorted_tuples(ancestors_df) == [("a", 0), ("a", 1), ("a", 9)]
    partition_sizes = dict(
        union_inputs[1].groupBy(spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == 4001 and max(partition_sizes) < 2 * 4001 / 4


@pytest.mark.parametrize("start", [0, 15_999])
def test_with_ancestors_bounds_checkpoint_size_and_count_on_deep_chain(
    spark, monkeypatch, start
):
    checkpoint_sizes = []

    def spy_checkpoint(df):
        checkpoint_sizes.append((checkpoint_df := checkpointed(df)).count())
        return checkpoint_df

    monkeypatch.setattr(hierarchy, "checkpointed", spy_checkpoint)
    nodes_df = spark.range(16_000).withColumn("parent", col("id") - 1)
    start_df = create_df(spark, "key string, id long", [("a", start)])
    ancestors_df = hierarchy.with_ancestors(start_df, nodes_df, "id", "parent")
    assert collect_sorted_tuples(ancestors_df) == [
        ("a", node) for node in range(start + 1)
    ]
    assert max(checkpoint_sizes) <= 16_000 and len(checkpoint_sizes) <= 2 * 16


def test_with_ancestors_traverses_cycle_once_and_stops_at_missing_parent(spark):
    nodes_df = create_df(
        spark, "id long, parent long", [(1, 2), (2, 3), (3, 1), (4, 3), (5, 9), (6, 6)]
    )
    start_df = create_df(
        spark, "key string, id long", [("a", 4), ("a", 1), ("b", 5), ("c", 6)]
    )
    ancestors = collect_sorted_tuples(
        hierarchy.with_ancestors(start_df, nodes_df, "id", "parent")
    )
    assert ancestors == [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 5), ("c", 6)]


@pytest.mark.parametrize("holders, grants", [(40_000, 200), (3, 40_000)])
def test_fan_out_joins_produce_balanced_partitions(spark, settings, holders, grants):
    """Broadcast joins and AQE partition coalescing stay enabled, as on a cluster."""
    settings({"spark.sql.shuffle.partitions": "32"})
    users_df, items_df = spark.range(holders).toDF("user"), spark.range(grants).toDF(
        "item"
    )
    results = [balanced_cross_join(users_df, items_df)]
    if holders > grants:
        users_df, items_df = (
            df.withColumn("role", lit("hot")) for df in (users_df, items_df)
        )
        results.append(
            salted_join(
                checkpointed(users_df), items_df, "role", "user", multiplies=True
            )
        )
    for joined_df in results:
        partition_sizes = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        ).values()
        assert (
            sum(partition_sizes) == holders * grants
            and max(partition_sizes) < 2 * holders * grants / 32
        )


@pytest.mark.parametrize(
    "value",
    [
        "id / 3",
        "cast(id / 100 AS decimal(6,2))",
        "date_add(date '2026-01-01', int(id))",
        "timestamp_ntz '2026-03-08 00:00:00' + make_dt_interval(0, 0, int(id))",
        "concat('key-', char(65 + id % 24))",
    ],
)
def test_range_splits_divide_filtered_rows_evenly(spark, value):
    nullable_expr = f"if(id % 100 = 0, null, {value}) AS v"
    df = spark.range(2400).selectExpr(nullable_expr, "id >= 2000 AS new")
    assert choose_split_column(df.schema) == (
        None if value.startswith("concat") else "v"
    )
    split_points = compute_split_points(df.filter("new"), "v", 4)
    assert all(
        90 <= split_df.count() <= 110
        for split_df in split_by_ranges(df.filter("new"), "v", split_points)
    )
    for points in (split_points, split_points[::-1]):
        assert (
            sum(split_df.count() for split_df in split_by_ranges(df, "v", points))
            == 2400
        )
