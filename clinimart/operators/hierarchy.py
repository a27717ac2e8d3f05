"""Traverse parent-child hierarchies of any depth, handling cycles and missing parents.

All traversals use pointer doubling, so depth d takes about log2(d) iterations, each of which is
checkpointed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from clinimart.operators.joins import key_frequency_sketch, salted_join
from clinimart.operators.totals import stack
from clinimart.session import checkpointed


def with_ancestors(
    start_nodes: DataFrame, nodes: DataFrame, id_column: str, parent_column: str
) -> DataFrame:
    """Return the distinct rows of ``start_nodes``, plus a copy for each ancestor in ``nodes``.

    Each node keeps one ancestor pointer, whose distance doubles every iteration. Rows that differ
    only in their starting node are deduplicated as they propagate, so nothing is stored per pair
    of nodes. Nodes that accumulate many rows are salted.
    """
    node_ids = nodes.select(id_column)
    edges = nodes.select(
        col(id_column).alias("origin"), col(parent_column).alias(id_column)
    )
    # Data rows and pointers advance in the same join; pointers have a non-null origin.
    state = stack([start_nodes, edges.join(node_ids, id_column, "left_semi")])
    is_pointer = col("origin").isNotNull()
    previous_count = None
    aggregates = (
        count_if(~is_pointer),
        count("origin"),
        key_frequency_sketch(nodes.sparkSession, id_column),
    )
    while True:
        state = checkpointed(state.distinct())
        visited = state.filter(~is_pointer)
        visited_count, pointer_count, counts = state.agg(*aggregates).first()
        if visited_count == previous_count or not pointer_count:
            return visited.drop("origin")
        pointers = state.select(
            col("origin").alias(id_column), col(id_column).alias("above")
        )
        hashed = state.withColumn("walk", xxhash64(*state.columns))
        joined = salted_join(hashed, pointers, id_column, "walk", counts=counts)
        advanced = joined.withColumn(id_column, col("above")).drop("above", "walk")
        state = stack([visited, advanced])
        previous_count = visited_count


def build_lineages(nodes: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Return each node's ``lineage``: distinct IDs of the node and its ancestors, nearest first."""
    paths = nodes.select(
        col(id_column).alias("node"),
        array(id_column).alias("lineage"),
        col(parent_column).alias("next"),
    )
    completed = []
    while not paths.filter(col("next").isNotNull()).isEmpty():
        lineage = coalesce(array_union("lineage", "above.lineage"), col("lineage"))
        next_unvisited = when(~array_contains("lineage", col("next")), col("next"))
        extended = (
            _join_ancestor_paths(paths, completed, "left")
            .select("node", lineage.alias("lineage"), "above.next")
            .withColumn("next", next_unvisited)
        )
        completed.append(paths.filter(col("next").isNull()))
        paths = checkpointed(extended)
    return stack([*completed, paths]).select(col("node").alias(id_column), "lineage")


def build_root_paths(
    nodes: DataFrame,
    id_column: str,
    parent_column: str,
    label_column: str,
    separator: str,
) -> DataFrame:
    """Return ``root_id``, ``depth`` and ``path`` for each node connected to a root.

    Depths are contiguous, so once an iteration resolves no node to a root, the rest have no root.
    """
    paths = nodes.select(
        col(id_column).alias("node"),
        col(id_column).alias("root_id"),
        lit(0).alias("depth"),
        col(label_column).alias("path"),
        col(parent_column).alias("next"),
    )
    completed = []
    while not (resolved := paths.filter(col("next").isNull())).isEmpty():
        extended = _join_ancestor_paths(paths, completed, "inner").select(
            "node",
            "above.root_id",
            (col("above.depth") + col("depth") + 1).alias("depth"),
            concat("above.path", lit(separator), "path").alias("path"),
            "above.next",
        )
        completed.append(resolved)
        paths = checkpointed(extended)
    return (
        stack([*completed, resolved]).withColumnRenamed("node", id_column).drop("next")
    )


def _join_ancestor_paths(
    paths: DataFrame, completed: list[DataFrame], how: str
) -> DataFrame:
    """Join each incomplete path to the path that starts at its ``next`` node.

    Paths converge on a few nodes near the root, so those join keys are salted.
    """
    ancestor_paths = stack([*completed, paths]).select(
        col("node").alias("next"), struct(*paths.columns).alias("above")
    )
    return salted_join(
        paths.filter(col("next").isNotNull()), ancestor_paths, "next", "node", how
    )
