"""Connected components of a document graph, computed by iterative edge contraction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, pmod, xxhash64

from clinimart.llm.batches import to_numpy
from clinimart.llm.steps import stored
from clinimart.operators.joins import salted_join

EDGES_PER_TASK = 1 << 20


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges (``doc_id``, ``root``), set each document's ``root`` to its component's min ID.

    Documents that are their own root are omitted. Edges are hash-partitioned on both endpoints to
    avoid skew, and each partition is contracted locally. The remaining graph between roots
    shrinks geometrically and is solved recursively until it fits in a single task.
    """
    links = stored(links.filter(col("doc_id") != col("root")).distinct())
    n_buckets = (links.count() - 1) // edges_per_task + 1
    bucketed = links.withColumn(
        "part", pmod(xxhash64("doc_id", "root"), max(n_buckets, 1))
    )
    star_edges = stored(
        bucketed.groupBy("part").applyInArrow(_contract_edges, "doc_id long, root long")
    )
    if n_buckets <= 1:
        return star_edges
    roots = _compress_paths(
        star_edges.groupBy("doc_id").agg(F.min("root").alias("root"))
    )
    root_edges = stored(relabel_edges(star_edges, "doc_id", roots).distinct())
    merged_roots = connected_components(
        relabel_edges(root_edges, "root", roots), edges_per_task
    )
    return stored(relabel_edges(roots, "root", merged_roots).unionByName(merged_roots))


def relabel_edges(links: DataFrame, endpoint: str, roots: DataFrame) -> DataFrame:
    """Replace one endpoint of each edge with its root, salting hot keys by the other endpoint."""
    lookup = roots.select(col("doc_id").alias(endpoint), col("root").alias("label"))
    other_endpoint = "root" if endpoint == "doc_id" else "doc_id"
    joined = salted_join(links, lookup, endpoint, other_endpoint, "left")
    return joined.withColumn(endpoint, coalesce("label", endpoint)).select(
        "doc_id", "root"
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Resolve each node of a forest to its root by pointer jumping, halving the depth each pass."""
    while True:
        parents = stored(parents)
        parent_ids = parents.select(col("root").alias("doc_id")).distinct()
        if not parents.join(parent_ids, "doc_id", "left_semi").count():
            return parents
        parents = relabel_edges(parents, "root", parents)


def _contract_edges(links: pa.Table) -> pa.Table:
    edges = np.stack([to_numpy(links["doc_id"]), to_numpy(links["root"])])
    ids, edges = np.unique(edges, return_inverse=True)
    parent = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
    is_non_root = ids[parent] != ids
    return pa.table({"doc_id": ids[is_non_root], "root": ids[parent][is_non_root]})
