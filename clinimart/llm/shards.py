"""Range partition a corpus into deterministic shards that depend only on its contents."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, lit, octet_length

from clinimart.arguments import validate_range
from clinimart.llm.batches import to_numpy
from clinimart.llm.steps import stored
from clinimart.operators.ranking import BLOCK_COLUMN, sort_into_blocks

SHARD_BYTES = 8 << 20
# Per-row overhead added to the text size, so that a shard of empty texts is bounded too.
ROW_BYTES = 64
# Caps the broadcast list of shard boundaries at 32 MB. Past 32 TB of text, shards grow instead.
MAX_SHARDS = 4 << 20


def assign_ordered_shards(
    texts: DataFrame, shard_bytes: int = SHARD_BYTES
) -> tuple[DataFrame, int]:
    """Add ``shard`` (from 0, in ``doc_id`` order) and ``ends_shard``; also return the shard count.

    Boundaries come from exact cumulative sizes rather than sampling, so they are the same on any
    cluster. Only ids and sizes are shuffled.
    """
    boundaries = _shard_boundary_ids(
        texts, validate_range("shard_bytes", shard_bytes, 1)
    )
    boundaries_bc = texts.sparkSession.sparkContext.broadcast(boundaries)

    @arrow_udf("shard long, ends_shard boolean")
    def assign_shard(doc_ids: pa.Array) -> pa.Array:
        shard_ids = np.searchsorted(boundaries_bc.value, to_numpy(doc_ids))
        is_last = boundaries_bc.value[shard_ids] == to_numpy(doc_ids)
        return pa.StructArray.from_arrays([shard_ids, is_last], ["shard", "ends_shard"])

    sharded = texts.select("doc_id", "text", assign_shard("doc_id").alias("place"))
    return sharded.select("doc_id", "text", "place.*"), len(boundaries)


def _shard_boundary_ids(texts: DataFrame, shard_bytes: int) -> np.ndarray:
    size = octet_length("text").cast("long") + ROW_BYTES
    sizes = sort_into_blocks(
        stored(texts.select("doc_id", size.alias("size"))), ["doc_id"]
    )
    block_sizes = dict(sizes.groupBy(BLOCK_COLUMN).sum("size").collect())
    blocks = range(max(block_sizes, default=0) + 1)
    offsets = list(
        accumulate((block_sizes.get(block, 0) for block in blocks), initial=0)
    )
    shard_bytes = max(shard_bytes, offsets[-1] // MAX_SHARDS + 1)
    running_size = F.sum("size").over(
        Window.partitionBy(BLOCK_COLUMN).orderBy("doc_id")
    )
    start = (
        lit(np.array(offsets, np.int64))[col(BLOCK_COLUMN)] + running_size - col("size")
    )
    shards = sizes.select("doc_id", floor(start / shard_bytes).alias("shard"))
    boundaries = (
        shards.groupBy("shard").agg(F.max("doc_id").alias("last_id")).select("last_id")
    )
    return np.sort(to_numpy(boundaries.toArrow()["last_id"]))
