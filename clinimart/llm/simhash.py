"""SimHash fingerprints (Charikar, 2002) and permuted-table search (Manku et al., 2007).

Each distinct word adds a signed vote to each of 128 bits, based on its hash. Its weight grows with
its log term frequency and its length. Length is a proxy for rarity, so a fingerprint depends only
on its own text and stays valid as the corpus grows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations
from math import acos, ceil, comb, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    col,
    conv,
    cos,
    explode,
    greatest,
    lit,
    pmod,
    size,
    substring,
    xxhash64,
)

from clinimart.arguments import validate_range
from clinimart.llm.arrays import mix64, segment_ids
from clinimart.llm.batches import matrix_to_binary_array, apply_text_udf, to_numpy
from clinimart.llm.components import connected_components
from clinimart.llm.corpus import select_texts
from clinimart.llm.linking import (
    MatchFn,
    PrefilterFn,
    bucket_links,
    to_uint64_matrix,
    with_components,
    with_representatives,
)
from clinimart.llm.steps import stored
from clinimart.llm.words import split_words
from clinimart.operators.joins import salted_join
from clinimart.session import checkpointed

BITS = 128
BYTES = BITS // 8
MAX_WEIGHT_WORD_BYTES = 12
# Weights are quantised to integers at this scale, so that sums are exact in any order.
WEIGHT_STEPS = 16
# Texts per batch, chosen so that the vote totals fit in the CPU cache.
TEXT_BATCH_SIZE = 128
# Cosine similarity after replacing one word in fifty; five-word shingles overlap by about 80%.
NEAR_DUPLICATE_COSINE = 0.98
NEAR_DUPLICATE_RECALL = 0.99
# Fingerprints are small, so a tile of this many rows takes only a few megabytes.
TILE_ROWS = 16_384
# Each fingerprint is indexed in every table, so tasks are sized by the number of table entries.
ENTRIES_PER_TASK = 1 << 20


def min_hamming_radius(cosine: float, recall: float) -> int:
    """Return the smallest radius that achieves ``recall`` for pairs with this cosine similarity.

    Each bit differs independently, with probability equal to the angle between the texts over pi.
    """
    if not (0 <= cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            f"cosine and recall must lie between 0 and 1, got {cosine} and {recall}"
        )
    p_flip = acos(cosine) / pi
    pmf = (
        comb(BITS, bits) * p_flip**bits * (1 - p_flip) ** (BITS - bits)
        for bits in range(BITS)
    )
    return sum(cdf < recall for cdf in accumulate(pmf))


@dataclass(frozen=True)
class BlockTables:
    """Finds every pair of fingerprints that differ in at most ``radius`` bits.

    Each fingerprint is split into ``blocks``, with one table keyed on each combination of
    ``blocks - radius`` of them. A matching pair differs in at most ``radius`` blocks, so it shares
    a key in at least one table. More blocks give longer keys and smaller buckets, at the cost of
    more tables. The default is ``radius + 2`` blocks, capped at one per byte.

    The default radius of 15 gives one-byte keys, so comparisons are quadratic in the number of
    distinct fingerprints. A smaller radius is far cheaper but misses near-duplicates.
    """

    radius: int = min_hamming_radius(NEAR_DUPLICATE_COSINE, NEAR_DUPLICATE_RECALL)
    blocks: int | None = None

    def __post_init__(self) -> None:
        radius = validate_range("radius", self.radius, 0, BYTES - 1)
        if self.blocks is None:
            object.__setattr__(self, "blocks", min(radius + 2, BYTES))
        validate_range("blocks", self.blocks, radius + 1, BYTES)

    def keys(self, fingerprint: Column) -> Column:
        bounds = [block * BYTES // self.blocks for block in range(self.blocks + 1)]
        parts = [
            substring(fingerprint, a + 1, b - a) for a, b in zip(bounds, bounds[1:])
        ]
        tables = enumerate(combinations(parts, self.blocks - self.radius))
        return array(*(xxhash64(lit(table), *key_parts) for table, key_parts in tables))

    def count(self) -> int:
        return comb(self.blocks, self.radius)

    def possible_keys(self) -> int:
        """Return an upper bound on the distinct keys across all tables, for any corpus."""
        return self.count() * 256 ** (
            (self.blocks - self.radius) * ceil(BYTES / self.blocks)
        )

    def meeting_key(self, left: Column, right: Column) -> Column:
        """Select one of the keys that two fingerprints share, using a hash of the pair."""
        shared_keys = array_intersect(self.keys(left), self.keys(right))
        return shared_keys[pmod(xxhash64(left, right), size(shared_keys))]


def fingerprint(text: Column) -> Column:
    """Return a text's case-insensitive 16-byte fingerprint; all zeros for null or no words."""
    return apply_text_udf(_compute_fingerprints, "binary", text)


def compute_fingerprints(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, with one row per id and null ids dropped."""
    return select_texts(documents).select(
        "doc_id", fingerprint(col("text")).alias("fingerprint")
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""

    def u32_at(value: Column, start: int) -> Column:
        return conv(F.hex(substring(value, start + 1, 4)), 16, 10).cast("long")

    bits = (
        bit_count(u32_at(left, i).bitwiseXOR(u32_at(right, i)))
        for i in range(0, BYTES, 4)
    )
    return sum(bits, lit(0))


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate cosine similarity from two fingerprints: 1 if equal, near 0 for unrelated texts."""
    return greatest(cos(distance(left, right) * (pi / BITS)), lit(0.0))


def cluster_fingerprints(
    df: DataFrame, tables: BlockTables = BlockTables(), tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cluster fingerprints linked within the radius, adding ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component. ``df`` must have one
    ``fingerprint`` per ``doc_id``. Identical fingerprints are deduplicated before indexing.
    """
    df = stored(df)
    fingerprints = df.select("doc_id", "fingerprint")
    exact_groups = stored(with_representatives(fingerprints, "fingerprint"))
    distinct = exact_groups.filter(col("doc_id") == col("representative"))
    radius = tables.radius

    def build_hamming_matcher(payloads: Sequence[bytes]) -> MatchFn:
        low, high = to_uint64_matrix(payloads).T.copy()

        def match(row: int, candidates: np.ndarray) -> np.ndarray:
            low_distances = np.bitwise_count(low[candidates] ^ low[row])
            return (
                low_distances + np.bitwise_count(high[candidates] ^ high[row]) <= radius
            )

        return match

    n_tasks = exact_groups.count() * tables.count() // ENTRIES_PER_TASK + 1
    nodes = distinct.selectExpr("doc_id", "fingerprint AS payload").repartition(
        n_tasks, "doc_id"
    )
    links = bucket_links(
        checkpointed(nodes).withColumn("bucket", explode(tables.keys(col("payload")))),
        None,
        build_hamming_matcher,
        tile_rows,
        screener=partial(_build_neighbour_filter, radius),
        possible_buckets=tables.possible_keys(),
    )
    clusters = with_components(
        exact_groups.drop("fingerprint"), connected_components(links)
    )
    return df.drop("component_id", "kept").join(clusters, "doc_id")


def find_within_radius(
    queries: DataFrame, corpus: DataFrame, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Find the ``corpus`` fingerprints within the radius of each distinct query ``fingerprint``.

    Returns ``query``, ``fingerprint`` and ``distance``; join on either fingerprint column to get
    the documents. Skewed buckets are salted, with their queries replicated to every salt. Each pair
    is emitted by only one of its shared buckets, so no shuffle is needed to deduplicate pairs.
    Null fingerprints match nothing.
    """

    def explode_buckets(df: DataFrame, name: str) -> DataFrame:
        distinct = stored(df.select(col("fingerprint").alias(name)).dropna().distinct())
        return distinct.withColumn("bucket", explode(tables.keys(col(name))))

    index = explode_buckets(corpus, "fingerprint")
    probes = explode_buckets(queries, "query")
    pair = col("query"), col("fingerprint")
    return (
        salted_join(index, probes, "bucket", "fingerprint", multiplies=True)
        .withColumn("distance", distance(*pair))
        .filter(col("distance") <= tables.radius)
        .filter(col("bucket") == tables.meeting_key(*pair))
        .select("query", "fingerprint", "distance")
    )


def _build_neighbour_filter(radius: int, payloads: Sequence[bytes]) -> PrefilterFn:
    """Build a prefilter that flags rows with a neighbour within ``radius``.

    Fingerprints in a tile are distinct, so distance 0 is always a self-match and is excluded.
    """
    low, high = to_uint64_matrix(payloads).T.copy()

    def has_neighbour(rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        distances = np.bitwise_count(low[rows, None] ^ low[candidates])
        distances += np.bitwise_count(high[rows, None] ^ high[candidates])
        return ((distances > 0) & (distances <= radius)).any(axis=1)

    return has_neighbour


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    words = split_words(pc.utf8_lower(texts))
    vocab_size = max(len(words.vocabulary), 1)
    lengths = np.minimum(
        to_numpy(pc.binary_length(words.vocabulary)), MAX_WEIGHT_WORD_BYTES
    )
    hashes = words.vocabulary_hashes()
    hash_bytes = np.stack([hashes, mix64(hashes)], axis=1).astype("<u8").view(np.uint8)
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1

    fingerprints = np.zeros((len(texts), BYTES), np.uint8)
    for offset in range(0, len(texts), TEXT_BATCH_SIZE):
        bounds = words.bounds[offset : offset + TEXT_BATCH_SIZE + 1]
        doc_term_keys = (
            segment_ids(bounds) * vocab_size + words.ids[bounds[0] : bounds[-1]]
        )
        unique_keys, counts = np.unique(doc_term_keys, return_counts=True)
        rows = unique_keys // vocab_size
        terms = unique_keys - rows * vocab_size
        weights = np.rint(WEIGHT_STEPS * (1 + np.log(counts))) * lengths[terms]

        # Sum the weights per value of each hash byte, then derive its eight votes from those sums.
        bins = rows * 256
        votes = [
            np.bincount(bins + values, weights, (len(bounds) - 1) * 256).reshape(
                -1, 256
            )
            @ signs
            for values in hash_bytes.take(terms, axis=0).T
        ]
        fingerprints[offset : offset + TEXT_BATCH_SIZE] = np.packbits(
            np.hstack(votes) > 0, axis=1
        )
    return matrix_to_binary_array(fingerprints)
