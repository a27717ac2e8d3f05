"""Near-duplicate document clustering with b-bit MinHash (Li and König, 2010).

1. Sketch all documents in one pass. Documents with identical shingle sets share a representative.
2. Generate candidate pairs by LSH banding of the full MinHash values.
3. Filter candidates using packed signatures that keep only the low bits of each MinHash value.
4. Group the remaining candidates into connected components and verify exact Jaccard similarity
   within each. This fetches each text once rather than once per band or candidate pair.

The band size and signature cutoff are derived from the similarity threshold so that each stage
has a false negative rate below ``miss_rate``. Exact verification rules out false positives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, concat, count, explode, lit, when

from clinimart.arguments import validate_range
from clinimart.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    mix64,
    segment_ids,
    rolling_hashes,
)
from clinimart.llm.batches import (
    matrix_to_binary_array,
    limit_arrow_batch_size,
    to_list_array,
    split_batches,
)
from clinimart.llm.components import connected_components
from clinimart.llm.corpus import deduplicate_by_doc_id, select_texts
from clinimart.llm.linking import (
    TILE_ROWS,
    MatchFn,
    bucket_links,
    to_uint64_matrix,
    with_components,
    with_representatives,
)
from clinimart.llm.steps import stored
from clinimart.llm.words import split_words

SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary"
)
SHINGLE_BATCH_SIZE = 1 << 15
# During exact comparison, a document counts as one tile row per this many shingles.
SHINGLES_PER_ROW = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash for matching word shingle sets with a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 192
    bits: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        validate_range("shingle_words", self.shingle_words, 1)
        validate_range("percent", self.percent, 1, 100)
        validate_range("bits", self.bits, 1, 16)
        if validate_range("hashes", self.hashes, 64, 960) % 64:
            raise ValueError(f"hashes must be a multiple of 64, got {self.hashes}")
        if not self.band_rows():
            raise ValueError(
                f"{self.hashes} hashes can't keep to a miss rate of {self.miss_rate}"
            )

    def band_rows(self) -> int:
        """Return the largest (most selective) band size that meets ``miss_rate``, or 0 if none."""
        similarity = self.percent / 100
        valid_sizes = (
            rows
            for rows in range(1, self.hashes + 1)
            if (1 - similarity**rows) ** (self.hashes // rows) <= self.miss_rate
        )
        return max(valid_sizes, default=0)

    def least_estimate(self) -> float:
        """Return the cutoff for estimated similarity that meets ``miss_rate`` at the threshold."""
        collision_prob = 0.5**self.bits
        p = collision_prob + (1 - collision_prob) * self.percent / 100
        n = self.hashes
        pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return self._corrected(sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from the number of matching b-bit MinHash values."""
        bit_planes = (signature ^ others).reshape(len(others), self.bits, -1)
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(
            axis=1
        )
        return self._corrected(self.hashes - n_mismatches)

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a similarity, correcting for random b-bit collisions."""
        collision_prob = 0.5**self.bits
        return (n_matches / self.hashes - collision_prob) / (1 - collision_prob)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        width = self.shingle_words
        shingles = rolling_hashes(word_hashes, width)
        sets = []
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start >= width:
                doc_shingles = np.sort(shingles[start : end - width + 1])
                sets.append(doc_shingles[run_start_mask(doc_shingles)])
            else:
                sets.append(rolling_hashes(word_hashes[start:end], max(end - start, 1)))
        return sets

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the MinHash value for each set and hash function, rehashed to 64 bits."""
        shingles = np.concatenate(sets)
        set_ids = segment_ids(lengths_to_offsets([len(s) for s in sets]))
        low = shingles.astype(np.uint32)
        high = (shingles >> np.uint64(32)).astype(np.uint32)
        seeds = mix64(np.arange(self.hashes))
        min_hashes = np.full(
            (self.hashes, len(sets)), np.iinfo(np.uint32).max, np.uint32
        )
        for offset in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            batch = slice(offset, offset + SHINGLE_BATCH_SIZE)
            starts = np.flatnonzero(run_start_mask(set_ids[batch]))
            batch_minima = [
                np.minimum.reduceat(low[batch] * multiplier + high[batch], starts)
                for multiplier in seeds.astype(np.uint32) | 1
            ]
            batch_set_ids = set_ids[batch][starts]
            min_hashes[:, batch_set_ids] = np.minimum(
                min_hashes[:, batch_set_ids], batch_minima
            )
        return mix64(min_hashes.T + seeds)

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into uint64 words, one bit plane at a time."""
        bit_planes = [
            (min_hashes >> np.uint64(bit) & np.uint64(1)) > 0
            for bit in range(self.bits)
        ]
        return np.ascontiguousarray(np.packbits(np.hstack(bit_planes), axis=1)).view(
            np.uint64
        )

    def bands(self, min_hashes: np.ndarray) -> np.ndarray:
        rows = self.band_rows()
        banded = min_hashes[:, : self.hashes // rows * rows].reshape(
            len(min_hashes), -1, rows
        )
        return np.bitwise_xor.reduce(banded, axis=2).view(np.int64)


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cluster near duplicates and return ``n_shingles``, ``component_id`` and ``kept`` per document.

    ``component_id`` is the smallest id in the connected component. Only ASCII letters are
    lowercased. Null texts and texts without words have empty shingle sets and never match. Rows
    are deduplicated by ``doc_id``, and rows with a null id are dropped.
    """
    texts = select_texts(documents)
    sketches = stored(compute_sketches(texts, minhash))
    docs = stored(
        with_representatives(
            sketches.select("doc_id", "n_shingles", "digest"), "digest"
        )
    )
    duplicate_ids = docs.filter(col("doc_id") != col("representative")).select("doc_id")
    deduplicated = sketches.filter(col("n_shingles") > 0).join(
        duplicate_ids, "doc_id", "left_anti"
    )

    cutoff = minhash.least_estimate()

    def build_signature_matcher(payloads: Sequence[bytes]) -> MatchFn:
        signatures = to_uint64_matrix(payloads)
        return (
            lambda row, others: minhash.estimate(signatures[row], signatures[others])
            >= cutoff
        )

    def find_bucket_singletons(members: DataFrame) -> DataFrame:
        return _find_singletons(
            texts.join(members, "doc_id", "left_semi"), sketches, minhash
        )

    candidate_edges = bucket_links(
        deduplicated.select(explode("bands").alias("bucket"), "doc_id"),
        sketches.select("doc_id", col("signature").alias("payload")),
        build_signature_matcher,
        tile_rows,
        find_bucket_singletons,
    )
    verified_edges = bucket_links(
        _components_to_buckets(connected_components(candidate_edges), sketches),
        texts.select("doc_id", col("text").cast("binary").alias("payload")),
        lambda payloads: _exact_jaccard_matcher(payloads, minhash),
        tile_rows,
        find_bucket_singletons,
    )
    return with_components(docs.drop("digest"), connected_components(verified_edges))


def remove_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster."""
    duplicate_ids = (
        near_duplicate_groups(documents, minhash).filter("NOT kept").select("doc_id")
    )
    deduplicated = deduplicate_by_doc_id(documents).join(
        stored(duplicate_ids), "doc_id", "left_anti"
    )
    return deduplicated.to(documents.schema)


def compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each text's shingle count, shingle set digest, band keys and packed signature."""
    limit_arrow_batch_size(texts.sparkSession)

    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = minhash.shingle_sets(batch["text"])
            min_hashes = minhash.minima(sets)
            bands = minhash.bands(min_hashes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "bands": to_list_array(
                        bands.ravel(), np.arange(len(sets) + 1) * bands.shape[1]
                    ),
                    "signature": matrix_to_binary_array(minhash.signatures(min_hashes)),
                }
            )

    # Give each empty set a unique digest so that empty texts aren't treated as duplicates.
    unique_digest = concat(lit("empty "), "doc_id").cast("binary")
    digest = when(col("n_shingles") > 0, col("digest")).otherwise(unique_digest)
    return texts.mapInArrow(sketch_texts, SKETCH_SCHEMA).withColumn("digest", digest)


def _components_to_buckets(components: DataFrame, sketches: DataFrame) -> DataFrame:
    """Build one bucket per component, including its root, weighting documents by shingle count."""
    members = components.select(
        col("root").alias("bucket"), explode(array("doc_id", "root")).alias("doc_id")
    )
    weight = ceil(col("n_shingles") / SHINGLES_PER_ROW).alias("weight")
    return stored(members.distinct().join(sketches.select("doc_id", weight), "doc_id"))


def _find_singletons(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ids of texts that share too few shingles with all others combined to match any.

    Pages that share only boilerplate skew bucket sizes; counting their unique shingles prunes them
    without pairwise comparison.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = minhash.shingle_sets(batch["text"])
            flattened = np.concatenate(sets).view(np.int64)
            shingles, first_idx, doc_freq = np.unique(
                flattened, return_index=True, return_counts=True
            )
            ids = batch["doc_id"].take(
                segment_ids(lengths_to_offsets([len(s) for s in sets]))[first_idx]
            )
            yield pa.record_batch(
                {"shingle": shingles, "doc_id": ids, "holders": doc_freq}
            )

    n_shingles = col("n_shingles")
    return (
        texts.mapInArrow(count_shingles, "shingle long, doc_id long, holders long")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("unshared"))
        .join(sketches.select("doc_id", n_shingles), "doc_id")
        .filter(100 * (n_shingles - col("unshared")) < minhash.percent * n_shingles)
        .select("doc_id")
    )


def _exact_jaccard_matcher(texts: Sequence[bytes], minhash: MinHash) -> MatchFn:
    """Build an exact Jaccard matcher using bitsets of the shingles shared within the tile."""
    sets = minhash.shingle_sets(pa.array(texts, pa.binary()).view(pa.string()))
    sizes = np.array([len(s) for s in sets])
    _, inverse, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    columns = lengths_to_offsets(doc_freq > 1)
    is_shared = (doc_freq > 1)[inverse]
    rows = segment_ids(lengths_to_offsets(sizes))[is_shared]
    bits = columns[inverse[is_shared]].astype(np.uint64)
    bitsets = np.zeros((len(sets), columns[-1] // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        rows * bitsets.shape[1] + (bits >> 6).astype(np.int64),
        1 << (bits & 63),
    )

    def match(row: int, others: np.ndarray) -> np.ndarray:
        intersection = np.bitwise_count(bitsets[row] & bitsets[others]).sum(
            axis=1, dtype=np.int64
        )
        return 100 * intersection >= minhash.percent * (
            sizes[row] + sizes[others] - intersection
        )

    return match
