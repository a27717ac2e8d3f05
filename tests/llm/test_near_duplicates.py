import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id

from clinimart.llm import linking, simhash, steps
from clinimart.llm.components import connected_components
from clinimart.llm.linking import bucket_links, label_components
from clinimart.llm.minhash import MinHash, near_duplicate_groups, remove_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_words,
)

STRICT_MINHASH = MinHash(shingle_words=3, percent=85)


@pytest.mark.parametrize(
    "scheme, tile_rows", [(STRICT_MINHASH, 256), (STRICT_MINHASH, 4), (MinHash(), 8)]
)
def test_minhash_groups_match_brute_force(spark, as_on_a_cluster, scheme, tile_rows):
    base_words = generate_words(1, 200)
    chain_words = generate_words(2, 700)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "Two WORDS", "οδοσ", "ΟΔΟΣ"]
    texts += [apply_random_edits(base_words, seed, seed % 7) for seed in range(90)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 500, 10)]
    random.Random(0).shuffle(texts)
    texts = dict(enumerate(texts, -20))
    groups_df = near_duplicate_groups(documents(spark, texts), scheme, tile_rows)
    expected = brute_force.find_near_duplicates(
        texts, scheme.shingle_words, scheme.percent
    )
    assert (
        collect_by_doc_id(groups_df, "n_shingles", "component_id", "kept") == expected
    )


def test_dedup_threshold_is_inclusive_and_first_document_is_kept(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [words[:102], words[:87], words[150:252], words[150:236]]
    df = documents(spark, list(map(" ".join, texts)), kept=list("abcd")).select(
        "kept", "*"
    )
    df = df.toDF("root", "doc_id", "text", "kept")
    result = remove_near_duplicates(df, STRICT_MINHASH)
    assert result.columns == df.columns
    assert collect_by_doc_id(result, "kept") == {0: ("a",), 2: ("c",), 3: ("d",)}


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_jaccard_estimates_are_unbiased(bits):
    scheme = MinHash(bits=bits)
    rng = np.random.default_rng(bits)
    for n_shared, similarity in [(0, 0.0), (200, 0.5), (300, 1.0)]:
        estimates = []
        for _ in range(60):
            hashes = rng.integers(0, 2**64, 600, np.uint64)
            signatures = scheme.signatures(
                scheme.minima([hashes[:300], hashes[300 - n_shared : 600 - n_shared]])
            )
            estimates.append(scheme.estimate(signatures[0], signatures[1:])[0])
        assert np.mean(estimates) == pytest.approx(similarity, abs=0.03)
        assert np.std(estimates) < 0.09


def test_band_rows_and_prefilter_cutoff_depend_on_threshold():
    assert (STRICT_MINHASH.band_rows(), MinHash().band_rows()) == (6, 5)
    assert 0.6 < MinHash().least_estimate() < STRICT_MINHASH.least_estimate() < 0.75
    with pytest.raises(ValueError, match="miss rate"):
        MinHash(percent=5)


@pytest.mark.parametrize("links_per_task", [1000, 60])
def test_connected_components_match_brute_force(spark, links_per_task):
    rng = random.Random(3)
    ids = rng.sample(range(-500, 500), 220)
    edges = list(zip(ids[:80], ids[1:81])) + [
        (ids[81], doc_id) for doc_id in ids[81:130]
    ]
    edges += [tuple(rng.sample(ids[130:], 2)) for _ in range(50)]
    roots_df = connected_components(
        spark.createDataFrame(edges * 2, "doc_id long, root long"), links_per_task
    )
    expected = brute_force.find_connected_components(
        ids, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert collect_by_doc_id(roots_df, "root") == {
        doc_id: (root,) for doc_id, root in expected.items() if doc_id != root
    }


def test_duplicate_cluster_needs_linear_comparisons_and_edges(spark):
    comparison_counts = []

    def match_all(row, candidates):
        comparison_counts.append(len(candidates))
        return np.ones(len(candidates), bool)

    assert set(label_components(match_all, 1000, np.arange(1000))) == {0}
    assert comparison_counts == [999]
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "7L AS bucket", "X'00' AS payload"
    )
    edges_df = bucket_links(df.drop("payload"), df.drop("bucket"), lambda _: match_all)
    assert edges_df.count() < 1.3 * 20_000
    assert connected_components(edges_df).filter("root = 0").count() == 19_999


def flip_random_bits(value: int, rng: random.Random, n_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(simhash.BITS), n_bits))


@pytest.mark.parametrize("tables", [simhash.BlockTables(), simhash.BlockTables(3, 5)])
def test_block_tables_find_all_pairs_within_hamming_radius(spark, tables):
    rng = random.Random(4)
    centres = [rng.getrandbits(simhash.BITS) for _ in range(5)]
    fingerprints = [
        flip_random_bits(rng.choice(centres), rng, rng.randrange(9)) for _ in range(200)
    ]
    df = spark.createDataFrame(
        [(doc_id, value.to_bytes(16)) for doc_id, value in enumerate(fingerprints)],
        "doc_id long, fingerprint binary",
    )

    def is_within_radius(i: int, j: int) -> bool:
        return (fingerprints[i] ^ fingerprints[j]).bit_count() <= tables.radius

    clusters = collect_by_doc_id(
        simhash.cluster_fingerprints(df, tables, tile_rows=4), "component_id"
    )
    expected = brute_force.find_connected_components(range(200), is_within_radius)
    assert clusters == {doc_id: (root,) for doc_id, root in expected.items()}
    matches = simhash.find_within_radius(df.filter("doc_id < 20"), df, tables).collect()
    assert sorted(
        (int.from_bytes(a), int.from_bytes(b), distance) for a, b, distance in matches
    ) == sorted(
        {
            (
                fingerprints[i],
                fingerprints[j],
                (fingerprints[i] ^ fingerprints[j]).bit_count(),
            )
            for i in range(20)
            for j in range(200)
            if is_within_radius(i, j)
        }
    )


@pytest.mark.parametrize("pairs_at_once", [1, 1000, 100_000])
@pytest.mark.parametrize("connected", [[], [7, 30, 31, 200]])
def test_prefilter_does_not_change_component_labels(
    monkeypatch, pairs_at_once, connected
):
    monkeypatch.setattr(linking, "PAIRS_AT_ONCE", pairs_at_once)
    rng = random.Random(5)
    fingerprints = [rng.getrandbits(simhash.BITS) for _ in range(150)]
    for _ in range(150):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), rng, rng.choice([2, 8, 15, 16]))
        )
    rng.shuffle(fingerprints)
    adjacency = np.array(
        [[(a ^ b).bit_count() <= 15 for b in fingerprints] for a in fingerprints]
    )
    args = (
        lambda row, candidates: adjacency[row, candidates],
        300,
        np.arange(300),
        connected,
    )
    prefilter = simhash._build_neighbour_filter(
        15, [value.to_bytes(16) for value in fingerprints]
    )
    assert (
        label_components(*args, prefilter).tolist() == label_components(*args).tolist()
    )


def test_prefilter_excludes_unmatched_rows_from_search_and_output(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(200).selectExpr("id AS doc_id", "7L AS bucket", "X'00' AS payload")
    neighbours = {5: 150, 150: 5}

    def match(row, candidates):
        assert row in neighbours
        return candidates == neighbours[row]

    def prefilter(block, candidates):
        return np.array([neighbours.get(row, -1) in candidates for row in block])

    members_df = df.drop("payload")
    payloads_df = df.drop("bucket")
    edges_df = bucket_links(
        members_df, payloads_df, lambda _: match, screener=lambda _: prefilter
    )
    assert collect_by_doc_id(edges_df.filter("doc_id != root"), "root") == {150: (5,)}
    assert edges_df.count() == 2


def test_low_cardinality_group_aggregates_do_not_shuffle_input_rows(
    spark, as_on_a_cluster
):
    df = spark.range(90, numPartitions=3).selectExpr(
        "id DIV 2 AS doc_id",
        "nullif(least(id, 50) % 49, 0) AS key",
        "spark_partition_id() AS task",
    )
    args = df, ["key"], {"size": count("*")}, ["doc_id"], col("size") > 1
    broadcast_result = steps.with_group_aggregates(*args, possible_groups=49)
    salted_result = steps.with_group_aggregates(*args).select(broadcast_result.columns)
    assert sorted(broadcast_result.collect()) == sorted(salted_result.collect())
    partition_ids = broadcast_result.select("task", spark_partition_id()).collect()
    assert len(partition_ids) == 41 and all(
        before == after for before, after in partition_ids
    )
    excluded_df = spark.range(9).selectExpr("id AS key", "id AS doc_id")
    anti_joined_df = broadcast_result.join(excluded_df, ["key", "doc_id"], "left_anti")
    plan = anti_joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftAnti") < plan.index("Join Inner")


def test_default_block_table_entries_are_not_materialized(spark, monkeypatch):
    row_counts, original_staged = [], steps.staged

    def staged_spy(df):
        row_counts.append((df := original_staged(df)).count())
        return df

    monkeypatch.setattr(steps, "staged", staged_spy)
    df = spark.range(300).selectExpr(
        "id AS doc_id", "unhex(md5(string(id))) AS fingerprint"
    )
    assert simhash.cluster_fingerprints(df).filter("kept").count() == 300
    assert max(row_counts) < 16 * 300 / 2
    assert simhash.BlockTables().possible_keys() == 16 * 256
    assert simhash.BlockTables(6).possible_keys() > steps.BROADCAST_GROUPS


@pytest.mark.parametrize("size", [0, 8])
def test_cluster_fingerprints_handles_empty_input_nulls_and_duplicate_ids(spark, size):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "a b"),
        (4, "a"),
        (4, "b c"),
        (5, "C B"),
        (6, "a"),
    ]
    df = spark.createDataFrame(rows[:size], "doc_id long, text string")
    clusters = collect_by_doc_id(
        simhash.cluster_fingerprints(simhash.compute_fingerprints(df)), "component_id"
    )
    assert clusters == (
        {1: (1,), 2: (1,), 3: (1,), 4: (4,), 5: (4,), 6: (6,)} if size else {}
    )


def test_fingerprint_is_independent_of_batch_position():
    edge_cases = [text or "" for text in EDGE_CASE_TEXTS]
    texts = [
        *edge_cases * 10,
        *[""] * 300,
        *(" ".join(generate_words(seed, seed, 50)) for seed in range(150)),
    ]
    unbatched = [
        simhash._compute_fingerprints(pa.array([text]))[0].as_py() for text in texts
    ]
    assert simhash._compute_fingerprints(pa.array(texts)).to_pylist() == unbatched
    assert not len(simhash._compute_fingerprints(pa.array([], pa.string())))


def test_fingerprinting_many_short_texts_has_low_peak_memory():
    texts = pa.array(["two words"] * 10_000)
    simhash._compute_fingerprints(texts[:1])
    tracemalloc.start()
    simhash._compute_fingerprints(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 4 << 20


def test_fingerprint_similarity_tracks_word_overlap(spark):
    base = generate_words(5, 2000, 10**6)
    unrelated = generate_words(6, 2000, 10**6)
    variants = [
        base,
        base[::-1],
        base[:1990],
        base[:1000] + unrelated[:1000],
        unrelated,
    ]
    texts = [*map(" ".join, variants), " ".join(base).upper(), *EDGE_CASE_TEXTS]
    df = simhash.compute_fingerprints(documents(spark, texts))
    fingerprints = collect_by_doc_id(df, "fingerprint")
    similarity_df = df.withColumn(
        "alike",
        simhash.estimate_cosine_similarity(col("fingerprint"), lit(fingerprints[0][0])),
    )
    similarities = [
        value
        for _, (value,) in sorted(collect_by_doc_id(similarity_df, "alike").items())
    ]
    assert similarities[0] == similarities[1] == similarities[5] == 1
    assert (
        similarities[2] > 0.97
        and 0.25 < similarities[3] < 0.75
        and similarities[4] < 0.3
    )
    assert fingerprints[6] == fingerprints[7] == fingerprints[8] == (bytes(16),)
    assert (
        collect_by_doc_id(
            simhash.compute_fingerprints(documents(spark, texts).coalesce(1)),
            "fingerprint",
        )
        == fingerprints
    )


def test_cluster_fingerprints_detects_injected_near_duplicates(spark):
    # Synthetic texts; replacing six words in 300 gives a five-word shingle similarity just over 80%.
    originals = [generate_words(seed, 300) for seed in range(200)]
    near_duplicates = [list(words) for words in originals]
    for seed, words in enumerate(near_duplicates):
        words[25::50] = generate_words(1000 + seed, 6)
    df = documents(spark, [" ".join(words) for words in originals + near_duplicates])
    clusters = collect_by_doc_id(
        simhash.cluster_fingerprints(simhash.compute_fingerprints(df)), "component_id"
    )
    assert (
        sum(clusters[seed] == clusters[200 + seed] for seed in range(200)) >= 0.97 * 200
    )
    assert len({clusters[seed] for seed in range(200)}) == 200


def test_derives_hamming_radius_from_similarity_and_block_count_from_radius():
    assert simhash.min_hamming_radius(1, 0.99) == 0
    assert simhash.min_hamming_radius(0.98, 0.5) == 8
    assert simhash.BlockTables() == simhash.BlockTables(
        simhash.min_hamming_radius(0.98, 0.99), 16
    )
    assert simhash.BlockTables(6).blocks == 8
