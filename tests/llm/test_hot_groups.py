"""Skew tests: partitions must stay balanced when one duplicate group or bucket has most rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from clinimart.llm import linking, minhash, simhash
from clinimart.llm.components import relabel_edges
from clinimart.llm.linking import with_components
from clinimart.llm.quality_rules import LineRules, frequent_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_words,
)

NUM_PARTITIONS = 16
NUM_ROWS = 8000


@pytest.fixture(autouse=True)
def many_tasks(as_on_a_cluster, settings) -> None:
    settings({"spark.sql.shuffle.partitions": str(NUM_PARTITIONS)})


def assert_balanced_partitions(df: DataFrame, expected_count: int) -> None:
    sizes = dict(df.groupBy(spark_partition_id()).count().collect()).values()
    assert sum(sizes) == expected_count
    assert max(sizes) < 2 * expected_count / NUM_PARTITIONS


def test_component_join_avoids_skew_on_large_duplicate_group(spark):
    docs = spark.range(1, NUM_ROWS + 1).selectExpr(
        "id AS doc_id", "least(id, 1) AS representative"
    )
    roots = spark.range(1, 2).selectExpr("id AS doc_id", "id - 1 AS root")
    assert_balanced_partitions(
        with_components(docs, roots).filter("component_id = 0"), NUM_ROWS
    )


def test_relabel_edges_avoids_skew_on_hot_root(spark):
    edges = spark.range(2, NUM_ROWS + 2).selectExpr(
        "id AS doc_id", "least(id, 1) AS root"
    )
    roots = spark.range(1, 2).selectExpr("id AS doc_id", "id - 1 AS root")
    assert_balanced_partitions(
        relabel_edges(edges, "root", roots).filter("root = 0"), NUM_ROWS
    )


def test_frequent_lines_avoids_join_skew_on_hot_host(spark):
    lines = spark.range(5 * NUM_ROWS).selectExpr(
        "least(id, 0) AS host", "id DIV 5 AS line", "id % 5 AS text_hash", "3 AS words"
    )
    assert_balanced_partitions(frequent_lines(lines, LineRules()), NUM_ROWS)


def test_simhash_search_avoids_skew_on_hot_block(spark):
    fingerprints = spark.range(NUM_ROWS).selectExpr(
        "id", "unhex(lpad(hex(id), 32, '0')) AS fingerprint"
    )
    tables = simhash.BlockTables(radius=6, blocks=7)
    num_matches = sum(i.bit_count() <= tables.radius for i in range(NUM_ROWS))
    assert_balanced_partitions(
        simhash.find_within_radius(fingerprints.filter("id = 0"), fingerprints, tables),
        num_matches,
    )


def test_pages_that_only_share_boilerplate_are_not_compared_with_each_other(
    spark, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "2"})
    compared_ids = set()
    original_second_pass = linking._second_pass

    def spy_second_pass(df, *args):
        compared_ids.update(collect_by_doc_id(df.select("doc_id").distinct()))
        return original_second_pass(df, *args)

    monkeypatch.setattr(linking, "_second_pass", spy_second_pass)
    boilerplate = generate_words(0, 164)
    pages = [
        [*boilerplate, *generate_words(seed, 50 + seed % 40)] for seed in range(1, 121)
    ]
    # 40 extra words give exactly 80% Jaccard similarity to the boilerplate alone; 41 fall below it.
    borderline = [
        " ".join([*boilerplate, *generate_words(200 + n, n)]) for n in (0, 40, 41)
    ]
    texts = dict(
        enumerate(
            [*map(" ".join, pages), apply_random_edits(pages[0], 0, 1), *borderline]
        )
    )
    groups = minhash.near_duplicate_groups(documents(spark, texts), tile_rows=4)
    actual = collect_by_doc_id(groups, "n_shingles", "component_id", "kept")
    assert actual == brute_force.find_near_duplicates(texts, 5, 80)
    assert [actual[doc_id][1] for doc_id in range(120, 124)] == [0, 121, 121, 123]
    assert compared_ids == {0, 120, 121, 122}
