import pytest

from clinimart.llm.repeats import RepeatSearch, ShardingConfig
from clinimart.llm.substring_dedup import remove_duplicate_passages
from clinimart.llm.suffix_dedup import remove_repeated_bytes, deduplicate_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_words,
    generate_repetitive_corpus,
)

MANY_SMALL_SHARDS = ShardingConfig(shard_bytes=4000, pieces_per_anchor=2)


@pytest.mark.parametrize(
    "width, sharding", [(200, ShardingConfig()), (33, MANY_SMALL_SHARDS)]
)
def test_repeated_byte_removal_matches_brute_force(
    spark, as_on_a_cluster, width, sharding
):
    texts = generate_repetitive_corpus(width, passage_words=width // 4)
    result = remove_repeated_bytes(documents(spark, texts), width, sharding=sharding)
    actual = collect_by_doc_id(result, "n_bytes", "n_removed", "spans", "kept")
    assert actual == brute_force.find_repeated_bytes(texts, width)


@pytest.mark.parametrize(
    "width, sharding", [(50, ShardingConfig()), (9, MANY_SMALL_SHARDS)]
)
def test_duplicate_passage_removal_matches_brute_force(
    spark, as_on_a_cluster, width, sharding
):
    texts = generate_repetitive_corpus(width, passage_words=width + 1)
    result = remove_duplicate_passages(documents(spark, texts), width, sharding)
    actual = collect_by_doc_id(result, "n_words", "n_removed", "spans", "kept")
    assert actual == brute_force.find_seen_passages(texts, width)


def test_skewed_anchor_is_resplit_with_longer_anchors_up_to_window_width(
    spark, monkeypatch
):
    anchor_lengths = []
    original_cut = RepeatSearch._cut

    def cut_spy(search, texts, anchor_length):
        anchor_lengths.append(anchor_length)
        return original_cut(search, texts, anchor_length)

    monkeypatch.setattr(RepeatSearch, "_cut", cut_spy)
    texts = {
        n: " ".join(
            [
                *generate_words(n, 20),
                *generate_words(-1000, 30),
                *generate_words(n + 99, 20),
            ]
        )
        for n in range(30)
    }
    result = remove_duplicate_passages(documents(spark, texts), 24, MANY_SMALL_SHARDS)
    assert collect_by_doc_id(result, "spans") == {
        n: ([(20, 50)] if n else [],) for n in texts
    }
    assert anchor_lengths == [6, 21, 24]


def test_byte_matches_can_overlap_but_never_cross_document_boundaries(spark):
    texts = ["zzzzzzz", "yyyyyy", "12abc", "def34", "-abcdef-", "<mnopqr>", "mnopqr"]
    actual = collect_by_doc_id(
        remove_repeated_bytes(documents(spark, texts), 6), "kept"
    )
    expected = ["", "yyyyyy", "12abc", "def34", "-abcdef-", "<>", ""]
    assert [actual[doc_id][0].decode() for doc_id in range(7)] == expected


def test_substring_dedup_removes_whole_characters_and_preserves_columns(spark):
    # In UTF-8, ä and ö share their first byte, and é and ũ share their last byte.
    df = documents(
        spark, ["1é-shared-ä2", "3ũ-shared-ö4", None], changed=["a", "b", "c"]
    )
    result = deduplicate_substrings(df.selectExpr("*", "0L AS n_chars"), min_bytes=8)
    assert result.columns == ["doc_id", "text", "changed", "n_chars"]
    assert sorted(result.collect()) == [
        (0, "12", "a", 2),
        (1, "34", "b", 2),
        (2, None, "c", 0),
    ]
