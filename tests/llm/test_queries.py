"""Test the predefined queries and the pipeline against the sample tables."""

import hashlib
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

import corpus_pipeline
from clinimart.llm import queries, sql
from clinimart.llm.corpus import load_documents, load_labels
from clinimart.llm.steps import stored
from clinimart.llm.tokenizing import get_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, run_sql
from tests.support import assert_same_rows, get_test_data_dir


@pytest.fixture(scope="module")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


def texts_of(rows) -> dict[int, str]:
    return {doc_id: text for doc_id, (text,) in collect_by_doc_id(rows, "text").items()}


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_byte_removal,
        queries.quality_verdicts,
        queries.seen_passage_removal,
        queries.near_duplicate_components,
    ],
)
def test_queries_match_reference_sql(spark, small_dir, query):
    expected = run_sql(getattr(sql, query.__name__.upper()), small_dir)
    assert_same_rows(query(spark, small_dir).toArrow().to_pylist(), expected)


def test_token_digests_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = {}
    for doc_id, text in texts_of(load_documents(spark, small_dir)).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = (
            pack_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[doc_id] = (
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in outputs),
        )
    result = queries.token_round_trip(spark, small_dir)
    assert (
        collect_by_doc_id(result, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_packed_pieces_match_reference_checksums_with_low_padding(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    texts = texts_of(load_documents(spark, small_dir))
    ids = {doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in texts.items()}
    sequence_lengths = {}
    for piece in queries.packed_pieces(spark, small_dir).collect():
        piece_ids = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(pack_token_ids(piece_ids))
        sequence_lengths[piece.sequence_id] = (
            sequence_lengths.get(piece.sequence_id, 0) + piece.length
        )
    assert (
        sum(sequence_lengths.values()) == sum(map(len, ids.values()))
        and max(sequence_lengths.values()) <= 1024
    )
    padding = sum(
        1024 - length for length in sequence_lengths.values() if length.bit_count() > 1
    )
    assert padding < 0.025 * sum(sequence_lengths.values())


def test_models_are_accurate_on_held_out_documents(spark, sample_dir):
    labels_df = load_labels(spark, sample_dir)
    scores_df = queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id")
    accuracy = avg((col("predicted") == col("quality")).cast("int"))
    accuracy_by_label = dict(
        scores_df.filter("held_out").groupBy("quality").agg(accuracy).collect()
    )
    assert accuracy_by_label[0] > 0.95 and accuracy_by_label[1] > 0.95
    predictions_df = queries.language_predictions(spark, sample_dir).filter("held_out")
    rows = predictions_df.join(load_documents(spark, sample_dir), "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in rows)
    assert sum(row.lang_pred == row.lang for row in rows) > 0.98 * len(rows) > 200


@pytest.mark.parametrize(
    "query", [queries.quality_scores, queries.language_predictions]
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, small_dir, tmp_path, query
):
    for table_name, label_override in (
        ("documents", {"lang": "xx"}),
        ("labels", {"quality": 0}),
    ):
        source_table = pq.read_table(f"{small_dir}/{table_name}.parquet")
        rows = [
            (
                row | label_override
                if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
                else row
            )
            for row in source_table.to_pylist()
        ]
        pq.write_table(
            source_table.from_pylist(rows, source_table.schema),
            tmp_path / f"{table_name}.parquet",
        )
    assert set(query(spark, str(tmp_path)).collect()) == set(
        query(spark, small_dir).collect()
    )


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    stage_dfs = [load_documents(spark, small_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], small_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, after_classifier, after_rules, after_near_dedup, after_substring_dedup = map(
        texts_of, stage_dfs[:-1]
    )

    labels = collect_by_doc_id(load_labels(spark, small_dir), "quality")
    n_correct = sum(
        (doc_id in after_classifier) == bool(quality)
        for doc_id, (quality,) in labels.items()
    )
    assert after_classifier.items() < raw.items() and n_correct > 0.95 * len(labels)
    assert set(after_rules) < set(after_classifier) and len(after_rules) > 0.9 * len(
        after_classifier
    )
    groups = brute_force.find_near_duplicates(after_rules, 5, 80)
    assert after_near_dedup == {
        doc_id: text for doc_id, text in after_rules.items() if groups[doc_id][2]
    }
    assert len(after_near_dedup) < len(after_rules)
    for doc_id, (*_, retained_bytes) in brute_force.find_repeated_bytes(
        after_near_dedup, 200
    ).items():
        assert after_substring_dedup[doc_id] == retained_bytes.decode(errors="ignore")
    assert stage_dfs[-2].filter("n_chars <> length(text)").isEmpty()
    assert {piece.doc_id for piece in stage_dfs[-1].collect()} == set(
        after_substring_dedup
    )
