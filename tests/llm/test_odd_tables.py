"""Test operators and pipeline stages on empty tables, nulls, duplicates and column name conflicts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clinimart.llm import queries, simhash
from clinimart.llm.corpus import load_documents, deduplicate_by_doc_id
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words

SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
CONFLICTING_COLUMNS = (
    """kept key bucket shard counts score spans host line row root start count label
    fingerprint representative removed_lines _salt a.b""".split()
)
LONG_TEXT = " ".join(generate_words(0, 400_000, 10**6))
FIRST_REGULAR_ID = 100

ONE_ROW_PER_ROW = [
    queries.quality_scores,
    queries.language_predictions,
    queries.token_round_trip,
]


def fingerprint_groups(spark, folder):
    return simhash.cluster_fingerprints(
        simhash.compute_fingerprints(load_documents(spark, folder))
    )


def last_pieces(spark, folder):
    return queries.packed_pieces(spark, folder).filter("start + length = doc_tokens")


ONE_ROW_PER_ID = [
    last_pieces,
    fingerprint_groups,
    queries.repeated_byte_removal,
    queries.quality_verdicts,
    queries.seen_passage_removal,
    queries.near_duplicate_components,
    queries.license_findings,
]


def write_corpus(folder, rows: list[tuple], labels: list[tuple]) -> str:
    schema = pa.schema(
        SCHEMA
        | {"n_chars": pa.int64()}
        | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
    )
    records = [
        dict(zip(SCHEMA, row)) | dict.fromkeys(CONFLICTING_COLUMNS, "own")
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / "documents.parquet")
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "text": pa.string()}
    )
    records = [dict(zip(schema.names, label)) for label in labels]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / "labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    edge_case_rows = [
        (n, text, None, None) for n, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
    ]
    regular_rows = [
        (n, " ".join(generate_words(n, 80)), "xx", "a")
        for n in range(FIRST_REGULAR_ID, 110)
    ]
    null_id_rows = [
        (None, " ".join(generate_words(1, 80)), "xx", "a"),
        (None, None, None, None),
    ]
    return [
        *edge_case_rows,
        *regular_rows,
        *null_id_rows,
        edge_case_rows[0],
        *regular_rows[:2],
        (102, None, "xx", "a"),
    ]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory, rows) -> str:
    labels = [(n, 1) for n in range(FIRST_REGULAR_ID, 110)] + [
        (None, 0),
        (3, None),
        (100, 1),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd"), rows, labels)


@pytest.fixture(scope="module")
def no_rows_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("none"), [], [])


@pytest.mark.parametrize(
    "query", ONE_ROW_PER_ROW + ONE_ROW_PER_ID, ids=lambda f: f.__name__
)
def test_operators_return_a_row_for_every_document(
    spark, rows, odd_dir, no_rows_dir, query
):
    ids = [row[0] for row in rows]
    expected = ids if query in ONE_ROW_PER_ROW else set(ids) - {None}
    result = query(spark, odd_dir)
    assert sorted(str(row.doc_id) for row in result.collect()) == sorted(
        map(str, expected)
    )
    empty_result = query(spark, no_rows_dir)
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_preserve_schema_and_regular_documents(spark, odd_dir, name, stage):
    input_df = load_documents(spark, odd_dir)
    result = stage(spark, input_df, odd_dir)
    assert result.dtypes == input_df.dtypes
    is_regular = f"doc_id >= {FIRST_REGULAR_ID} AND text IS NOT NULL"
    assert set(result.collect()) >= set(input_df.filter(is_regular).collect())


def test_pipeline_handles_empty_input(spark, no_rows_dir):
    assert corpus_pipeline.run(spark, no_rows_dir).collect() == []


def test_deduplicate_by_doc_id_keeps_row_with_max_text(spark):
    rows = [(1, "a", {"k": 1}), (1, "b", {"k": 2}), (1, None, None), (None, "c", None)]
    input_df = spark.createDataFrame(
        rows, "doc_id long, text string, row map<string, int>"
    )
    assert deduplicate_by_doc_id(input_df).collect() == [rows[1]]
