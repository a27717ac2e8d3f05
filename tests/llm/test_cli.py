import json

import pytest

from clinimart.llm.cli import main
from clinimart.llm.queries import BYTE_TOKENIZER
from clinimart.llm.tokenizing import get_tokenizer_path
from clinimart.sources.folder import get_table_path
from tests.support import get_test_data_dir

DOCUMENTS, LABELS = (
    get_table_path(get_test_data_dir("sf0.001"), name)
    for name in ("documents", "labels")
)


def test_chained_filters_produce_training_sequences(spark, tmp_path):
    input_path, char_counts = DOCUMENTS, []
    for name, *options in (
        ["filter-quality", "--labels", LABELS],
        ["strip-boilerplate", "--max-documents", "1"],
        ["drop-near-duplicates"],
        ["cut-seen-passages", "--min-words", "8"],
        ["cut-repeated-bytes", "--min-bytes", "30"],
        ["pack", "--tokenizer", get_tokenizer_path(BYTE_TOKENIZER), "--window", "128"],
    ):
        char_counts.append(
            spark.read.parquet(input_path).selectExpr("sum(n_chars)").first()[0]
        )
        output_path = str(tmp_path / name)
        assert (
            main(
                [name, "--documents", input_path, "--output", output_path, *options],
                spark,
            )
            == 0
        )
        input_path = output_path
    assert char_counts == sorted(set(char_counts), reverse=True)
    assert {len(row.token_ids) for row in spark.read.parquet(input_path).collect()} == {
        4 * 128
    }


@pytest.mark.parametrize(
    "command",
    [
        ["identify-languages", "--examples", DOCUMENTS],
        ["fingerprint", "--radius", "3"],
        ["scan-licenses"],
        ["encode", "--tokenizer", get_tokenizer_path(BYTE_TOKENIZER)],
    ],
    ids=lambda command: command[0],
)
def test_reports_have_one_row_per_document(spark, capsys, command):
    assert main([*command, "--documents", DOCUMENTS], spark) == 0
    doc_ids = [
        json.loads(line)["doc_id"] for line in capsys.readouterr().out.splitlines()
    ]
    assert sorted(doc_ids) == list(range(200))
