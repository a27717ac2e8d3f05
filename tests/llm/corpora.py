"""Small synthetic test corpora. Some texts are deliberately malformed."""

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.llm.brute_force import Texts

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c \n",
    "one",
    "  two  words\n",
    "12 345 !!! ###",
    "\x00 nul \x00\x00",
    "a b c 　 d\u0085e   f\x1cg",
    "ΟΔΟΣ İstanbul STRASSE ǅ é ́x",
    "医生你好。我头疼！😀😀 👩‍⚕️",
    "it's they'RE 'll <|endoftext|> x<|startoftext|><|EndOfText|>",
    "line\r\nline\r\nline\n\n \nline",
    "a" * 700,
    "ab " * 300,
]


def documents(
    spark: SparkSession, texts: Texts | Sequence[str | None], **columns
) -> DataFrame:
    texts = texts if isinstance(texts, dict) else dict(enumerate(texts))
    table = {
        "doc_id": pa.array(texts, pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
    }
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(table | extra_columns))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    rows = df.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row[1:]) for row in rows}


def generate_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate ``num_words`` synthetic words, some with a sentence-ending period."""
    rng = random.Random(seed)

    def make_word(word_id: int) -> str:
        letters = "".join("aäbceégikm"[int(digit)] for digit in str(word_id))
        return letters + ("." if word_id % 11 == 0 else "")

    return [make_word(rng.randrange(vocabulary)) for _ in range(num_words)]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> str:
    rng, edited = random.Random(seed), list(words)
    for pos in rng.sample(range(len(edited)), num_edits):
        edited[pos] = f"x{rng.getrandbits(40)}"
    return " ".join(edited)


def generate_repetitive_corpus(seed: int, passage_words: int) -> Texts:
    """Generate exact and near duplicates, self-repeating texts, and texts sharing one passage."""
    rng = random.Random(seed)
    passage = generate_words(seed, passage_words)
    base = generate_words(seed + 1, 4 * passage_words)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[-3:],
        *[" ".join(base)] * 12,
        " ".join(generate_words(7, 90) * 3),
    ]
    texts += [apply_random_edits(base, i, 2) for i in range(12)]
    for i in range(40):
        words = generate_words(100 + i, rng.randrange(2 * passage_words))
        pos = rng.randint(0, len(words))
        shared = passage[rng.choice([0, 0, 1, 3]) :]
        texts.append(
            rng.choice([" ", " ", "\n"]).join([*words[:pos], *shared, *words[pos:]])
        )
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(2**40), 2**40), len(texts) - 2)]
    rng.shuffle(ids)
    return dict(zip(ids, texts))


def run_sql(query: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return pa.table(conn.sql(query)).to_pylist()
