"""Filter, deduplicate and pack raw documents into training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
All but the last stage preserve the input columns, regardless of their names.

Null text is treated as empty, long text is never truncated, and empty input produces empty output.
The classifier scores every input row as is. Later stages drop rows with a null ``doc_id``, resolve
duplicate ids by keeping the lexicographically greatest text, and break ties by the smallest id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from clinimart.llm.corpus import held_out, load_documents, load_labels
from clinimart.llm.minhash import MinHash, remove_near_duplicates
from clinimart.llm.packing import pack
from clinimart.llm.quality_classifier import fit_quality_model, remove_low_quality
from clinimart.llm.quality_rules import remove_boilerplate
from clinimart.llm.queries import BYTE_TOKENIZER, TRAINING_SEQUENCES
from clinimart.llm.steps import stored
from clinimart.llm.suffix_dedup import deduplicate_substrings
from clinimart.llm.tokenizing import get_tokenizer_path


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-scoring documents."""
    model = fit_quality_model(docs, load_labels(spark, sf_dir).filter(~held_out()))
    return remove_low_quality(docs, model)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, repetitive or boilerplate-heavy documents."""
    return remove_boilerplate(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return remove_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate substrings of at least 200 bytes from the documents."""
    return deduplicate_substrings(docs, min_bytes=200)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences; return one row per chunk, with its token ids."""
    chunks_df = pack(docs, get_tokenizer_path(BYTE_TOKENIZER), TRAINING_SEQUENCES)
    return chunks_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output in the shared directory."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
