"""Predefined queries that run each corpus operator on a directory of ``documents`` and ``labels``.

Large outputs, such as texts and token ids, are returned as digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, sha2, size

from clinimart.llm import bpe, quality_rules
from clinimart.llm.corpus import held_out, load_documents, load_labels
from clinimart.llm.language_id import fit_language_model, identify_languages
from clinimart.llm.licenses import scan_licenses
from clinimart.llm.minhash import MinHash, near_duplicate_groups
from clinimart.llm.packing import PackingConfig, pack
from clinimart.llm.quality_classifier import fit_quality_model, score_quality
from clinimart.llm.substring_dedup import remove_duplicate_passages
from clinimart.llm.suffix_dedup import remove_repeated_bytes
from clinimart.llm.tokenizing import get_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
POWERS_OF_TWO = tuple(1 << power for power in range(10))
TRAINING_SEQUENCES = PackingConfig(
    window=1024, end_id=0, unpadded_lengths=POWERS_OF_TWO
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return each piece's position."""
    documents = load_documents(spark, data_dir)
    pieces = pack(documents, get_tokenizer_path(BYTE_TOKENIZER), TRAINING_SEQUENCES)
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and return per-document statistics."""
    return remove_repeated_bytes(load_documents(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate line count and quality rule result."""
    results = quality_rules.evaluate_quality_rules(load_documents(spark, data_dir))
    n_removed_lines = size("removed_lines").cast("long")
    return results.withColumn("n_removed_lines", n_removed_lines).drop("removed_lines")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    documents = load_documents(spark, data_dir)
    model = fit_quality_model(
        documents, load_labels(spark, data_dir).filter(~held_out())
    )
    return score_quality(documents, model).select(
        "doc_id", held_out(), "score", "predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    documents = load_documents(spark, data_dir)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def seen_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen in earlier documents and return per-document statistics."""
    return remove_duplicate_passages(
        load_documents(spark, data_dir), min_words=50
    ).select("doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have at least 85% Jaccard similarity."""
    minhash = MinHash(shingle_words=3, percent=85)
    return near_duplicate_groups(load_documents(spark, data_dir), minhash)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document as a comma-separated string."""
    findings = scan_licenses(load_documents(spark, data_dir))
    return findings.withColumn("licenses", array_join("licenses", ","))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document and return digests of the token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    decoded = bpe.decode(
        bpe.encode(load_documents(spark, data_dir), tokenizer_path), tokenizer_path
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
