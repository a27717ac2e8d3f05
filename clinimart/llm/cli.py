"""CLI for the corpus operators. Filter commands output documents, so they can be chained."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clinimart.cli import run_command
from clinimart.cli.common import Handler, add_command
from clinimart.llm import (
    bpe,
    language_id,
    licenses,
    minhash,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    suffix_dedup,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    return run_command(build_parser().parse_args(argv), spark)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("clinimart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(handler: Handler, *required: str, **defaults: object) -> None:
        command = add_command(subparsers, handler, "--documents", *required)
        for name, value in defaults.items():
            option = "--" + name.replace("_", "-")
            arg_type = int if value is None else type(value)
            command.add_argument(
                option, type=arg_type, default=value, help=f"default: {value}"
            )

    add(
        filter_quality,
        "--labels",
        label="quality",
        threshold=quality_classifier.THRESHOLD,
    )
    add(
        strip_boilerplate,
        host="source",
        max_documents=quality_rules.LineRules.max_documents,
    )
    add(drop_near_duplicates, shingle_words=5, percent=80)
    add(cut_repeated_bytes, min_bytes=suffix_dedup.MIN_BYTES)
    add(cut_seen_passages, min_words=substring_dedup.MIN_WORDS)
    add(identify_languages, "--examples")
    add(
        fingerprint,
        radius=simhash.BlockTables.radius,
        blocks=simhash.BlockTables.blocks,
    )
    add(scan_licenses, percent=licenses.LicenseScan.percent)
    add(encode, "--tokenizer")
    add(
        pack,
        "--tokenizer",
        window=packing.PackingConfig.window,
        end_id=packing.PackingConfig.end_id,
        pad_id=0,
    )
    return parser


def filter_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a quality classifier on labelled documents and filter out low-scoring documents."""
    documents, labels = map(spark.read.parquet, [args.documents, args.labels])
    model = quality_classifier.fit_quality_model(documents, labels, args.label)
    return quality_classifier.remove_low_quality(documents, model, args.threshold)


def strip_boilerplate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove lines repeated within a host, then drop documents that fail the quality rules."""
    rules = quality_rules.LineRules(max_documents=args.max_documents)
    return quality_rules.remove_boilerplate(
        spark.read.parquet(args.documents), rules, args.host
    )


def drop_near_duplicates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    config = minhash.MinHash(args.shingle_words, args.percent)
    return minhash.remove_near_duplicates(spark.read.parquet(args.documents), config)


def cut_repeated_bytes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove all occurrences of long duplicate substrings."""
    return suffix_dedup.deduplicate_substrings(
        spark.read.parquet(args.documents), args.min_bytes
    )


def cut_seen_passages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return substring_dedup.deduplicate_passages(
        spark.read.parquet(args.documents), args.min_words
    )


def identify_languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train on examples with 'text' and 'lang' columns and predict each document's language."""
    model = language_id.fit_language_model(spark.read.parquet(args.examples))
    return language_id.identify_languages(spark.read.parquet(args.documents), model)


def fingerprint(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute SimHash fingerprints and cluster documents within the Hamming radius."""
    fingerprints = simhash.compute_fingerprints(spark.read.parquet(args.documents))
    return simhash.cluster_fingerprints(
        fingerprints, simhash.BlockTables(args.radius, args.blocks)
    )


def scan_licenses(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the licenses whose notices appear in each document."""
    scan = licenses.LicenseScan(percent=args.percent)
    return licenses.scan_licenses(spark.read.parquet(args.documents), scan=scan)


def encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode each document as BPE token IDs."""
    return bpe.encode(spark.read.parquet(args.documents), args.tokenizer)


def pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tokenize the documents and pack them, in order, into padded training sequences."""
    config = packing.PackingConfig(args.window, args.end_id)
    segments = packing.pack(spark.read.parquet(args.documents), args.tokenizer, config)
    return packing.build_sequences(segments, config, args.pad_id)
