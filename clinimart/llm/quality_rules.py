"""Rule-based filtering that treats lines repeated across a host's documents as boilerplate.

Lines are normalised to lowercase letters before comparison, so differences in dates, counters,
punctuation and whitespace are ignored. Detection shuffles line hashes rather than line text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from clinimart.functions.names import named
from clinimart.llm.corpus import (
    join_results,
    deduplicate_by_doc_id,
    text_or_empty,
    replace_text,
)
from clinimart.llm.statistics import text_statistics
from clinimart.llm.steps import stored, with_group_aggregates
from clinimart.operators.joins import salted_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LineRules:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if its document frequency within a host exceeds both ``max_documents`` and
    ``max_share`` of the host's documents. The share threshold only protects small groups of near
    duplicates and short lines that recur by chance. Regardless of host size, it is capped at
    ``long_line_ceiling`` documents for lines of at least ``long_line_words`` words, and at
    ``line_ceiling`` for all lines.

    Exact duplicates count as one document and are left to deduplication, which keeps one copy.
    A document is rejected if it has fewer than ``min_words`` before or after line removal, retains
    less than ``min_kept_percent`` of its words, or has over ``max_repeat_percent`` repeated words.
    """

    max_documents: int = 4
    max_share: float = 0.005
    min_words: int = 10
    min_kept_percent: int = 25
    max_repeat_percent: int = 20
    long_line_words: int = 5
    long_line_ceiling: int = 9
    line_ceiling: int = 100


def evaluate_quality_rules(
    documents: DataFrame, rules: LineRules = LineRules(), host: str = "source"
) -> DataFrame:
    """Return each document's base counts, ``base_failed`` and ``kept`` flags, and removed lines.

    ``removed_lines`` holds zero-based line numbers. Lines without letters are never removed. Null
    text has no words and fails the base checks. Documents with a null host are grouped as one host.
    Rows are deduplicated by ``doc_id``, and rows with a null id are dropped.
    """
    deduplicated = deduplicate_by_doc_id(documents).select(
        col("doc_id").cast("long"), text_or_empty(), xxhash64(named(host)).alias("host")
    )
    doc_stats = deduplicated.select(
        "doc_id", text_statistics(col("text")).alias("counts")
    )
    n_words = col("n_words")
    n_removed = coalesce("n_removed_words", lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    n_remaining = n_words - n_removed
    too_few_remaining = (n_remaining < rules.min_words) | (
        100 * n_remaining < rules.min_kept_percent * n_words
    )
    return (
        stored(doc_stats.select("doc_id", *(f"counts.{name}" for name in BASE_COUNTS)))
        .join(_find_boilerplate_lines(deduplicated, rules), "doc_id", "left")
        .select(
            "doc_id",
            *BASE_COUNTS,
            base_failed.alias("base_failed"),
            (~base_failed & ~too_few_remaining).alias("kept"),
            n_removed.alias("n_removed_words"),
            coalesce("removed_lines", array().cast("array<int>")).alias(
                "removed_lines"
            ),
        )
    )


def remove_boilerplate(
    documents: DataFrame, rules: LineRules = LineRules(), host: str = "source"
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality_rules`, with boilerplate removed."""
    passed = (
        evaluate_quality_rules(documents, rules, host)
        .filter("kept")
        .select("doc_id", "removed_lines")
    )
    joined, removed_lines = join_results(documents, stored(passed), "removed_lines")
    text = when(size(removed_lines) == 0, col("text")).otherwise(
        _remove_lines(removed_lines)
    )
    return replace_text(joined, text, documents.columns)


def frequent_lines(lines: DataFrame, rules: LineRules) -> DataFrame:
    """Return the (``host``, ``line``) pairs that exceed the document frequency thresholds.

    ``lines`` must have ``host``, ``line``, ``text_hash`` and ``words`` columns. Variants of the
    same normalised line can have different word counts, so the mean is used.
    """
    n_texts = count_distinct("text_hash")
    is_long = avg("words") >= rules.long_line_words
    line_counts = lines.groupBy("host", "line").agg(
        n_texts.alias("texts"), is_long.alias("long")
    )
    candidates = stored(line_counts.filter(col("texts") > rules.max_documents))
    host_counts = stored(lines.groupBy("host").agg(n_texts.alias("host_texts")))
    threshold = least(
        rules.max_share * col("host_texts"),
        when(col("long"), rules.long_line_ceiling),
        lit(rules.line_ceiling),
    )
    return (
        salted_join(candidates, host_counts, "host", "line")
        .filter(col("texts") > threshold)
        .select("host", "line")
    )


def _remove_lines(removed_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_idx = array_except(sequence(lit(0), size(lines) - 1), removed_lines)
        return array_join(transform(remaining_idx, lambda i: lines[i]), "\n")

    # Wrap in a single-element array so the text is split once rather than once per line.
    return transform(array(split("text", "\n")), join_remaining_lines)[0]


def _find_boilerplate_lines(documents: DataFrame, rules: LineRules) -> DataFrame:
    """Return the line numbers and total word count of each document's boilerplate lines."""
    lines = stored(_hashed_lines(documents))
    boilerplate_keys = stored(
        frequent_lines(lines, rules).withColumn("over", lit(True))
    )
    combined = lines.drop("text_hash").unionByName(
        boilerplate_keys, allowMissingColumns=True
    )
    matched = with_group_aggregates(
        combined, ["host", "line"], {"goes": bool_or("over")}, ["doc_id"], col("goes")
    )
    return (
        matched.filter(col("over").isNull())
        .groupBy("doc_id")
        .agg(
            F.sum("words").alias("n_removed_words"),
            sort_array(collect_list("number")).alias("removed_lines"),
        )
    )


def _hashed_lines(documents: DataFrame) -> DataFrame:
    lines = documents.withColumn("text_hash", xxhash64("text")).select(
        "doc_id",
        "host",
        "text_hash",
        posexplode(split("text", "\n")).alias("number", "line"),
    )
    letters = lower(regexp_replace("line", r"\P{L}+", ""))
    return lines.filter(col("line").rlike(r"\p{L}")).withColumns(
        {"line": xxhash64(letters), "words": regexp_count("line", lit(WORD_PATTERN))}
    )
