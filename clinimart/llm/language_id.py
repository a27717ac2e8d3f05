"""Language identification with word-to-n-gram backoff (Jauhiainen et al., 2016).

In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary words
back off to the mean score of their known character n-grams, using the largest n with a match. A
text's scores are the sums of its word scores. Words are lower-cased runs of letters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    desc,
    lit,
    log,
    make_valid_utf8,
    octet_length,
)

from clinimart.arguments import validate_range
from clinimart.llm.batches import (
    limit_arrow_batch_size,
    combine_chunks,
    split_batches,
    to_numpy,
)
from clinimart.llm.language_features import (
    WORD_LEVEL,
    backoff_order,
    extract_features,
    tokenize_words,
    word_counts,
)
from clinimart.llm.language_scoring import score_by_joins, score_in_tasks
from clinimart.llm.steps import stored

LONGEST_GRAM = 4
MAX_GRAM = 16
# Exceeds the number of real languages, so a column with higher cardinality is rejected as invalid.
MAX_LANGUAGES = 10_000
# Models up to this size are broadcast. Each row adds ROW_BYTES of overhead to its feature's size.
BROADCAST_BYTES = 64 << 20
ROW_BYTES = 16
COUNTS = "lang string, level int, feature string, count long"
COUNT_BYTES = 4 << 20


def fit_language_model(
    documents: DataFrame,
    lang: str = "lang",
    features_per_level: int | None = None,
    longest_gram: int = LONGEST_GRAM,
) -> DataFrame:
    """Fit a model with columns ``lang``, ``level``, ``feature``, ``count`` and ``log_frequency``.

    Level 0 holds words and level n holds character n-grams. All rows with a non-null text and
    language are counted, including duplicates. By default every feature is kept, so the model
    grows with the corpus. If ``features_per_level`` is set, at most that many of the most frequent
    features are kept per language and level; ties that straddle the cutoff are dropped.
    """
    limit_arrow_batch_size(documents.sparkSession)
    if features_per_level is not None:
        validate_range("features_per_level", features_per_level, 1)
    levels = range(1, validate_range("longest_gram", longest_gram, 1, MAX_GRAM) + 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "feature"):
            for level in levels:
                ngrams, row_indices = extract_features(batch["feature"], level)
                table = pa.Table.from_batches([batch.take(row_indices)]).set_column(
                    2, "feature", ngrams
                )
                totals = table.group_by(["lang", "feature"], use_threads=False)
                totals = totals.aggregate([("count", "sum")])
                yield _build_counts_batch(
                    totals["lang"], level, totals["feature"], totals["count_sum"]
                )

    def sum_counts(counts: DataFrame) -> DataFrame:
        return stored(
            counts.groupBy("lang", "level", "feature").agg(
                F.sum("count").alias("count")
            )
        )

    examples = documents.select(
        col(lang).cast("string").alias("lang"), make_valid_utf8("text").alias("text")
    )
    words = sum_counts(examples.dropna().mapInArrow(_count_words, COUNTS))
    validate_range(
        "the number of languages",
        words.select("lang").distinct().count(),
        0,
        MAX_LANGUAGES,
    )
    counts = words.unionByName(sum_counts(words.mapInArrow(count_ngrams, COUNTS)))
    return stored(_keep_top_features(counts, features_per_level))


def identify_languages(
    documents: DataFrame, model: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for every row.

    If the model's estimated size is at most ``broadcast_bytes``, it is broadcast and the documents
    are not shuffled. A larger model is joined with the documents' words, with identical results.

    Texts that are null or contain no letters are labeled ``und`` with score 0, as are all texts if
    the model is empty. Ties go to the language with the most training text. Duplicate rows and
    rows with a null id are scored like any other.
    """
    validate_range("broadcast_bytes", broadcast_bytes, 0)
    stats = _collect_language_stats(model)
    languages = [row.lang for row in stats]
    levels = backoff_order(level for row in stats for level in row.levels)
    can_broadcast = sum(row.size for row in stats) <= broadcast_bytes
    return (score_in_tasks if can_broadcast else score_by_joins)(
        documents, model, languages, levels
    )


def _collect_language_stats(model: DataFrame) -> list[Row]:
    """Collect ``levels`` and ``size`` in bytes per ``lang``, ordered by descending total count."""
    stats = model.groupBy("lang").agg(
        F.sum("count").alias("seen"),
        collect_set("level").alias("levels"),
        F.sum(octet_length("feature") + ROW_BYTES).alias("size"),
    )
    rows = stats.orderBy(desc("seen"), "lang").take(MAX_LANGUAGES + 1)
    validate_range("the number of languages", len(rows), 0, MAX_LANGUAGES)
    return rows


def _keep_top_features(counts: DataFrame, limit: int | None) -> DataFrame:
    """Keep at most ``limit`` top features per language and level, and add ``log_frequency``.

    The count threshold comes from a histogram, so no task has to rank a language's vocabulary:
    N words have at most sqrt(2N) distinct counts. One row per language and level is broadcast.
    """
    level_window = Window.partitionBy("lang", "level")
    histogram = counts.groupBy("lang", "level", "count").agg(
        count("*").alias("features")
    )
    thresholds = (
        histogram.withColumn(
            "total", F.sum(col("count") * col("features")).over(level_window)
        )
        .withColumn(
            "above", F.sum("features").over(level_window.orderBy(desc("count")))
        )
        .filter(lit(True) if limit is None else col("above") <= limit)
        .groupBy("lang", "level", "total")
        .agg(F.min("count").alias("least"))
    )
    log_frequency = log(col("count") / col("total")).alias("log_frequency")
    top_features = counts.join(broadcast(thresholds), ["lang", "level"]).filter(
        col("count") >= col("least")
    )
    return top_features.select("lang", "level", "feature", "count", log_frequency)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, limit=COUNT_BYTES):
        langs = batch["lang"].dictionary_encode()
        lang_indices, words, counts = word_counts(
            tokenize_words(batch["text"]), to_numpy(langs.indices)
        )
        yield _build_counts_batch(
            langs.dictionary.take(lang_indices), WORD_LEVEL, words, counts
        )


def _build_counts_batch(
    langs: pa.Array, level: int, features: pa.Array, counts: pa.Array
) -> pa.RecordBatch:
    levels = np.full(len(features), level, np.int32)
    columns = {"lang": langs, "level": levels, "feature": features, "count": counts}
    return pa.record_batch(
        {name: combine_chunks(values) for name, values in columns.items()}
    )
