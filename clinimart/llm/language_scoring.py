"""Broadcast and join-based language scoring. Both strategies give the same results.

A feature's *gain* for a language is its log frequency in that language minus the log frequency of
an unseen feature. Missing features have zero gain and need no entry, so the model is sparse and its
size is proportional to its row count. Gains are integers, so their sums are exact in any order.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    get,
    inline,
    least,
    lit,
    make_valid_utf8,
    sha1,
    sqrt,
    struct,
    unhex,
    when,
    xxhash64,
)

from clinimart.llm.arrays import run_start_mask, segment_ids, concat_ranges
from clinimart.llm.batches import (
    limit_arrow_batch_size,
    combine_chunks,
    split_batches,
    apply_text_udf,
    to_numpy,
)
from clinimart.llm.corpus import text_or_empty
from clinimart.llm.language_features import (
    WORD_LEVEL,
    extract_features,
    tokenize_words,
    word_counts,
)
from clinimart.llm.steps import stored
from clinimart.operators.joins import salted_join
from clinimart.operators.totals import stack

UNDETERMINED = "und"
# Log frequency of a feature seen only in other languages. For a large corpus it is lowered to
# MIN_GAIN below the rarest feature, so that every observed feature has a positive gain.
UNSEEN_LOG_FREQUENCY = -16.0
MIN_GAIN = 1.0
# Gains are quantized to this many steps per unit of log frequency.
GAIN_STEPS = 2048


def score_in_tasks(
    documents: DataFrame, model: DataFrame, languages: list[str], levels: list[int]
) -> DataFrame:
    """Broadcast the model to score without a shuffle. The caller must check it is small enough."""
    downcasts = {name: col(name).cast("short") for name in ("level", "rank")}
    feature_index = _build_feature_index(
        _compute_gains(model, languages).withColumns(downcasts).toArrow(), levels
    )
    broadcast_index = documents.sparkSession.sparkContext.broadcast(feature_index)

    def predict(texts: pa.Array) -> pa.Array:
        return _Scorer(languages, broadcast_index.value).predict(texts)

    prediction = apply_text_udf(predict, "lang_pred string, score double", col("text"))
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def score_by_joins(
    documents: DataFrame, model: DataFrame, languages: list[str], levels: list[int]
) -> DataFrame:
    """Score the corpus's distinct words against a model of any size, and sum the scores per text.

    Joins are salted to handle skew from frequent words, n-grams and texts. Each window partition
    has at most one row per language.
    """
    limit_arrow_batch_size(documents.sparkSession)
    text = make_valid_utf8(text_or_empty())
    hashed_docs = documents.select(
        "doc_id", unhex(sha1(text)).alias("digest"), text.alias("text")
    )
    term_counts = hashed_docs.mapInArrow(
        _count_document_words, "digest binary, n_words long, word string, uses long"
    )
    term_counts = stored(term_counts.distinct())
    word_gains = _score_words_with_backoff(
        term_counts.select("word").distinct(), _compute_gains(model, languages), levels
    )

    total = col("total")
    digest_window = Window.partitionBy("digest")
    odds, zero_gain_odds = (
        exp((gain - col("best")) / GAIN_STEPS / sqrt("n_words")) for gain in (total, 0)
    )
    zero_gain_odds_sum = (len(languages) - count("*")) * F.max(zero_gain_odds)
    predictions = (
        salted_join(
            _with_word_key(term_counts).drop("word"),
            word_gains.filter("gain > 0"),
            "key",
            "digest",
            "left",
        )
        .fillna({"rank": 0, "gain": 0})
        .groupBy("digest", "n_words", "rank")
        .agg(F.sum(col("uses") * col("gain")).alias("total"))
        .withColumn("best", F.max(total).over(digest_window))
        .groupBy("digest")
        .agg(
            F.min(when(total == col("best"), col("rank"))).alias("rank"),
            (1 / (F.sum(odds) + zero_gain_odds_sum)).alias("score"),
        )
    )
    doc_digests = stored(hashed_docs.select("doc_id", "digest"))
    return salted_join(
        doc_digests, stored(predictions), "digest", "doc_id", "left"
    ).select(
        "doc_id",
        coalesce(get(lit(languages), "rank"), lit(UNDETERMINED)).alias("lang_pred"),
        coalesce("score", lit(0.0)).alias("score"),
    )


def _compute_gains(model: DataFrame, languages: list[str]) -> DataFrame:
    """Return ``level``, ``feature``, ``rank`` (index in ``languages``) and ``gain`` per row."""
    rank = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    [baseline] = model.agg(
        least(F.min("log_frequency") - MIN_GAIN, lit(UNSEEN_LOG_FREQUENCY))
    ).first()
    gain = F.round((col("log_frequency") - baseline) * GAIN_STEPS)
    columns = rank.cast("int").alias("rank"), gain.cast("int").alias("gain")
    return model.select("level", "feature", *columns)


def _count_document_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = tokenize_words(batch["text"])
        row_indices, terms, counts = word_counts(words, np.arange(len(batch)))
        digests = batch["digest"].take(row_indices)
        n_words = np.diff(words.bounds)[row_indices]
        yield pa.record_batch(
            {"digest": digests, "n_words": n_words, "word": terms, "uses": counts}
        )


def _with_word_key(words: DataFrame) -> DataFrame:
    """Add a fixed-size join ``key``, so a long word isn't repeated with each of its n-grams."""
    return words.withColumn("key", xxhash64("word"))


def _score_words_with_backoff(
    words: DataFrame, gains: DataFrame, levels: list[int]
) -> DataFrame:
    """Return the mean ``gain`` per word ``key`` and ``rank`` at the word's first matching level."""
    unmatched = _with_word_key(words)
    level_scores = []
    for level in levels:
        unmatched = stored(unmatched)
        features = unmatched.mapInArrow(
            partial(_extract_word_features, level), "key long, feature string"
        )
        feature_gains = (
            gains.filter(col("level") == level)
            .groupBy("feature")
            .agg(collect_list(struct("rank", "gain")).alias("gains"))
        )
        matches = stored(
            salted_join(features, feature_gains, "feature", "key").drop("feature")
        )
        match_counts = matches.groupBy("key").count()
        grouped_gains = matches.select("key", inline("gains")).groupBy("key", "rank")
        totals = grouped_gains.agg(F.sum("gain").alias("total")).join(
            match_counts, "key"
        )
        level_scores.append(totals.selectExpr("key", "rank", "total DIV count AS gain"))
        unmatched = unmatched.join(match_counts, "key", "left_anti")
    return stored(stack(level_scores))


def _extract_word_features(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "word"):
        features, row_indices = extract_features(batch["word"], level)
        yield pa.record_batch(
            {"key": batch["key"].take(row_indices), "feature": features}
        )


def _checksums(features: pa.Array) -> np.ndarray:
    encoded = to_numpy(features.cast(pa.large_binary()).fill_null(b""))
    return np.fromiter(map(zlib.crc32, encoded), np.uint32, len(encoded))


def _build_feature_index(
    gains: pa.Table, levels: list[int]
) -> dict[int, pa.RecordBatch]:
    """Group rows by level and sort them by feature ``checksum`` for binary search."""
    checksums = to_numpy(
        pa.chunked_array(map(_checksums, gains["feature"].chunks), pa.uint32())
    )
    gains = pa.record_batch(
        {name: combine_chunks(gains[name]) for name in gains.column_names}
    )
    rows = gains.drop_columns("level").append_column("checksum", pa.array(checksums))
    order = np.argsort(checksums, kind="stable").astype(np.uint32)
    row_levels = to_numpy(gains["level"])[order]
    return {level: rows.take(order[row_levels == level]) for level in levels}


def _lookup_features(
    features: pa.Array, index: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Look up distinct ``features``; return their indices, ranks and gains, grouped by feature.

    Uses binary search, so the cost is driven by the number of features rather than the model size.
    Checksums only select candidates; the features themselves are compared to rule out collisions.
    """
    index_checksums = to_numpy(index["checksum"])
    query_checksums = _checksums(features)
    order = np.argsort(query_checksums)
    starts, ends = (
        np.searchsorted(index_checksums, query_checksums[order], side)
        for side in ("left", "right")
    )
    feature_indices = np.repeat(order, ends - starts)
    candidates = index.take(concat_ranges(starts, ends - starts))
    is_match = to_numpy(
        pc.equal(features.take(feature_indices), candidates["feature"]).fill_null(False)
    )
    return (
        feature_indices[is_match],
        to_numpy(candidates["rank"])[is_match],
        to_numpy(candidates["gain"])[is_match],
    )


@dataclass(frozen=True)
class _Scorer:
    languages: list[str]
    gains: dict[int, pa.RecordBatch]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's top language and softmax score, with temperature sqrt(word count)."""
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            words = tokenize_words(texts)
            text_indices = segment_ids(words.bounds)
            n_words = np.diff(words.bounds)
            gains = self._word_gains(words.vocabulary)
            totals = np.stack(
                [
                    np.bincount(text_indices, lang_gains[words.ids], len(texts))
                    for lang_gains in gains
                ]
            )
            totals = totals[:, n_words > 0]
            logits = (
                (totals - totals.max(axis=0))
                / GAIN_STEPS
                / np.sqrt(n_words[n_words > 0])
            )
            lang_indices[n_words > 0] = totals.argmax(axis=0)
            scores[n_words > 0] = 1 / np.exp(logits).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return the mean gain per language and word at the word's first matching level."""
        gains = np.zeros((len(self.languages), len(words)), np.uint32)
        unmatched = np.arange(len(words))
        for level in self.gains:
            features, word_indices = extract_features(words.take(unmatched), level)
            if level == WORD_LEVEL:
                feature_indices, ranks, matched_gains = _lookup_features(
                    features, self.gains[level]
                )
                gains[ranks, unmatched[feature_indices]] = matched_gains
                unmatched = np.delete(unmatched, feature_indices)
                continue
            gain_matrix, columns = self._looked_up(features, level)
            word_indices = word_indices[columns >= 0]
            columns = columns[columns >= 0]
            match_counts = np.bincount(word_indices, minlength=len(unmatched))
            for word_gains, feature_gains in zip(gains, gain_matrix):
                totals = np.bincount(
                    word_indices, feature_gains[columns], len(unmatched)
                )
                word_gains[unmatched] = totals // np.maximum(match_counts, 1)
            unmatched = unmatched[match_counts == 0]
        return gains

    def _looked_up(
        self, features: pa.Array, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a language-by-feature gain matrix and each feature's column (-1 if unknown)."""
        encoded = features.dictionary_encode()
        feature_indices, ranks, matched_gains = _lookup_features(
            encoded.dictionary, self.gains[level]
        )
        known_indices = feature_indices[run_start_mask(feature_indices)]
        columns = np.full(len(encoded.dictionary), -1)
        columns[known_indices] = np.arange(len(known_indices))
        gain_matrix = np.zeros((len(self.languages), len(known_indices)), np.uint32)
        gain_matrix[ranks, columns[feature_indices]] = matched_gains
        return gain_matrix, columns[to_numpy(encoded.indices)]
