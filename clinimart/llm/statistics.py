"""Per-text statistics used by the quality rules and the classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from clinimart.llm.arrays import (
    run_start_mask,
    span_coverage_mask,
    mix64,
    segment_ids,
    rolling_hashes,
    segment_sums,
    window_starts,
)
from clinimart.llm.batches import flatten_lists, apply_text_udf, to_numpy
from clinimart.llm.words import EncodedWords, select_words, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WORDS = 5
COUNT_DESCRIPTIONS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a sequence of REPEAT_WORDS that the text has more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_echoed_words": "words that equal the word before them",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words written all in capitals",
    "n_digit_words": "words with a digit",
    "n_stopped_words": "words that end in a full stop",
    "n_exclaimed_words": "words that end in an exclamation mark",
}


def text_statistics(text: Column) -> Column:
    """Return a struct of the counts in :data:`COUNT_DESCRIPTIONS`; all 0 for null or empty text."""
    return apply_text_udf(
        _compute_statistics,
        ", ".join(f"{name} long" for name in COUNT_DESCRIPTIONS),
        text,
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lines = _split_non_blank_lines(texts)
    vocabulary = words.vocabulary
    text_ids = segment_ids(words.bounds)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return segment_sums(to_numpy(vocab_values)[words.ids], words.bounds)

    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(vocabulary, SYMBOL_PATTERN)),
        "n_dup_lines": np.diff(lines.bounds) - _count_distinct(lines),
        "n_repeat_words": segment_sums(
            _repeated_ngram_mask(words, text_ids), words.bounds
        ),
        "n_lines": np.diff(lines.bounds),
        "n_distinct_words": _count_distinct(words),
        "n_echoed_words": segment_sums(
            ~run_start_mask(words.ids, text_ids), words.bounds
        ),
        "n_letter_words": sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_capital_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_digit_words": sum_per_text(pc.match_substring_regex(vocabulary, r"[0-9]")),
        "n_stopped_words": sum_per_text(pc.ends_with(vocabulary, ".")),
        "n_exclaimed_words": sum_per_text(pc.ends_with(vocabulary, "!")),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_DESCRIPTIONS], list(COUNT_DESCRIPTIONS)
    )


def _split_non_blank_lines(texts: pa.Array) -> EncodedWords:
    lines, bounds = flatten_lists(pc.split_pattern(texts, "\n"))
    is_blank = to_numpy(pc.ascii_is_space(lines)) | (
        to_numpy(pc.binary_length(lines)) == 0
    )
    return select_words(lines, bounds, ~is_blank)


def _count_distinct(items: EncodedWords) -> np.ndarray:
    text_item_keys = segment_ids(items.bounds) * len(items.vocabulary) + items.ids
    return segment_sums(run_start_mask(np.sort(text_item_keys)), items.bounds)


def _repeated_ngram_mask(words: EncodedWords, text_ids: np.ndarray) -> np.ndarray:
    starts = window_starts(words.bounds, REPEAT_WORDS)
    symbols = mix64(text_ids * len(words.vocabulary) + words.ids)
    ngram_hashes = rolling_hashes(symbols, REPEAT_WORDS)[starts]
    order = np.argsort(ngram_hashes)
    is_run_start = run_start_mask(ngram_hashes[order])
    repeat_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    return span_coverage_mask(
        len(words.ids), repeat_starts, repeat_starts + REPEAT_WORDS
    )
