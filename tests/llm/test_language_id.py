import math
import zlib
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import lit, nullif

from clinimart.llm import language_id, language_scoring
from clinimart.llm.language_features import tokenize_words
from clinimart.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
)

EXAMPLES = {
    "en": "The thing with the weather, the thought of nothing: the north wind is worth it.",
    "de": "Die Zeitung und die Wohnung, die Übung; schön ist die Ordnung.",
    "ru": "Это очень хорошая погода, это хорошо.",
    None: "zzz zzz zzz",
}


@pytest.fixture(scope="module")
def examples(spark):
    return documents(spark, [*EXAMPLES.values(), None], lang=[*EXAMPLES, "fr"])


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples)


def test_model_stores_word_and_ngram_log_frequencies(model):
    entries = {(row.lang, row.level, row.feature): row for row in model.collect()}
    assert {lang for lang, _, _ in entries} == {"en", "de", "ru"}
    assert entries["en", 0, "the"].log_frequency == pytest.approx(math.log(4 / 15))
    assert entries["de", 4, "ung "]["count"] == 4
    assert entries["ru", 2, " э"]["count"] == 2


def test_unseen_words_back_off_to_shorter_ngrams(spark, model):
    expected = {
        "WEATHER!": "en",
        "Rechnung": "de",
        "qqöqq": "de",
        "хор": "ru",
        "医生": "en",
        "12 + 3 = 15 ́": "und",
        "": "und",
        None: "und",
        "die " + "the " * 3: "en",
        "the " * 5000 + "die " * 6000: "de",
    }
    actual = collect_by_doc_id(
        identify_languages(documents(spark, list(expected)), model),
        "lang_pred",
        "score",
    )
    assert [actual[doc_id][0] for doc_id in range(len(expected))] == list(
        expected.values()
    )
    assert (
        actual[0][1] > 0.99
        and actual[4][1] == pytest.approx(1 / 3)
        and actual[5][1] == 0
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    actual = collect_by_doc_id(
        identify_languages(documents(spark, EDGE_CASE_TEXTS), model),
        "lang_pred",
        "score",
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        language, score = actual[doc_id]
        assert (language != "und") == any(
            map(str.isalpha, text or "")
        ) and 0 <= score <= 1


@pytest.mark.parametrize(
    "texts", [[], [""], ["a"], [*EDGE_CASE_TEXTS, "(Ab) ab-AB 1a2b3 «ab» Éa. K"]]
)
def test_tokenize_words_returns_lowercased_letter_runs(texts):
    texts = pa.array(texts, pa.string())
    runs = pc.split_pattern_regex(
        pc.utf8_lower(texts.fill_null("")), r"[^\pL\pM]+"
    ).to_pylist()
    words = tokenize_words(texts)
    actual = words.vocabulary.take(words.ids).to_pylist()
    assert [actual[start:end] for start, end in pairwise(words.bounds)] == [
        [run for run in doc_runs if any(map(str.isalpha, run))] for doc_runs in runs
    ]
    assert len(words.vocabulary) == len(set(actual))


def test_ascii_alphabetic_words_skip_regex_split(monkeypatch):
    split_inputs = []
    original_split = pc.split_pattern_regex

    def spy_split(words, pattern):
        split_inputs.extend(words.to_pylist())
        return original_split(words, pattern)

    monkeypatch.setattr(pc, "split_pattern_regex", spy_split)
    assert (
        len(tokenize_words(pa.array(['The end. "Isn\'t it," the café (said)'])).ids)
        == 8
    )
    assert split_inputs == ["isn't", "café"]


def test_features_per_level_limits_model_size(examples):
    pruned = fit_language_model(examples, features_per_level=3)
    assert (
        max(row["count"] for row in pruned.groupBy("lang", "level").count().collect())
        <= 3
    )
    assert {row.feature for row in pruned.filter("level = 0").collect()} == {
        "the",
        "die",
        "это",
    }


def test_model_without_feature_limit_keeps_full_vocabulary(spark):
    words = [word.rstrip(".") for word in generate_words(1, 60_000, vocabulary=10**6)]
    examples = documents(spark, [" ".join(words)], lang=["xx"])
    model = fit_language_model(examples, features_per_level=None, longest_gram=1)
    assert model.filter("level = 0").count() == len(set(words)) > 20_000


def test_rare_word_in_large_vocabulary_contributes_to_score_by_default(spark):
    # Synthetic languages. "zyx" has a higher relative frequency in the first, whose vocabulary
    # is much larger.
    words = [
        word.rstrip(".") for word in generate_words(1, 30_000, vocabulary=10**6)
    ] + ["zyx"]
    examples = documents(
        spark, [" ".join(words), "ho " * 90_000 + "zyx"], lang=["xx", "yy"]
    )
    model = fit_language_model(examples, longest_gram=1)
    assert model.filter("level = 0 AND lang = 'xx'").count() == len(set(words))
    assert collect_by_doc_id(
        identify_languages(documents(spark, ["zyx"]), model), "lang_pred"
    ) == {0: ("xx",)}


@pytest.mark.parametrize("broadcast_bytes", [0, language_id.BROADCAST_BYTES])
def test_word_seen_once_in_large_corpus_contributes_to_score(spark, broadcast_bytes):
    # A synthetic model that simulates training on about 10^14 words per language.
    entries = [
        ("xx", "ha", 2 * 10**14, 0.0),
        ("yy", "ho", 10**14, 0.0),
        ("yy", "zyx", 1, -32.2),
    ]
    schema = "lang string, feature string, count long, log_frequency double"
    model = spark.createDataFrame(entries, schema).withColumn("level", lit(0))
    actual = identify_languages(
        documents(spark, ["zyx", "ha zyx zyx"]), model, broadcast_bytes
    )
    assert collect_by_doc_id(actual, "lang_pred") == {0: ("yy",), 1: ("xx",)}


def test_join_fallback_for_large_model_matches_broadcast_scoring(
    spark, model, as_on_a_cluster, monkeypatch
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EXAMPLES.values(),
        "qqöqq the",
        "Rechnung хор",
        *["the die"] * 40,
    ]
    docs = documents(
        spark, texts, word=["clash"] * len(texts), digest=[None] * len(texts)
    )
    docs = docs.union(docs.filter("doc_id < 20")).withColumn(
        "doc_id", nullif("doc_id", lit(4))
    )

    def collect_predictions(**options):
        return identify_languages(docs, model, **options).orderBy("doc_id").collect()

    expected = collect_predictions()
    monkeypatch.delattr(language_id, "score_in_tasks")
    actual = collect_predictions(broadcast_bytes=1000)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected], rel=1e-9
    )


def test_lookup_only_compares_model_rows_for_queried_features(monkeypatch):
    words = [f"word{i}" for i in range(20_000)]
    gains = {
        "feature": [*words, "word7"],
        "rank": [0] * 20_000 + [1],
        "gain": range(20_001),
    }
    [index] = language_scoring._build_feature_index(
        pa.table(gains | {"level": [0] * 20_001}), [0]
    ).values()
    compared_features = []
    original_equal = language_scoring.pc.equal

    def spy_equal(query_features, model_features):
        compared_features.extend(model_features.to_pylist())
        return original_equal(query_features, model_features)

    monkeypatch.setattr(language_scoring.pc, "equal", spy_equal)
    actual = language_scoring._lookup_features(
        pa.array(["word9", "unknown", "word7"]), index
    )
    assert sorted(zip(*actual)) == [(0, 0, 9), (2, 0, 7), (2, 1, 20_000)]
    assert sorted(compared_features) == ["word7", "word7", "word9"]


@pytest.mark.parametrize(
    "feature, expected", [("buckeroo", "zz"), ("ho", "xx"), (None, "xx")]
)
def test_distinguishes_words_with_crc32_collision(spark, feature, expected):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    # A synthetic model. A text with no known features defaults to the first language.
    entries = [("xx", "ha", 4, 0.0), ("yy", "plumless", 3, 0.0)]
    entries += [("zz", "hi", 1, 0.0), ("zz", feature, 1, 0.0)]
    schema = "lang string, feature string, count long, log_frequency double"
    model = spark.createDataFrame(entries, schema).withColumn("level", lit(0))
    rows = [(1, "plumless"), (1, "buckeroo"), (None, "plumless"), (2, None), (3, "")]
    actual = identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string"), model
    )
    expected_predictions = [
        (1, "yy"),
        (1, expected),
        (None, "yy"),
        (2, "und"),
        (3, "und"),
    ]
    assert [row[:2] for row in actual.collect()] == expected_predictions


def test_distinguishes_hundreds_of_languages(spark):
    scripts = {
        f"l{n}": [chr(0x4E00 + 3 * n + offset) for offset in range(3)]
        for n in range(300)
    }
    train_df = documents(
        spark, ["".join(chars) for chars in scripts.values()], lang=list(scripts)
    )
    test_df = documents(spark, ["".join(chars[::-1]) for chars in scripts.values()])
    actual = collect_by_doc_id(
        identify_languages(test_df, fit_language_model(train_df)), "lang_pred"
    )
    assert actual == {doc_id: (lang,) for doc_id, lang in enumerate(scripts)}


def test_rejects_too_many_languages(examples, model, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="number of languages"):
        fit_language_model(examples)
    with pytest.raises(ValueError, match="number of languages"):
        identify_languages(examples, model)
