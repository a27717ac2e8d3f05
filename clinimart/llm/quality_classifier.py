"""Document quality classification with a sparse rule ensemble over text statistics.

Training uses a bounded sample of the labelled documents. Scoring depends only on the text and runs
in a single pass without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode_outer,
    greatest,
    lit,
    struct,
    xxhash64,
)

from clinimart.arguments import validate_range
from clinimart.functions.names import named
from clinimart.llm.batches import to_numpy
from clinimart.llm.rule_ensemble import RuleEnsemble, RuleFitConfig
from clinimart.llm.statistics import text_statistics
from clinimart.paths import make_unique_name

SAMPLE_ROWS = 20_000
MAX_SAMPLE_ROWS = 1_000_000
THRESHOLD = 0.7
# Ratio features: name -> (numerator, denominator).
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_words": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "echo_share": ("n_echoed_words", "n_words"),
    "letter_share": ("n_letter_words", "n_words"),
    "capital_share": ("n_capital_words", "n_words"),
    "digit_share": ("n_digit_words", "n_words"),
    "full_stop_share": ("n_stopped_words", "n_words"),
    "exclamation_share": ("n_exclaimed_words", "n_words"),
}


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    config: RuleFitConfig = RuleFitConfig(),
) -> RuleEnsemble:
    """Fit a classifier for ``label_col`` (0 or 1) on at most ``sample_rows`` documents.

    Documents are sampled by a hash of their id, and only the sample is broadcast or collected.
    Null labels and labels without a matching document are ignored. If a document has multiple
    labels, the minimum is used.
    """
    validate_range("sample_rows", sample_rows, 1, MAX_SAMPLE_ROWS)
    valid_labels = (
        labels.filter(named(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.min((named(label_col).cast("int") > 0).cast("double")).alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_rows)
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "label", text_statistics(col("text")).alias("counts"))
        .groupBy("doc_id", "label")
        .agg(F.max("counts").alias("counts"))
    )
    features = _build_features(col("counts"))
    table = examples.withColumns(features).drop("counts").toArrow().sort_by("doc_id")
    return config.fit(
        {name: to_numpy(table[name]) for name in features}, to_numpy(table["label"])
    )


def score_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``).

    Null text is scored as empty text, with all features 0. Every row is scored, including
    duplicates and rows with a null id.
    """
    featurized, score = _apply_model(documents.select("doc_id", "text"), model)
    scores = featurized.select("doc_id", score.alias("score"))
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def remove_low_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    featurized, score = _apply_model(documents, model)
    return featurized.filter(score >= threshold).select(*map(named, documents.columns))


def _apply_model(df: DataFrame, model: RuleEnsemble) -> tuple[DataFrame, Column]:
    counts_col = make_unique_name("counts")
    features_col = make_unique_name("features")
    features = _build_features(col(counts_col))
    # The generator is an optimizer barrier: it stops Catalyst inlining the features into every rule.
    feature_struct = explode_outer(
        array(struct(*(v.alias(name) for name, v in features.items())))
    )
    df = df.withColumn(counts_col, text_statistics(col("text"))).withColumn(
        features_col, feature_struct
    )
    return df, model.probability({name: col(features_col)[name] for name in features})


def _build_features(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {"words": counts["n_words"].cast("double"), **ratios}
