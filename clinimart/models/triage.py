"""Disease category classification from patient complaint text.

Complaints are mostly Chinese, without spaces between words, so the model is naive Bayes over
character unigrams and bigrams of the full text. It is stored as a table of weights: training is
an aggregation and scoring is a join, so both scale to any number of n-grams and categories.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    avg,
    broadcast,
    col,
    concat,
    explode,
    greatest,
    lit,
    log,
    nullif,
    regexp_extract_all,
    split,
    struct,
    try_divide,
    when,
)

from clinimart.functions.measures import sum_columns
from clinimart.functions.text import not_empty
from clinimart.operators.copies import merge_duplicates
from clinimart.operators.joins import salted_join
from clinimart.session import staged

# The empty n-gram is added to every complaint, so its counts equal the category sizes.
ANY_COMPLAINT = ""

# Feature selection: common phrases occur evenly across categories and only add noise and cost.
# An n-gram is kept if its chi-square statistic exceeds SIGNIFICANCE times the value expected by
# chance. Large samples make tiny effects significant, so the statistic must also exceed
# MIN_EFFECT per complaint containing the n-gram.
SIGNIFICANCE = 3
MIN_EFFECT = 0.05

# Additive smoothing: the pseudocount per n-gram, distributed in proportion to category size.
SMOOTHING = 10

MAX_BROADCAST_WEIGHTS = 500_000
WEIGHT_SCHEMA = "gram string, category string, weight bigint, prior bigint"


def complaints_of(consultations: DataFrame) -> DataFrame:
    """Return non-empty complaints, one per consultation, with ``actual_category`` if labelled."""
    label = nullif("disease_category", lit("")).alias("actual_category")
    complaints = consultations.select("consultation_id", "complaint", label)

    def deduplicate_non_empty(df: DataFrame) -> DataFrame:
        return df.filter(not_empty("complaint")).dropDuplicates(["consultation_id"])

    return merge_duplicates(complaints, "consultation_id", deduplicate_non_empty)


@dataclass(frozen=True)
class CategoryModel:
    """A classifier that weights each n-gram for the categories where it is overrepresented.

    Negative weights are omitted, so each complaint joins to only a few rows. A complaint with
    no informative n-gram falls back to the majority class.
    """

    weights: DataFrame

    @classmethod
    def train(cls, consultations: DataFrame, path: str) -> Self:
        """Train on labelled consultations and save the model to ``path``, which must not exist."""
        labelled = complaints_of(consultations.filter(not_empty("disease_category")))
        counts = (
            labelled.groupBy(col("actual_category").alias("category"), "complaint")
            .count()
            .select("category", "count", _explode_distinct_ngrams())
            .groupBy("category", "gram")
            .agg(*sum_columns("count"))
        )
        _compute_weights(staged(counts)).write.parquet(path)
        return cls.load(consultations.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.schema(WEIGHT_SCHEMA).parquet(path))

    def suggest(self, consultations: DataFrame) -> DataFrame:
        """Return the actual and predicted category for each consultation with a complaint.

        Predictions are null if the model had no training data.
        """
        complaints = complaints_of(consultations)
        weight_count = self.weights.count()
        keys = ("consultation_id", "actual_category")
        if weight_count == 0:
            return complaints.select(
                *keys, lit(None).cast("string").alias("predicted_category")
            )
        ngrams = complaints.select(*keys, _explode_distinct_ngrams())
        if weight_count <= MAX_BROADCAST_WEIGHTS:
            weighted_ngrams = ngrams.join(broadcast(self.weights), "gram")
        else:
            weighted_ngrams = salted_join(
                ngrams, self.weights, "gram", "consultation_id"
            )
        top_category = F.max(struct("score", "category"))["category"]
        return (
            weighted_ngrams.groupBy(*keys, "category")
            .agg((F.sum("weight") + F.max("prior")).alias("score"))
            .groupBy(*keys)
            .agg(top_category.alias("predicted_category"))
        )


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on labelled consultations, or None if none has a prediction."""
    is_correct = col("actual_category") == col("predicted_category")
    return predictions.agg(avg(is_correct.cast("int"))).first()[0]


def _explode_distinct_ngrams() -> Column:
    """Explode a complaint into distinct n-grams, so repeated text can't dominate the score."""
    text = concat(lit("\n"), "complaint")
    bigrams = regexp_extract_all(text, lit("(?s)(?=(..))."), 1)
    ngrams = array_union(split("complaint", ""), bigrams)
    return explode(array_append(ngrams, ANY_COMPLAINT)).alias("gram")


def _compute_weights(counts: DataFrame) -> DataFrame:
    """Compute model weights and priors from complaint counts per category and n-gram."""
    count, share = col("count"), col("share")
    category_counts = counts.filter(col("gram") == ANY_COMPLAINT)
    shares = category_counts.select(
        "category", (count / category_counts.agg(F.sum(count)).scalar()).alias("share")
    )
    ngram_window = Window.partitionBy("gram")
    doc_freq = F.sum(count).over(ngram_window)
    chi_square = (
        F.sum((count / share * count).cast("decimal(30,2)")).over(ngram_window)
        / doc_freq
        - doc_freq
    )
    degrees_of_freedom = category_counts.agg(F.count("*") - 1).scalar()
    is_informative = chi_square > greatest(
        SIGNIFICANCE * degrees_of_freedom, MIN_EFFECT * doc_freq
    )
    is_top_category = struct(count, "category") == F.max(
        struct(count, "category")
    ).over(ngram_window)
    is_fallback = (col("gram") == ANY_COMPLAINT) & is_top_category
    complement_freq = try_divide(doc_freq - count, 1 - share)
    lift = (count / share + SMOOTHING) / (complement_freq + SMOOTHING)
    weight = when(is_fallback, 0).otherwise(log(lift))
    return (
        counts.join(shares, "category")
        .select(
            "gram",
            "category",
            _to_fixed_point(weight).alias("weight"),
            _to_fixed_point(log(share)).alias("prior"),
            (is_fallback | (is_informative & (lift > 1))).alias("is_used"),
        )
        .filter("is_used")
        .drop("is_used")
    )


def _to_fixed_point(value: Column) -> Column:
    """Convert to a fixed-point integer so sums don't depend on the order of addition."""
    return (value * 1_000_000).cast("long")
