"""Compare rows with table-level aggregates and combine DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from clinimart.functions.measures import percent


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    unioned = stack(summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def with_share(df: DataFrame, measure: str, share_column: str) -> DataFrame:
    """Add each row's percentage of the column total. Scans ``df`` twice."""
    return df.withColumn(
        share_column, percent(measure, df.agg(F.sum(measure)).scalar())
    )


def with_min_max_scores(df: DataFrame, score_columns: Mapping[str, str]) -> DataFrame:
    """Add a 0-100 min-max score for each measure, or 100 if it is constant. Scans ``df`` twice."""
    ranges = [
        struct(F.min(measure).alias("low"), F.max(measure).alias("high")).alias(measure)
        for measure in score_columns
    ]
    scored = df.withColumn("_ranges", df.agg(struct(*ranges)).scalar())
    for measure, score_column in score_columns.items():
        low, high = (col("_ranges")[measure][bound] for bound in ("low", "high"))
        scaled = when(high == low, 100.0).otherwise(
            (col(measure) - low) / (high - low) * 100
        )
        scored = scored.withColumn(score_column, scaled)
    return scored.drop("_ranges")
