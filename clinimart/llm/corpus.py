"""Corpus loading and row-handling helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from clinimart.functions.names import named
from clinimart.llm.steps import stored
from clinimart.paths import make_unique_name
from clinimart.sources.folder import get_table_path

FOLDS = 4
HELD_OUT_FOLD = 2


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, "labels"))


def held_out() -> Column:
    """Flag rows in the deterministic 25% holdout excluded from training; false for null IDs."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` for operators that compare documents.

    Rows with a null ID can't be referenced and are dropped. Rows that share an ID are versions
    of one document, and the one with the lexicographically greatest text is kept. IDs are checked
    first to avoid shuffling text when there are no duplicates.
    """
    valid_df = documents.filter(col("doc_id").isNotNull())
    if not valid_df.groupBy("doc_id").count().filter(col("count") > 1).count():
        return valid_df
    sort_key = struct("text", xxhash64(to_json(struct("*"))))
    deduped_df = valid_df.groupBy("doc_id").agg(
        max_by(struct("*"), sort_key).alias("row")
    )
    return deduped_df.select("row.*")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, deduplicated by ``doc_id``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return deduplicate_by_doc_id(documents.select(doc_id, text_or_empty()))


def join_results(
    documents: DataFrame, results: DataFrame, result_col: str
) -> tuple[DataFrame, Column]:
    """Inner-join the deduplicated documents with ``results`` on ``doc_id``.

    Returns the joined DataFrame and the result column, aliased to avoid name collisions.
    """
    alias = make_unique_name(result_col)
    lookup = results.select("doc_id", col(result_col).alias(alias))
    return deduplicate_by_doc_id(documents).join(lookup, "doc_id"), col(alias)


def replace_text(df: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """Replace ``text`` and select ``columns``, recomputing ``n_chars`` where the text changed."""
    updates = {"text": text}
    if "n_chars" in columns:
        length = when(text.eqNullSafe(col("text")), col("n_chars")).otherwise(
            F.length(text)
        )
        updates["n_chars"] = length.cast(df.schema["n_chars"].dataType)
    return df.withColumns(updates).select(*map(named, columns))


def apply_text_updates(
    documents: DataFrame, results: DataFrame, new_text: Column
) -> DataFrame:
    """Update documents with ``new_text`` evaluated on ``results``; null keeps the original text."""
    updates_df = stored(results.select("doc_id", new_text.alias("changed")))
    joined_df, text = join_results(documents, updates_df, "changed")
    return replace_text(joined_df, coalesce(text, col("text")), documents.columns)
