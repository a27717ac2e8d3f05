"""Clean the raw consultation feed into the detail table that analysts query."""

from pyspark.sql import DataFrame

from clinimart.functions.dates import parse_strict_date
from clinimart.functions.measures import zero_if_null
from clinimart.operators.columns import drop_blank_keys, fill_missing_labels
from clinimart.operators.copies import merge_duplicates
from clinimart.sources.warehouse import Warehouse

CLEAN_CONSULTATIONS = "dwd_clean_consultations"

# Dashboard labels for a missing category or disease.
DEFAULT_LABELS = {"disease_category": "未分类", "disease_name": "未知疾病"}


def cleaned(consultations: DataFrame) -> DataFrame:
    """Deduplicate consultations, fill defaults and drop rows lacking a valid date or a method.

    The date check also removes header lines that were loaded as data.
    """
    filled_df = fill_missing_labels(
        drop_blank_keys(consultations, "consultation_method"), DEFAULT_LABELS
    )
    detail_df = filled_df.select(
        "consultation_id",
        "doctor_id",
        "patient_id",
        parse_strict_date("consultation_time").alias("consultation_date"),
        "consultation_method",
        "disease_category",
        "disease_name",
        zero_if_null("interactions").alias("interactions"),
        "dt",
    )
    return merge_duplicates(detail_df, "consultation_id").dropna(
        subset="consultation_date"
    )


def store_cleaned(warehouse: Warehouse, consultations: DataFrame) -> DataFrame:
    """Overwrite the cleaned detail table and return the stored rows."""
    warehouse.recreate(CLEAN_CONSULTATIONS, cleaned(consultations))
    return warehouse.read(CLEAN_CONSULTATIONS)
