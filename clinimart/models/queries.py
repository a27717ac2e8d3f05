"""Predefined estimation and prediction queries over the tables in a data directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clinimart.defaults import SNAPSHOT_DT
from clinimart.marts.snapshot import Snapshot, aggregate_feed_volume
from clinimart.models.forecast import forecast_daily_volume, evaluate_forecast
from clinimart.models.reach import patient_reach
from clinimart.models.triage import CategoryModel, compute_accuracy
from clinimart.session import checkpointed, allocate_scratch_folder, staged
from clinimart.sources.folder import load_table

logger = logging.getLogger(__name__)


def approx_patient_reach(
    spark: SparkSession, data_dir: str, dt: str = SNAPSHOT_DT
) -> DataFrame:
    """Estimate distinct patient counts per hospital, per city and overall."""
    return patient_reach(Snapshot.load(spark, data_dir, dt))


def forecast_daily_consultations(
    spark: SparkSession, data_dir: str, start_date: date = date(2026, 3, 17)
) -> DataFrame:
    """Return a four-week daily volume forecast with actuals, and log the mean absolute errors."""
    trend = aggregate_feed_volume(
        load_table(spark, data_dir, "consultations"), "consultation_date"
    )
    forecast = checkpointed(forecast_daily_volume(trend, start_date))
    errors = evaluate_forecast(forecast).first()
    logger.info("mean absolute error: model %.2f, baseline %.2f", *errors)
    return forecast


def classify_disease_category(
    spark: SparkSession, data_dir: str, train_before: str = "20260101"
) -> DataFrame:
    """Train on labelled rows loaded before ``train_before``, save the model, and score the rest."""
    consultations = load_table(spark, data_dir, "consultations")
    in_training_period = col("dt") < train_before
    model_path = allocate_scratch_folder(spark, "category_model")
    model = CategoryModel.train(consultations.filter(in_training_period), model_path)
    is_unlabelled = col("disease_category").isNull() | (col("disease_category") == "")
    predictions = staged(
        model.suggest(consultations.filter(~in_training_period | is_unlabelled))
    )
    logger.info(
        "model saved to %s; held-out accuracy %s",
        model_path,
        compute_accuracy(predictions),
    )
    return predictions
