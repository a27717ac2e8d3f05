"""Commands that train and apply the patient complaint classifier."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from clinimart.cli.common import Commands, add_command
from clinimart.models.triage import CategoryModel
from clinimart.sources.addresses import open_source


def add_commands(commands: Commands) -> None:
    for handler in (train_categories, suggest_categories):
        parser = add_command(commands, handler, "--source", "--model")
        parser.add_argument(
            "--where", help="a SQL condition for the consultations to use"
        )


def train_categories(spark: SparkSession, args: Namespace) -> None:
    """Train a disease category classifier on labelled complaints and save it to a new path."""
    CategoryModel.train(_load_consultations(spark, args), args.model)


def suggest_categories(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict a disease category for each complaint using a saved model."""
    return CategoryModel.load(spark, args.model).suggest(
        _load_consultations(spark, args)
    )


def _load_consultations(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_source(spark, args.source).scan("consultations", condition=args.where)
