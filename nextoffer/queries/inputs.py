"""Intermediate tables and reporting window settings shared across queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nextoffer.operators.cleaning import clean_subscriptions
from nextoffer.operators.features import get_complete_purchases, customer_features
from nextoffer.operators.histories import build_histories
from nextoffer.operators.ranking import Ranking
from nextoffer.operators.transitions import count_transitions
from nextoffer.session import make_unique_path
from nextoffer.sources import tables
from nextoffer.sources.export_archive import unpack_archive

CUTOFF = date(2017, 1, 1)
WINDOW_MONTHS = 6
REPLAY_BATCHES = 3


def export_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived export files into a new directory and return its path."""
    return unpack_archive(
        tables.export_lines(spark, data_dir), make_unique_path(spark, "export")
    )


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the exported subscriptions."""
    return clean_subscriptions(tables.subscriptions(spark, data_dir))


def histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's purchase history."""
    return build_histories(cleaned(spark, data_dir))


def transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions across all histories."""
    return count_transitions(histories(spark, data_dir))


def build_ranking(spark: SparkSession, data_dir: str) -> Ranking:
    """Train the ranking on all histories."""
    return Ranking(transitions(spark, data_dir))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned subscriptions with a non-null customer, product and installation timestamp."""
    return get_complete_purchases(cleaned(spark, data_dir))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer feature table as of the cut-off."""
    return customer_features(purchases(spark, data_dir), CUTOFF, WINDOW_MONTHS)
