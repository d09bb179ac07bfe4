"""Readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of part files."""
    return f"{data_dir}/{name}.parquet"


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the billing export: one row per record, in ``source_order``."""
    return spark.read.parquet(table_path(data_dir, "subscriptions"))


def subscription_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read post-export full-record updates, in ``update_id`` order; some are late or duplicated."""
    return spark.read.parquet(table_path(data_dir, "subscription_updates"))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export file archive: ``file_name``, ``line_no`` and ``raw_line`` bytes."""
    return spark.read.parquet(table_path(data_dir, "export_lines"))


def stored_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current wide-format recommendation matrix."""
    return spark.read.parquet(table_path(data_dir, "stored_matrix"))


def prior_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the previous version of the recommendation matrix."""
    return spark.read.parquet(table_path(data_dir, "prior_matrix"))
