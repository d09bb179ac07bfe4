"""Data ingestion and preparation jobs. Each returns its main output table as written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, count, count_if

from nextoffer.operators.cleaning import clean_subscriptions, unreadable_prices
from nextoffer.operators.histories import as_of, build_histories, wide_histories
from nextoffer.operators.timeline import subscription_timeline
from nextoffer.rules import DEFAULT_RULES, Rules
from nextoffer.sources.export_files import Export, read_export
from nextoffer.sources.export_format import (
    DEFAULT_FORMAT,
    REJECTED_SHAPES,
    ExportFormat,
)
from nextoffer.sources.storage import OutputFolder, hidden_files, observed

CLEAN_COLUMNS = (
    "source_order",
    "subscription_id",
    "customer_id",
    "item",
    "price",
    "billing_period",
    "installed_at",
)


def ingest_export(
    spark: SparkSession,
    export_folder: str,
    folder: str,
    layout: ExportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Load export files into ``records``, quarantine malformed lines and count unparseable values."""
    output = OutputFolder(spark, folder)
    export = read_export(spark, export_folder, layout)
    store_load_problems(export, output)

    parse_error_counts = [
        count_if(array_contains("unreadable", name)) for name in layout.names
    ]
    records, observation = observed(
        export.numbered_records(), unreadable=array(*parse_error_counts)
    )
    records = output.write("records", records)
    output.report(
        "unreadable_values", dict(zip(layout.names, observation.get["unreadable"]))
    )
    return records.drop("unreadable")


def store_load_problems(export: Export, output: OutputFolder) -> None:
    """Record rejected, skipped and suspect input so that no data is dropped silently.

    Writes the ``rejected_lines`` and ``header_differences`` tables, a row count report for each,
    and the ``hidden_files`` report.
    """
    counts_by_reason = {
        reason: count_if(col("reason") == reason) for reason in REJECTED_SHAPES
    }
    problem_tables = {
        "rejected_lines": observed(export.rejected(), **counts_by_reason),
        "header_differences": observed(export.header_differences(), files=count("*")),
    }
    for name, (df, observation) in problem_tables.items():
        output.publish(name, df.write.parquet)
        output.report(name, observation.get)
    output.report(
        "hidden_files", {"not_loaded": hidden_files(output.spark, export.folder)}
    )


def store_clean(
    records: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write ``clean_subscriptions`` and save records with unparseable prices to ``unreadable_prices``."""
    output = OutputFolder(records.sparkSession, folder)
    output.write("unreadable_prices", unreadable_prices(records))
    cleaned = clean_subscriptions(records, rules)
    return output.write("clean_subscriptions", cleaned.select(*CLEAN_COLUMNS))


def store_histories(
    cleaned: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write ``histories`` and record their latest timestamp in ``as_of.json``."""
    output = OutputFolder(cleaned.sparkSession, folder)
    histories = output.write("histories", build_histories(cleaned, rules))
    output.report("as_of", as_of(histories).first().asDict())
    return histories


def store_wide_histories(
    histories: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write ``wide_histories``, sorted by ``row_no`` across part files in filename order."""
    output = OutputFolder(histories.sparkSession, folder)
    return output.write("wide_histories", wide_histories(histories, rules))


def store_timeline(
    updates: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write each subscription's validity intervals to ``timeline``."""
    output = OutputFolder(updates.sparkSession, folder)
    return output.write("timeline", subscription_timeline(updates, rules))
