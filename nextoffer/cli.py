"""Run the recommendation jobs and the named queries from the command line."""

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from nextoffer.operators.cleaning import clean_subscriptions
from nextoffer.plans import (
    modelling_tables,
    preparation,
    recommendation,
    release,
    training,
)
from nextoffer.plans.incremental import Recommendations
from nextoffer.queries import get_named_queries
from nextoffer.rules import Rules
from nextoffer.session import build_session, scale_shuffle_partitions
from nextoffer.sources.export_format import DEFAULT_FORMAT, ExportFormat
from nextoffer.sources.matrices import MatrixFormat, Releases, load_matrix
from nextoffer.sources.storage import get_size_bytes
from nextoffer.streaming.exports import ExportLoader
from nextoffer.streaming.updates import start_rescoring_stream


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load delimited export files into a typed table, setting bad lines aside."""
    preparation.ingest_export(spark, args.export_folder, args.output, args.layout)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model of ranked next products on a Parquet export."""
    training.train(
        spark.read.parquet(args.export), args.output, args.levels, args.rules
    )


def train_matrix(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the wide matrix that scoring loads."""
    training.train_wide_matrix(spark.read.parquet(args.export), args.output, args.rules)


def recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score export files with a wide matrix, or a release folder's, and write the dated CSV."""
    paths = (args.export_folder, args.matrix, args.output)
    recommendation.recommend_from_files(
        spark, *paths, args.rules, args.layout, args.matrix_layout
    )


def promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain the matrix, test it against stored ones on later updates, and publish the best."""
    paths = (args.export, args.updates, dict(args.stored), args.releases)
    release.promote_best_matrix(spark, *paths, args.rules, args.matrix_layout).show()


def make_current(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make a saved version, such as an earlier one, the current matrix of a release folder."""
    Releases(spark, args.releases).make_current(args.version)


def booking_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count each customer's purchases per product in the months from a cut-off date."""
    cleaned = clean_subscriptions(spark.read.parquet(args.export), args.rules)
    modelling_tables.store_booking_counts(
        cleaned, args.output, args.cutoff, args.months
    )


def train_and_recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on a Parquet export, score it and write the dated CSV; resumes after a stop."""
    recommendation.train_and_recommend(spark, args.export, args.output, args.rules)


def watch_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load export files as they arrive, each exactly once."""
    loader = ExportLoader(spark, args.output, args.rules, args.layout)
    loader.start(args.export_folder, interval=args.every).awaitTermination()


def watch_updates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep recommendations current from Parquet files of updates that arrive in a folder."""
    export = spark.read.parquet(args.export)
    schema = export.withColumnRenamed("source_order", "update_id").schema
    updates = spark.readStream.schema(schema).parquet(args.update_folder)
    matrix = load_matrix(spark, args.matrix, args.matrix_layout)
    published = Recommendations(matrix, args.output, args.rules)
    start_rescoring_stream(published, export, updates, args.every).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a data folder; show its first rows, or store all of them."""
    result = get_named_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """A sub-command for each job."""
    parser = argparse.ArgumentParser(prog="nextoffer", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--settings", help="a TOML file of business rules and file formats"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *paths: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job, main_input=paths[0])
        for path in paths:
            options.add_argument(path)
        return options

    command(ingest, "export_folder", "output")
    command(train, "export", "output").add_argument("--levels", type=int, nargs="+")
    command(train_matrix, "export", "output")
    command(recommend, "export_folder", "matrix", "output")
    command(train_and_recommend, "export", "output")
    command(promote, "export", "updates", "releases").add_argument(
        "--stored", nargs=2, action="append", default=[], metavar=("NAME", "MATRIX")
    )
    command(make_current, "releases", "version")
    bookings = command(booking_counts, "export", "output")
    bookings.add_argument("--cutoff", type=date.fromisoformat, required=True)
    bookings.add_argument("--months", type=int, default=6)
    for stream in (
        command(watch_exports, "export_folder", "output"),
        command(watch_updates, "export", "update_folder", "matrix", "output"),
    ):
        stream.add_argument(
            "--every", help="keep running, with a batch every e.g. '5 minutes'"
        )
    named = command(query, "data_dir")
    named.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="%(choices)s"
    )
    named.add_argument(
        "--output", help="a new folder to store the result in, as Parquet"
    )
    return parser


def read_settings(path: str | None) -> tuple[Rules, ExportFormat, MatrixFormat]:
    """A TOML file's ``[rules]``, ``[format]`` and ``[matrix]``; the rest keeps its defaults."""
    settings = tomllib.loads(Path(path).read_text("utf-8")) if path else {}
    layout = {"columns": DEFAULT_FORMAT.names} | settings.get("format", {})
    return (
        Rules(**settings.get("rules", {})),
        ExportFormat.with_columns(**layout),
        MatrixFormat(**settings.get("matrix", {})),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job. Its reports go to the log."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.settings and args.job is query:
        parser.error("named queries always use the default settings")
    args.rules, args.layout, args.matrix_layout = read_settings(args.settings)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("nextoffer").setLevel(logging.INFO)
    spark = build_session(args.master)
    scale_shuffle_partitions(
        spark, get_size_bytes(spark, getattr(args, args.main_input))
    )
    args.job(spark, args)
