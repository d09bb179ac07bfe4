"""Commands for the corpus jobs that are not stages of the pipeline: ``python -m nextoffer.llm``.

Inputs are Parquet tables unless stated otherwise, and every output is a new folder.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from nextoffer.llm import embeddings, quality, secret_scan, url_filter, warc
from nextoffer.session import build_session, scale_shuffle_partitions
from nextoffer.sources.storage import get_size_bytes


def convert_archives(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of WARC files into archives of metadata records and plain-text records."""
    records = warc.read_archives(spark, args.input, args.skip_damage)
    warc.write_archives(warc.build_derivatives(records), args.output)


def judge_urls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Allow or block each page by its URL."""
    schema = "host string, path string, verdict string"
    rules = spark.read.csv(
        args.rules, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
    verdicts = url_filter.judge_urls(
        spark.read.parquet(args.input), rules, args.default
    )
    verdicts.write.parquet(args.output)


def score_quality(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the quality of all documents, learning from the labels of a few."""
    docs = spark.read.parquet(args.input)
    labels = spark.read.parquet(args.labels)
    quality.score_quality(docs, labels).scores.write.parquet(args.output)


def redact_secrets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy documents with a placeholder for each password, key or random token."""
    redacted = secret_scan.redact_secrets(
        spark.read.parquet(args.input), args.false_discovery_rate
    )
    redacted.write.parquet(args.output)


def group_embeddings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Group vectors that point almost the same way, and mark one of each group to keep."""
    groups = embeddings.find_near_duplicate_vectors(
        spark.read.parquet(args.input), args.cosine
    )
    groups.write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command named in ``argv``."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    scale_shuffle_partitions(spark, get_size_bytes(spark, args.input))
    args.job(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m nextoffer.llm")
    commands = parser.add_subparsers(required=True)

    def command(
        job: Callable, reads: str, **more_inputs: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        for name, meaning in {
            "input": reads,
            **more_inputs,
            "output": "a new folder",
        }.items():
            sub.add_argument(name, help=meaning)
        sub.set_defaults(job=job)
        return sub

    archives = command(convert_archives, "a folder of plain or gzipped WARC files")
    archives.add_argument(
        "--skip-damage", action="store_true", help="go on after a damaged file"
    )
    urls = command(
        judge_urls, "page_id, url", rules="CSV with the header host,path,verdict"
    )
    verdicts = (url_filter.ALLOW, url_filter.BLOCK)
    urls.add_argument("--default", choices=verdicts, default=url_filter.ALLOW)
    command(
        score_quality, "doc_id, text, lang, source", labels="doc_id, quality (0 or 1)"
    )
    secrets = command(redact_secrets, "doc_id, text and any other columns")
    secrets.add_argument("--false-discovery-rate", type=float, default=0.05)
    vectors = command(group_embeddings, "vec_id, embedding")
    vectors.add_argument("--cosine", type=float, default=0.95)
    return parser
