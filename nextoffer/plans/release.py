"""Release job: retrain the matrix, evaluate it against stored matrices and promote the best."""

import hashlib
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from nextoffer.operators.cleaning import clean_subscriptions
from nextoffer.operators.evaluation import (
    get_first_new_purchases,
    matrix_accuracy,
    get_new_purchases,
)
from nextoffer.operators.histories import build_histories
from nextoffer.plans.training import select_serving_rows, build_wide_ranking
from nextoffer.rules import DEFAULT_RULES, Rules
from nextoffer.session import checkpoint
from nextoffer.sources.matrices import (
    DEFAULT_MATRIX_FORMAT,
    MatrixFormat,
    Releases,
    load_matrix,
    resolve_matrix_path,
)
from nextoffer.sources.storage import compute_fingerprint, is_write_complete

TRAINED_VERSION = "trained"


def promote_best_matrix(
    spark: SparkSession,
    export_path: str,
    updates_path: str,
    stored_paths: Mapping[str, str],
    folder: str,
    rules: Rules = DEFAULT_RULES,
    layout: MatrixFormat = DEFAULT_MATRIX_FORMAT,
) -> DataFrame:
    """Promote the matrix with the most top-3 hits on later purchases to the current release.

    A matrix trained on the export is compared with those in ``stored_paths`` on each customer's
    first new purchase in the updates. Ties go to the first stored matrix, which is assumed to be
    in production, then to the trained one. Returns the metrics for each ``version``.

    The run ID is a hash of the input file fingerprints and configuration. Matrices are saved as
    ``<run_id>/<name>`` versions in ``Releases``, and metrics as ``figures/<run_id>``.
    An interrupted run resumes. A completed run is skipped, so it does not undo a later rollback.
    """
    if TRAINED_VERSION in stored_paths:
        raise ValueError(f"the name {TRAINED_VERSION!r} is kept for the new matrix")
    releases = Releases(spark, folder)
    stored_paths = {
        name: resolve_matrix_path(spark, path) for name, path in stored_paths.items()
    }
    paths = [export_path, updates_path, *stored_paths.values()]
    inputs = (
        [compute_fingerprint(spark, path) for path in paths],
        list(stored_paths),
        rules,
        layout,
    )
    run_id = hashlib.sha256(repr(inputs).encode()).hexdigest()[:12]
    metrics_table = f"figures/{run_id}"

    def get_or_create_version(
        name: str, build_matrix: Callable[[], DataFrame]
    ) -> DataFrame:
        path = releases.path(f"{run_id}/{name}")
        if not is_write_complete(spark, path):
            releases.output.write(f"versions/{run_id}/{name}", build_matrix())
        return spark.read.parquet(path)

    def evaluate_candidates() -> None:
        export = spark.read.parquet(export_path)
        histories = checkpoint(
            build_histories(clean_subscriptions(export, rules), rules)
        )
        holdout = get_first_new_purchases(
            get_new_purchases(spark.read.parquet(updates_path), export, rules)
        )
        cases = histories.join(holdout, "customer_id").groupBy("history_key", "item")
        cases = checkpoint(cases.agg(count("*").alias("cases")))

        candidates = [
            (name, partial(load_matrix, spark, p, layout))
            for name, p in stored_paths.items()
        ]
        candidates.insert(
            1,
            (
                TRAINED_VERSION,
                lambda: select_serving_rows(build_wide_ranking(histories, rules)),
            ),
        )
        results = [
            (
                name,
                *matrix_accuracy(
                    cases, get_or_create_version(name, build_matrix)
                ).first(),
            )
            for name, build_matrix in candidates
        ]
        releases.output.write(metrics_table, _flag_promoted_version(spark, results))

    if not is_write_complete(spark, releases.output.path(metrics_table)):
        evaluate_candidates()
    metrics = spark.read.parquet(releases.output.path(metrics_table))
    if not any(version.startswith(f"{run_id}/") for version in releases.history()):
        releases.make_current(f"{run_id}/{metrics.filter('promoted').first().version}")
    return metrics


def _flag_promoted_version(spark: SparkSession, results: list[tuple]) -> DataFrame:
    schema = (
        "version string, cases long, covered long, hits_1 long, hits_3 long, mrr double"
    )
    top_three_hits = {version: hits_3 for version, _, _, _, hits_3, _ in results}
    best_version = max(top_three_hits, key=top_three_hits.get)
    metrics = spark.createDataFrame(results, schema).coalesce(1)
    return metrics.withColumn("promoted", col("version") == best_version)
