"""Exact binary classification metrics for a score against a 0/1 label."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from nextoffer.operators.ordering import with_window_measures, sum_preceding
from nextoffer.session import checkpoint

_ROWS_PER_TASK = 1_000_000
_CUTS_PER_TASK = 4
_MAX_CUTS = 16_384
_SAMPLES_PER_CUT = 16


def compute_classifier_metrics(
    scored: DataFrame, by: Sequence[str] = (), threshold: Column | float = 0.5
) -> DataFrame:
    """Compute ``cases, positives, auc, f1`` per group from the ``score`` and ``label`` columns.

    The input is read several times, so it should be stored or checkpointed.
    """
    group_cols = list(by) or ["_all"]
    histogram = build_score_histogram(
        scored.withColumn("_all", lit(0)), group_cols, threshold
    )
    return compute_histogram_metrics(histogram, group_cols).drop("_all")


def build_score_histogram(
    scored: DataFrame, by: Sequence[str], threshold: Column | float
) -> DataFrame:
    """Compute ``predicted, cases, positives`` per group and ``score``, merging runs of negatives.

    Negatives between the same two positives are outranked by the same positives, so merging them
    does not affect the metrics. Runs are found within score buckets, which requires one shuffle.
    """
    bucketed, num_partitions = _bucket_by_score(scored)
    score = col("score")
    positives = col("positives")
    bucket_keys = [*by, "_band"]

    def count_by_score(df: DataFrame) -> DataFrame:
        return df.groupBy(
            *bucket_keys, "score", (score >= threshold).alias("predicted")
        ).agg(count("*").alias("cases"), F.sum("label").alias("positives"))

    is_single_score = col("_band") % 2 != 0
    score_window = Window.partitionBy(*bucket_keys).orderBy("score")
    cumulative_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = (
        count_by_score(
            bucketed.filter(~is_single_score).repartition(num_partitions, *bucket_keys)
        )
        .withColumn("_run", F.sum(positives).over(cumulative_window))
        .groupBy(*bucket_keys, "_run", positives > 0, "predicted")
        .agg(
            F.min(score).alias("score"),
            *(F.sum(n).alias(n) for n in ("cases", "positives")),
        )
    )
    ties = count_by_score(bucketed.filter(is_single_score)).drop("_band")
    return checkpoint(runs.select(*ties.columns).union(ties))


def compute_histogram_metrics(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``cases, positives, auc, f1`` per group from a score histogram.

    The input has one row per group and ``score``, with ``predicted, cases, positives``.
    ROC AUC counts ties as half and is null unless both labels occur.
    """
    cases, positives, predicted = map(col, ["cases", "positives", "predicted"])
    negatives = cases - positives
    ranked = with_window_measures(
        histogram, by, ["score"], beaten=sum_preceding(negatives)
    )
    u_statistic = F.sum(positives * (col("beaten") + negatives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    true_positives = F.sum(when(predicted, positives).otherwise(0))
    predicted_positives = F.sum(when(predicted, cases).otherwise(0))
    return ranked.groupBy(*by).agg(
        F.sum(cases).alias("cases"),
        F.sum(positives).alias("positives"),
        try_divide(u_statistic, total_pairs).alias("auc"),
        try_divide(2 * true_positives, predicted_positives + F.sum(positives)).alias(
            "f1"
        ),
    )


def _bucket_by_score(scored: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a score-ordered bucket ID (``_band``), and a target partition count.

    Split points are quantiles of a bounded sample, which affects only partition balance. An
    odd-numbered bucket holds a single score: a split point (any very common score is one), null
    or NaN.
    """
    row_count = max(scored.count(), 1)
    shuffle_partitions = int(
        scored.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, math.ceil(row_count / _ROWS_PER_TASK))
    sample_size = min(num_partitions * _CUTS_PER_TASK, _MAX_CUTS) * _SAMPLES_PER_CUT
    sample = (
        scored.select("score")
        .dropna()
        .sample(min(sample_size / row_count, 1.0), seed=0)
        .collect()
    )
    scores = sorted(float(score) for (score,) in sample if math.isfinite(score))
    splits = [-math.inf]
    for split in scores[::_SAMPLES_PER_CUT] or [0.0]:
        if split > splits[-1]:
            splits += [split, math.nextafter(split, math.inf)]
    bucketizer = Bucketizer(
        splits=[*splits, math.inf],
        inputCol="score",
        outputCol="_band",
        handleInvalid="keep",
    )
    bucket_id = coalesce(col("_band").cast("int"), lit(-1))
    return bucketizer.transform(scored).withColumn("_band", bucket_id), num_partitions
