import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nextoffer.llm import queries
from nextoffer.llm.quality import score_quality
from tests.llm.support import documents, generate_random_words, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, compute_roc_auc

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = (
        queries.document_quality(spark, data_dir)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert len(scored) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    held_out = scored[scored.held_out].dropna()
    assert (held_out.kept == held_out.quality).mean() >= max(
        0.93, held_out.quality.mean() + 0.05
    )
    assert compute_roc_auc(held_out.score, held_out.quality) >= 0.85
    assert held_out.score.mean() == pytest.approx(held_out.quality.mean(), abs=0.02)


def test_co_training_generalizes_beyond_labelled_data(spark):
    # Labelled documents cover two sources and two alphabets. Pseudo-labels propagate through those
    # alphabets to two new sources, and then through those sources to two new alphabets.
    rng, rows = random.Random(4), []
    for step, (source, letters) in enumerate(
        [(0, "abcd"), (1, "abcd"), (1, "efgh"), (2, "efgh")]
    ):
        for i in range(200):
            label = i % 2
            words = generate_random_words(rng, 30, letters[2 * label :][:2])
            source_name = f"{source}-{label}" if source < 2 else None
            rows.append((step * 1000 + i, " ".join(words), source_name))
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, source string")
    )
    labels_df = create_df(spark, [(i, i % 2) for i in range(200)], LABEL_SCHEMA)

    def compute_accuracy(result):
        is_correct = (col("text_score") > 0.8) == (col("doc_id") % 2 == 1)
        is_confident = F.abs(col("text_score") - 0.5) > 0.3
        eval_df = result.scores.where("doc_id >= 3000")
        return eval_df.where(is_correct & is_confident).count() / eval_df.count()

    baseline, co_trained = (
        score_quality(docs_df, labels_df, ["source"], exchanges=n) for n in (0, 3)
    )
    assert baseline.pseudo_labels == {"text": 0, "metadata": 0}
    assert min(co_trained.pseudo_labels.values()) >= 200
    assert compute_accuracy(baseline) < 0.6 and compute_accuracy(co_trained) > 0.95


def test_edge_case_rows_score_one_half_without_valid_labels(spark):
    docs_df = documents(
        spark, [None, "", "long text\n" * 200_000, (3, "a"), (3, "a"), (None, "b")]
    )
    labels_df = create_df(
        spark, [(0, None), (1, 0), (1, 1), (None, 1), (99, 1)], LABEL_SCHEMA
    )
    scores_df = score_quality(
        docs_df, with_conflicting_columns(labels_df), exchanges=1
    ).scores
    assert_rows_equal(scores_df, [(doc_id, 0.5, 0.5, 0.5) for doc_id in range(4)])


def test_handles_single_class_labels_and_empty_input(spark):
    labels_df = create_df(spark, [(doc_id, 1) for doc_id in range(8)], LABEL_SCHEMA)
    scores = score_quality(
        documents(spark, ["a b"] * 9), labels_df, exchanges=1
    ).scores.collect()
    assert len(scores) == 9 and all(0.5 < row.score <= 1 for row in scores)
    assert (
        score_quality(documents(spark, []), labels_df, exchanges=1).scores.collect()
        == []
    )
