"""Document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses text features and the other only page metadata. Each supplies high-confidence
pseudo-labels to the other, and their calibrated predictions are combined into the final score.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    concat,
    exp,
    floor,
    inline,
    lit,
    log2,
    octet_length,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from nextoffer.llm import batches, fitting
from nextoffer.llm.tables import bounded_sample, deduplicate_by_id, sanitize_utf8
from nextoffer.session import stored

VIEWS = ("text", "metadata")
_WORD_BUCKETS = 256
_METADATA_BUCKETS = 384
_ASCII = 128
_PENALTY = {"text": 0.01, "metadata": 1.0}
_CHUNK_BYTES = 256 * 1024
_WIDTHS = {"text": _WORD_BUCKETS + _ASCII + 2, "metadata": _METADATA_BUCKETS}


class QualityScoringResult(NamedTuple):
    """Document scores and the number of pseudo-labels each view received from the other."""

    scores: DataFrame
    pseudo_labels: dict[str, int]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = ("source", "lang"),
    exchanges: int = 3,
    min_confidence: float = 0.9,
    max_labelled_rows: int = 10_000,
    pseudo_labels_per_round: int = 1_000,
) -> QualityScoringResult:
    """Compute ``doc_id, text_score, metadata_score, score`` per document, with scores in [0, 1].

    The text view uses word frequencies, character frequencies and repetition over the full text.
    The metadata view uses ``metadata_columns`` (null is its own category), page size and line
    layout. Both start from at most ``max_labelled_rows`` of ``labels`` (``doc_id, quality``), with
    a quarter held out for calibration. In each of the ``exchanges`` co-training rounds, both views
    score all unlabelled documents, and each receives up to ``pseudo_labels_per_round`` that the
    other labelled with at least ``min_confidence``.

    Null text is treated as empty. Null and conflicting labels are ignored; with no labels, every
    score is 0.5. Rows are deduplicated by ``doc_id``, and rows with a null ID are dropped. Texts
    are read once; the co-training rounds read only the materialised features.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    valid_labels = labels.groupBy("doc_id").agg(
        avg((col("quality") > 0).cast("int")).alias("label")
    )
    valid_labels = valid_labels.filter(col("label").isin(0, 1))
    features = stored(
        _extract_features(docs, metadata_columns).join(valid_labels, "doc_id", "left"),
        "quality-features",
    )

    sample = bounded_sample(
        features.dropna(subset="label"), "doc_id", max_labelled_rows
    ).toArrow()
    is_calibration = (
        batches.splitmix64(sample["doc_id"].to_numpy().view(np.uint64)) % 4 == 0
    )
    calibration_set = sample.filter(is_calibration)
    train_sets = dict.fromkeys(VIEWS, sample.filter(~is_calibration))
    weights = {
        view: _fit_view(view, train_sets[view], calibration_set) for view in VIEWS
    }

    unlabelled = features.filter(col("label").isNull()).drop("label")
    positive_rate = (sample["label"].to_numpy().sum() + 1) / (len(sample) + 2)
    quotas = {
        1.0: positive_rate * pseudo_labels_per_round,
        0.0: (1 - positive_rate) * pseudo_labels_per_round,
    }
    for round_index in range(exchanges):
        pseudo_labelled = _select_pseudo_labels(
            unlabelled, weights, min_confidence, quotas, seed=round_index
        )
        for view in VIEWS:
            is_new = ~np.isin(
                pseudo_labelled["doc_id"].to_numpy(),
                train_sets[view]["doc_id"].to_numpy(),
            )
            new_rows = pseudo_labelled.filter(
                is_new & (pseudo_labelled["pupil"].to_numpy() == view)
            )
            train_sets[view] = pa.concat_tables(
                [train_sets[view], new_rows.select(sample.column_names)],
                promote_options="default",
            )
            weights[view] = _fit_view(view, train_sets[view], calibration_set)

    scores = _predict_margins(features, weights).select(
        "doc_id",
        *(_sigmoid(col(view)).alias(f"{view}_score") for view in VIEWS),
        _sigmoid(_combined_margin(weights, calibration_set)).alias("score"),
    )
    initial_train_size = np.count_nonzero(~is_calibration)
    return QualityScoringResult(
        scores,
        {view: int(len(train_sets[view]) - initial_train_size) for view in VIEWS},
    )


def _extract_features(docs: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    def featurise_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.iter_text_chunks(record_batches, _CHUNK_BYTES):
            text_features = batches.matrix_to_binary(_text_features(chunk["text"]))
            yield pa.record_batch(
                [chunk["doc_id"], text_features, chunk["metadata"]], ["doc_id", *VIEWS]
            )

    metadata_values = array(
        *(col(name).cast("string") for name in metadata_columns)
    ).cast("array<string>")
    pages = docs.select(
        col("doc_id").cast("long"), sanitize_utf8(), metadata_values.alias("facts")
    )
    pages = deduplicate_by_id(pages, "doc_id").withColumn("lines", split("text", "\n"))
    with_metadata = pages.select(
        "doc_id", "text", _metadata_features().alias("metadata")
    )
    return with_metadata.mapInArrow(
        featurise_batches, "doc_id long, text binary, metadata array<int>"
    )


def _metadata_features() -> Column:
    num_bytes = octet_length("text")
    num_lines = size("lines")
    num_spaces = num_bytes - octet_length(replace("text", lit(" ")))
    layout_metrics = [
        log2(num_bytes + 1),
        log2(num_lines),
        2 * log2(num_bytes / num_lines + 1),
        6 * log2(num_bytes / (num_spaces + num_lines) + 1),
        8 * size(array_distinct("lines")) / num_lines,
    ]
    features = concat(
        "facts", array(*(floor(metric).cast("string") for metric in layout_metrics))
    )
    return transform(
        features, lambda value, i: pmod(F.hash(i, value), lit(_METADATA_BUCKETS))
    )


def _text_features(texts: pa.Array) -> np.ndarray:
    """Compute hashed word and character frequencies, and word and bigram repetition rates.

    Each feature is square-root transformed and quantised to one byte.
    """

    def bucket_frequencies(
        lengths: np.ndarray, buckets: np.ndarray, num_buckets: int
    ) -> np.ndarray:
        counts = np.bincount(
            batches.owners(lengths) * num_buckets + buckets,
            minlength=len(lengths) * num_buckets,
        )
        return counts.reshape(-1, num_buckets) / np.maximum(lengths, 1)[:, None]

    words = batches.split_words(texts, b" \t\n\v\f\r")
    word_counts = np.diff(words.offsets)
    hashes = batches.hash_values(words.vocabulary)[words.codes]
    row_indices = batches.owners(word_counts)
    previous_hashes = np.where(
        batches.run_start_mask(row_indices), 0, batches.splitmix64(np.roll(hashes, 1))
    )

    def repetition_rate(values: np.ndarray) -> np.ndarray:
        distinct_value_rows = (
            batches.distinct(row_indices << 40 | (values >> 24).astype(np.int64)) >> 40
        )
        return (
            word_counts - np.bincount(distinct_value_rows, minlength=len(word_counts))
        ) / np.maximum(word_counts, 1)

    text_bytes, offsets = batches.concat_text_bytes(texts)
    features = [
        bucket_frequencies(
            word_counts, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        bucket_frequencies(
            np.diff(offsets), np.minimum(text_bytes, _ASCII - 1), _ASCII
        ),
        repetition_rate(hashes),
        repetition_rate(hashes + previous_hashes),
    ]
    return np.rint(255 * np.sqrt(np.column_stack(features))).astype(np.uint8)


def _matrix(view: str, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    matrix = np.zeros((len(rows), _WIDTHS[view]), np.float32)
    if len(rows):
        values = pa.table(rows)[view].combine_chunks()
        if view == "text":
            np.divide(
                batches.binary_to_matrix(values, np.uint8), np.float32(255), out=matrix
            )
        else:
            np.put_along_axis(
                matrix, values.flatten().to_numpy().reshape(len(rows), -1), 1, axis=1
            )
    return matrix


def _margin(
    view: str, rows: pa.Table | pa.RecordBatch, weights: np.ndarray
) -> np.ndarray:
    return np.einsum("ij,j->i", _matrix(view, rows), weights[:-1]) + weights[-1]


def _can_calibrate(calibration_set: pa.Table) -> bool:
    return len(calibration_set["label"].unique()) == 2


def _fit_view(view: str, train_set: pa.Table, calibration_set: pa.Table) -> np.ndarray:
    """Fit a view's weights and, if possible, rescale them so margins are calibrated log-odds."""
    weights = fitting.fit_logistic(
        _matrix(view, train_set), train_set["label"].to_numpy(), _PENALTY[view]
    )
    if _can_calibrate(calibration_set):
        margins = _margin(view, calibration_set, weights)[:, None]
        slope, intercept = fitting.fit_calibration(
            margins, calibration_set["label"].to_numpy()
        )
        weights = np.append(slope * weights[:-1], slope * weights[-1] + intercept)
    return weights


def _combined_margin(
    weights: dict[str, np.ndarray], calibration_set: pa.Table
) -> Column:
    text_weight = 0.5
    metadata_weight = 0.5
    intercept = 0.0
    if _can_calibrate(calibration_set):
        margins = np.column_stack(
            [_margin(view, calibration_set, weights[view]) for view in VIEWS]
        )
        text_weight, metadata_weight, intercept = fitting.fit_calibration(
            margins, calibration_set["label"].to_numpy()
        )
    return (
        col("text") * float(text_weight)
        + col("metadata") * float(metadata_weight)
        + float(intercept)
    )


def _predict_margins(features: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    def score_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            margins = {view: _margin(view, batch, weights[view]) for view in VIEWS}
            yield pa.record_batch({"doc_id": batch["doc_id"], **margins})

    return features.select("doc_id", *VIEWS).mapInArrow(
        score_batches, "doc_id long, text double, metadata double"
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _select_pseudo_labels(
    unlabelled: DataFrame,
    weights: dict[str, np.ndarray],
    min_confidence: float,
    quotas: dict[float, float],
    seed: int,
) -> pa.Table:
    """Return documents with a target view (``pupil``) and the other view's confident ``label``.

    If the views disagree, the source view must be more confident than the target. Each class is
    sampled uniformly up to its quota, which preserves the class balance of the true labels.
    """

    def make_pseudo_label(source_view: str, target_view: str) -> Column:
        source_margin = col(source_view)
        target_margin = col(target_view)
        is_confident = (_sigmoid(F.abs(source_margin)) >= min_confidence) & (
            source_margin * (source_margin + target_margin) > 0
        )
        label = when(is_confident, (source_margin > 0).cast("double"))
        return struct(lit(target_view).alias("pupil"), label.alias("label"))

    pseudo_labels = inline(
        array(make_pseudo_label(*VIEWS), make_pseudo_label(*reversed(VIEWS)))
    )
    candidates = stored(
        _predict_margins(unlabelled, weights).select("doc_id", pseudo_labels).dropna(),
        "lessons",
    )
    is_selected = lit(False)
    for target_view, label, count in (
        candidates.groupBy("pupil", "label").count().collect()
    ):
        is_sampled = pmod(xxhash64("doc_id", lit(seed)), lit(count)) < quotas[label]
        is_selected |= (
            (col("pupil") == target_view) & (col("label") == label) & is_sampled
        )
    # The quotas limit how many rows are broadcast and collected to the driver.
    return (
        unlabelled.join(broadcast(candidates.filter(is_selected)), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
