"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from nextoffer.llm.batches import (
    concat_text_bytes,
    sizes_to_offsets,
    run_start_mask,
    iter_text_chunks,
)
from nextoffer.llm.tables import select_id_and_text, sanitize_utf8

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# Maximum cells in the broadcast matrix (32 MiB); more languages means fewer buckets per language.
MODEL_CELLS = 2**23
_MAX_BUCKET_BITS = 18
_MIN_BUCKET_BITS = 7
# Small enough to fit in the CPU cache and to pack a row index and a bucket into 32 bits.
_CHUNK_BYTES = 128 * 1024
_HASH_FACTOR = np.uint32(0x9E3779B1)
_NO_NGRAM = np.uint32(2**32 - 1)
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and n-gram bucket log-likelihoods for each of the sorted ``languages``."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_model(train_df: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train on the n-gram counts of each full ``text`` by ``lang``, skipping nulls in either.

    Counts are pre-aggregated per task, so the shuffle and result are bounded by the model size.
    Rows are not deduplicated. Returns an empty model if there are no usable rows.
    """
    train_df = train_df.select(sanitize_utf8("lang"), "text").dropna()
    max_languages = MODEL_CELLS >> _MIN_BUCKET_BITS
    doc_counts = dict(sorted(train_df.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} values, so it does not name languages"
        )
    if not doc_counts:
        return LanguageModel([], np.zeros(0), np.zeros((0, 1), np.float32))

    languages = list(doc_counts)
    bits = min(_MAX_BUCKET_BITS, (MODEL_CELLS // len(languages)).bit_length() - 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) << bits, np.int64)
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            lang_indices = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
            offsets, buckets, counts = _ngram_counts(chunk["text"], bits)
            np.add.at(
                totals,
                np.repeat(lang_indices << bits, np.diff(offsets)) + buckets,
                counts,
            )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "n": totals[cells]})

    cell_counts = (
        train_df.select("lang", sanitize_utf8())
        .mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << bits))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    # Ignore buckets unseen in training; smoothing them would favour languages with less data.
    seen = counts.any(axis=0)
    totals = counts.sum(axis=1, keepdims=True) + smoothing * seen.sum()
    log_likelihoods = (np.log((counts + smoothing) / totals) * seen).astype(np.float32)
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    return LanguageModel(languages, np.log(priors), log_likelihoods)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text only, returning ``doc_id, lang_pred, score``.

    ``score`` is the posterior probability; ties go to the first language in sort order. Null texts
    and texts without letters get ``und`` and 0, as do all texts if the model is empty.
    Duplicate rows are preserved, texts are never truncated, and other columns are ignored.
    Empty input gives an empty result.
    """
    texts = select_id_and_text(docs)
    return texts.select("doc_id", _predict_language(texts, model).alias("best")).select(
        "doc_id", "best.lang_pred", "best.score"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language is identified with at least ``min_score``, unchanged.

    An empty model cannot score texts, so it only drops those without any letters.
    """
    if not model.languages:
        return docs.filter(sanitize_utf8().rlike(_LETTER))
    return docs.filter(
        _predict_language(docs, model)["score"] >= max(min_score, np.finfo(float).tiny)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    matrix_bc = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors

    @arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if len(rows) and len(log_priors):
            chunks = iter_text_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
            probs = np.vstack(
                [_posteriors(c["text"], log_priors, matrix_bc.value) for c in chunks]
            )
            label_ids[rows], scores[rows] = probs[rows].argmax(axis=1), probs[rows].max(
                axis=1
            )
        fields = [pa.array(labels).take(label_ids), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return predict_batch(sanitize_utf8())


def _posteriors(
    texts: pa.Array, log_priors: np.ndarray, log_likelihoods: np.ndarray
) -> np.ndarray:
    offsets, buckets, counts = _ngram_counts(
        texts, log_likelihoods.shape[1].bit_length() - 1
    )
    counts = counts.astype(float)
    log_scores = [
        np.add.reduceat(row[buckets] * counts, offsets[:-1]) for row in log_likelihoods
    ]
    # Each character is counted once per n-gram length, so rescale to avoid overconfidence.
    log_joint = np.column_stack(log_scores) / MAX_NGRAM_LENGTH + log_priors
    unnormalized = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
    return unnormalized / unnormalized.sum(axis=1, keepdims=True)


def _ngram_counts(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text-by-bucket count matrix in CSR form: row offsets, buckets and counts.

    Texts are lowercased and padded with a space at each end, so no row is empty.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padded = pc.binary_join_element_wise(" ", lowercased, " ", "")
    lengths = pc.utf8_length(padded).to_numpy()
    concatenated = concat_text_bytes(padded)[0].tobytes().decode()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)

    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << bits
    key_prefixes = np.repeat(row_keys[:-1], lengths)
    text_ends = sizes_to_offsets(lengths)[1:]
    keys = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.uint32)
    hashes = np.ones(len(code_points), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(code_points, -offset)
        ) * _HASH_FACTOR
        np.bitwise_or(key_prefixes, hashes >> (32 - bits), out=keys[offset])
        # Mask positions where a longer n-gram would cross into the next text.
        key_prefixes[text_ends - np.minimum(offset + 1, lengths)] = _NO_NGRAM

    keys = keys.ravel()
    keys.sort()
    keys = keys[: np.searchsorted(keys, _NO_NGRAM)]
    run_starts = np.flatnonzero(run_start_mask(keys))
    unique_keys = keys[run_starts]
    buckets = (unique_keys & ((1 << bits) - 1)).astype(np.intp)
    return (
        np.searchsorted(unique_keys, row_keys),
        buckets,
        np.diff(run_starts, append=len(keys)),
    )
