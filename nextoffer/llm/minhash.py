"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

Documents that match on a band of their MinHash signatures are candidates. An odd sketch
(Mitzenmacher, Pagh and Pham, 2014) compresses a signature into a parity bitmap, so the Hamming
distance between two sketches estimates how many samples differ. This clusters candidates without
reading their text. Only cluster members are joined to their texts for exact shingle comparison.

Pages that share a template produce oversized LSH buckets without being duplicates. They are
regrouped by rarest shingles, using the exact prefix and positional filters of Xiao et al. (2008).
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    octet_length,
    row_number,
    sha2,
    unhex,
)

from nextoffer.llm.batches import (
    TokenizedTexts,
    binary_to_matrix,
    matrix_to_binary,
    distinct,
    hash_values,
    list_array,
    sizes_to_offsets,
    chunk_ranges,
    concat_ranges,
    run_start_mask,
    splitmix64,
    split_words,
    iter_text_chunks,
    word_windows,
)
from nextoffer.llm.tables import (
    select_id_and_text,
    deduplicate_by_id,
    exclude_documents,
)
from nextoffer.llm.tiles import find_components_within_groups
from nextoffer.operators.joins import lookup_join
from nextoffer.session import stored

SAMPLES = 256
SKETCH_BITS = 512
# LSH false negative rate for a pair exactly at the threshold. It drops sharply above that.
BAND_MISS_CHANCE = 1e-5
_SKETCH_DEVIATIONS = 5
_WHITE_SPACE = b" \t\n\v\f\r"
_CHUNK_BYTES = 256 * 1024
_BLOCK_SKETCHES = 2048
_BLOCK_TEXTS, _BLOCK_BYTES = 512, 2 * 2**20
_PROBED_SHINGLES = 2**20
_MULTIPLIERS = (splitmix64(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)
_SHINGLE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SKETCHED = "doc_id long, digest binary, bytes int, n_shingles long, bands array<long>, sketch binary"


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id, n_shingles, component_id, kept`` per document.

    Each document is a set of shingles of ``shingle_words`` words, split on ASCII whitespace with
    A-Z lowercased; shorter documents form one shingle. Two documents match if their Jaccard
    similarity is at least ``percent`` percent. ``component_id`` is the smallest id in the
    connected component, and that document is marked ``kept``. There are no false positives; a
    pair exactly at the threshold is missed about once in 100,000 times.

    Null texts and texts without words never match. Rows are deduplicated by ``doc_id``, and rows
    with a null id are dropped.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    texts = deduplicate_by_id(select_id_and_text(docs), "doc_id")
    sketches = _mark_exact_duplicates(
        stored(_compute_sketches(texts, shingle_words, percent / 100), "sketches")
    )
    unique_docs = sketches.filter("doc_id = original AND n_shingles > 0")
    unique_docs = unique_docs.withColumnRenamed("doc_id", "id")
    regroup = partial(
        _group_by_prefix_shingles,
        texts=texts,
        shingle_words=shingle_words,
        percent=percent,
    )

    candidate_clusters = find_components_within_groups(
        unique_docs.select(
            explode("bands").alias("group"), "id", lit(1).alias("weight")
        ),
        lambda placed: placed.join(unique_docs.select("id", "sketch"), "id"),
        partial(_make_sketch_matcher, most_bits=max_hamming_distance(percent / 100)),
        _BLOCK_SKETCHES,
        regroup,
    )
    components = find_components_within_groups(
        _candidate_group_members(candidate_clusters, unique_docs),
        partial(_join_texts, texts=texts),
        partial(_make_jaccard_matcher, shingle_words=shingle_words, percent=percent),
        _BLOCK_BYTES,
        regroup,
    )
    keyed_docs = sketches.select("doc_id", "n_shingles", col("original").alias("high"))
    component_id = coalesce("low", "high")
    return lookup_join(
        keyed_docs, components, ["high"], "left", facts_stored=True
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (col("doc_id") == component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one unchanged row per near-duplicate cluster: the document with the smallest id."""
    docs = deduplicate_by_id(docs, "doc_id")
    return exclude_documents(
        docs, near_duplicates(docs, shingle_words, percent).filter("NOT kept")
    )


def band_width(similarity: float) -> int:
    """Return the most samples per band that meet ``BAND_MISS_CHANCE`` at this similarity, or 1."""
    miss_rates = {
        r: (1 - similarity**r) ** (SAMPLES // r) for r in range(1, SAMPLES + 1)
    }
    return max(
        (width for width, rate in miss_rates.items() if rate <= BAND_MISS_CHANCE),
        default=1,
    )


def max_hamming_distance(similarity: float) -> int:
    """Return the largest Hamming distance between sketches that is plausible at this similarity.

    Each mismatched sample flips two random bits. The margin covers the variance from both
    sampling and flips that cancel out.
    """
    flips = 2 * SAMPLES * (1 - similarity)
    decay = math.exp(-2 * flips / SKETCH_BITS)
    collision_var = SKETCH_BITS / 4 * (1 - decay**2) - flips * decay**2
    sampling_var = decay**2 * 2 * flips * similarity
    mean_distance = SKETCH_BITS / 2 * (1 - decay)
    return math.ceil(
        mean_distance + _SKETCH_DEVIATIONS * math.sqrt(collision_var + sampling_var)
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    width = band_width(similarity)
    num_bands = SAMPLES // width

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            words = split_words(chunk["text"], _WHITE_SPACE)
            signatures = _minhash_samples(words, shingle_words)
            keys = (
                signatures[:, : num_bands * width]
                .reshape(-1, width)
                .sum(axis=1)
                .view(np.int64)
            )
            sketches = {
                "n_shingles": _ShingleSets(words, shingle_words).sizes,
                "bands": list_array(np.arange(len(chunk) + 1) * num_bands, keys),
                "sketch": matrix_to_binary(_odd_sketches(signatures)),
            }
            yield pa.record_batch(
                {n: chunk[n] for n in ("doc_id", "digest", "bytes")} | sketches
            )

    metadata_cols = {"digest": unhex(sha2("text", 256)), "bytes": octet_length("text")}
    return texts.withColumns(metadata_cols).mapInArrow(sketch_batches, _SKETCHED)


def _shingle_hashes(
    words: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of every shingle, including duplicates."""
    rows, starts, lengths = word_windows(words, shingle_words)
    word_hashes = hash_values(words.vocabulary)[words.codes]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        word_hash = word_hashes.take(starts + offset, mode="clip") * (offset < lengths)
        hashes = hashes * _SHINGLE_FACTOR + word_hash
    return rows, splitmix64(hashes)


def _minhash_samples(words: TokenizedTexts, shingle_words: int) -> np.ndarray:
    """Compute each text's MinHash signature, hashing each minimum with its permutation index."""
    rows, hashes = _shingle_hashes(words, shingle_words)
    hashes = hashes.astype(np.uint32)
    starts = np.flatnonzero(run_start_mask(rows))
    min_hashes = np.zeros((len(words.offsets) - 1, SAMPLES), np.uint64)
    minima = [
        np.minimum.reduceat(hashes * multiplier, starts) for multiplier in _MULTIPLIERS
    ]
    min_hashes[rows[starts]] = np.column_stack(minima)
    return splitmix64(min_hashes | np.arange(SAMPLES, dtype=np.uint64) << 32)


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    bits = (samples % SKETCH_BITS).astype(np.int64) + np.arange(len(samples))[
        :, None
    ] * SKETCH_BITS
    parity = np.bincount(bits.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(parity.astype(bool).reshape(len(samples), SKETCH_BITS), axis=1)


def _mark_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id with identical text. Only originals are compared."""
    by_digest = sketches.filter(col("n_shingles") > 0).groupBy("digest")
    duplicates = by_digest.agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    duplicates = stored(
        duplicates.filter(col("copies") > 1).drop("copies"), "repeated-texts"
    )
    marked = lookup_join(sketches, duplicates, ["digest"], "left", facts_stored=True)
    marked = marked.withColumn("original", coalesce("first", "doc_id"))
    return stored(marked.drop("digest", "first"), "originals")


def _candidate_group_members(clusters: DataFrame, unique_docs: DataFrame) -> DataFrame:
    members = clusters.select("low", "high").union(
        clusters.select("low", "low").distinct()
    )
    weight = (col("bytes").cast("long") + _BLOCK_BYTES // _BLOCK_TEXTS).alias("weight")
    return stored(
        members.toDF("group", "id").join(unique_docs.select("id", weight), "id"),
        "families",
    )


def _join_texts(placed: DataFrame, texts: DataFrame) -> DataFrame:
    texts_by_id = texts.withColumnRenamed("doc_id", "id")
    return lookup_join(texts_by_id, stored(placed, "placed"), ["id"], facts_stored=True)


def _group_by_prefix_shingles(
    members: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Group members by prefix shingle: any that could be the rarest one shared with a duplicate.

    ``left`` counts a text's shingles from that one onward, ordered from rarest to most frequent.
    It is an upper bound on the pair's overlap, which also bounds the size of the other text.
    """

    @arrow_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        hash_arrays = []
        for chunk in iter_text_chunks([pa.record_batch({"text": batch})], _CHUNK_BYTES):
            rows, hashes = _shingle_hashes(
                split_words(chunk["text"], _WHITE_SPACE), shingle_words
            )
            offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
            hash_arrays.append(list_array(offsets, hashes.view(np.int64)))
        return pa.concat_arrays(hash_arrays)

    sets = _join_texts(members, texts).withColumn(
        "set", array_distinct(hash_shingles("text"))
    )
    sets = stored(
        sets.drop("text").withColumn("size", F.size("set").cast("long")), "shingles"
    )
    shingles = sets.select(*members.columns, "size", explode("set").alias("group"))
    doc_freqs = stored(
        shingles.groupBy("group").count().filter("count > 1"), "shared-shingles"
    )

    size, max_overlap = col("size"), col("left")
    frequency_window = Window.partitionBy("id").orderBy(desc("count"), desc("group"))
    prefix_shingles = stored(
        lookup_join(shingles, doc_freqs, ["group"], facts_stored=True)
        .withColumn("left", row_number().over(frequency_window).cast("long"))
        .filter(100 * max_overlap >= percent * size)
        .withColumn(
            "largest_partner", floor(max_overlap * (100 + percent) / percent) - size
        ),
        "rare-shingles",
    )
    bounds = prefix_shingles.groupBy("group").agg(
        F.min(size).alias("smallest"), F.max("largest_partner").alias("largest")
    )
    bounds = stored(bounds.filter("smallest <= largest"), "size-bounds")
    with_bounds = lookup_join(prefix_shingles, bounds, ["group"], facts_stored=True)
    candidates = with_bounds.filter("smallest <= largest_partner AND size <= largest")
    return candidates.select("group", *members.columns)


def _make_sketch_matcher(rows: pa.RecordBatch, most_bits: int) -> Callable:
    sketches = binary_to_matrix(rows["sketch"], np.uint64)

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = sketches.take(left, axis=0) ^ sketches.take(right, axis=0)
        return np.bitwise_count(diff_bits).sum(axis=1) <= most_bits

    return is_match


def _make_jaccard_matcher(
    rows: pa.RecordBatch, shingle_words: int, percent: int
) -> Callable:
    sets = _ShingleSets(split_words(rows["text"], _WHITE_SPACE), shingle_words)
    max_overlap = sets.sizes - sets.unshared()

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        def meets_threshold(overlap: np.ndarray) -> np.ndarray:
            return 100 * overlap >= percent * (
                sets.sizes[left] + sets.sizes[right] - overlap
            )

        # This upper bound prunes pairs that only share a template without intersecting their sets.
        overlap = np.minimum(max_overlap[left], max_overlap[right])
        candidates = np.flatnonzero(meets_threshold(overlap))
        for start, stop in chunk_ranges(sets.sizes[left[candidates]], _PROBED_SHINGLES):
            pairs = candidates[start:stop]
            overlap[pairs] = sets.shared(left[pairs], right[pairs])
        return meets_threshold(overlap)

    return is_match


class _ShingleSets:
    """Exact shingle sets for a batch of texts, with ids built from word codes instead of hashes."""

    def __init__(self, words: TokenizedTexts, shingle_words: int):
        rows, starts, lengths = word_windows(words, shingle_words)
        base = len(words.vocabulary) + 1
        num_texts = len(words.offsets) - 1
        ids = np.zeros(len(starts), np.int64)
        self._range = 1
        for offset in range(shingle_words):
            if self._range * base * (num_texts + 1) >= 2**63:
                ids, self._range = np.unique(ids, return_inverse=True)[1], len(ids)
            word_code = (words.codes.take(starts + offset, mode="clip") + 1) * (
                offset < lengths
            )
            ids = ids * base + word_code
            self._range = self._range * base
        self._keys = distinct(rows * self._range + ids)
        self._starts = np.searchsorted(
            self._keys, np.arange(num_texts + 1) * self._range
        )
        self.sizes = np.diff(self._starts)

    def unshared(self) -> np.ndarray:
        """Count the shingles in each text that appear in no other text in the batch."""
        rows, ids = np.divmod(self._keys, self._range)
        ids, rows = np.divmod(np.sort(ids * len(self.sizes) + rows), len(self.sizes))
        is_head = run_start_mask(ids)
        return np.bincount(
            rows[is_head & np.append(is_head[1:], True)], minlength=len(self.sizes)
        )

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of texts. All sets must be non-empty."""
        sizes = self.sizes[left]
        key_offsets = np.repeat((right - left) * self._range, sizes)
        probes = self._keys[concat_ranges(self._starts[left], sizes)] + key_offsets
        found = (
            self._keys.take(np.searchsorted(self._keys, probes), mode="clip") == probes
        )
        return np.add.reduceat(found, sizes_to_offsets(sizes)[:-1], dtype=np.int64)
