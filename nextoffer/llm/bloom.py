"""Bloom filter cascade for exact set membership over a known universe of keys.

The first level holds the member keys, the second the false positives of the first, the third the
members that also pass the second, and so on until a level has no false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, bit_or, col, lit, size

from nextoffer.llm.batches import hash_values, list_array, sizes_to_offsets, splitmix64
from nextoffer.session import stored

_WORD_BITS = 64


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade: one bit array per level, and the number of hashes per key."""

    levels: tuple[np.ndarray, ...]
    hashes: int

    def listed_among(self, spark: SparkSession, keys: Column) -> Column:
        """Filter an array to its member keys. Keys outside the universe may be false positives."""
        broadcast_levels = spark.sparkContext.broadcast(self.levels)
        num_hashes = self.hashes

        @arrow_udf("array<string>")
        def filter_members(key_arrays: pa.Array) -> pa.Array:
            flat_keys = key_arrays.flatten()
            is_member = (
                _count_levels_passed(flat_keys, broadcast_levels.value, num_hashes) % 2
                == 1
            )
            offsets = sizes_to_offsets(
                pc.list_value_length(key_arrays).fill_null(0).to_numpy()
            )
            return list_array(
                sizes_to_offsets(is_member)[offsets], flat_keys.filter(is_member)
            )

        return filter_members(keys)


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int, bits_per_key: float = 16
) -> BloomCascade | None:
    """Build a cascade for the distinct ``key`` values of ``members``, exact over ``universe``.

    The universe is scanned once, and only keys that pass the first level are shuffled. Returns
    None if the levels would exceed ``max_bytes``, checked before collecting each to the driver.
    """
    spark = members.sparkSession
    cascade, misclassified, candidates = (
        BloomCascade((), max(1, round(0.5 * bits_per_key))),
        members,
        None,
    )
    while num_keys := misclassified.count():
        num_words = int(num_keys * bits_per_key) // _WORD_BITS + 1
        if 8 * num_words + sum(level.nbytes for level in cascade.levels) > max_bytes:
            return None
        cascade = BloomCascade(
            (*cascade.levels, _build_level(misclassified, num_words, cascade)),
            cascade.hashes,
        )
        predicted_member = size(cascade.listed_among(spark, array("key"))) > 0
        if candidates is None:
            positives = universe.filter(predicted_member).select(
                "key", lit(False).alias("listed")
            )
            labels_by_key = positives.union(members.select("key", lit(True))).groupBy(
                "key"
            )
            candidates = stored(
                labels_by_key.agg(F.max("listed").alias("listed")), "suspects"
            )
        misclassified = candidates.filter(predicted_member != col("listed"))
    return cascade


def _build_level(keys: DataFrame, num_words: int, cascade: BloomCascade) -> np.ndarray:
    depth = len(cascade.levels)
    num_hashes = cascade.hashes

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(num_words, np.uint64)
        for batch in batches:
            for word_idx, mask in _probe_positions(
                batch["key"], depth, num_words, num_hashes
            ):
                np.bitwise_or.at(bits, word_idx, mask)
        nonzero_idx = np.flatnonzero(bits)
        yield pa.record_batch(
            {"word": nonzero_idx, "bits": bits[nonzero_idx].view(np.int64)}
        )

    partial_filters = keys.select("key").mapInArrow(set_bits, "word long, bits long")
    merged = partial_filters.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    level = np.zeros(num_words, np.uint64)
    level[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return level


def _count_levels_passed(
    keys: pa.Array, levels: tuple[np.ndarray, ...], num_hashes: int
) -> np.ndarray:
    levels_passed = np.zeros(len(keys), int)
    active_idx = np.arange(len(keys))
    for depth, level in enumerate(levels):
        probes = _probe_positions(keys.take(active_idx), depth, len(level), num_hashes)
        active_idx = active_idx[
            np.all([level[word_idx] & mask != 0 for word_idx, mask in probes], axis=0)
        ]
        levels_passed[active_idx] += 1
    return levels_passed


def _probe_positions(
    keys: pa.Array, depth: int, num_words: int, num_hashes: int
) -> Iterator[tuple]:
    """Yield word indices and bit masks per hash, seeded by level so collisions are independent."""
    state = hash_values(keys, seed=depth)
    for _ in range(num_hashes):
        state = splitmix64(state + 1)
        yield (state // _WORD_BITS % num_words).astype(np.intp), np.uint64(
            1
        ) << state % _WORD_BITS
