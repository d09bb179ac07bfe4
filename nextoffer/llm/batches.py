"""Array helpers for tasks that process Arrow batches of text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 64
_SPACE = ord(" ")


class TokenizedTexts(NamedTuple):
    """Tokens for a batch of texts. Text ``i`` spans tokens ``offsets[i]`` to ``offsets[i + 1]``.

    ``codes`` index into ``vocabulary``; ``starts`` and ``ends`` are byte offsets into the
    concatenated texts.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``max_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        for start, stop in chunk_ranges(sizes, max_bytes):
            yield batch.slice(start, stop - start)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each totalling at most ``limit`` plus its last size."""
    start_offsets = sizes_to_offsets(sizes)[:-1]
    return pairwise(
        [*np.flatnonzero(run_start_mask(start_offsets // limit)).tolist(), len(sizes)]
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is faster than hashing."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as one binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Decode the output of ``matrix_to_binary``. ``values`` must have at least one row."""
    return concat_text_bytes(values)[0].view(dtype).reshape(len(values), -1)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and split on the ASCII characters in ``separators``."""
    data, text_offsets = concat_text_bytes(texts)
    translation = bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )
    normalised = np.frombuffer(data.tobytes().translate(translation), np.uint8)

    in_word = normalised != _SPACE
    is_boundary = np.ones(len(normalised) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1

    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(normalised[in_word]),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        words.indices.to_numpy(), words.dictionary, offsets, starts, ends
    )


def word_windows(
    words: TokenizedTexts, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word index and length of every word n-gram.

    A text with at least one word but fewer than ``ngram_size`` yields a single shorter n-gram.
    """
    word_counts = np.diff(words.offsets)
    ngram_counts = np.where(
        word_counts > 0, np.maximum(word_counts - ngram_size + 1, 1), 0
    )
    lengths = np.repeat(np.minimum(word_counts, ngram_size), ngram_counts)
    return (
        owners(ngram_counts),
        concat_ranges(words.offsets[:-1], ngram_counts),
        lengths,
    )


def hash_values(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across machines and independent across seeds."""
    data, offsets = concat_text_bytes(values)
    sizes = np.diff(offsets)
    byte_positions = concat_ranges(np.zeros(len(sizes), np.int64), sizes).view(
        np.uint64
    )
    salt = splitmix64(np.array([seed + 1], np.uint64))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(splitmix64(((byte_positions << 8) | data) + salt), out=prefix_sums[1:])
    return splitmix64(np.diff(prefix_sums[offsets]) + salt)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
