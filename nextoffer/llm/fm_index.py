"""An FM-index (Ferragina and Manzini, 2000) with vectorized batch queries."""

import numpy as np

from nextoffer.llm.batches import sizes_to_offsets, run_start_mask

SAMPLE_DISTANCE = 8


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the bits at ``indices``."""
        return (
            self._words[indices >> 6] >> (indices & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each index."""
        mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - 1
        return self._ones_before[indices >> 6] + np.bitwise_count(
            self._words[indices >> 6] & mask
        )


class WaveletTree:
    """A wavelet matrix for symbol rank queries, with one bit vector per tree level."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            is_set = (symbols & (1 << shift)) != 0
            self._levels.append((shift, RankBitVector(is_set)))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(symbols.max() + 1, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its index. Symbols must exist in the sequence."""
        for shift, level in self._levels:
            indices = self._descend(level, indices, (symbols >> shift & 1).astype(bool))
        return indices - self._leaf_starts[symbols]

    def symbol_and_rank(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each index and its number of earlier occurrences."""
        symbols = np.zeros(len(indices), np.int64)
        for _, level in self._levels:
            bits = level.at(indices)
            symbols = 2 * symbols + bits
            indices = self._descend(level, indices, bits)
        return symbols, indices - self._leaf_starts[symbols]

    @staticmethod
    def _descend(
        level: RankBitVector, indices: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        ranks = level.rank(indices)
        return np.where(bits, level.zeros + ranks, indices - ranks)


class FMIndex:
    """A phrase search index over a sequence that contains every symbol from 1 to its maximum.

    Stores the Burrows-Wheeler transform and every eighth suffix position instead of the sequence.
    """

    def __init__(self, sequence: np.ndarray):
        terminated = np.append(sequence, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % SAMPLE_DISTANCE == 0
        self._size = len(terminated)
        self._smaller = sizes_to_offsets(np.bincount(terminated))
        self._transform = WaveletTree(terminated[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each given slice of ``symbols``. Symbol 0 never matches.

        Returns the first matching suffix array row and the match count for each phrase.
        """
        bounds = np.zeros((2, len(starts)), np.int64)
        bounds[1] = self._size
        active = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > step) & (bounds[0, active] < bounds[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - 1 - step]
            next_bounds = self._smaller[symbol] + self._transform.rank(
                symbol, bounds[:, active]
            )
            bounds[:, active] = np.where(symbol > 0, next_bounds, 0)
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to sequence positions by LF-mapping back to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            found = self._sampled.at(rows)
            positions[pending[found]] = (
                self._samples[self._sampled.rank(rows[found])] + steps
            )
            symbols, ranks = self._transform.symbol_and_rank(rows[~found])
            rows = self._smaller[symbols] + ranks
            pending = pending[~found]
            steps = steps + 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The sequence must end in a unique 0 sentinel.

    Each pass sorts only the suffixes that are still tied, which keeps repeated passages cheap.
    """
    size = len(symbols)
    ranks = symbols.astype(np.int64)
    order = np.arange(size)
    tied = np.arange(size)
    prefix_len = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] * size + ranks.take(suffixes + prefix_len, mode="clip")
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        is_head = run_start_mask(keys[sort_indices])
        order[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_head)
        tied = tied.compress(~(is_head & np.append(is_head[1:], True)))
        prefix_len = 2 * prefix_len
    return order
