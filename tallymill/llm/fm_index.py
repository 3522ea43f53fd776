"""An FM-index over a sequence of integer symbols, with vectorized multi-pattern search.

It stores the Burrows-Wheeler transform as a pointerless, level-wise wavelet tree, along with a
suffix array sampled at every sixteenth position (Ferragina and Manzini, FOCS 2000).
"""

import numpy as np

from tallymill.llm.arrays import lengths_to_offsets, runs, stable_argsort

SAMPLE_STEP = 16

_ONE = np.uint64(1)
_LOW_BIT_MASKS = (_ONE << np.arange(64, dtype=np.uint64)) - _ONE


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be the only 0.

    Uses prefix doubling, re-sorting only the suffixes that are still tied at each step.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks, prefix_len = symbols.astype(np.int64), 1
    while len(tied):
        suffixes = suffix_array[tied]
        next_ranks = ranks.take(suffixes + prefix_len, mode="clip")
        keys = ranks[suffixes] * (int(ranks.max()) + 1) + next_ranks
        order = stable_argsort(keys)
        suffix_array[tied] = suffixes = suffixes[order]
        starts, lengths = runs(keys[order])
        ranks[suffixes] = np.repeat(tied[starts], lengths)
        tied = np.delete(tied, starts[lengths == 1])
        prefix_len = 2 * prefix_len
    return suffix_array


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
    packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
    return packed.view("<u8")


class FmIndex:
    """An FM-index backed by packed bitvectors and a sampled suffix array.

    `planes` has one bitvector per tree level, plus a final one marking the rows in `samples`.

    Levels partition by the least significant bit first, so the symbols are sorted after the last
    level. Descending with rank queries therefore computes the LF mapping, which takes a row to the
    row of the suffix that is one symbol longer.
    """

    def __init__(self, size: int, planes: np.ndarray, samples: np.ndarray):
        self.size, self.samples = size, samples
        self.planes = planes.reshape(-1, size // 64 + 1)
        self._ones_before = [
            lengths_to_offsets(np.bitwise_count(plane)) for plane in self.planes
        ]
        self._levels = range(len(self.planes) - 1)

    @classmethod
    def of(cls, symbols: np.ndarray) -> "FmIndex":
        """Build an index over `symbols`. The last symbol must be the only 0."""
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1].astype(np.min_scalar_type(symbols.max()))
        planes = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (bwt & (1 << level)) > 0
            planes.append(_pack_bits(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])
        is_sampled = suffix_array % SAMPLE_STEP == 0
        planes.append(_pack_bits(is_sampled))
        return cls(
            len(symbols), np.stack(planes), suffix_array[is_sampled].astype("<u4")
        )

    def _rank(self, plane: int, rows: np.ndarray) -> np.ndarray:
        """Count the set bits before each row."""
        lower_bits = self.planes[plane][rows >> 6] & _LOW_BIT_MASKS[rows & 63]
        return self._ones_before[plane][rows >> 6] + np.bitwise_count(lower_bits)

    def _bit(self, plane: int, rows: np.ndarray) -> np.ndarray:
        return (self.planes[plane].view(np.int64)[rows >> 6] >> (rows & 63)) & 1

    def _down(self, level: int, rows: np.ndarray, bits: np.ndarray) -> np.ndarray:
        ones = self._rank(level, rows)
        return np.where(
            bits, self.size - self._ones_before[level][-1] + ones, rows - ones
        )

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the first matching row and the match count for each pattern in `symbols`.

        Uses backward search. Negative values denote symbols that are missing from the index.
        """
        matches = np.zeros((2, len(starts)), np.int64)
        n_missing = lengths_to_offsets(symbols < 0)
        active = np.flatnonzero(n_missing[starts + lengths] == n_missing[starts])
        rows = np.repeat([[0], [self.size]], len(active), axis=1)
        n_matched = 0
        while len(active):
            n_matched += 1
            symbol = symbols[starts[active] + lengths[active] - n_matched]
            for level in self._levels:
                rows = self._down(level, rows, (symbol >> level) & 1)
            matches[:, active] = rows[0], rows[1] - rows[0]
            still_active = (rows[0] < rows[1]) & (lengths[active] > n_matched)
            active = active[still_active]
            rows = rows[:, still_active]
        return matches

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        n_steps = 0
        while len(active):
            is_sampled = self._bit(-1, rows) > 0
            positions[active[is_sampled]] = (
                self.samples[self._rank(-1, rows[is_sampled])] + n_steps
            )
            active = active[~is_sampled]
            rows = rows[~is_sampled]
            n_steps = n_steps + 1
            for level in self._levels:
                rows = self._down(level, rows, self._bit(level, rows))
        return positions
