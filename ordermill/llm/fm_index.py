"""An FM-index (Ferragina and Manzini, 2000) for batched phrase search over one shard's words."""

import numpy as np

from ordermill.llm.arrays import run_start_mask


class _RankBitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = np.append(
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        )
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def descend(self, positions: np.ndarray, branch_bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet tree level, where zeros are ordered before ones."""
        ranks = self.rank(positions)
        return np.where(branch_bits, self.zeros + ranks, positions - ranks)


class FmIndex:
    """Finds phrases in a sequence of positive symbols without storing the original sequence.

    The Burrows-Wheeler transform is stored as a wavelet tree with one bit vector per level. Levels
    start at the least significant bit, so the leaves are in symbol order. Descending from a row
    along a symbol gives the number of smaller symbols plus that symbol's rank, which is one
    backward search step (LF mapping).
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._size = len(text)
        self._is_sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

        self._levels = []
        level = text[suffixes - 1]
        for bit in range(int(text.max()).bit_length()):
            is_set = level & (1 << bit) != 0
            self._levels.append(_RankBitVector(is_set))
            level = np.concatenate([level.compress(~is_set), level.compress(is_set)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count for each phrase ``symbols[start:start + length]``.

        Each suffix array row is one occurrence. Out-of-vocabulary symbols, such as -1, never match.
        """
        bounds = np.stack(
            [np.zeros(len(starts), np.int64), np.full(len(starts), self._size)]
        )
        active = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > step) & (bounds[0, active] < bounds[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - 1 - step]
            rows = bounds[:, active]
            for bit, level in enumerate(self._levels):
                rows = level.descend(rows, symbol >> bit & 1)
            bounds[:, active] = np.where(
                (symbol > 0) & (symbol >> len(self._levels) == 0), rows, 0
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(rows):
            is_sampled = self._is_sampled.at(rows)
            sampled_positions = self._samples[self._is_sampled.rank(rows[is_sampled])]
            positions[pending[is_sampled]] = sampled_positions + steps
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            for level in self._levels:
                rows = level.descend(rows, level.at(rows))
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel.

    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    suffix_array = np.arange(len(text))
    ranks = text.astype(np.int64)
    tied, prefix_length = suffix_array.copy(), 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_length *= 2
    return suffix_array
