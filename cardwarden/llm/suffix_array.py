"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for the text of a single task.

Only the sample suffixes, at the cover's positions, are ranked up front. Any two suffixes reach sample positions
at a common shift below ``PERIOD`` bytes, so comparing two ranks breaks a tie regardless of the common prefix
length. The suffix array is generated one bucket at a time and never fully materialized.
"""

from collections.abc import Iterator

import numpy as np

from cardwarden.runtime import register_pickle_by_value

# Every residue modulo PERIOD is the difference of two members of DIFFERENCE_COVER.
PERIOD = 64
DIFFERENCE_COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)

_WORD_BYTES = 8
_SPLITTER_SAMPLE_SIZE = 63

_COVERED = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_COVERED) - 1
_COVERED_AFTER = _COVERED[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD]
_COMMON_SHIFT = (_COVERED_AFTER[:, None] & _COVERED_AFTER[None, :]).argmax(axis=2)


class _Ordering:
    """Partially sorted suffixes. ``tied`` holds the indices whose group still has more than one member."""

    def __init__(self, suffixes: np.ndarray):
        self.suffixes = suffixes.copy()
        self.opens_group = np.arange(len(suffixes)) == 0
        self.tied = np.arange(len(suffixes))

    def ties(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the tied suffixes and their group ids."""
        return self.suffixes[self.tied], np.cumsum(self.opens_group[self.tied]) - 1

    def refine(self, keys: np.ndarray) -> None:
        """Sort the tied suffixes by ``keys``, which must increase from one group to the next."""
        order = np.argsort(keys)
        keys = keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        self.suffixes[self.tied] = self.suffixes[self.tied[order]]
        self.opens_group[self.tied] = is_boundary[:-1]
        self.tied = self.tied[~(is_boundary[:-1] & is_boundary[1:])]


class SuffixSorter:
    """Sorts and compares suffixes of ``text``, each identified by its start offset."""

    def __init__(self, text: bytes):
        self._size = len(text)
        padded = text + bytes(PERIOD + _WORD_BYTES)
        self._words = np.ndarray(self._size + PERIOD, ">u8", padded, strides=(1,))
        self._random = np.random.default_rng(0)
        self._ranks = np.zeros(
            (self._size // PERIOD + 1) * len(DIFFERENCE_COVER), np.int32
        )
        self._rank_sample()

    def buckets(self, suffixes: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``suffixes`` as consecutive sorted buckets of at most ``bucket_size``."""
        if len(suffixes) <= bucket_size:
            yield self._sort(suffixes)
            return
        sample = self._sort(
            np.unique(self._random.choice(suffixes, _SPLITTER_SAMPLE_SIZE))
        )
        is_before = self._precede(suffixes, sample[len(sample) // 2])
        yield from self.buckets(suffixes[is_before], bucket_size)
        yield from self.buckets(suffixes[~is_before], bucket_size)

    def agreeing(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return the indices of pairs that share a ``length``-byte prefix. All suffixes must be at least that long."""
        indices = np.arange(len(left))
        for depth in range(0, length, _WORD_BYTES):
            diff_bits = (
                self._words[left[indices] + depth] ^ self._words[right[indices] + depth]
            )
            indices = indices[
                diff_bits >> (8 * max(depth + _WORD_BYTES - length, 0)) == 0
            ]
        return indices

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by prefix, then break ties by quicksorting all groups at once, since ranks only compare pairwise."""
        ordering = self._sort_by_period(suffixes)
        while len(ordering.tied):
            tied, groups = ordering.ties()
            sizes = np.bincount(groups)
            pivots = tied[np.cumsum(sizes) - 1 - self._random.integers(sizes)]
            ordering.refine(3 * groups + self._compare_ranks(tied, pivots[groups]))
        return ordering.suffixes

    def _sort_by_period(self, suffixes: np.ndarray) -> _Ordering:
        """Sort by at least the first ``PERIOD`` bytes, taking as many per step as fit in a word with the group id."""
        ordering, depth = _Ordering(suffixes), 0
        while len(ordering.tied) and depth < PERIOD:
            tied, groups = ordering.ties()
            bits = (63 - int(groups[-1]).bit_length()) // 8 * 8
            ordering.refine(
                groups << bits
                | (self._words[tied + depth] >> (64 - bits)).astype(np.int64)
            )
            depth += bits // 8
        return ordering

    def _rank_sample(self) -> None:
        """Rank the sample by prefix doubling. Steps are multiples of ``PERIOD``, so lookups stay within the sample."""
        sample = np.add.outer(
            np.arange(0, self._size, PERIOD), DIFFERENCE_COVER
        ).ravel()
        ordering = self._sort_by_period(sample[sample < self._size])
        to_update = np.arange(len(ordering.suffixes))
        step = PERIOD
        while True:
            group_starts = np.maximum.accumulate(
                np.where(ordering.opens_group[to_update], to_update, 0)
            )
            self._ranks[_sample_indices(ordering.suffixes[to_update])] = group_starts
            if not len(to_update := ordering.tied):
                return
            tied, groups = ordering.ties()
            ordering.refine((groups << 32) + self._rank(tied + step))
            step *= 2

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Look up sample ranks. Past the end of the text they are negative and decreasing, so shorter suffixes sort first."""
        return np.where(
            positions < self._size,
            self._ranks.take(_sample_indices(positions), mode="clip"),
            self._size - 1 - positions,
        )

    def _compare_ranks(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        shift = _COMMON_SHIFT[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _precede(self, suffixes: np.ndarray, splitter: int) -> np.ndarray:
        is_before = np.zeros(len(suffixes), bool)
        tied = np.arange(len(suffixes))
        for depth in range(0, PERIOD, _WORD_BYTES):
            words = self._words[suffixes[tied] + depth]
            splitter_word = self._words[splitter + depth]
            is_before[tied] = words < splitter_word
            tied = tied[words == splitter_word]
        is_before[tied] = self._compare_ranks(suffixes[tied], splitter) < 0
        return is_before


def _sample_indices(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER) + _COVER_INDEX[positions % PERIOD]
    )


register_pickle_by_value(__name__)
