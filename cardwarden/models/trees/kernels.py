"""The array arithmetic that tasks run on their batches when they apply or grow trees.

A *histogram* is three arrays: sorted keys ``leaf * width + code``, and each key's sums ``g`` and ``h``.
For boosting these are the residual and its variance; for a forest, the weight of frauds and of all rows.
With either meaning a set of rows scores ``g^2 / (h + l2)``, and a split gains what it adds to that score.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from cardwarden.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

Histogram = tuple[np.ndarray, np.ndarray, np.ndarray]
# A node's number, the column that it tests, and the bounds of the codes that pass: ``low < code <= high``.
Test = tuple[int, int, int, int]

BINS = 256


class Tree(NamedTuple):
    """Nodes as parallel arrays, parents before children. A leaf has ``left`` 0 and a test that no row passes.

    A row goes to node ``left + 1`` if ``low < value <= high`` holds in its ``column``, else to ``left``.
    """

    left: np.ndarray
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray


class SiblingSubtraction(NamedTuple):
    """Leaves that a pass doesn't count: a histogram is its parent's, from the pass before, less its sibling's."""

    leaves: np.ndarray
    siblings: np.ndarray
    parents: np.ndarray
    width: int

    def inherit(self, previous: Histogram) -> Histogram:
        """The parents' entries, under the numbers of their heirs."""
        return self._entries_of(self.parents, previous)

    def less_siblings(self, histogram: Histogram) -> Histogram:
        """Finish the sum of what was inherited and what was counted."""
        keys = histogram[0]
        g = histogram[1].copy()
        h = histogram[2].copy()
        shared, g_sibling, h_sibling = self._entries_of(self.siblings, histogram)
        places = np.searchsorted(keys, shared)
        inherited = keys[places] == shared
        g[places[inherited]] -= g_sibling[inherited]
        h[places[inherited]] -= h_sibling[inherited]
        return keys[h > 0], g[h > 0], h[h > 0]

    def _entries_of(self, relatives: np.ndarray, histogram: Histogram) -> Histogram:
        keys, g, h = histogram
        starts, ends = np.searchsorted(
            keys, [relatives * self.width, (relatives + 1) * self.width]
        )
        counts = ends - starts
        places = np.repeat(ends - counts.cumsum(), counts) + np.arange(counts.sum())
        return (
            keys[places] + np.repeat((self.leaves - relatives) * self.width, counts),
            g[places],
            h[places],
        )


def find_leaves(tree: Tree, values: np.ndarray) -> np.ndarray:
    """The leaf that each row reaches. ``values`` has one line per column."""
    return (
        _traverse_by_node(tree, values)
        if len(tree.left) <= 256
        else _traverse_by_level(tree, values)
    )


def _traverse_by_node(tree: Tree, values: np.ndarray) -> np.ndarray:
    """For a small tree, comparing whole columns once per node is several times faster than gathering."""
    nodes = np.zeros(values.shape[1], np.uint8)
    for node, (left, column, low, high) in enumerate(
        zip(*(part.tolist() for part in tree[:4]))
    ):
        if left:
            passes = (values[column] > low) & (values[column] <= high)
            nodes += (nodes == node).view(np.uint8) * (
                passes.view(np.uint8) + (left - node)
            )
    return nodes.astype(np.intp)


def _traverse_by_level(tree: Tree, values: np.ndarray) -> np.ndarray:
    """A leaf steps to itself, so the rows that have arrived need setting aside only every few levels."""
    count = values.shape[1]
    step = np.where(tree.left > 0, tree.left, np.arange(len(tree.left)))
    line_start = tree.column * count
    nodes = np.zeros(count, np.intp)
    rows = np.arange(count)
    while len(rows):
        at = nodes[rows]
        for _ in range(4):
            value = values.take(line_start[at] + rows)
            at = step[at] + ((value > tree.low[at]) & (value <= tree.high[at]))
        nodes[rows] = at
        rows = rows[tree.left[at] > 0]
    return nodes


def rows_in_leaves(
    codes: np.ndarray, tests: Sequence[Test], leaves: Sequence[int]
) -> list[np.ndarray]:
    """The rows in each of the nodes ``leaves``, given the ``tests`` of their ancestors, parents first.

    A large node is a mask, since comparing whole columns is far faster than gathering. A small one lists its rows.
    """
    inside = {1: np.ones(codes.shape[1], bool)}
    for number, column, low, high in tests:
        rows = inside.pop(number)
        if rows.dtype == bool and 16 * np.count_nonzero(rows) < len(rows):
            rows = np.flatnonzero(rows)
        line = codes[column] if rows.dtype == bool else codes[column].take(rows)
        passes = line == high if high == low + 1 else line > low
        for child, side in enumerate((~passes, passes), 2 * number):
            inside[child] = rows & side if rows.dtype == bool else rows[side]
    return [
        np.flatnonzero(rows) if rows.dtype == bool else rows
        for rows in map(inside.get, leaves)
    ]


def hash_uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """A repeatable draw from [0, 1) for each key, by the SplitMix64 finaliser."""
    bits = keys.astype(np.uint64)
    bits += np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= np.uint64(factor)
    bits >>= 11
    return bits.view(np.int64) * 2.0**-53


def sum_by_key(keys: np.ndarray, g: np.ndarray, h: np.ndarray) -> Histogram:
    """Add up entries, all of which have a positive ``h``: by counting if keys are dense, else by sorting."""
    if keys.max(initial=0) < 8 * len(keys):
        h_sums = np.bincount(keys, h)
        present = np.flatnonzero(h_sums > 0)
        return present, np.bincount(keys, g)[present], h_sums[present]
    present, places = np.unique(keys, return_inverse=True)
    return present, np.bincount(places, g), np.bincount(places, h)


def sum_by_code(
    leaves: np.ndarray, codes: np.ndarray, g: np.ndarray, h: np.ndarray, width: int
) -> Histogram:
    """Add up rows under their leaf's entry for each of their ``codes``, and under its totals.

    ``leaves`` holds a leaf for each row, or just one that all rows are in.
    """
    first_keys = leaves * width
    size = first_keys.max(initial=0) + width
    if size > 8 * codes.size:
        keys = np.vstack([first_keys + codes, first_keys + (width - 1)])
        return sum_by_key(keys.ravel(), np.tile(g, len(keys)), np.tile(h, len(keys)))
    # As one complex number, g and h are added in one step.
    pairs = np.empty(len(g), complex)
    sums = np.zeros(size, complex)
    totals = None
    pairs.real, pairs.imag = g, h
    for line in codes:
        np.add.at(sums, line if size == width else first_keys + line, pairs)
        totals = sums.reshape(-1, width).sum(axis=1) if totals is None else totals
    sums[width - 1 :: width] = totals
    present = np.flatnonzero(sums.imag > 0)
    return present, sums.real[present], sums.imag[present]


def concatenate(histograms: Iterable[Histogram]) -> Histogram:
    return tuple(map(np.concatenate, zip(*histograms)))


def add(histograms: Sequence[Histogram]) -> Histogram:
    """The sum of one or more histograms. A stable sort only has to interleave their keys."""
    if len(histograms) == 1:
        return histograms[0]
    keys, g, h = concatenate(histograms)
    if keys.max(initial=0) <= 2 * len(keys):
        return sum_by_key(keys, g, h)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    is_first = np.diff(keys, prepend=-1) > 0
    places = np.cumsum(is_first) - 1
    return keys[is_first], np.bincount(places, g[order]), np.bincount(places, h[order])


def merge(
    histograms: Iterable[Histogram], flush_above: float = np.inf
) -> Iterator[Histogram]:
    """Add histograms together as they come, handing the sum on whenever it has grown too large to keep."""
    pending, pending_size, merged_size = [], 0, 0
    for histogram in histograms:
        pending.append(histogram)
        pending_size += len(histogram[0])
        if pending_size > 2 * merged_size + (1 << 20):
            pending = [add(pending)]
            pending_size = merged_size = len(pending[0][0])
            if merged_size > flush_above:
                yield pending.pop()
                pending_size = merged_size = 0
    if pending:
        yield add(pending)


def best_splits(
    histogram: Histogram, width: int, numeric_columns: int, l2: float, least_h: float
) -> dict[str, np.ndarray]:
    """Each leaf's sums and its best split, the least code on a tie. Without a valid split the gain is 0.

    Numeric column ``c`` has the codes from ``c * BINS``, and a split there passes its bin and all above.
    Later codes are indicators, and the last code holds the leaf's totals.
    """
    keys, g, h = histogram
    leaves, codes = np.divmod(keys, width)
    ends = np.flatnonzero(codes == width - 1)
    sizes = np.diff(ends, prepend=-1)
    g_all = np.repeat(g[ends], sizes)
    h_all = np.repeat(h[ends], sizes)

    bins = np.flatnonzero(codes < numeric_columns * BINS)
    past_column = np.searchsorted(keys[bins], keys[bins] - codes[bins] % BINS + BINS)
    g_right, h_right = g.copy(), h.copy()
    for right in (g_right, h_right):
        before = np.concatenate([[0], np.cumsum(right[bins])])
        right[bins] = before[past_column] - before[:-1]

    g_left, h_left = g_all - g_right, h_all - h_right
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            g_left**2 / (h_left + l2)
            + g_right**2 / (h_right + l2)
            - g_all**2 / (h_all + l2)
        )
    gains[np.minimum(h_left, h_right) < least_h] = 0

    starts = ends + 1 - sizes
    maxima = np.flatnonzero(
        gains == np.repeat(np.maximum.reduceat(gains, starts), sizes)
    )
    best = maxima[np.searchsorted(maxima, starts)]
    found = dict(
        leaf=leaves,
        code=codes,
        gain=gains,
        g=g_all,
        h=h_all,
        g_right=g_right,
        h_right=h_right,
    )
    return {name: column[best] for name, column in found.items()}
