"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions, some shift below `PERIOD` moves both into the cover sample, which contains
only 9 of every 64 suffixes. Once the sample is ranked, two suffixes that share their first `PERIOD`
bytes can be compared with two lookups, regardless of the length of their common prefix. Suffixes
can therefore be sorted one bucket at a time, without keeping the full suffix array or rank array
in memory.
"""

from collections.abc import Iterator

import numpy as np

from starforge.llm.arrays import group_start_mask

PERIOD = 64
# Every residue modulo `PERIOD` is the difference of two of these values.
COVER = np.array([1, 2, 3, 6, 15, 17, 35, 43, 60])
BUCKET_SUFFIXES = 2**15
_SAMPLES_PER_BUCKET = 16

_covered_after = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
_SHIFT = (_covered_after[:, None] & _covered_after[None, :]).argmax(axis=2)
_PLACE_IN_COVER = np.searchsorted(COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts the suffixes of a text, identified by distinct start offsets."""

    def __init__(self, text: np.ndarray):
        self._length = len(text)
        self._random = np.random.default_rng(0)
        padded = np.concatenate([text, np.zeros(PERIOD, np.uint8)])
        self._heads = np.ndarray(len(text), ">u8", padded, strides=1)
        self._prefixes = np.ndarray(len(text), f"S{PERIOD}", padded, strides=1)
        self._rank_sample()

    def buckets(
        self, starts: np.ndarray, size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `starts` in consecutive buckets of about `size` suffixes."""
        n_buckets = -(-len(starts) // size)
        n_samples = min(len(starts), n_buckets * _SAMPLES_PER_BUCKET)
        samples = self._random.choice(starts, n_samples, replace=False)
        splitters = self._sorted(samples)[
            np.arange(1, n_buckets) * len(samples) // max(n_buckets, 1)
        ]
        bucket_ids = np.empty(len(starts), np.min_scalar_type(n_buckets))
        for i in range(0, len(starts), size):
            bucket_ids[i : i + size] = self._count_smaller(
                splitters, starts[i : i + size]
            )
        for bucket_id in range(n_buckets):
            yield self._sorted(starts[bucket_ids == bucket_id])

    def _rank_sample(self) -> None:
        """Rank the cover sample by prefix doubling. Whole-period shifts stay within the sample."""
        sample = np.add.outer(np.arange(0, self._length, PERIOD), COVER).ravel()
        order, is_group_start = self._by_prefix(sample[sample < self._length])
        self._ranks = np.zeros(len(order) + 1, np.int64)
        positions = np.arange(len(order))
        prefix_len = PERIOD
        while len(order):
            self._ranks[_sample_index(order)] = np.maximum.accumulate(
                positions * is_group_start
            )
            tied = _is_tied(is_group_start)
            order, positions = order[tied], positions[tied]
            keys = (self._rank(order) << 32) + self._rank(order + prefix_len)
            by_key = np.argsort(keys)
            order = order[by_key]
            is_group_start = group_start_mask(keys[by_key])
            prefix_len = 2 * prefix_len

    def _rank(self, starts: np.ndarray) -> np.ndarray:
        """Return the ranks of sampled suffixes.

        Offsets past the end of the text get decreasing ranks, so shorter suffixes sort first.
        """
        ranks = self._ranks.take(_sample_index(starts), mode="clip")
        return np.where(starts < self._length, ranks, self._length - 1 - starts)

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs whose first `PERIOD` bytes are equal, returning -1, 0 or 1."""
        shift = _SHIFT[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _by_prefix(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes sorted by their first `PERIOD` bytes, and a mask of group starts."""
        heads = self._heads[starts].astype(np.uint64)
        by_head = np.argsort(heads)
        order = starts[by_head]
        is_group_start = group_start_mask(heads[by_head])
        tied = np.flatnonzero(_is_tied(is_group_start))
        prefixes = self._prefixes[order[tied]]
        by_prefix = np.argsort(prefixes, kind="stable")
        order[tied], is_group_start[tied] = order[tied[by_prefix]], group_start_mask(
            prefixes[by_prefix]
        )
        return order, is_group_start

    def _sorted(self, starts: np.ndarray) -> np.ndarray:
        """Sort suffixes by prefix, then break ties with a vectorized quicksort on sample ranks."""
        order, is_group_start = self._by_prefix(starts)
        positions = np.arange(len(order))
        while (tied := _is_tied(is_group_start)).any():
            positions = positions[tied]
            is_group_start = is_group_start[tied]
            suffixes = order[positions]
            group_ids = np.cumsum(is_group_start) - 1
            group_starts = np.flatnonzero(is_group_start)
            pivots = suffixes[
                self._random.integers(
                    group_starts, np.append(group_starts[1:], len(positions))
                )
            ]
            keys = 3 * group_ids + self._compare_tied(suffixes, pivots[group_ids])
            by_key = np.argsort(keys)
            order[positions], is_group_start = suffixes[by_key], group_start_mask(
                keys[by_key]
            )
        return order

    def _count_smaller(self, splitters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Count the sorted splitters that precede each suffix, using binary search."""
        splitter_keys = self._prefixes[splitters]
        query_keys = self._prefixes[starts]
        low = np.searchsorted(splitter_keys, query_keys)
        high = np.searchsorted(splitter_keys, query_keys, "right")
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_greater = self._compare_tied(starts[active], splitters[mid]) > 0
            low[active[is_greater]], high[active[~is_greater]] = (
                mid[is_greater] + 1,
                mid[~is_greater],
            )
        return low


def find_later_occurrences(
    text: np.ndarray,
    starts: np.ndarray,
    length: int,
    bucket_size: int = BUCKET_SUFFIXES,
) -> Iterator[np.ndarray]:
    """Yield, per bucket, the `starts` whose `length`-byte substring also has an earlier start.

    Equal substrings are adjacent in the suffix array. A group may span buckets, so the earliest
    occurrence of each bucket's last substring is carried over to the next bucket.
    """
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    carryover = starts[:0]
    for bucket in filter(len, SuffixSorter(text).buckets(starts, bucket_size)):
        order = np.concatenate([carryover, bucket])
        sorted_windows = windows[order]
        is_group_start = np.append(
            True, (sorted_windows[1:] != sorted_windows[:-1]).any(axis=1)
        )
        earliest = np.minimum.reduceat(order, np.flatnonzero(is_group_start))
        carryover = earliest[-1:]
        yield order[order != earliest[np.cumsum(is_group_start) - 1]]


def _sample_index(starts: np.ndarray) -> np.ndarray:
    return starts // PERIOD * len(COVER) + _PLACE_IN_COVER[starts % PERIOD]


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of rows in groups with more than one row, given a mask of group starts."""
    return ~(is_group_start & np.append(is_group_start[1:], True))
