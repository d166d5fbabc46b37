"""Minimizers (Schleimer, Wilkerson and Aiken, 2003) as grouping keys for identical byte strings.

A window's anchor is the minimum hash of its n-grams of `ngram_size` bytes. It depends only on the
window's bytes, and adjacent windows usually share it, so they can be shuffled as a single run.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starforge.llm.arrays import group_start_mask

_WINDOW_BATCH_SIZE = 2**15
# Repetitive text can keep the same anchor indefinitely, so runs are split at about this length.
_MAX_RUN_LENGTH = 1024


class AnchorRuns(NamedTuple):
    """Runs of `n_windows` windows sharing an `anchor`, starting at `offset` in the text at `row`.

    If `recurs` is false, the anchor is at a different position in each window of the run, so the
    windows are all distinct.
    """

    row: np.ndarray
    offset: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


class AnchorFinder:
    """Finds the anchor of each sliding window of `length` bytes. `seed` selects the hash function."""

    def __init__(self, length: int, ngram_size: int, seed: int):
        self._length, self._gram = length, ngram_size
        size = _WINDOW_BATCH_SIZE + length
        base = int(np.random.default_rng(seed).integers(2**60)) * 8 + 5
        self._powers = np.cumprod(np.full(size, base, np.uint64))
        self._inverses = (
            np.cumprod(np.full(size, pow(base, -1, 2**64), np.uint64)) * base
        )
        self._places = np.arange(size, dtype=np.uint64)
        self._place_mask = np.uint64(2 ** size.bit_length() - 1)

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[AnchorRuns]:
        """Yield runs covering each window of the texts `data[offsets[i]:offsets[i + 1]]` once."""
        boundaries = np.union1d(offsets, offsets - self._length + 1)
        for begin in range(0, len(data) - self._length + 1, _WINDOW_BATCH_SIZE):
            hashes, minima = self._minimizers(
                data[begin:][: _WINDOW_BATCH_SIZE + self._length - 1]
            )
            is_start = group_start_mask(minima)
            end = begin + len(minima)
            is_start[
                boundaries[slice(*np.searchsorted(boundaries, [begin, end]))] - begin
            ] = True
            starts = begin + np.flatnonzero(is_start)
            anchor = hashes[minima[is_start] & self._place_mask].view(np.int64)
            row = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + self._length <= offsets[row + 1]
            run_starts = np.flatnonzero(
                group_start_mask(anchor, row, in_bounds, starts // _MAX_RUN_LENGTH)
            )
            runs = AnchorRuns(
                row[run_starts],
                (starts - offsets[row])[run_starts],
                np.diff(starts[run_starts], append=end),
                anchor[run_starts],
                np.diff(run_starts, append=len(starts)) > 1,
            )
            yield AnchorRuns(*(column[in_bounds[run_starts]] for column in runs))

    def _minimizers(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the polynomial hash of each n-gram and the minimum hash of each window.

        The low bits of each minimum hold the position of its n-gram.
        """
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        hashes *= self._inverses[: len(hashes)]
        minima = hashes & ~self._place_mask | self._places[: len(hashes)]
        span, n_grams = 1, self._length - self._gram + 1
        while step := min(span, n_grams - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return hashes, minima
