"""Compact windows (Feng and Deng, 2021): all passages of a text, grouped by their min-hash.

In the Cartesian tree of a text's token hashes, a node at ``centre`` whose subtree spans ``[left,
right)`` is the minimum of every passage that lies in that span and contains the centre. So n
nodes represent all n * (n + 1) / 2 passages, and about 2n / t represent those of at least t tokens.
"""

from typing import NamedTuple

import numpy as np

from carecensus.llm.arrays import offsets, concat_ranges, run_starts


class Windows(NamedTuple):
    """``twin`` is the next position in the window with the centre's hash, or ``right`` if none."""

    left: np.ndarray
    centre: np.ndarray
    twin: np.ndarray
    right: np.ndarray

    def passages(self, width: int) -> tuple[np.ndarray, ...]:
        """Return passages of exactly ``width`` tokens as ``(centre, start, stop, unique)`` groups.

        A group's passages begin in ``[start, stop)``, and ``unique`` is true if none contains its
        minimum hash twice. A window whose passages all repeat their minimum is merged into the
        previous group; otherwise repetitive text would produce nearly one group per token.
        """
        start = np.maximum(self.left, self.centre - width + 1)
        stop = np.minimum(self.centre, self.right - width) + 1
        merged = np.zeros(len(start), bool)
        merged[1:] = (self.twin[:-1] == self.centre[1:]) & (stop[:-1] == start[1:])
        merged &= self.twin < start + width
        unique = (self.twin >= stop - 1 + width) & ~np.roll(merged, -1)
        return (
            self.centre[~merged],
            start[~merged],
            stop[~np.roll(merged, -1)],
            unique[~merged],
        )


def compact_windows(hashes: np.ndarray, bounds: np.ndarray, min_width: int) -> Windows:
    """Return each sequence's windows of at least ``min_width`` tokens, sorted by centre.

    The trees of all sequences are built together, one level at a time. Ties go to the leftmost
    hash, so equal minima form a chain of right children, which is processed as one level.
    """
    levels = [np.empty((4, 0), np.int64)]
    left, right = bounds[:-1], bounds[1:]
    while (wide_enough := right - left >= min_width).any():
        left = left[wide_enough]
        right = right[wide_enough]
        positions = concat_ranges(left, right - left)
        values = hashes[positions]
        starts = offsets(right - left)[:-1]
        minima = np.flatnonzero(
            values == np.minimum.reduceat(values, starts).repeat(right - left)
        )
        centre = positions[minima]
        subtree = np.searchsorted(starts, minima, "right") - 1
        is_first = run_starts(subtree)
        window_left = np.where(is_first, left[subtree], np.roll(centre, 1) + 1)
        is_last = np.roll(is_first, -1)
        next_minimum = np.where(is_last, right[subtree], np.roll(centre, -1))
        levels.append(np.stack([window_left, centre, next_minimum, right[subtree]]))
        left = np.concatenate([window_left, centre[is_last] + 1])
        right = np.concatenate([centre, right])
    windows = np.concatenate(levels, axis=1)
    windows = windows[:, windows[-1] - windows[0] >= min_width]
    return Windows(*windows[:, np.argsort(windows[1])])
