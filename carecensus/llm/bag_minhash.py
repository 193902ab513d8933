"""BagMinHash (Ertl, 2018): signatures whose slot match rate estimates weighted Jaccard similarity.

Weights are discretised into unit levels. Each level of each element has a unit-rate Poisson
process whose points map to random signature slots. Each slot keeps the earliest point from any
level within the element's weight. To avoid simulating every level, a range of levels is treated
as one higher-rate process, which is bisected only while it can still produce an early point.

All randomness comes from hashing the element and the range, so points are consistent across bags.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from carecensus.llm.arrays import (
    to_exponential,
    mix64,
    offsets,
    segment_ids,
    concat_ranges,
)
from carecensus.llm.words import Bags

# Time is measured in integer ticks so that sums of interarrival times don't depend on batching.
_TICKS = 1 << 46
_MAX_TIME = np.iinfo(np.int64).max


class _Processes(NamedTuple):
    """Poisson processes over levels ``(low, high]`` of bag entries, with next arrival times."""

    entry: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray

    def where(self, keep: np.ndarray) -> "_Processes":
        keep = np.flatnonzero(keep)
        return _Processes(*(column[keep] for column in self))


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """Return one signature of ``size`` 16-bit values per bag."""
    bag_ids = segment_ids(bags.bounds)
    weights = np.bincount(bag_ids, bags.counts, len(bags.bounds) - 1)
    min_times = np.full((len(weights), size), _MAX_TIME)
    # Most bags fill every slot within this horizon. The rest are retried with a longer one.
    horizon = (_TICKS * size * (math.log(size) + 2) / np.maximum(weights, 1)).astype(
        np.int64
    )
    unfinished = weights > 0
    while unfinished.any():
        entries = np.flatnonzero(unfinished[bag_ids])
        for entry, time in _generate_points(bags, entries, horizon[bag_ids]):
            slot = (mix64(time.view(np.uint64)) >> 32) * size >> 32
            np.minimum.at(
                min_times.ravel(), bag_ids[entry] * size + slot.view(np.int64), time
            )
        unfinished &= (min_times == _MAX_TIME).any(axis=1)
        horizon *= 2
    return mix64(min_times.view(np.uint64)).astype(np.uint16)


def _generate_points(
    bags: Bags, entries: np.ndarray, horizon: np.ndarray
) -> Iterator[tuple]:
    """Yield ``(entry, time)`` for points up to the horizon on levels within each entry's weight."""
    # Start from the top-level ranges: (0, 1], (1, 2], (2, 4], (4, 8] and so on.
    depths = np.frexp(bags.counts[entries] - 1)[1] + 1
    entry = np.repeat(entries, depths)
    high = 1 << concat_ranges(0, depths)
    active = _start(bags, entry, high >> 1, high, 0)
    while len(active.entry):
        within_weight = active.low < bags.counts[active.entry]
        active = active.where(within_weight & (active.time <= horizon[active.entry]))
        is_single_level = active.high - active.low == 1
        yield from _run_levels(bags, active.where(is_single_level), horizon)
        active = _split_processes(bags, active.where(~is_single_level))


def _start(bags: Bags, entry, low, high, start_time) -> _Processes:
    gap = _interarrival_times(_seeds(bags, entry, low, high), rate=high - low)
    return _Processes(entry, low, high, start_time + gap)


def _split_processes(bags: Bags, parents: _Processes) -> _Processes:
    """Bisect each process. A random half inherits its point; the other restarts from that time."""
    entry, low, high, time = parents
    mid = (low + high) // 2
    in_lower = mix64(_seeds(bags, entry, low, high)) >> 63 == 0
    child = entry, np.where(in_lower, low, mid), np.where(in_lower, mid, high), time
    sibling = _start(
        bags, entry, np.where(in_lower, mid, low), np.where(in_lower, high, mid), time
    )
    return _Processes(*map(np.concatenate, zip(child, sibling)))


def _run_levels(bags: Bags, levels: _Processes, horizon: np.ndarray) -> Iterator[tuple]:
    """Simulate single-level processes to the horizon, sizing batches by expected point count."""
    entry, time = levels.entry, levels.time
    seed = _seeds(bags, entry, levels.low, levels.high)
    drawn = np.ones(len(entry), np.int64)
    yield entry, time
    while len(entry):
        draws = (horizon[entry] - time) // _TICKS + 1
        bounds = offsets(draws)
        level = segment_ids(bounds)
        elapsed = offsets(
            _interarrival_times(mix64(seed[level], concat_ranges(drawn, draws)), rate=1)
        )
        times = (time - elapsed[bounds[:-1]])[level] + elapsed[1:]
        within_horizon = times <= horizon[entry][level]
        yield entry[level[within_horizon]], times[within_horizon]
        last = bounds[1:] - 1
        active = np.flatnonzero(within_horizon[last])
        entry = entry[active]
        seed = seed[active]
        drawn = (drawn + draws)[active]
        time = times[last[active]]


def _seeds(
    bags: Bags, entry: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    # Every range in the hierarchy has a distinct midpoint, so low + high is a unique salt.
    return mix64(bags.elements[entry], low + high)


def _interarrival_times(hashes: np.ndarray, rate: np.ndarray | int) -> np.ndarray:
    return (to_exponential(hashes) * _TICKS / rate).astype(np.int64)
