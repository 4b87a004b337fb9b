"""BagMinHash (Ertl, 2018): signatures whose components match with probability equal to the weighted Jaccard similarity.

Each unit of an element's weight has a rate-1 Poisson process whose points are assigned to random components. A
component's value is the bag's earliest point assigned to it. Weights are counts, so the levels 1, 2, 3, ... are an
exact discretisation and the estimate is unbiased.

The processes form a hierarchy. One process represents a range of levels and is split only when its next point is early
enough to affect the signature, so the cost is logarithmic in the weight and most elements need a single point. The
top-level ranges are (0, 1], (1, 2], (2, 4] and so on, so the common weight of 1 needs no splitting. All random numbers
are seeded by the element and the range, so points are consistent across bags. Processing is vectorised over many bags.
"""

from typing import NamedTuple

import numpy as np

from cordonlens.llm.batches import concat_ranges, run_start_mask, splitmix64

# A point packs its float32 time into the high 32 bits and a hash into the low 32, so the minimum is the earliest point.
_EMPTY_SLOT = np.uint64(np.float32(np.inf).view(np.uint32)) << np.uint64(32)
_POINTS_PER_PASS = 1 << 16


class Bags(NamedTuple):
    """Multisets as parallel arrays, sorted by bag: `element` (a 64-bit hash) occurs `weight` times in `bag`."""

    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    @classmethod
    def counted(cls, elements: np.ndarray, offsets: np.ndarray) -> "Bags":
        """Build bags by counting occurrences of each element between consecutive offsets."""
        elements = elements.copy()
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            elements[start:end].sort()
        bag_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        run_starts = np.flatnonzero(run_start_mask(elements) | run_start_mask(bag_ids))
        return cls(
            bag_ids[run_starts],
            elements[run_starts],
            np.diff(run_starts, append=len(elements)),
        )


class _Processes(NamedTuple):
    """Poisson processes at their next point. Each spans `levels` levels; the first `owned` are within the weight."""

    bag: np.ndarray
    levels: np.ndarray
    owned: np.ndarray
    state: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(field[indices] for field in self))


def compute_signatures(bags: Bags, n_bags: int, size: int, seed: int = 0) -> np.ndarray:
    """Return a signature of `size` 32-bit values for each bag. Empty bags get all zeros."""
    min_points = np.full((n_bags, size), _EMPTY_SLOT)
    processes = _init_processes(bags, seed)
    # Estimated time to fill a signature. Affects only processing order: later processes are deferred for pruning.
    horizon = (
        size
        * (np.log(size) + 1)
        / np.maximum(1, np.bincount(bags.bag, bags.weight, n_bags))
    )
    while len(processes.bag):
        within_horizon = processes.time <= horizon[processes.bag]
        leaves, siblings = _descend_to_leaves(processes.where(within_horizon))
        pending = [
            processes.where(~within_horizon),
            *siblings,
            *_record_points(leaves, horizon, min_points),
        ]
        max_times = (min_points.max(axis=1) >> 32).astype(np.uint32).view(np.float32)
        processes = _concat_processes(
            [
                part.where(part.time.astype(np.float32) <= max_times[part.bag])
                for part in pending
            ]
        )
        horizon *= 1.25
    return min_points.astype(np.uint32)


def weighted_jaccard(
    bags: Bags, n_bags: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact weighted Jaccard similarity (sum of minima / sum of maxima) for all `left`, `right` bag pairs.

    Treating each occurrence of an element as a distinct element makes the intersections a product of binary matrices.
    """
    bag_ids = np.repeat(bags.bag, bags.weight)
    occurrence_hashes = splitmix64(
        np.repeat(bags.element, bags.weight)
    ) + concat_ranges(0, bags.weight).astype(np.uint64)
    order = np.argsort(occurrence_hashes)
    is_run_start = run_start_mask(occurrence_hashes[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = bag_ids[order][is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersection = np.zeros((len(left), len(right)))
    n_columns = columns.max(initial=-1) + 1
    block_size = max(1, (1 << 22) // n_bags)
    for start in range(0, n_columns, block_size):
        block = slice(*np.searchsorted(columns, [start, start + block_size]))
        membership = np.zeros((n_bags, min(block_size, n_columns - start)), np.float32)
        membership[rows[block], columns[block] - start] = 1
        intersection += membership[left] @ membership[right].T
    total_weights = np.bincount(bag_ids, minlength=n_bags)
    return intersection / np.maximum(
        1, total_weights[left, None] + total_weights[right] - intersection
    )


def _concat_processes(parts: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts, strict=True)))


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Sample a rate-1 exponential distribution using the upper 40 bits of each value."""
    return -np.log(((random_bits >> 24).view(np.int64) + 0.5) / (1 << 40))


def _init_processes(bags: Bags, seed: int) -> _Processes:
    range_counts = np.frexp(bags.weight - 1)[1] + 1
    row = np.repeat(np.arange(len(range_counts)), range_counts)
    range_index = concat_ranges(0, range_counts)
    lower_bound = (1 << range_index) >> 1
    levels = np.maximum(1, lower_bound)
    state = splitmix64(
        bags.element[row] ^ splitmix64(np.arange(64) + 64 * seed)[range_index]
    )
    return _Processes(
        bags.bag[row],
        levels,
        bags.weight[row] - lower_bound,
        state,
        _sample_exponential(state) / levels,
    )


def _descend_to_leaves(processes: _Processes) -> tuple[_Processes, list[_Processes]]:
    """Split each process down to a single level. Return the leaves and unvisited siblings within the element's weight.

    At each split, the point falls into either half with equal probability, and the sibling restarts from its time.
    """
    leaves, siblings = [], []
    while True:
        leaves.append(processes.where(processes.levels == 1))
        bag, levels, owned, state, time = processes.where(processes.levels > 1)
        if not len(bag):
            return _concat_processes(leaves), siblings
        half = levels // 2
        offset = half * (state & np.uint64(1)).view(np.int64)
        sibling_state = splitmix64(~state)
        sibling = _Processes(
            bag,
            half,
            owned - (half - offset),
            sibling_state,
            time + _sample_exponential(sibling_state) / half,
        )
        siblings.append(sibling.where(sibling.owned > 0))
        processes = _Processes(
            bag, half, owned - offset, splitmix64(state), time
        ).where(owned > offset)


def _record_points(
    leaves: _Processes, horizon: np.ndarray, min_points: np.ndarray
) -> list[_Processes]:
    """Update `min_points` in place with the leaves' points, and return the processes once they pass the horizon."""
    deferred, size = [], min_points.shape[1]
    while len(leaves.bag):
        expected_points = (horizon[leaves.bag] - leaves.time).mean()
        steps = max(1, min(int(expected_points), _POINTS_PER_PASS // len(leaves.bag)))
        random_bits = splitmix64(
            leaves.state + np.arange(steps, dtype=np.uint64)[:, None]
        )
        times = np.cumsum(
            np.vstack((leaves.time, _sample_exponential(random_bits))), axis=0
        )
        components = ((random_bits & np.uint64(0xFFFFFF)).view(np.int64) * size) >> 24
        points = (
            times[:-1].astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            | random_bits >> 32
        )
        np.minimum.at(
            min_points.reshape(-1),
            (leaves.bag * size + components).ravel(),
            points.ravel(),
        )
        leaves = leaves._replace(state=leaves.state + np.uint64(steps), time=times[-1])
        within_horizon = leaves.time <= horizon[leaves.bag]
        deferred.append(leaves.where(~within_horizon))
        leaves = leaves.where(within_horizon)
    return deferred
