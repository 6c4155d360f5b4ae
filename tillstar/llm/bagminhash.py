"""BagMinHash signatures of weighted sets (Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets").

Weights are integer level counts. Each element has a rate-1 Poisson process per level, and each point is assigned to a
random signature component. A component stores the earliest point from any level up to the element's weight. The
probability that two bags match in a component therefore equals their weighted Jaccard similarity.

To avoid iterating over levels, one process covers a range of levels at their combined rate, and is split in half only
while its next point could still update the signature. Updates are vectorised across all processes in a batch.
"""

from typing import NamedTuple, Self

import numpy as np

from tillstar.llm.batches import expand_run_lengths
from tillstar.llm.hashing import splitmix64

# Target number of points per round. When few processes remain, each advances several steps at once.
_POINTS_PER_ROUND = 8192
_MAX_STEPS = 256
_STRIDE = np.uint64(0xD1342543DE82EF95)
# Points are packed into a uint64: the float32 time (the sort key) in the high 32 bits and an ID in the low 32 bits.
_NO_POINT = np.uint64(0x7F800000 << 32)


class Bags(NamedTuple):
    """``count`` non-empty bags as parallel arrays of bag index (``owner``), 64-bit element and weight."""

    count: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray


class _PoissonProcesses(NamedTuple):
    """Poisson processes that each span ``width`` levels of one element, whose weight covers the lowest ``reach``.

    ``time`` is the arrival time of the next point, and ``state`` is the RNG state used to sample it.
    """

    owner: np.ndarray
    width: np.ndarray
    reach: np.ndarray
    time: np.ndarray
    state: np.ndarray

    def where(self, condition: np.ndarray) -> Self:
        indices = np.flatnonzero(condition)
        return self._make(values.take(indices) for values in self)


def bagminhash(bags: Bags, signature_size: int, seed: int = 0) -> np.ndarray:
    """Return a signature of ``signature_size`` 32-bit components per bag, independent of the other bags."""
    min_points = np.full((bags.count, signature_size), _NO_POINT)
    active = _init_processes(bags, seed)
    while len(active.owner):
        next_processes = (
            _advance_leaf_processes(active.where(active.width == 1), min_points),
            *_split_processes(active.where(active.width > 1)),
        )
        active = _PoissonProcesses(*map(np.concatenate, zip(*next_processes)))
        max_times = (min_points.max(axis=1) >> 32).astype(np.uint32).view(np.float32)
        active = active.where(
            (active.reach > 0)
            & (active.time.astype(np.float32) <= max_times[active.owner])
        )
    return min_points.astype(np.uint32)


def _init_processes(bags: Bags, seed: int) -> _PoissonProcesses:
    """Create processes for the level ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on, until each weight is covered."""
    entry_idx, range_idx = expand_run_lengths(np.frexp(bags.weight - 1)[1] + 1)
    lower_bound = (1 << range_idx) >> 1
    width = np.maximum(lower_bound, 1)
    state = splitmix64(
        bags.element[entry_idx]
        ^ splitmix64(np.arange(64, dtype=np.uint64) + np.uint64(64 * seed))[range_idx]
    )
    return _PoissonProcesses(
        bags.owner[entry_idx],
        width,
        bags.weight[entry_idx] - lower_bound,
        _sample_exponential(splitmix64(state)) / width,
        state,
    )


def _split_processes(
    parents: _PoissonProcesses,
) -> tuple[_PoissonProcesses, _PoissonProcesses]:
    """Split each range in two. A random half inherits the next point, and the other restarts from that point's time."""
    width = parents.width // 2
    inheriting_half = splitmix64(~parents.state) & 1

    def build_half(is_upper: int) -> _PoissonProcesses:
        state = splitmix64(parents.state + np.uint64(1 + is_upper))
        time = parents.time + np.where(
            inheriting_half == is_upper,
            0.0,
            _sample_exponential(splitmix64(state)) / width,
        )
        return _PoissonProcesses(
            parents.owner, width, parents.reach - is_upper * width, time, state
        )

    return build_half(0), build_half(1)


def _advance_leaf_processes(
    leaves: _PoissonProcesses, min_points: np.ndarray
) -> _PoissonProcesses:
    """Advance single-level processes, updating ``min_points`` in place with their next points."""
    steps = min(1 + _POINTS_PER_ROUND // (len(leaves.owner) + 1), _MAX_STEPS)
    states = leaves.state + _STRIDE * np.arange(steps + 1, dtype=np.uint64)[:, None]
    random_bits = splitmix64(states)
    times = np.cumsum(
        np.vstack([leaves.time, _sample_exponential(random_bits[1:])]), axis=0
    )
    point_hashes = splitmix64(random_bits[:-1])
    signature_size = min_points.shape[1]
    component_idx = ((point_hashes >> 32) * np.uint64(signature_size) >> 32).view(
        np.int64
    )
    packed_points = times[:-1].astype(np.float32).view(np.uint32).astype(
        np.uint64
    ) << 32 | point_hashes & np.uint64(0xFFFFFFFF)
    np.minimum.at(
        min_points.reshape(-1),
        (leaves.owner * signature_size + component_idx).ravel(),
        packed_points.ravel(),
    )
    return leaves._replace(time=times[-1], state=states[-1])


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    return -np.log(((random_bits >> 12).view(np.int64) + 0.5) * 2.0**-52)
