"""SetSketch: mergeable registers from which the similarity of two sets is estimated by likelihood."""

from __future__ import annotations

import numpy as np

from cardlake.llm.text import mix

BASE = 1.001
LARGEST = 65_534


def sketch(items: np.ndarray, registers: int) -> np.ndarray:
    """Registers of a set of 64-bit hashes.

    Each register hashes all items anew and keeps the smallest value, taken as
    an exponential variable, on a scale of steps by the factor ``BASE``, from 0
    up to ``LARGEST`` + 1.  The sketch of a union is the larger value of each
    register.  An empty set has zeros only.
    """
    if not len(items):
        return np.zeros(registers, np.uint16)
    seeds = mix(np.arange(1, 2 * registers + 1, dtype=np.uint64))
    factors, shifts = seeds[:registers] | np.uint64(1), seeds[registers:]
    smallest = np.full(registers, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(items), 256):
        hashed = items[start : start + 256, None] * factors + shifts
        np.minimum(smallest, hashed.min(0), out=smallest)
    waiting = -np.log1p(-np.maximum(smallest.astype(np.float64), 1.0) / 2.0**64 * (1 - 1e-12)) / 20
    return np.clip(np.floor(1 - np.log(waiting) / np.log(BASE)), 0, LARGEST + 1).astype(np.uint16)


def _log_likelihood(similarity, larger, smaller, equal, share, other_share):
    """Of a Jaccard similarity, given how many registers are larger, smaller and equal in the first of two sets."""

    def chance(x):
        return np.maximum(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12)

    up, down = chance(share - other_share * similarity), chance(other_share - share * similarity)
    same = np.maximum(1 - up - down, 1e-12)
    return larger * np.log(up) + smaller * np.log(down) + equal * np.log(same)


def may_reach(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray, threshold: float, deviations: float = 5.5) -> np.ndarray:
    """Whether pairs of sketches (rows) of sets of known sizes are compatible with a similarity of ``threshold``.

    The similarity is estimated from all registers jointly by maximum
    likelihood.  A pair is given up only if ``threshold`` lies that many
    standard deviations above the estimate.
    """
    larger, smaller = (one > other).sum(1), (one < other).sum(1)
    equal = one.shape[1] - larger - smaller
    share = sizes / (sizes + other_sizes)
    # Reached if one set contains the other; a single division rounds as the threshold does.
    most = np.minimum(sizes, other_sizes) / np.maximum(sizes, other_sizes)
    args = [x[:, None] for x in (larger, smaller, equal, share, 1 - share)]
    grid = np.linspace(0, 1, 65)[None, :] * most[:, None]
    likely = _log_likelihood(grid, *args)
    best = grid[np.arange(len(grid)), likely.argmax(1)]
    at_threshold = _log_likelihood(np.minimum(threshold, most)[:, None], *args)[:, 0]
    return (most >= threshold) & ((best >= threshold) | (likely.max(1) - at_threshold < deviations**2 / 2))
