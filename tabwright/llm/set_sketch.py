"""SetSketch (Ertl 2021): one byte per register, mergeable and locality-sensitive.

Each element draws an exponentially distributed value for every register. The register stores the
minimum draw, quantised to exponentially spaced levels and clipped to a byte; smaller draws map to
higher levels. The sketch of a union is the element-wise maximum of the sketches, and the collision
probability of two corresponding registers is at least the Jaccard similarity of their sets.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tabwright.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_row_indices

NUM_REGISTERS = 256
BASE = 1.12
RATE = 20.0

_SETS_PER_BATCH = 64
_SIMILARITY_GRID = np.linspace(0, 1, 129)


class Banding(NamedTuple):
    bands: int
    registers: int


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. Empty sets give all zeros."""
    minima = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf)
    for start in range(0, len(minima), _SETS_PER_BATCH):
        batch_offsets = offsets[start : start + _SETS_PER_BATCH + 1]
        batch_minima = minima[start : start + _SETS_PER_BATCH]
        _update_register_minima(
            batch_minima,
            elements[batch_offsets[0] : batch_offsets[-1]],
            offsets_to_row_indices(batch_offsets),
        )
    levels = np.floor(1 - np.log(minima / (RATE * NUM_REGISTERS)) / math.log(BASE))
    return np.clip(levels, 0, 255).astype(np.uint8)


def merge_sketches(sketches: np.ndarray) -> np.ndarray:
    """Merge sketches, given one per row, into the sketch of the union of their sets."""
    return sketches.max(axis=0)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to several others, given their cardinalities.

    This is a maximum likelihood estimate from the counts of greater, smaller and equal registers.
    """
    n_greater = (sketch > other_sketches).sum(axis=1)
    n_less = (sketch < other_sketches).sum(axis=1)
    rel_size = (size / (size + other_sizes))[:, None]
    other_rel_size = 1 - rel_size
    grid = _SIMILARITY_GRID * np.minimum(
        rel_size / other_rel_size, other_rel_size / rel_size
    )
    p_greater = _prob_register_greater(rel_size - other_rel_size * grid)
    p_less = _prob_register_greater(other_rel_size - rel_size * grid)
    outcomes = (
        (n_greater, p_greater),
        (n_less, p_less),
        (NUM_REGISTERS - n_greater - n_less, 1 - p_greater - p_less),
    )
    log_likelihood = sum(count[:, None] * np.log(prob) for count, prob in outcomes)
    return grid[np.arange(len(grid)), log_likelihood.argmax(axis=1)]


def choose_banding(similarity: float, miss_rate: float) -> Banding:
    """Choose the widest LSH bands whose false negative rate at ``similarity`` is <= ``miss_rate``."""
    for width in range(NUM_REGISTERS, 0, -1):
        for bands in range(1, NUM_REGISTERS // width + 1):
            if (1 - similarity**width) ** bands <= miss_rate:
                return Banding(bands, width)
    raise ValueError(
        f"{NUM_REGISTERS} registers cannot find a similarity of {similarity} reliably."
    )


def binomial_lower_bound(trials: int, prob: float, miss_rate: float) -> int:
    """Return the largest k with P(X < k) <= ``miss_rate``, where X ~ Binomial(trials, prob)."""
    cdf = 0.0
    for count in range(trials):
        cdf += math.comb(trials, count) * prob**count * (1 - prob) ** (trials - count)
        if cdf > miss_rate:
            return count
    return trials


def _update_register_minima(
    minima: np.ndarray, seeds: np.ndarray, set_indices: np.ndarray
) -> None:
    """Update ``minima`` in place with each element's ascending draws, assigned to random registers.

    An element stops once its draws can no longer lower any register of its set. The draws form a
    Poisson process, so the first draw for each register is exponentially distributed and
    independent of the other registers. In a large set, most elements stop after one draw.
    """
    last_draws, n_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        steps = np.arange(n_draws + 1, n_draws + n_draws // 2 + 2, dtype=np.uint64)
        bits = mix64(seeds + steps[:, None] * GOLDEN_GAMMA)
        uniform = ((bits >> 12).view(np.int64) + 0.5) / 2**52
        draws = last_draws - np.log(uniform).cumsum(axis=0)
        registers = set_indices * NUM_REGISTERS + (bits & (NUM_REGISTERS - 1)).view(
            np.int64
        )
        np.minimum.at(minima.reshape(-1), registers.ravel(), draws.ravel())
        active = np.flatnonzero(draws[-1] < minima.max(axis=1)[set_indices])
        seeds = seeds[active]
        set_indices = set_indices[active]
        last_draws = draws[-1][active]
        n_draws = int(steps[-1])


def _prob_register_greater(diff_fraction: np.ndarray) -> np.ndarray:
    return -np.log1p(-np.maximum(diff_fraction, 1e-12) * (BASE - 1) / BASE) / math.log(
        BASE
    )
