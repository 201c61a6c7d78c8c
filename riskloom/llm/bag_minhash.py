"""Multiset signatures whose per-slot collision probability is the weighted Jaccard similarity.

Implements BagMinHash (Ertl 2018). Weights are discretised into levels, here one per occurrence.
Each level of each element has a Poisson process whose points are assigned to random signature
slots. A slot stores the minimum arrival time over the levels present in the bag.

Levels form a hierarchy, so the cost per element is logarithmic in its weight. One process runs for
each of the ranges 1, 2, 3-4, 5-8 and so on, at the combined rate of its levels. Random bits bisect
the range to assign each point to a single level. A process stops as soon as its time passes the
signature's maximum value.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm import arrays

# Arrival times are integers so that they do not depend on summation order.
_TICKS_PER_UNIT = float(1 << 40)
_MAX_TICK = np.iinfo(np.int64).max
_POSITION_BITS = 20
_POINTS_PER_STEP = 1 << 14


class Bags(NamedTuple):
    """A flattened batch of multisets, each with ``n_distinct`` integer-weighted elements."""

    n_distinct: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand bags into sets with one hash per occurrence; return the hashes and set offsets."""
        ordinals = arrays.concat_ranges(0, self.weights).view(np.uint64)
        hashes = np.repeat(self.elements, self.weights) + ordinals * arrays.GOLDEN_GAMMA
        offsets = arrays.lengths_to_offsets(self.weights)[
            arrays.lengths_to_offsets(self.n_distinct)
        ]
        return hashes.view(np.int64), offsets


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Count each text's lowercased shingles of ``width`` words.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words, n_words = arrays.split_words(pc.utf8_lower(texts))
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    offsets = arrays.lengths_to_offsets(np.maximum(n_words, width))
    symbols = np.zeros(offsets[-1], dtype=np.uint64)
    symbols[arrays.concat_ranges(offsets[:-1], n_words)] = arrays.hash_words(words)
    shingles = arrays.hash_ngrams(symbols, width)[
        arrays.concat_ranges(offsets[:-1], n_shingles)
    ]
    shingle_offsets = arrays.lengths_to_offsets(n_shingles)
    for start, end in pairwise(shingle_offsets.tolist()):
        shingles[start:end].sort()
    starts, weights = arrays.find_runs(arrays.segment_ids(n_shingles), shingles)
    return Bags(
        np.diff(np.searchsorted(starts, shingle_offsets)), shingles[starts], weights
    )


def compute_signatures(bags: Bags, n_hashes: int) -> np.ndarray:
    """Compute a BagMinHash signature of ``n_hashes`` values for each bag, one per row."""
    n_ranges = np.frexp(bags.weights - 1)[1] + 1
    elem_ids = arrays.segment_ids(n_ranges)
    range_ids = arrays.concat_ranges(0, n_ranges)
    range_starts = 1 << range_ids >> 1
    n_levels, n_present = (
        np.maximum(range_starts, 1),
        bags.weights[elem_ids] - range_starts,
    )
    state = arrays.mix64(bags.elements[elem_ids] + range_ids.view(np.uint64))
    bag, clock = arrays.segment_ids(bags.n_distinct)[elem_ids], np.zeros(
        len(state), dtype=np.int64
    )

    signatures = np.full((len(bags.n_distinct), n_hashes), _MAX_TICK)
    while len(state):
        n_points = min(n_hashes, max(1, _POINTS_PER_STEP // len(state)))
        states = (
            state
            + np.arange(1, n_points + 1, dtype=np.uint64)[:, None] * arrays.GOLDEN_GAMMA
        )
        draws = arrays.mix64(states)
        uniform = ((draws >> _POSITION_BITS).view(np.int64) + 0.5) / (
            1 << 64 - _POSITION_BITS
        )
        times = (np.log(uniform) * -_TICKS_PER_UNIT / n_levels).astype(np.int64)
        for arrival_time in times:
            arrival_time += clock
            clock = arrival_time
        slot = (
            draws.view(np.int64) & (1 << _POSITION_BITS) - 1
        ) * n_hashes >> _POSITION_BITS
        level = arrays.mix64(draws).view(np.int64) & n_levels - 1
        valid_times = np.where(level < n_present, times, _MAX_TICK)
        np.minimum.at(
            signatures.ravel(), (bag * n_hashes + slot).ravel(), valid_times.ravel()
        )

        active = np.flatnonzero(clock < signatures.max(axis=1)[bag])
        state, clock, bag, n_levels, n_present = (
            values[active] for values in (states[-1], clock, bag, n_levels, n_present)
        )
    return signatures


def rows_per_band(n_hashes: int, threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band size that misses ``threshold`` pairs at most ``max_miss_rate``.

    The miss rate is the probability that a pair with that similarity shares no band.
    """
    for band_size in range(n_hashes, 0, -1):
        if (1 - threshold**band_size) ** (n_hashes // band_size) <= max_miss_rate:
            return band_size
    raise ValueError(
        f"a signature of {n_hashes} values is too short for a threshold of {threshold}"
    )


def compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Compute LSH keys per signature, hashing each ``band_size``-value band with its position."""
    n_bands = signatures.shape[1] // band_size
    position_salts = (
        np.arange(n_bands * band_size, dtype=np.uint64) * arrays.GOLDEN_GAMMA
    )
    hashes = arrays.mix64(
        signatures[:, : n_bands * band_size].astype(np.uint64) + position_salts
    )
    return (
        hashes.reshape(len(signatures), n_bands, band_size).sum(axis=2).view(np.int64)
    )
