"""DartMinHash signatures of weighted sets (Christiani, 2020).

Each element seeds a sequence of pseudorandom (height, time) points, called darts, that is the same
for all sets. A dart hits a set if its height is below the set's weight for that element. Each dart
hashes to one signature coordinate, which stores the minimum time among its hits. Two sets then
agree on a coordinate with probability equal to their weighted Jaccard similarity.

Only early darts can be the minimum, so about ``k log k`` darts fill ``k`` coordinates. Classic
MinHash would hash every element ``k`` times.
"""

import math

import numpy as np

from postlens.llm.arrays import mix64

# The fractional part of the golden ratio in 64 bits. Its multiples give evenly distributed seeds.
_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_STRIPS_PER_BATCH = 2**16
_EMPTY = np.iinfo(np.uint64).max
# The Poisson(1) CDF, scaled to the 64-bit hash range.
_POISSON_CDF_THRESHOLDS = np.array(
    [
        int(sum(1 / math.factorial(i) for i in range(n_terms)) / math.e * 2**64)
        for n_terms in range(1, 16)
    ],
    np.uint64,
)


def weights_to_strips(
    elements: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each distinct element's weight into unit strips; return hashes and fill fractions.

    For integer weights, the strips' Jaccard similarity equals the elements' weighted Jaccard
    similarity.
    """
    element_idx, levels = _expand_counts(np.ceil(weights).astype(np.int64))
    return mix64(elements[element_idx] + levels * _STRIDE), np.minimum(
        weights[element_idx] - levels, 1
    )


def dart_signature(
    strips: np.ndarray, fill_fractions: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return the earliest hit time for each signature coordinate. Requires at least one strip."""
    signature = np.full(n_hashes, _EMPTY)
    periods = np.arange(
        math.ceil(n_hashes * (math.log(n_hashes) + 1) / fill_fractions.sum())
    )
    periods = periods.astype(np.uint64)
    while signature.max() == _EMPTY:
        for start in range(0, len(strips), _STRIPS_PER_BATCH):
            batch_slice = slice(start, start + _STRIPS_PER_BATCH)
            _update_signature(
                signature, strips[batch_slice], fill_fractions[batch_slice], periods
            )
        periods += np.uint64(len(periods))
    return signature


def _update_signature(
    signature: np.ndarray,
    strips: np.ndarray,
    fill_fractions: np.ndarray,
    periods: np.ndarray,
) -> None:
    # A cell is a (strip, time period) pair whose dart count is drawn from Poisson(1).
    cells = mix64(strips + (periods * _STRIDE)[:, None]).ravel()
    cell_idx, dart_idx = _expand_counts(_POISSON_CDF_THRESHOLDS.searchsorted(cells))
    darts = mix64(cells[cell_idx] + dart_idx * _STRIDE)
    period_idx, strip_idx = np.divmod(cell_idx, len(strips))
    # Dart bit layout, high to low: time within the period (32), height (16), coordinate (16).
    times = periods[period_idx] << 32 | darts >> 32
    is_hit = (darts >> 16 & 0xFFFF) < fill_fractions[strip_idx] * 0x10000
    coordinates = ((darts & 0xFFFF) * len(signature) >> 16).view(np.int64)
    np.minimum.at(signature, coordinates[is_hit], times[is_hit])


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and its offset within the group."""
    group_idx = np.arange(len(counts)).repeat(counts)
    return group_idx, (
        np.arange(len(group_idx)) - (counts.cumsum() - counts)[group_idx]
    ).view(np.uint64)
