"""Plan a Hamming distance search using the general pigeonhole principle.

Split the 64 bits into m parts and give part i a threshold t_i >= -1, such that the t_i + 1 sum to
d + 1. For any such allocation, two values within Hamming distance d differ by at most t_i bits in
some part i. Thresholds can therefore be chosen per value, to avoid probing the parts in which it
has many neighbours. See Qin et al., "GPH: Similarity Search in Hamming Space" (2018).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from math import ceil, comb

import numpy as np

FINGERPRINT_BITS = 64
# Maximum width of a segment of a part. Candidate counts are estimated from per-segment histograms.
SEGMENT_BITS = 11
# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 30


def choose_part_count(num_values: int, distance: int) -> int:
    """Choose three parts, or two if `num_values` overfills the buckets. Affects cost, not results."""

    def estimate_cost(num_parts: int) -> float:
        width = FINGERPRINT_BITS // num_parts
        budgets = [
            len(split) for split in np.array_split(range(distance + 1), num_parts)
        ]
        return sum(_hamming_ball_size(width, budget - 1) for budget in budgets) * (
            _PROBE_COST + num_values / 2**width
        )

    return min((3, 2), key=estimate_cost)


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack uint64 `values` into one row of bits each, least significant bit first."""
    raw_bytes = values.astype("<u8", copy=False).view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, FINGERPRINT_BITS)


def group_bits(
    cooccurrence: np.ndarray, num_values: int, num_parts: int
) -> list[list[int]]:
    """Split the bits into evenly sized parts, grouping correlated bits together.

    `cooccurrence[i, j]` counts the values with both bits set. Concentrating the redundancy in a few
    parts keeps the others selective, so threshold allocation can favour them.
    """
    bit_means = np.diag(cooccurrence) / num_values
    covariance = cooccurrence / num_values - np.outer(bit_means, bit_means)
    std_products = np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))
    # Like a duplicate bit, a constant bit adds no information, so treat it as fully correlated.
    correlation = np.divide(
        np.abs(covariance),
        std_products,
        out=np.ones_like(std_products),
        where=std_products > 0,
    )
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for size in map(len, np.array_split(unassigned, num_parts)):
        group: list[int] = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def split_into_segments(part: Sequence[int]) -> list[np.ndarray]:
    """Split a part's bits into segments short enough for a histogram."""
    return np.array_split(part, ceil(len(part) / SEGMENT_BITS))


def project_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given `bits` from each value and pack them into an integer."""
    return bit_matrix(values)[:, bits] @ (1 << np.arange(len(bits)))


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds `[part, value]`, using vectorized dynamic programming.

    `costs[part, t + 1, value]` is the cost of threshold t, from -1 up to the search distance.
    """
    num_parts, num_levels, num_values = costs.shape
    # min_costs[n] is the minimum cost of allocating n of the d + 1 units to the parts seen so far.
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [cost[: n + 1] + min_costs[n::-1] for n in range(num_levels)]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    units = np.empty((num_parts, num_values), np.int64)
    remaining = np.full(num_values, num_levels - 1)
    for part in range(num_parts - 1, 0, -1):
        units[part] = choices[part - 1][remaining, np.arange(num_values)]
        remaining = remaining - units[part]
    units[0] = remaining
    return units - 1


@dataclass(frozen=True)
class SearchPlan:
    """The bit positions of each part, and one histogram of all values per segment, in order."""

    distance: int
    parts: list[list[int]]
    histograms: np.ndarray

    def buckets(self, values: np.ndarray, part: int) -> np.ndarray:
        """Return each value's bucket id for one part. Ids never collide across parts."""
        return project_bits(values, self.parts[part]) | (
            part << (FINGERPRINT_BITS // 2)
        )

    def probes(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bucket ids and the values that must probe them to find every neighbour."""
        for part, thresholds in enumerate(allocate_thresholds(self.costs(values))):
            bucket_ids = self.buckets(values, part)
            for flipped in range(thresholds.max() + 1):
                selected = thresholds >= flipped
                masks = _bit_flip_masks(len(self.parts[part]), flipped)
                yield (bucket_ids[selected, None] ^ masks).ravel(), np.repeat(
                    values[selected], len(masks)
                )

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Estimate the probe and candidate cost of each threshold, for `allocate_thresholds`.

        A part's segments are assumed independent, so their distance distributions are convolved.
        """
        num_levels = self.distance + 1
        histograms = iter(self.histograms)
        costs = np.zeros((len(self.parts), num_levels + 1, len(values)))
        for cost, part in zip(costs, self.parts):
            candidate_counts = np.zeros((num_levels, len(values)))
            candidate_counts[0] = self.histograms[0].sum()
            for bits in split_into_segments(part):
                probs = _distance_distribution(next(histograms), num_levels)[
                    :, project_bits(values, bits)
                ]
                candidate_counts = np.stack(
                    [
                        (candidate_counts[: n + 1] * probs[n::-1]).sum(0)
                        for n in range(num_levels)
                    ]
                )
            probe_counts = np.array(
                [
                    _hamming_ball_size(len(part), threshold)
                    for threshold in range(num_levels)
                ]
            )
            cost[1:] = (
                candidate_counts.cumsum(axis=0) + _PROBE_COST * probe_counts[:, None]
            )
        return costs


def _distance_distribution(histogram: np.ndarray, num_levels: int) -> np.ndarray:
    """Return `[n, pattern]`: the fraction of a segment's values at distance n from the pattern."""
    probs = np.zeros((num_levels, len(histogram)))
    probs[0] = histogram / histogram.sum()
    for bit in range(SEGMENT_BITS):
        probs[1:] += probs[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return probs


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, flipped) for flipped in range(radius + 1))


@cache
def _bit_flip_masks(width: int, flipped: int) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(width), flipped)]
    )
