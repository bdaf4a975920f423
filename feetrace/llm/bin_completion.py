"""Bin packing by bin completion, based on Korf, "An Improved Algorithm for Optimal Bin Packing".

The search fills one bin at a time. It places the largest remaining item and branches on the
undominated completions of that bin, fullest first. A branch is pruned once it wastes too much
capacity to use fewer bins than the incumbent. Best-fit decreasing provides the initial incumbent,
and improves it by completing partial solutions from the search.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]


def pack_bins(sizes: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack `sizes` (each 1 to `capacity`) into the fewest bins found within `steps` search steps.

    The result is never worse than best-fit decreasing, and is optimal if the search completes.
    """
    return _BinCompletionSearch(sizes, capacity, steps).run()


def best_fit(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack by best-fit decreasing: put each item, largest first, in the fullest bin it fits."""
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    residual_bits = 0
    for size in sorted(sizes, reverse=True):
        residual, items = capacity, ()
        if feasible_bits := residual_bits >> size:
            residual = size + (feasible_bits & -feasible_bits).bit_length() - 1
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bits ^= 1 << residual
        bins_by_residual[residual - size].append((*items, size))
        residual_bits |= 1 << (residual - size)
    return [
        items
        for residual in sorted(bins_by_residual)
        for items in bins_by_residual[residual]
    ]


def lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unavoidable waste next to large items."""
    counts, waste, carry = Counter(sizes), 0, 0
    for residual in range(1, (capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste - min(carry, 0)
        carry = max(carry, 0)
    return -(-(sum(size * count for size, count in counts.items()) + waste) // capacity)


class _BinCompletionSearch:
    """State of a single branch-and-bound search.

    Generators remove their items from `stock` (the unpacked items) while suspended, and restore
    them on backtracking. Sets of sizes and subset sums are stored as integer bitsets.
    """

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int) -> None:
        self.capacity = capacity
        self.steps = steps
        self.total = sum(sizes)
        self.stock = Counter(sizes)
        self.sizes = sorted(self.stock)
        self.size_bits = sum(1 << size for size in self.sizes)
        self.incumbent = best_fit(sizes, capacity)
        self.floor = lower_bound(sizes, capacity)

    def run(self) -> list[Bin]:
        path: list[Bin] = []
        stack = [self._completions(0)]
        rollout_interval = rollout_depth = len(self.incumbent) // 8 + 1
        while stack and self.steps > 0 and len(self.incumbent) > self.floor:
            items, total_waste = next(stack[-1], ((), 0))
            del path[len(stack) - 1 :]
            if not items:
                stack.pop()
                continue
            path.append(items)
            if not self.sizes or len(path) == rollout_depth:
                rollout_depth += rollout_interval
                candidate = path + best_fit(self.stock.elements(), self.capacity)
                self.incumbent = min(self.incumbent, candidate, key=len)
            if self.sizes:
                stack.append(self._completions(total_waste))
        return self.incumbent

    def _completions(self, prior_waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield each undominated bin containing the largest item, with the cumulative waste."""
        largest = self.sizes[-1]
        self._move(largest, -1)
        residual = limit = self.capacity - largest
        while limit >= 0 and self.steps > 0:
            subset_sum = self._fullest(limit)
            waste = residual - subset_sum
            limit = subset_sum - 1
            if not self._can_win(prior_waste + waste):
                break
            for subset in self._fillings(subset_sum):
                if self._can_win(prior_waste + waste) and not self._is_dominated(
                    subset, waste
                ):
                    yield (largest, *subset), prior_waste + waste
        self._move(largest, 1)

    def _can_win(self, total_waste: int) -> bool:
        return self.total + total_waste <= (len(self.incumbent) - 1) * self.capacity

    def _fullest(self, limit: int) -> int:
        """Return the largest subset sum of the remaining items that does not exceed `limit`."""
        if self.stock[limit]:
            return limit
        sum_bits, mask = 1, (2 << limit) - 1
        for size in self.sizes:
            if size > limit or sum_bits >> limit:
                break
            self.steps -= 1
            for _ in range(min(self.stock[size], limit // size)):
                sum_bits |= (sum_bits << size) & mask
        return sum_bits.bit_length() - 1

    def _fillings(self, target: int) -> Iterator[Bin]:
        """Yield subsets summing to `target`. Prefer few, evenly sized items to save small ones."""
        for count in range(target // self.sizes[0] + 1 if target else 1):
            yield from self._sets(target, count, target)

    def _sets(self, target: int, count: int, max_size: int) -> Iterator[Bin]:
        """Yield subsets of `count` items, each at most `max_size`, that sum to `target`."""
        self.steps -= 1
        if not count or not target or not self.sizes:
            if count == target == 0:
                yield ()
            return
        low = bisect_left(self.sizes, -(-target // count))
        high = bisect_right(
            self.sizes, min(max_size, target - (count - 1) * self.sizes[0])
        )
        for size in self.sizes[low:high]:
            if self.steps <= 0:
                return
            if count == 2 and not self.stock.get(target - size):
                continue
            for copies in range(min(self.stock[size], count, target // size), 0, -1):
                self._move(size, -copies)
                for rest in self._sets(
                    target - copies * size, count - copies, size - 1
                ):
                    yield (size,) * copies + rest
                self._move(size, copies)

    def _is_dominated(self, subset: Bin, waste: int) -> bool:
        """Check whether one remaining item can replace part of `subset` with no more waste."""
        sum_bits = multi_item_bits = 0
        for size in subset:
            multi_item_bits |= sum_bits << size
            sum_bits |= (sum_bits | 1) << size
        # A dominating item equals a multi-item sum, or exceeds any sum (even 0) by up to `waste`.
        span = 1
        larger_bits = (sum_bits | 1) << 1 if waste else 0
        while span < waste:
            larger_bits |= larger_bits << min(span, waste - span)
            span *= 2
        return bool((multi_item_bits | larger_bits) & self.size_bits)

    def _move(self, size: int, delta: int) -> None:
        prev_count = self.stock[size]
        self.stock[size] = prev_count + delta
        if prev_count == 0:
            insort(self.sizes, size)
            self.size_bits ^= 1 << size
        elif prev_count + delta == 0:
            del self.sizes[bisect_left(self.sizes, size)]
            self.size_bits ^= 1 << size
