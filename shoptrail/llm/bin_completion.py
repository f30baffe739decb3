"""Bin packing by bin completion (Korf, AAAI 2002), for the items within a single task.

The search fills one bin at a time, starting with the largest remaining item. It tries only
undominated completions, in order of increasing waste, and prunes a branch once it cannot beat the
incumbent, which is initialized by best-fit decreasing. Sets of sizes are stored as bitmasks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = Sequence[int]


def pack(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack sizes, each from 1 to ``capacity``, into the fewest bins found within ``max_steps``.

    The result is never worse than best-fit decreasing, and is optimal if the search completes.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, in descending size order, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_residual: defaultdict[int, list[list[int]]] = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if residual_mask >> size:
            residual = size + _lowest_set_bit(residual_mask >> size)
            best_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(size)
        bins_by_residual[residual - size].append(best_bin)
        residual_mask |= 1 << (residual - size)
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unavoidable waste next to large items."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carry = 0
    for residual in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= residual:
            carry += small_sizes.pop()
        waste += max(0, residual - carry)
        carry = max(0, carry - residual)
    return -(-(sum(sizes) + waste) // capacity)


def _lowest_set_bit(mask: int) -> int:
    return (mask & -mask).bit_length() - 1


class _BinCompletionSearch:
    """Depth-first branch and bound. Suspended generators keep their items marked as packed."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self._capacity = capacity
        self._total = sum(sizes)
        self._steps = max_steps
        self._counts = Counter(sizes)
        self._stock = sum(1 << size for size in self._counts)
        self._best = best_fit_decreasing(sizes, capacity)
        self._fewest = lower_bound(sizes, capacity)

    def run(self) -> list[Bin]:
        stack, bins = [self._fillings(0)], []
        while stack and len(self._best) > self._fewest:
            completion = next(stack[-1], None)
            del bins[len(stack) - 1 :]
            if completion:
                bins.append(completion[0])
            if not self._stock or self._steps <= 0:
                remaining_bins = best_fit_decreasing(
                    self._counts.elements(), self._capacity
                )
                self._best = min(self._best, bins + remaining_bins, key=len)
                if self._steps <= 0:
                    break
            elif completion:
                stack.append(self._fillings(completion[1]))
            else:
                stack.pop()
        return self._best

    def _can_win(self, waste: int) -> bool:
        return (
            self._steps > 0
            and self._total + waste <= (len(self._best) - 1) * self._capacity
        )

    def _fillings(self, prior_waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield candidate bins containing the largest item, each with the cumulative waste."""
        largest = self._stock.bit_length() - 1
        residual = self._capacity - largest
        self._restock(largest, -1)
        for waste in range(residual + 1):
            if not self._can_win(prior_waste + waste):
                break
            for subset in self._subsets(residual - waste, largest):
                if self._can_win(prior_waste + waste) and not self._is_dominated(
                    subset, waste
                ):
                    yield (largest, *subset), prior_waste + waste
        self._restock(largest, 1)

    def _subsets(self, target: int, max_size: int) -> Iterator[tuple[int, ...]]:
        """Yield subsets of unpacked items no larger than ``max_size`` that sum to ``target``."""
        self._steps -= 1
        if not target:
            yield ()
            return
        partial_fit_mask = (2 << max(0, target - _lowest_set_bit(self._stock))) - 1
        candidate_mask = (
            self._stock & (partial_fit_mask | 1 << target) & (2 << max_size) - 1
        )
        while candidate_mask and self._steps > 0:
            size = candidate_mask.bit_length() - 1
            candidate_mask ^= 1 << size
            for count in range(min(self._counts[size], target // size), 0, -1):
                self._restock(size, -count)
                for rest in self._subsets(target - count * size, size - 1):
                    yield (size,) * count + rest
                self._restock(size, count)

    def _is_dominated(self, items: Bin, waste: int) -> bool:
        """Check if an unpacked item can be added, or can replace several items or a smaller one."""
        size_mask = sum_mask = 0
        for size in items:
            sum_mask |= (sum_mask | size_mask) << size
            size_mask |= 1 << size
        larger_mask = (sum_mask | size_mask | 1) << 1 if waste else 0
        span = 1
        while span < waste:
            larger_mask |= larger_mask << min(span, waste - span)
            span *= 2
        return bool((sum_mask | larger_mask) & self._stock)

    def _restock(self, size: int, delta: int) -> None:
        old_count = self._counts[size]
        self._counts[size] = old_count + delta
        if not old_count or not old_count + delta:
            self._stock ^= 1 << size
