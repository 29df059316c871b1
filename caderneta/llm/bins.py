"""One-dimensional bin packing: the dominance reduction of Martello and Toth (1990), then best fit decreasing.

Items of equal size are interchangeable, so the algorithms work on sizes alone.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable


def pack_sizes(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Pack the sizes into bins. No size may exceed ``capacity``."""
    fixed_bins, remaining = reduce_instance(sizes, capacity)
    return fixed_bins + best_fit(remaining, capacity)


def reduce_instance(
    sizes: Iterable[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return bins of up to three items that belong to some optimal packing, and the remaining sizes.

    A feasible set for an item's bin dominates another if the other's items can be grouped so that each
    group is no larger than one of its own items. Swapping them never requires an extra bin, so a set
    that dominates all others can be fixed. Fixing a bin may enable further reductions, hence the loop.
    """
    remaining = sorted(sizes)
    fixed_bins = []
    changed = True
    while changed:
        changed = False
        for size in sorted(set(remaining), reverse=True):
            while (index := bisect_right(remaining, size) - 1) >= 0 and remaining[
                index
            ] == size:
                del remaining[index]
                dominant_indices = _find_dominant_items(remaining, capacity - size)
                if dominant_indices is None:
                    remaining.insert(index, size)
                    break
                fixed_bins.append([size, *(remaining.pop(i) for i in dominant_indices)])
                changed = True
    return fixed_bins, remaining


def _find_dominant_items(sizes: list[int], capacity: int) -> list[int] | None:
    """Return descending indices into sorted ``sizes`` of the dominant set that fits ``capacity``, or None."""
    largest_idx = bisect_right(sizes, capacity) - 1
    if largest_idx < 0:
        return []
    if (
        sizes[largest_idx] == capacity
        or largest_idx == 0
        or sizes[0] + sizes[1] > capacity
    ):
        return [largest_idx]
    if largest_idx >= 2 and sum(sizes[:3]) <= capacity:
        return None
    # At most two items fit.
    second_idx = bisect_right(sizes, capacity - sizes[largest_idx], hi=largest_idx) - 1
    if second_idx < 0:
        return (
            None
            if _has_pair_between(sizes, sizes[largest_idx], capacity)
            else [largest_idx]
        )
    next_idx = bisect_right(sizes, sizes[second_idx])
    two_larger_fit = (
        next_idx < largest_idx and sizes[next_idx] + sizes[next_idx + 1] <= capacity
    )
    return None if two_larger_fit else [largest_idx, second_idx]


def _has_pair_between(sizes: list[int], low: int, high: int) -> bool:
    """Return whether any two of the sorted ``sizes`` have a sum in ``(low, high]``."""
    left = 0
    while (
        left < len(sizes)
        and (right := bisect_right(sizes, high - sizes[left]) - 1) > left
    ):
        if sizes[left] + sizes[right] > low:
            return True
        left = bisect_right(sizes, sizes[left])
    return False


def best_fit(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Pack by best fit decreasing: place each item, largest first, in the fullest bin it fits in."""
    bins: list[list[int]] = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(residuals, (size, 0))
        if index == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_id = residuals.pop(index)
        bins[bin_id].append(size)
        insort(residuals, (residual - size, bin_id))
    return bins
