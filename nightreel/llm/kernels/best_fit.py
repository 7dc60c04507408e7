"""Best-fit decreasing bin packing, linear in the number of items after sorting."""

from collections import defaultdict

import numpy as np

from nightreel.llm.kernels.arrays import lengths_to_offsets


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return item indexes grouped by bin, and the bin offsets. Sizes must be 1 to `capacity`.

    Items are packed largest first, each into the tightest bin that fits. Open bins are indexed by
    free space, and a bitmask tracks which amounts of free space have at least one bin.
    """
    order = np.argsort(-sizes, kind="stable")
    bins_by_space: dict[int, list[int]] = defaultdict(list)
    space_mask, num_bins, assignments = 0, 0, []
    for size in sizes[order].tolist():
        if fit_mask := space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        assignments.append(bin_id)
        bins_by_space[free_space - size].append(bin_id)
        space_mask |= 1 << free_space - size
    return order[np.argsort(assignments, kind="stable")], lengths_to_offsets(
        np.bincount(assignments)
    )
