"""Bin packing by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002)."""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence, Sized


def pack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin's indices into ``lengths``, whose values range from 1 to ``capacity``.

    Each bin takes the longest remaining item plus the multiset of other items that minimizes slack.
    That pattern is repeated while enough items remain.
    """
    items_by_length = defaultdict(list)
    for item in reversed(range(len(lengths))):
        items_by_length[lengths[item]].append(item)
    remaining_lengths = sorted(items_by_length)
    bins = []
    while remaining_lengths:
        pattern = _find_best_fill(remaining_lengths, items_by_length, capacity)
        for _ in range(
            min(
                len(items_by_length[length]) // count
                for length, count in pattern.items()
            )
        ):
            bins.append(
                [items_by_length[length].pop() for length in pattern.elements()]
            )
        for length in pattern:
            if not items_by_length[length]:
                del remaining_lengths[bisect_right(remaining_lengths, length) - 1]
    return bins


def _find_best_fill(
    remaining_lengths: Sequence[int],
    items_by_length: Mapping[int, Sized],
    capacity: int,
) -> Counter:
    """Return item counts by length for the fullest bin that contains the longest item, using subset sum.

    Bit ``s`` of ``reachable`` is set if some multiset of the lengths seen so far sums to ``s``.
    Long items are tried first, which saves the short ones for later bins.
    """
    longest = remaining_lengths[-1]
    slack = capacity - longest
    mask, reachable, history = (2 << slack) - 1, 1, []
    for position in reversed(range(bisect_right(remaining_lengths, slack))):
        length = remaining_lengths[position]
        history.append((length, reachable))
        n_available = min(
            len(items_by_length[length]) - (length == longest), slack // length
        )
        step = 1
        while n_available > 0:
            reachable |= (reachable << min(step, n_available) * length) & mask
            n_available, step = n_available - step, 2 * step
        if reachable >> slack:
            break
    pattern = Counter([longest])
    total = reachable.bit_length() - 1
    for length, reachable in reversed(history):
        while not reachable >> total & 1:
            pattern[length] += 1
            total -= length
    return pattern
