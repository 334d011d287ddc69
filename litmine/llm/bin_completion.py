"""Bin completion: fill bins of one capacity with pieces of given lengths, in as few bins as possible.

The search works on the number of pieces of each length. So its size depends on the capacity,
not on the number of pieces. It takes the longest piece left, lists the fillings of the space
beside it from the fullest on, and uses one filling for as many bins as the pieces allow.

A filling is dominated, and skipped, if one longer piece could take the place of one or two of
its pieces. A branch is cut as soon as it wastes too much to need fewer bins than the best
packing so far, which at first is the best-fit one.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

#: Fillings the search tries before it settles for the best packing so far.
TRIALS = 10_000

Packing = list[tuple[tuple[int, ...], int]]


def best_fit(counts: dict[int, int], capacity: int) -> Packing:
    """Longest pieces first, each in the fullest bin that still holds it. Alike bins are filled together."""
    spaces: list[int] = []
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(filling: tuple[int, ...], times: int) -> None:
        space = capacity - sum(filling)
        if space not in open_bins:
            insort(spaces, space)
            open_bins[space] = []
        open_bins[space].append((filling, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                filling, times = open_bins[space].pop()
                if not open_bins[space]:
                    del open_bins[space], spaces[at]
            else:
                space, filling, times = capacity, (), left
            each = space // length
            full = min(times, left // each)
            if full:
                put(filling + (length,) * each, full)
            left -= full * each
            if full < times and left and left < each:
                put(filling + (length,) * left, 1)
                left, full = 0, full + 1
            if full < times and filling:
                put(filling, times - full)
    return [packed for same in open_bins.values() for packed in same]


def fillings(counts: Counter, lengths: list[int], space: int, waste: int) -> Iterator[tuple[int, ...]]:
    """Undominated fillings of ``space`` that leave at most ``waste`` of it, the fullest first.

    ``lengths`` are those with a count above 0, ascending.
    """
    def exactly(total: int, top: int, used: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        if total == 0:
            yield used
            return
        for at in range(bisect_right(lengths, min(total, top)) - 1, -1, -1):
            length = lengths[at]
            if not reachable[at + 1] >> total & 1:
                return
            if counts[length] > used.count(length):
                yield from exactly(total - length, length, (*used, length))

    # The common case first: one piece, or two, that fill the space exactly.
    if counts[space]:
        yield (space,)
        return  # it dominates all others
    for at in range(bisect_left(lengths, space) - 1, -1, -1):
        length, rest = lengths[at], space - lengths[at]
        if rest > length:
            break
        if counts[rest] > (rest == length):
            yield (length, rest)
    # Sums that the shortest lengths can make, one set of bits for each prefix of them.
    reachable, mask = [1], (1 << space + 1) - 1
    for length in lengths[:bisect_right(lengths, space)]:
        sums, left, times = reachable[-1], min(counts[length], space // length), 1
        while left:
            times = min(times, left)
            sums |= sums << length * times & mask
            left, times = left - times, times * 2
        reachable.append(sums)
    for wasted in range(min(waste, space) + 1):
        if not reachable[-1] >> space - wasted & 1:
            continue
        for filling in exactly(space - wasted, space, ()):
            if not (wasted == 0 and len(filling) == 2) and not _dominated(filling, lengths, wasted):
                yield filling


def _dominated(filling: tuple[int, ...], lengths: list[int], wasted: int) -> bool:
    """Whether a longer piece could replace one piece, or one as long or longer two, in the space there is."""
    distinct = sorted(set(filling))
    for length in distinct:
        at = bisect_right(lengths, length)
        while at < len(lengths) and lengths[at] <= length + wasted:
            if lengths[at] not in distinct:
                return True
            at += 1
    pairs = {a + b for i, a in enumerate(filling) for b in filling[i + 1:i + 9]}
    return any((at := bisect_left(lengths, total)) < len(lengths) and lengths[at] <= total + wasted
               and lengths[at] not in distinct for total in pairs)


def pack_lengths(counts: dict[int, int], capacity: int, trials: int = TRIALS) -> Packing:
    """Fillings and how many bins get each. Every piece is in exactly one bin.

    The result needs as few bins as any packing can if the search ends within ``trials``, or as
    soon as it reaches the lower bound, which is the total length. Otherwise it is the best packing found.
    """
    left = Counter({length: n for length, n in counts.items() if n})
    if any(not 0 < length <= capacity for length in left):
        raise ValueError(f"lengths must be 1 to {capacity}")
    total = sum(length * n for length, n in left.items())
    best = best_fit(left, capacity)
    n_best, least = sum(times for _, times in best), -(-total // capacity)
    lengths = sorted(left)

    def take(filling: tuple[int, ...], times: int) -> None:
        for length in filling:
            was, left[length] = left[length], left[length] - times
            if not left[length]:
                lengths.pop(bisect_left(lengths, length))
            elif not was:
                insort(lengths, length)

    def options() -> Iterator[tuple[int, ...]]:
        longest = lengths[-1]
        take((longest,), 1)
        found = fillings(left, lengths, capacity - longest, allowed() - wasted)
        # Pieces may only be taken between two fillings, when the counts are as they were here.
        while True:
            filling = next(found, None)
            take((longest,), -1)
            if filling is None:
                return
            yield (longest, *filling)
            take((longest,), 1)

    def allowed() -> int:
        """Waste of a packing with one bin less than the best so far."""
        return (n_best - 1) * capacity - total

    path: Packing = []
    wasted = n_bins = 0
    open_options = [options()] if lengths else []
    while open_options and n_best > least and trials:
        filling = next(open_options[-1], None) if wasted <= allowed() else None
        if filling is None:
            open_options.pop()
            if path:
                filling, times = path.pop()
                take(filling, -times)
                n_bins, wasted = n_bins - times, wasted - times * (capacity - sum(filling))
            continue
        trials -= 1
        times = min(left[length] // n for length, n in Counter(filling).items())
        if (waste := capacity - sum(filling)) and waste * times + wasted > allowed():
            times = max(1, min(times, (allowed() - wasted) // waste))
        take(filling, times)
        path.append((filling, times))
        n_bins, wasted = n_bins + times, wasted + times * waste
        if lengths:
            open_options.append(options())
        else:
            if n_bins < n_best:
                best, n_best = list(path), n_bins
            open_options.append(iter(()))
    return best
