"""How far two places of a sequence agree, answered after sorting only a sample of its suffixes.

Places are sampled by a difference cover: whatever two places are asked for, some
shift below ``PERIOD`` takes both to sampled ones.  So a question costs a comparison of
a few values up to that shift, and then the least common prefix between two sorted
suffixes, read from a sparse table.
"""

from __future__ import annotations

import numpy as np

#: Every difference modulo 21 lies between two of these numbers.
COVER = np.array([0, 1, 4, 14, 16])
PERIOD = 21
#: The least shift that takes two places to sampled ones, by both places modulo PERIOD.
_SHIFT = np.array([[min(d for d in range(PERIOD) if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER) for b in range(PERIOD)] for a in range(PERIOD)])
_NTH = np.searchsorted(COVER, np.arange(PERIOD)).clip(max=len(COVER) - 1)


def equal_values(values: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """How many values from ``a`` and ``b`` on agree, up to ``most``; looks at each value in turn.

    ``values`` must end in ``PERIOD`` values that differ from all others.
    """
    most = np.broadcast_to(most, a.shape)
    found, open_ = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
    while len(open_):
        open_ = open_[values[a[open_] + found[open_]] == values[b[open_] + found[open_]]]
        found[open_] += 1
        open_ = open_[found[open_] < most[open_]]
    return found


class CommonExtensions:
    """Answers for one sequence of numbers from 0 on."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.values = np.concatenate([values, -1 - np.arange(3 * PERIOD)]).astype(np.int32)
        self.rows = n // PERIOD + 2  # sampled places, one column per number of the cover, so that PERIOD further is one row down
        places = np.arange(self.rows)[:, None] * PERIOD + COVER
        inside = places.clip(max=n)
        blocks = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(self.values, PERIOD)[inside])
        ranks = np.unique(blocks.view(f"V{blocks.itemsize * PERIOD}").ravel(), return_inverse=True)[1].reshape(places.shape)
        levels = [ranks]  # ranks of the first PERIOD, 2 * PERIOD, 4 * PERIOD, ... values of each suffix
        step = 1
        while step < self.rows:
            further = np.full_like(ranks, -1)
            further[:-step] = ranks[step:]
            ranks = np.unique(ranks * (ranks.size + 1) + further + 1, return_inverse=True)[1].reshape(places.shape)
            levels.append(ranks)
            step *= 2
        order = np.argsort(ranks.ravel(), kind="stable")
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))

        # Neighbours in sorted order: whole blocks by their ranks, the longest first, and the rest by looking.
        a, b = order[:-1], order[1:]
        blocks_equal = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            x, y = a + blocks_equal * len(COVER), b + blocks_equal * len(COVER)
            flat = levels[k].ravel()
            can = (x < flat.size) & (y < flat.size)
            same = can & (flat[x.clip(max=flat.size - 1)] == flat[y.clip(max=flat.size - 1)])
            blocks_equal[same] += 1 << k
        at = places.ravel()
        x, y = (np.minimum(at[p] + blocks_equal * PERIOD, n + PERIOD) for p in (a, b))
        shared = blocks_equal * PERIOD + equal_values(self.values, x, y, np.where(x == y, 0, PERIOD))
        self.least = [shared.astype(np.int32)]
        while 2 << (len(self.least) - 1) <= len(shared):
            last, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values agree from places ``a`` and ``b`` on, for arrays of different places."""
        shift = _SHIFT[a % PERIOD, b % PERIOD]
        found = equal_values(self.values, a, b, shift)
        on = np.flatnonzero(found == shift)
        x, y = (p[on] + shift[on] for p in (a, b))
        x, y = (self.rank[p // PERIOD * len(COVER) + _NTH[p % PERIOD]] for p in (x, y))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            some = level == k
            table = self.least[k]
            found[on[some]] += np.minimum(table[low[some]], table[high[some] - (1 << int(k))])
        return found
