"""A cuckoo filter over 64-bit keys, with whole arrays of keys added, looked up and removed at once.

Each key leaves a 16-bit mark in one of two groups of four slots.  The second group
follows from the first and the mark alone, so marks can be moved to make room and
taken out again when their key goes.
"""

from __future__ import annotations

import numpy as np

from aqweave.llm.words import mixed

SLOTS = 4
MOVES = 200
FILL = 0.9


class CuckooFilter:
    """Marks of live keys.

    The filter can't list its keys, so ``stored`` keeps them, sorted, beside it:
    look-ups that hit are verified there, and when marks no longer fit, the
    filter is built anew from them with twice the slots.
    """

    def __init__(self, stored: np.ndarray | None = None, slots: np.ndarray | None = None):
        self.stored = np.zeros(0, np.uint64) if stored is None else np.unique(stored)
        self.slots = slots
        if slots is None:
            self._build(len(self.stored))

    def _build(self, keys: int) -> None:
        groups = 1 << max(4, int(np.ceil(np.log2(max(1, keys / (SLOTS * FILL))))))
        self.slots = np.zeros((groups, SLOTS), np.uint16)
        while not self._place(*self._at(self.stored)):
            self.slots = np.zeros((2 * len(self.slots), SLOTS), np.uint16)

    def _at(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mark (never 0) and first group of each key."""
        h = mixed(keys)
        return (h >> np.uint64(48)).astype(np.uint16) | np.uint16(1), (h & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The other group where a mark may be."""
        return groups ^ (mixed(marks.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _place(self, marks: np.ndarray, groups: np.ndarray) -> bool:
        """Put marks into free slots, moving others out of their way; False if some found no room."""
        for move in range(MOVES):
            if not len(marks):
                return True
            order = np.argsort(groups, kind="stable")
            marks, groups = marks[order], groups[order]
            nth = np.arange(len(groups)) - np.searchsorted(groups, groups)  # of those that want the same group
            free = self.slots[groups] == 0
            fits = nth < free.sum(1)
            slot = (np.cumsum(free, 1) > nth[:, None]).argmax(1)
            self.slots[groups[fits], slot[fits]] = marks[fits]
            marks, groups, nth = marks[~fits], groups[~fits], nth[~fits]
            if move:  # the first of each group takes the place of a mark, which moves on
                first = np.diff(groups, prepend=-1) != 0
                at, victim = groups[first], (move + _pick(marks[first])) % SLOTS
                marks[first], self.slots[at, victim] = self.slots[at, victim], marks[first]
            groups = self._other(marks, groups)
        return not len(marks)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Which keys are live."""
        marks, groups = self._at(keys)
        found = ((self.slots[groups] == marks[:, None]) | (self.slots[self._other(marks, groups)] == marks[:, None])).any(1)
        maybe = keys[found]
        if len(self.stored):
            found[found] = self.stored[np.searchsorted(self.stored, maybe).clip(max=len(self.stored) - 1)] == maybe
        return found

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Make distinct keys live; tells which of them already were."""
        known = self.find(keys)
        new = np.sort(keys[~known])
        self.stored = np.insert(self.stored, np.searchsorted(self.stored, new), new)
        if len(self.stored) > FILL * self.slots.size or not self._place(*self._at(new)):
            self._build(len(self.stored))
        return known

    def remove(self, keys: np.ndarray) -> None:
        """Take distinct keys out; those that aren't live change nothing."""
        keys = keys[self.find(keys)]
        marks, groups = self._at(keys)
        for mark, group, other in zip(marks, groups, self._other(marks, groups)):
            for place in (group, other):
                slot = np.flatnonzero(self.slots[place] == mark)
                if len(slot):
                    self.slots[place, slot[0]] = 0
                    break
        self.stored = np.delete(self.stored, np.searchsorted(self.stored, np.sort(keys)))


def _pick(marks: np.ndarray) -> np.ndarray:
    """A slot number for each mark, so that moves differ between marks."""
    return (mixed(marks.astype(np.uint64)) >> np.uint64(60)).astype(np.int64)
