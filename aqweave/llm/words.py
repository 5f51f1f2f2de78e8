"""Words of many texts at once, as arrays of places and 64-bit hashes.

A stretch of values v[a:b] is hashed as the sum of v[i] * R**(i - a) modulo 2**64.
With running sums every stretch costs the same, however long it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_R = 0x9E3779B97F4A7C15
_R_INVERSE = pow(_R, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_VALUES = np.random.Generator(np.random.PCG64(42)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {r: np.ones(1, np.uint64) for r in (_R, _R_INVERSE)}


def _power(r: int, n: int) -> np.ndarray:
    """r**0 to r**(n - 1), kept for the next call."""
    if len(_powers[r]) < n:
        factors = np.full(n, r, np.uint64)
        factors[0] = 1
        _powers[r] = np.cumprod(factors)
    return _powers[r][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """The same hashes with every bit depending on every other."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each start and end."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_R, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_R_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """All words of a list of texts: ``of`` is the text's number, ``first`` each text's first word."""

    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    of: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return stretch_hashes(_BYTE_VALUES[self.buffer], self.starts, self.ends)


def words_of(texts: list[bytes | None]) -> Words:
    """Words are the longest stretches without ASCII white space; a null text has none."""
    texts = [t or b"" for t in texts]
    buffer = np.frombuffer(b"\n".join(texts), np.uint8)
    edges = np.flatnonzero(np.diff(~_SPACE[buffer], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    first = np.searchsorted(starts, begins)
    return Words(buffer, starts, ends, np.repeat(np.arange(len(texts)), np.diff(first)), first)
