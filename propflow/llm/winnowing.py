"""Hashes of all n-grams of a sequence, and the few of them that no long match can miss.

Of any ``window`` neighbouring n-grams the smallest hash is an anchor. Two places that share
``gram + window - 1`` items therefore share an anchor, wherever the match begins.
"""

from __future__ import annotations

import functools

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
#: One random number for each byte, the same in every task.
BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 64, 256, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers over the whole number (one to one)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def contained(values: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """Whether each value stands in ``pool``."""
    if not len(pool):
        return np.zeros(len(values), bool)
    pool = np.sort(pool)
    return pool[np.minimum(np.searchsorted(pool, values), len(pool) - 1)] == values


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, m, np.uint64)]))
                 for m in (_MULTIPLIER, _INVERSE))


class Summed:
    """Codes that are hashed several times: their running totals are made once for all."""

    def __init__(self, codes: np.ndarray):
        self.sums, self._length = _sums(codes), len(codes)

    def __len__(self) -> int:
        return self._length


def _sums(codes: np.ndarray | Summed) -> tuple[np.ndarray, np.ndarray]:
    """Running totals of the weighted codes, and what undoes the weight at each start."""
    if isinstance(codes, Summed):
        return codes.sums
    # One size of tables serves all but very long sequences, so they are seldom made anew.
    up, down = _powers(1 << max(21, (len(codes) + 1).bit_length()))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    return total, down


def span_hashes(codes: np.ndarray | Summed, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``codes[start:end]`` for each pair; equal contents get equal hashes."""
    total, down = _sums(codes)
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def gram_hashes(codes: np.ndarray | Summed, gram: int) -> np.ndarray:
    """A hash of each run of ``gram`` codes, as many as fit."""
    total, down = _sums(codes)
    n = max(0, len(codes) - gram + 1)
    return mix((total[gram:gram + n] - total[:n]) * down[:n] + np.uint64(gram))


def sliding(values: np.ndarray, window: int, pick=np.minimum) -> np.ndarray:
    """The smallest (or by ``pick`` largest) of each ``window`` neighbours."""
    size = 1
    while size < window:
        step = min(size, window - size)
        values = pick(values[:len(values) - step], values[step:])
        size += step
    return values


def anchors(codes: np.ndarray | Summed, ends: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of sequences that stand one after the other in ``codes``.

    ``ends`` has the end of the sequence that each item belongs to. Returns the starts of all
    matches that could be (``gram + window - 1`` items of one sequence), the anchor of each, and
    the positions of all anchors.
    """
    length = gram + window - 1
    if len(codes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = np.maximum(gram_hashes(codes, gram), np.uint64(1))
    least = sliding(grams, window)
    whole = np.arange(len(least)) + length <= ends[:len(least)]
    reach = np.concatenate([np.zeros(window - 1, np.uint64), np.where(whole, least, np.uint64(0)),
                            np.zeros(window - 1, np.uint64)])
    chosen = np.flatnonzero(sliding(reach, window, np.maximum) == grams)
    starts = np.flatnonzero(whole)
    return starts, least[starts], chosen
