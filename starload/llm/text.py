"""Word hashes of whole texts, shared by the operators that count or compare words."""

from __future__ import annotations

import numpy as np

# Words are runs of bytes other than blanks (space, tab to carriage return).
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SLICE = 1 << 20


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    steps = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = powers(_BASE, _SLICE + 1)
_INVERSE = powers(pow(_BASE, -1, 2**64), _SLICE + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_slice(data: np.ndarray, fold: bool) -> np.ndarray:
    n = len(data)
    if n > _SLICE:  # one word longer than a slice
        forward, inverse = powers(_BASE, n), powers(pow(_BASE, -1, 2**64), n)
    else:
        forward, inverse = _POWERS[:n], _INVERSE[:n]
    edges = np.diff(np.concatenate(([1], _SPACE[data].view(np.int8), [1])))
    starts, ends = np.flatnonzero(edges < 0), np.flatnonzero(edges > 0)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(((_LOWER[data] if fold else data).astype(np.uint64) + np.uint64(1)) * forward, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: bytes, fold: bool = True) -> np.ndarray:
    """One 64-bit hash per word of ``data``, in order; with ``fold``, equal for words that differ only in A-Z case."""
    array, out, at = np.frombuffer(data, dtype=np.uint8), [], 0
    while at < len(array):
        end = min(at + _SLICE, len(array))
        if end < len(array):  # cut behind the last blank of the slice, or behind the word that fills it
            blanks = np.flatnonzero(_SPACE[array[at:end]])
            if len(blanks):
                end = at + int(blanks[-1]) + 1
            else:
                while end < len(array) and not _SPACE[array[end]]:
                    end += 1
        out.append(_hash_slice(array[at:end], fold))
        at = end
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def run_hashes(words: np.ndarray, length: int, base: int = _BASE) -> np.ndarray:
    """Rabin-Karp hashes (modulo 2**64) of all runs of ``length`` words, given the words' hashes."""
    count = len(words) - length + 1
    if count < 1:
        return np.zeros(0, dtype=np.uint64)
    total, taken, part, width = np.zeros(count, dtype=np.uint64), 0, words, 1
    while width <= length:  # ``part`` holds the hashes of runs of 1, 2, 4, ... words
        power = np.uint64(pow(base, width, 2**64))
        if length & width:
            total = total * power + part[taken : taken + count]
            taken += width
        part = part[:-width] * power + part[width:]
        width *= 2
    return total
