"""Words, lines and n-grams of many texts at once, as numpy arrays.

A word is a longest run of bytes other than ASCII white space (space and
codes 9 to 13).  Texts are UTF-8, so a word never splits a character.

Words and lines are compared by 64-bit hashes: the polynomial of a run's
bytes, found for all runs from one cumulative sum and then mixed.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: One odd factor for each place in an n-gram.
PLACES = _RANDOM.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first run of each text and the total) of runs of True; no run crosses a text's end."""
    n = len(inside)
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < n]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """The hash of each run of bytes; with ``lower``, A-Z count as a-z."""
    power, inverse = _powers_to(len(data) + 1)
    values = _BYTE_VALUE[_LOWER] if lower else _BYTE_VALUE
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, first word of each text and the total)."""
    starts, ends, first = runs(~WHITE_SPACE[data], offsets)
    return hash_runs(data, starts, ends, lower), first


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on, also across texts; ``n - 1`` fewer than words."""
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n if len(total) else 0):
        total += words[k:len(words) - n + 1 + k] * PLACES[k]
    return mix(total)


def owners(first: np.ndarray) -> np.ndarray:
    """The text that each item belongs to, from the first item of each text and the total."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1``, ... of runs of ``sizes`` items, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
