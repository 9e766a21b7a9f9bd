"""Hashes of the words of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random 64-bit number per byte; A to Z have those of a to z."""
    values = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)
    values[65:91] = values[97:123]
    return values


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    hashes = hashes.astype(np.uint64)
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def hashed_words(texts: list[str], endings: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all words, end to end, each text's number of words, and hashes of the words' last bytes.

    Words are separated by ASCII white space; A to Z count as a to z. A word's hash is a polynomial over its bytes, and
    that of its ending covers its last `endings` bytes.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    space = _SPACES[data]
    inside = ~space
    starts = np.flatnonzero(inside & np.append(True, space[:-1])[: len(data)])
    ends = np.flatnonzero(inside & np.append(space[1:], True)[: len(data)]) + 1
    bounds = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    counts = np.diff(np.searchsorted(starts, bounds))
    if not len(starts):
        return np.zeros(0, np.uint64), counts, np.zeros(0, np.uint64)
    lengths = ends - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.full(int(lengths.max()), _FACTOR, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    values = _byte_values()[data]
    hashes = mixed(np.add.reduceat(values[inside] * powers[place], np.cumsum(lengths) - lengths))
    last = np.zeros(len(starts), np.uint64)
    for i in range(1, endings + 1):
        last = last * np.uint64(_FACTOR) + np.where(lengths >= i, values[np.maximum(ends - i, 0)], 0)
    return hashes, counts, mixed(last)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, end to end, and each text's number of words."""
    return hashed_words(texts)[:2]
