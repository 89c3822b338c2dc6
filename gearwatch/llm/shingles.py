"""Word shingles of a text as 64-bit hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

from gearwatch.llm.memo import Memo

_words = Memo(xxhash.xxh3_64_intdigest)


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values, so that each input bit moves all output bits."""
    values = values + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_runs(data: bytes, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; A-Z are lower-cased, ASCII white space divides words.

    Fewer words make one shingle of all of them; no word makes none."""
    words = data.lower().split()
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    length = min(size, len(words))
    if not length:
        return hashes
    runs = len(words) - length + 1
    total = np.full(runs, length, np.uint64)
    for n in range(length):
        total = mixed(total ^ hashes[n:n + runs])
    return total


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    return np.unique(shingle_runs((text or "").encode(), size))


@lru_cache(maxsize=64)
def word_runs(text: str, size: int) -> frozenset[tuple[bytes, ...]]:
    """The distinct shingles themselves, for exact comparisons."""
    words = text.encode().lower().split()
    return frozenset(zip(*(words[n:] for n in range(size)))) if len(words) >= size else frozenset([tuple(words)] if words else [])


def similar(a: str, b: str, size: int, percent: int) -> bool:
    """Whether two texts share at least ``percent`` % of their distinct shingles."""
    first, second = word_runs(a, size), word_runs(b, size)
    shared = len(first & second)
    return 100 * shared >= percent * (len(first) + len(second) - shared)
