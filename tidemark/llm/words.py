"""Words and word windows as 64-bit numbers, for comparing texts in bulk."""

from __future__ import annotations

import numpy as np
import xxhash

# Words whose number a Python worker remembers; beyond this it starts anew.
REMEMBERED = 150_000


class WordNumbers(dict):
    """Word (bytes) to its 64-bit hash, computed once per word."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def factors(n: int, seed: int) -> np.ndarray:
    """``n`` random odd 64-bit numbers, the same on every machine."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others; distinct numbers stay distinct."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def windows(numbers: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """A number for each run of ``size`` consecutive entries, equal for equal runs."""
    count = max(0, len(numbers) - size + 1)
    out = np.zeros(count, np.uint64)
    for i, factor in enumerate(factors(size, seed)):
        out += numbers[i : i + count] * factor
    return mix(out)
