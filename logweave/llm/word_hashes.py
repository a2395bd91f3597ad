"""Word and window hashes shared by the operators that compare passages of text."""

from __future__ import annotations

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """Hashes of words as they are met; forgets them all when it holds ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        hashed = self[word] = xxhash.xxh64_intdigest(word)
        return hashed

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def rabin_karp(hashes: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash (modulo 2**64) of every run of ``length`` consecutive word hashes.

    Runs of one, two, four ... words are combined, so the cost grows with the
    logarithm of the length.
    """
    if len(hashes) < length:
        return hashes[:0]
    run, size = hashes, 1
    out, done = None, 0
    while True:
        if length & size:
            out = run if out is None else _joined(out, done, run, size)
            done += size
        if done == length:
            return out[:len(hashes) - length + 1]
        run = _joined(run, size, run, size)
        size *= 2


def _joined(left: np.ndarray, left_size: int, right: np.ndarray, right_size: int) -> np.ndarray:
    after = right[left_size:]
    return left[:len(after)] * np.uint64(pow(BASE, right_size, 1 << 64)) + after
