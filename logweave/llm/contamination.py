"""Benchmark passages in training text, found with spaced seeds.

A seed is a mask over consecutive word positions that ignores some of them, so
a substituted word under an ignored position doesn't hide a passage.  The
hashes of all masked benchmark windows are joined with those of each document;
around every hit the two texts are laid side by side and compared word by
word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.word_hashes import BASE

#: 1: the word must agree, 0: it is ignored
SEEDS = ("11111", "110111", "1101011", "111001001", "1010100101")
_SEPARATORS = bytes(range(48)) + b":;<=>?@[\\]^_`{|}~\x7f"
_NORMAL = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))
_OVERLAPS = "array<struct<item_id: long, start: long, end: long, equal: long>>"
_OVERLAP_TYPE = pa.list_(pa.struct([(k, pa.int64()) for k in ("item_id", "start", "end", "equal")]))


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z), separated by white space and ASCII punctuation."""
    return (text or "").encode().translate(_NORMAL).split()


def mark_contamination(documents: DataFrame, benchmark: DataFrame, min_words: int = 10,
                       min_equal: float = 0.8, seeds: tuple[str, ...] = SEEDS,
                       block_words: int = 2_000_000) -> DataFrame:
    """Add ``overlaps``: where a document repeats a passage of ``benchmark`` (item_id, text).

    An overlap is a stretch of at least ``min_words`` words (or a whole
    benchmark item, if that is shorter but as long as the longest seed) of
    which ``min_equal`` agree position by position.  ``start`` and ``end`` count
    the document's words, ``equal`` those that agree.  Other columns stay as
    they are; an existing column ``overlaps`` is replaced.  Null and empty
    texts on either side overlap with nothing.

    Documents are read once for each block of ``block_words`` benchmark words
    and written to a checkpoint before the next, so tasks hold one block at a
    time; no block is left out.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (5 * block_words)
    marked = documents.withColumn("overlaps", F.array().cast(_OVERLAPS))
    for block in range(blocks):
        if block:
            marked = marked.checkpoint()
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = SeedIndex([(r.item_id, words_of(r.text)) for r in part], seeds, min_words, min_equal)
        marked = marked.withColumn("overlaps", _search(index)("text", "overlaps"))
    return marked


def _search(index: "SeedIndex"):
    @F.arrow_udf(_OVERLAPS)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return pa.array([before.as_py() + list(index.overlaps(words_of(text.as_py())))
                         for text, before in zip(texts, earlier, strict=True)], _OVERLAP_TYPE)

    return search.asNondeterministic()


class SeedIndex:
    """Hashes of all masked windows of some benchmark items, and the items to verify hits with."""

    def __init__(self, items: list[tuple[int, list[bytes]]], seeds: tuple[str, ...],
                 min_words: int, min_equal: float):
        self.min_words, self.min_equal = min_words, min_equal
        self.seeds = [np.flatnonzero(np.array(list(s)) == "1") for s in seeds]
        self.ids = [i for i, _ in items]
        self.words = {w: n for n, w in enumerate(dict.fromkeys(w for _, ws in items for w in ws), 1)}
        numbers = [self.numbers(ws) for _, ws in items]
        self.starts = np.cumsum([0, *map(len, numbers)])
        self.text = np.concatenate([*numbers, np.zeros(0, np.int64)])
        self.item = np.repeat(np.arange(len(items)), np.diff(self.starts))
        self.tables = []
        for seed in self.seeds:
            hashes, at = self.masked(self.text, seed)
            inside = self.item[at] == self.item[at + seed[-1]]
            order = np.argsort(hashes[inside], kind="stable")
            self.tables.append((hashes[inside][order], at[inside][order]))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        get = self.words.get
        return np.fromiter((get(w, 0) for w in words), np.int64, len(words))

    @staticmethod
    def masked(numbers: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and starts of the windows whose compared words all occur in the benchmark."""
        n = max(0, len(numbers) - int(seed[-1]))
        known = numbers > 0
        at = np.flatnonzero(np.logical_and.reduce([known[k:k + n] for k in seed]))
        hashes = np.zeros(len(at), np.uint64)
        for k in seed:
            hashes = (hashes + numbers[at + k].astype(np.uint64)) * np.uint64(BASE)
            hashes ^= hashes >> np.uint64(29)
        return hashes, at

    def overlaps(self, words: list[bytes]) -> Iterator[dict]:
        numbers = self.numbers(words)
        diagonals = set()
        for seed, (hashes, starts) in zip(self.seeds, self.tables, strict=True):
            found, at = self.masked(numbers, seed)
            low, high = np.searchsorted(hashes, found), np.searchsorted(hashes, found, "right")
            hit = np.flatnonzero(high > low)
            for p, a, b in zip(at[hit].tolist(), low[hit].tolist(), high[hit].tolist(), strict=True):
                diagonals.update((int(self.item[q]), p - int(q)) for q in starts[a:b])
        for item, shift in sorted(diagonals):
            first, last = int(self.starts[item]), int(self.starts[item + 1])
            low, high = max(first, -shift), min(last, len(numbers) - shift)
            same = self.text[low:high] == numbers[low + shift:high + shift]
            need = min(self.min_words, last - first)
            for start, end in _stretches(same, need, self.min_equal):
                yield {"item_id": self.ids[item], "start": low + shift + start, "end": low + shift + end,
                       "equal": int(same[start:end].sum())}


def _stretches(same: np.ndarray, need: int, min_equal: float) -> Iterator[tuple[int, int]]:
    """Disjoint stretches of ``need`` positions or more of which ``min_equal`` agree, from the left.

    Each is given from its first to its last equal position.
    """
    if same.sum() < need * min_equal:
        return
    # a stretch from a to b qualifies if the balance at its end is no less than at its start
    balance = np.r_[0.0, np.cumsum(np.where(same, 1 - min_equal, -min_equal))] + 1e-9 * np.arange(len(same) + 1)
    at = 0
    while at + need <= len(same):
        ends = np.flatnonzero(balance[at + need:] >= balance[at])
        if len(ends):
            end = at + need + int(ends[-1])
            equal = at + np.flatnonzero(same[at:end])
            yield int(equal[0]), int(equal[-1]) + 1
            at = end
        else:
            at += 1
