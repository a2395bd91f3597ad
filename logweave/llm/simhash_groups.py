"""SimHash near-duplicate groups, searched on per-segment bit counts.

A fingerprint is cut into two-bit segments and mapped to the number of set
bits in each.  The Manhattan distance of two count vectors never exceeds the
Hamming distance of the fingerprints, so a range join on the counts finds
every link, and the fingerprints themselves settle it.

The range join runs on a grid: the segments form ``max_bits + 4`` groups, and
two vectors within ``max_bits`` of each other agree entirely in at least four
of them.  Each choice of four groups is one grid, and a fingerprint falls into
one cell of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.components import connected_components

SEED = 42
#: groups of segments that two linked fingerprints have in common at least
SHARED_GROUPS = 4
_ODD_BITS = 0x5555555555555555


def simhash(text: str | None, shingle_words: int) -> int:
    """The majority bits of the XXH64 hashes of all word shingles, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    else:
        shingles = [b" ".join(words)]
    hashed = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=">u8")
    bits = np.unpackbits(hashed.view(np.uint8)).reshape(-1, 64)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` of every whole text.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text
    of fewer words than a shingle is one shingle; an empty or null text has
    fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, fingerprint long")


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct values in column ``fingerprint``.  Fingerprints
    joined by a chain of close pairs are joined by a chain of the returned
    links; pairs inside a dense cell are not all listed, so the result grows
    with the number of fingerprints and not with its square.
    """
    f = F.col("fingerprint")
    # a segment's count in unary: the bit pair sorted, so that the Manhattan
    # distance of two vectors is the number of differing bits
    either = f.bitwiseOR(F.shiftrightunsigned(f, 1)).bitwiseAND(F.lit(_ODD_BITS))
    both = f.bitwiseAND(F.shiftrightunsigned(f, 1)).bitwiseAND(F.lit(_ODD_BITS))
    counts = either.bitwiseOR(F.shiftleft(both, 1))
    cells = [F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(mask)))
             for i, mask in enumerate(_grid_masks(max_bits + SHARED_GROUPS))]
    placed = (prints.select("fingerprint", F.explode(F.array(*cells)).alias("cell"))
              .repartition("cell").sortWithinPartitions("cell"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, members in _whole_cells(batches):
            a, b = _linked(cell, members, max_bits)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                                 ["a", "b"])

    return placed.select("cell", "fingerprint").mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, shingle_words: int = 4,
                          max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links,
    the document's own included.  Copies share a fingerprint and are compared
    once.  Repeated rows stay as they are; null ids join a group but never
    name it, so a group of null ids only has a null ``component_id``.
    """
    docs = fingerprints(documents, shingle_words).checkpoint()
    distinct = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    member = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")).checkpoint()
    named = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return docs.join(member.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def _grid_masks(groups: int) -> list[int]:
    """One bit mask per choice of the groups that a cell compares, as signed 64-bit numbers."""
    edges = [2 * round(32 * g / groups) for g in range(groups + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    chosen = (sum(c) for c in combinations(masks, SHARED_GROUPS))
    return [m - (1 << 64) if m >= 1 << 63 else m for m in chosen]


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup sorted batches so that no cell spans two of them."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column(0).to_numpy(zero_copy_only=False)
        members = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
        cut = int(np.searchsorted(cell, cell[-1]))
        if cut:
            held.append((cell[:cut], members[:cut]))
            yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
            held = []
        held.append((cell[cut:], members[cut:]))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def _linked(cell: np.ndarray, members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside each cell: all pairs of small cells, a search from member to member in others."""
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[starts, len(cell)])
    pairs = starts[sizes == 2]
    close = _near(members[pairs], members[pairs + 1], max_bits)
    left, right = [members[pairs][close]], [members[pairs + 1][close]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        rest = members[start:start + size]
        while len(rest):
            found, rest = [rest[0]], rest[1:]
            reached = 0
            while reached < len(found) and len(rest):
                hit = _near(found[reached], rest, max_bits)
                reached += 1
                if hit.any():
                    found.extend(rest[hit])
                    rest = rest[~hit]
            if len(found) > 1:
                right.append(np.array(found[1:], np.uint64))
                left.append(np.full(len(found) - 1, found[0], np.uint64))
    return np.concatenate(left), np.concatenate(right)


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether fingerprints differ in at most ``max_bits`` bits; counts first, bits where those allow it."""
    close = np.atleast_1d(np.bitwise_count(_unary_counts(a) ^ _unary_counts(b)) <= max_bits)
    a, b = np.broadcast_arrays(a, b)
    close[close] = np.bitwise_count(np.atleast_1d(a)[close] ^ np.atleast_1d(b)[close]) <= max_bits
    return close


def _unary_counts(f: np.ndarray) -> np.ndarray:
    """The number of set bits of each two-bit segment, written in unary."""
    odd, one = np.uint64(_ODD_BITS), np.uint64(1)
    return ((f | f >> one) & odd) | (((f & f >> one) & odd) << one)
