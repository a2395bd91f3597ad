"""Removal of passages that an earlier document already has.

Every window of ``window`` consecutive words is hashed (Rabin-Karp) and the
hashes are counted over the whole corpus.  A window that also starts in a
document with a smaller id is removed; overlapping windows merge into maximal
intervals.

Documents are taken in chunks of neighbouring ids.  A chunk sends each of its
hashes once, in arrays by hash range, so a passage in a third of all documents
costs no more than one entry per chunk.  As chunks follow the order of the
ids, the first chunk that has a hash holds its first document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.word_hashes import WordHashes, rabin_karp

_KNOTS = 64
_HASHES = pa.list_(pa.int64())
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()),
                     ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     ("text", pa.string())])


def remove_repeated_passages(documents: DataFrame, window: int = 50,
                             chunk_chars: int = 8_000_000) -> DataFrame:
    """Cut every window of words whose sequence also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``removed`` (maximal word intervals, end
    exclusive) and ``text``, the kept words joined by one space.  Windows are
    judged on the input, not on what is left.  Words are separated by ASCII
    white space.  Null and empty texts have no words.  Rows with equal ids are
    one document's parts and never remove each other; a null id counts as the
    greatest.  ``chunk_chars`` is the text that one task holds at a time (a
    longer document forms a chunk of its own).  Two different windows share a
    64-bit hash with probability 2**-64.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunk, chunks = _chunk_of(docs, chunk_chars)
    docs = docs.withColumn("chunk", chunk)

    def send(key: tuple, table: pa.Table) -> pa.Table:
        hashes = np.sort(_windows(table, window)[1])
        hashes = hashes[np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)]]
        bounds = np.searchsorted(_range_of(hashes, chunks), np.arange(chunks + 1))
        used = np.flatnonzero(np.diff(bounds))
        return pa.table({
            "part": pa.array(used, pa.int32()),
            "chunk": pa.array(np.full(len(used), key[0].as_py()), pa.int32()),
            "hashes": _lists(hashes, np.r_[bounds[used], len(hashes)])})

    def later(table: pa.Table) -> pa.Table:
        """The hashes that a smaller chunk has too, by chunk."""
        lists = table["hashes"].combine_chunks()
        hashes = lists.flatten().to_numpy(zero_copy_only=False)
        chunk = np.repeat(table["chunk"].to_numpy(), lists.value_lengths().to_numpy(zero_copy_only=False))
        order = np.lexsort((chunk, hashes))
        hashes, chunk = hashes[order], chunk[order]
        again = np.r_[False, hashes[1:] == hashes[:-1]]
        hashes, chunk = hashes[again], chunk[again]
        order = np.argsort(chunk, kind="stable")
        hashes, chunk = hashes[order], chunk[order]
        starts = np.flatnonzero(np.r_[True, chunk[1:] != chunk[:-1]][:len(chunk)])
        return pa.table({"chunk": pa.array(chunk[starts], pa.int32()),
                         "hashes": _lists(hashes.view(np.uint64), np.r_[starts, len(hashes)])})

    def cut(table: pa.Table, earlier: pa.Table) -> pa.Table:
        known = earlier["hashes"].combine_chunks().flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        return _cut(table, known, window)

    sent = docs.groupBy("chunk").applyInArrow(send, "part int, chunk int, hashes array<long>")
    seen = sent.groupBy("part").applyInArrow(later, "chunk int, hashes array<long>")
    return docs.groupBy("chunk").cogroup(seen.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, n_words long, removed array<struct<start: long, end: long>>, text string")


def _chunk_of(docs: DataFrame, chunk_chars: int) -> tuple[Column, int]:
    """A chunk number that rises with ``doc_id``, and how many chunks there are.

    Ids are divided at 64 approximate quantiles and evenly between those.
    """
    size = docs.agg(F.sum(F.length("text")).alias("chars"), F.percentile_approx(
        "doc_id", [i / _KNOTS for i in range(_KNOTS + 1)]).alias("knots")).first()
    knots = sorted(set(size.knots or [0]))
    each = max(1, math.ceil((size.chars or 0) / chunk_chars / len(knots)))
    lows, highs = F.array(*map(F.lit, knots)), F.array(*map(F.lit, [*knots[1:], knots[-1] + 1]))
    at = F.greatest(F.lit(1), F.size(F.filter(lows, lambda k: k <= F.col("doc_id"))))
    low, high = F.element_at(lows, at), F.element_at(highs, at)
    inside = F.floor((F.col("doc_id") - low) / (high - low) * each)
    inside = F.least(F.greatest(inside, F.lit(0)), F.lit(each - 1))
    last = each * len(knots)
    return F.when(F.col("doc_id").isNull(), last).otherwise((at - 1) * each + inside).cast("int"), last + 1


def _range_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of the hash space, by its upper half, that each hash falls into."""
    return (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _windows(table: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each document, and the hashes of all windows in row order."""
    words, n_words, hashes = WordHashes(), [], [np.zeros(0, np.uint64)]
    for text in table["text"]:
        tokens = (text.as_py() or "").encode().split()
        n_words.append(len(tokens))
        if len(tokens) >= window:
            hashes.append(rabin_karp(words.of(tokens), window))
    return np.array(n_words, np.int64), np.concatenate(hashes)


def _cut(table: pa.Table, known: np.ndarray, window: int) -> pa.Table:
    table = table.sort_by("doc_id")  # nulls last
    n_words, hashes = _windows(table, window)
    n_windows = np.maximum(n_words - window + 1, 0)
    ids = table["doc_id"].combine_chunks()
    number = ids.fill_null(0).to_numpy()
    null = ids.is_null().to_numpy(zero_copy_only=False)
    document = np.cumsum(np.r_[False, (number[1:] != number[:-1]) | (null[1:] != null[:-1])][:len(number)])
    owner = np.repeat(document, n_windows)
    distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    repeated = (owner[first][which] < owner) | np.isin(distinct, known)[which]
    ends = np.cumsum(n_windows)
    out: list[dict] = []
    for i, text in enumerate(table["text"]):
        tokens = (text.as_py() or "").encode().split()
        spans = _intervals(np.flatnonzero(repeated[ends[i] - n_windows[i]:ends[i]]), window)
        kept, at = [], 0
        for start, end in spans:
            kept += tokens[at:start]
            at = end
        kept += tokens[at:]
        out.append({"doc_id": ids[i].as_py(), "n_words": len(tokens), "text": b" ".join(kept).decode(),
                    "removed": [{"start": a, "end": b} for a, b in spans]})
    return pa.Table.from_pylist(out, _RESULT)


def _intervals(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge windows that overlap or touch into maximal intervals."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > window)
    return list(zip(starts[np.r_[0, breaks + 1]].tolist(),
                    (starts[np.r_[breaks, len(starts) - 1]] + window).tolist(), strict=True))
