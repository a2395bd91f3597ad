"""Periodic runs: stretches of a text that say the same words over and over.

A run repeats its period at least four times, so each of its words occurs at
least four times in it.  Words that are rarer than that within a segment of the
text can't be part of a run inside it and split the segment; what is left is
split again until nothing is rare.  Only surviving segments, a small part of
ordinary prose, are compared with themselves at every lag.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS, SHORTEST = 4, 6
_RESULT = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_RUNS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
_RESULT_TYPE = pa.struct([("runs", _RUNS_TYPE), ("collapsed", pa.string())])

Run = tuple[int, int, int]  # start, length, period


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """Add ``periodic``: all ``runs`` of each whole text, and the text ``collapsed`` to one period of each.

    Words are separated by ASCII white space and numbered from 0.  A run is a
    stretch in which words ``period`` apart are equal, no smaller period does,
    and no neighbouring word continues it.  It has ``length`` words: at least
    four periods, and at least six words.  Runs come by start, then period, and
    may overlap.  ``collapsed`` joins by one space the words that no run
    contains after its first period.  Null and empty texts have no words.  Other
    columns stay as they are; an existing column ``periodic`` is replaced.
    """
    @F.arrow_udf(_RESULT)
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            runs = periodic_runs(words)
            out.append({"runs": [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs],
                        "collapsed": b" ".join(_collapsed(words, runs)).decode()})
        return pa.array(out, _RESULT_TYPE)

    return documents.withColumn("periodic", find.asNondeterministic()("text"))


def periodic_runs(words: list[bytes]) -> list[Run]:
    """All runs of a list of words, by start, then period."""
    runs = []
    for start, end in frequent_segments(words):
        numbers: dict[bytes, int] = {}
        codes = np.array([numbers.setdefault(w, len(numbers)) for w in words[start:end]], np.int64)
        runs += [(start + at, length, period) for at, length, period in lag_scan(codes)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def frequent_segments(words: list[bytes]) -> Iterator[tuple[int, int]]:
    """Maximal segments in which every word occurs at least ``REPEATS`` times.

    The largest part of a split segment keeps its parent's counts, less those
    of the other parts, so every word is counted again only in parts of at most
    half the size: n log n steps, however often segments split.
    """
    places: defaultdict[bytes, list[int]] = defaultdict(list)
    for i, word in enumerate(words):
        places[word].append(i)
    counts = Counter({word: len(found) for word, found in places.items()})
    pending = [(0, len(words), counts, list(counts))] if len(words) >= SHORTEST else []
    while pending:
        start, end, counts, changed = pending.pop()
        cuts = sorted(i for word in changed if 0 < counts[word] < REPEATS
                      for i in places[word][bisect_left(places[word], start):bisect_left(places[word], end)])
        if not cuts:
            yield start, end
            continue
        parts = list(zip([start, *(i + 1 for i in cuts)], [*cuts, end], strict=True))
        largest = max(parts, key=lambda part: part[1] - part[0])
        for low, high in parts:
            if high - low >= SHORTEST and (low, high) != largest:
                own = Counter(words[low:high])
                pending.append((low, high, own, list(own)))
        low, high = largest
        if high - low >= SHORTEST:
            gone = Counter(words[start:low])
            gone.update(words[high:end])
            counts.subtract(gone)
            pending.append((low, high, counts, list(gone)))


def lag_scan(codes: np.ndarray) -> Iterator[Run]:
    """All runs of a segment, by comparing it with itself at each lag that could be a period.

    A run of period ``lag`` equals itself one lag on for at least three lags'
    length, so it does so at three multiples of the lag in a row.  Looking only
    there costs n log n for all lags together.  Two lags' length inside a run
    found before mean that run again, as its period divides the lag.
    """
    found: set[tuple[int, int]] = set()
    reach = np.zeros(len(codes), np.int64)  # where the longest run found so far at each word ends
    for lag in range(1, len(codes) // REPEATS + 1):
        probes = codes[::lag]
        equal = probes[1:] == probes[:-1]
        done = 0
        for at in (np.flatnonzero(equal[2:] & equal[1:-1] & equal[:-2]) * lag).tolist():
            if at < done:
                continue
            if reach[at] >= at + 2 * lag:
                done = int(reach[at]) - lag
                continue
            start, end = _stretch(codes, at, lag)
            done = end - lag
            if end - start >= max(SHORTEST, REPEATS * lag) and (start, end) not in found:
                found.add((start, end))
                np.maximum(reach[start:end], end, out=reach[start:end])
                yield start, end - start, lag


def _stretch(codes: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which codes ``lag`` apart are equal, read in steps of growing size."""
    last = len(codes) - lag
    low, high, step = at, at, 64
    while high < last:
        after = min(high + step, last)
        differ = np.flatnonzero(codes[high:after] != codes[high + lag:after + lag])
        if len(differ):
            high += int(differ[0])
            break
        high, step = after, step * 2
    step = 64
    while low > 0:
        before = max(0, low - step)
        differ = np.flatnonzero(codes[before:low] != codes[before + lag:low + lag])
        if len(differ):
            low = before + int(differ[-1]) + 1
            break
        low, step = before, step * 2
    return low, high + lag


def _collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]
