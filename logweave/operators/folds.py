"""Order-dependent folds of keyed records that stay parallel when one key is huge.

A running sum doesn't care how records are grouped; "how often has the price
changed" does.  Any fold can be spread over chunks if the results of neighbouring
stretches can be merged: every chunk is folded on its own, the results of whole
chunks are merged in order (one small value per chunk), and each chunk then goes
on from what came before it.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

_CHUNK = "_fold_chunk"


@dataclass
class Fold:
    """``step(state, *values)`` takes in one record, starting from ``initial``.

    ``merge(left, right)`` is the state after both stretches, where ``right`` was
    folded from ``initial``.  ``result`` turns a state into the value to report.
    States must stay small: one per chunk passes through the driver.
    """

    initial: Any
    step: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any] = lambda state: state


def ordered_fold(df: DataFrame, key: list[str], order: list[str], values: list[str], fold: Fold, out: str,
                 out_type: str, chunks: int | None = None) -> DataFrame:
    """Add ``out``: the result of the fold over each key's records up to and including this one.

    Records of a key are taken by ``order``, which must leave no ties.  Null keys
    are a key like any other.  ``chunks`` fixes the number of tasks; by default
    adaptive execution chooses it.
    """
    by = [F.col(c) for c in key + order]
    ranged = df.repartitionByRange(chunks, *by) if chunks else df.repartitionByRange(*by)
    # both passes below must see the same chunks, also after an executor was lost
    placed = ranged.sortWithinPartitions(*by).withColumn(_CHUNK, F.spark_partition_id()).checkpoint()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The chunk's first and last key, and the state of the last one."""
        chunk, first, last, state = None, None, None, None
        for batch in batches:
            for keys, args in _records(batch, key, values):
                if chunk is None:
                    chunk, first = batch[_CHUNK][0].as_py(), keys
                if state is None or keys != last:
                    last, state = keys, (fold.initial,)
                state = (fold.step(state[0], *args),)
        if chunk is not None:
            yield pa.RecordBatch.from_pydict({_CHUNK: pa.array([chunk], pa.int32()),
                                              "ends": [pickle.dumps((first, last, state[0]))]})

    carried, last, state = {}, None, None
    summaries = placed.select(*key, *values, _CHUNK).mapInArrow(ends, f"{_CHUNK} int, ends binary")
    for row in sorted(summaries.collect()):  # one per chunk
        first, final, end = pickle.loads(row.ends)
        if state and first == last:
            carried[row[_CHUNK]] = state[0]
            if first == final:
                end = fold.merge(state[0], end)
        last, state = final, (end,)

    schema = placed.drop(_CHUNK).withColumn(out, F.lit(None).cast(out_type)).schema
    kind = to_arrow_schema(schema).field(out).type

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            found = []
            for keys, args in _records(batch, key, values):
                if state is None:
                    last, state = keys, (carried.get(batch[_CHUNK][0].as_py(), fold.initial),)
                elif keys != last:
                    last, state = keys, (fold.initial,)
                state = (fold.step(state[0], *args),)
                found.append(fold.result(state[0]))
            columns = [c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name != _CHUNK]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, kind)], names=schema.names)

    return placed.mapInArrow(results, schema)


def _records(batch: pa.RecordBatch, key: list[str], values: list[str]) -> Iterator[tuple[tuple, tuple]]:
    columns = [batch[name].to_pylist() for name in key + values]
    for row in zip(*columns, strict=True):
        yield row[:len(key)], row[len(key):]
