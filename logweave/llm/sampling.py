"""A bounded, repeatable sample for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 32


def hashed_sample(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """About ``size`` rows, chosen by the hash of the ``key`` columns; all rows if there are no more.

    Each task decides for its own rows, so nothing is sorted or moved.
    """
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(*key), F.lit(_RANGE)) < int(size / total * _RANGE))
