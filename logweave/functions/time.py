"""Instants and epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def from_epoch_millis(ms: Column) -> Column:
    return F.timestamp_millis(ms.cast("bigint"))


def to_epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def plus_seconds(ts: Column, seconds: int) -> Column:
    return ts + F.expr(f"INTERVAL {int(seconds)} SECONDS")
