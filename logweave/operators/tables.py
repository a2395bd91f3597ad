"""Tables derived from logs: latest value per key, point lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    A hash aggregate with ``max_by``: the map-side partial aggregation keeps
    one candidate per key per task, so a hot key costs no more than any
    other after the first stage.  Rows with a null key are dropped.
    """
    cols = [c for c in df.columns]
    rest = [c for c in cols if c not in keys]
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    best = F.max_by(F.struct(*[F.col(c) for c in rest]),
                    F.struct(*[F.col(c) for c in order])).alias("_latest")
    return (df.where(nonnull).groupBy(*keys).agg(best)
            .select(*keys, *[F.col("_latest")[c].alias(c) for c in rest]))


def latest_table(df: DataFrame, key: str, order: list[str], deleted: Column) -> DataFrame:
    """Latest value per key with deletions applied.

    The latest row is chosen *before* tombstones are removed, so a key
    whose last record is a deletion is absent even if older values exist.
    """
    marked = df.withColumn("_deleted", deleted)
    return latest_by_key(marked, [key], order).where(~F.col("_deleted")).drop("_deleted")


def point_lookup(table: DataFrame, key: str, value) -> DataFrame:
    """The row of ``table`` whose ``key`` equals ``value`` exactly (at most one)."""
    return table.where(F.col(key) == F.lit(value))


def latest_log_record(df: DataFrame, key: str) -> DataFrame:
    """Latest record per key of a log.

    Within one partition the highest offset wins (even with an older record
    time).  Offsets of different partitions are not comparable, so when a
    key occurs in several partitions the greatest ``(ts, partition, offset)``
    wins.  Both candidates come out of one hash aggregate.
    """
    rest = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in rest])
    agg = (df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min("partition").alias("_pmin"), F.max("partition").alias("_pmax"),
        F.max_by(row, F.col("offset")).alias("_by_offset"),
        F.max_by(row, F.struct("ts", "partition", "offset")).alias("_by_time")))
    pick = F.when(F.col("_pmin") == F.col("_pmax"), F.col("_by_offset")).otherwise(F.col("_by_time"))
    return agg.select(key, *[pick[c].alias(c) for c in rest])

