"""Placing keyed records on log partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.murmur2 import default_partition, murmur2
from logweave.operators.scan import row_position


def odd_even_partition(key: Column) -> Column:
    """The odd-or-even rule: ``key mod 2``, never negative (-3 goes to 1)."""
    return F.pmod(key, F.lit(2)).cast("int")


def place_by_hash(df: DataFrame, key: str, partitions: int, out: str = "partition") -> DataFrame:
    """Add the default-partitioner placement of ``key`` (null for a null key), without a shuffle."""
    return df.withColumn(out, default_partition(F.col(key), partitions))


def partition_positions(df: DataFrame, partition: str, order: list[str],
                        out: str = "position") -> DataFrame:
    """Send-order position of each record within its partition (0-based).

    A segmented scan: with two partitions and many records, a window per
    partition would run in two tasks.
    """
    return row_position(df, [partition], order, out)


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Records per distinct non-null key (partial aggregation handles hot keys)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("records"))


def partition_growth(df: DataFrame, key: str, old: int, new: int) -> DataFrame:
    """Keys whose default partition changes when the partition count grows.

    Existing records are not moved; the report says which keys will land
    elsewhere from now on and how many records they carry.  Hashing runs
    once per distinct key, after the count.
    """
    counts = key_counts(df, key)
    h = murmur2(F.col(key)).bitwiseAND(F.lit(0x7FFFFFFF))
    placed = (counts.withColumn("_h", h)
              .withColumn("old_partition", (F.col("_h") % old).cast("int"))
              .withColumn("new_partition", (F.col("_h") % new).cast("int")))
    # The condition also reads the count, so it stays after the aggregate and
    # the key is hashed once per distinct key rather than once per record.
    moved = F.when(F.col("records") > 0, F.col("old_partition") != F.col("new_partition"))
    return placed.where(moved).select(key, "old_partition", "new_partition", "records")
