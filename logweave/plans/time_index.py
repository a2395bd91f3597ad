"""A time index beside a log, so that reading from an instant on opens only the files it needs.

Record times don't rise with offsets, so no file can be skipped by its own times
alone.  The index holds, for every block of offsets, the latest time up to its end.
That never falls, and the first block that reaches an instant holds the first
record at or after it.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import upkeep
from logweave.operators.folds import Fold, ordered_fold
from logweave.session import fresh_path
from logweave.sources.logs import read_table
from logweave.sources.storage import list_dirs

BLOCK = 1_000

# The latest time up to the end of each block of 1,000 offsets.
ORDERS_TIME_INDEX_SQL = """
SELECT partition, first_offset, max(latest) OVER (PARTITION BY partition ORDER BY first_offset) AS latest_ts
FROM (SELECT partition, "offset" // 1000 * 1000 AS first_offset, max(ts) AS latest
      FROM electronic_orders GROUP BY ALL)
"""


def _later(state: dt.datetime | None, ts: dt.datetime | None) -> dt.datetime | None:
    return max((t for t in (state, ts) if t is not None), default=None)


def time_index(log: DataFrame, chunks: int | None = None) -> DataFrame:
    """``partition, first_offset, latest_ts`` of every block with a record."""
    blocks = log.groupBy("partition", F.expr(f"`offset` div {BLOCK} * {BLOCK}").alias("first_offset")).agg(
        F.max("ts").alias("latest"))
    latest = ordered_fold(blocks, ["partition"], ["first_offset"], ["latest"], Fold(None, _later, _later),
                          "latest_ts", "timestamp", chunks)
    return latest.select("partition", "first_offset", "latest_ts")


def store_indexed(spark: SparkSession, log: DataFrame, path: str, blocks_per_segment: int = 1_000) -> DataFrame:
    """Write a log in segments of neighbouring offsets and its time index beside them; returns the index."""
    segment = F.expr(f"`offset` div {BLOCK * blocks_per_segment} * {BLOCK * blocks_per_segment}")
    log.withColumns({"log_partition": F.col("partition"), "segment": segment}).hint(
        "rebalance", "log_partition", "segment").write.partitionBy("log_partition", "segment").parquet(f"{path}/segments")
    time_index(log).write.parquet(f"{path}/time_index")
    return spark.read.parquet(f"{path}/time_index")


def read_since(spark: SparkSession, path: str, instant: dt.datetime) -> DataFrame:
    """Each partition's records from its first one at or after ``instant`` on.

    Opens the segment that holds that record and the later ones, no others.
    """
    starts = spark.read.parquet(f"{path}/time_index").where(F.col("latest_ts") >= F.lit(instant)).groupBy(
        "partition").agg(F.min("first_offset").alias("first")).collect()  # one row per partition of the log
    folders = []
    for partition, first in starts:
        own = f"{path}/segments/log_partition={partition}"
        segments = sorted(int(name.removeprefix("segment=")) for name in list_dirs(spark, own))
        folders += [f"{own}/segment={s}" for s in segments[bisect_right(segments, first) - 1:]]
    everything = spark.read.option("basePath", f"{path}/segments").parquet(*(folders or [f"{path}/segments"]))
    rows = everything.drop("log_partition", "segment").where(F.lit(bool(folders)))
    return upkeep.read_from(rows, upkeep.seek_offsets(rows, instant, ["partition"]), ["partition"]).drop("seek_offset")


def orders_time_index(spark: SparkSession, base: str) -> DataFrame:
    """Store the electronic orders log with its time index, and return the index."""
    return store_indexed(spark, read_table(spark, base, "electronic_orders"), fresh_path(spark, "orders-indexed"))
