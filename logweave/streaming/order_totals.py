"""Total quantities per product over a log in use, counted from now on or from the log's start.

A table of totals remembers the log's end positions at its creation if it starts
from now, so that only later records count, however often its stream restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.log_writer import end_offsets, stream_log_folder
from logweave.streaming.jobs import keep_quantities, read_quantities


class ProductTotals:
    """The totals under ``path`` of the orders log in the folder ``log``."""

    def __init__(self, spark: SparkSession, path: str, log: str):
        self.spark, self.path, self.log = spark, path.rstrip("/"), log

    def create(self, from_now: bool) -> ProductTotals:
        """Start the table, which must be new, with the records that come from now on or with all."""
        ends = end_offsets(self.spark, self.log)
        (ends if from_now else ends.limit(0)).write.parquet(f"{self.path}/start")
        return self

    def keep(self, max_files_per_trigger: int | None = None) -> None:
        """Add what has been appended to the log since the last time."""
        starts = self.spark.read.parquet(f"{self.path}/start")
        records = stream_log_folder(self.spark, self.log, "ts timestamp, value string", max_files_per_trigger)
        # one row per log partition
        counted = records.join(F.broadcast(starts), "partition", "left").where(
            F.col("offset") >= F.coalesce("end_offset", F.lit(0))).drop("end_offset")
        keep_quantities(counted, f"{self.path}/totals", f"{self.path}/checkpoint")

    def read(self) -> DataFrame:
        return read_quantities(self.spark, f"{self.path}/totals")
