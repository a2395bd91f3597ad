"""What streaming jobs remember of earlier batches: the records that arrived, and every version of a key's value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.batch_tables import BatchTable
from logweave.sources.logs import distinct_positions

KEY_BUCKETS = 64
VERSION_COLUMNS = ["key", "ts", "partition", "offset", "deleted", "name"]
_VERSIONS = "key string, ts timestamp, partition int, offset bigint, deleted boolean, name string, bucket int"


def unseen(arrived: DataFrame, seen: BatchTable, position: list[str], batch_id: int,
           days_around: int = 0) -> tuple[DataFrame, DataFrame]:
    """The stored rows of the days of a batch, and the batch's records that aren't among them.

    ``seen`` is a table by ``day``, to which the caller adds the new records.  A
    record delivered again has the same time, so its first copy lies in the same
    day, and no other day is opened (``days_around`` opens more of them).  Without
    earlier batches there is nothing to open, so the batch isn't read for its days.
    """
    placed = arrived.withColumn("day", F.unix_date(F.to_date("ts")))
    if seen.is_empty(until=batch_id):
        return seen.read(until=batch_id), distinct_positions(placed)
    # at most one value per day that the log spans
    days = {r.day + d for r in placed.select("day").distinct().collect()
            for d in range(-days_around, days_around + 1)}
    before = seen.read(F.col("day").isin(days) if days else F.lit(False), until=batch_id)
    return before, distinct_positions(placed).join(before.select(position), position, "left_anti")


class Versions:
    """Every value that each key has had, with its time, by hash of the key."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, _VERSIONS, "bucket", DataFrame.distinct)

    def add(self, versions: DataFrame, batch_id: int) -> DataFrame:
        """Add the versions of a batch; returns them as written."""
        return self.table.add(versions.withColumn("bucket", key_bucket("key")), batch_id)

    def of_key(self, key: str) -> DataFrame:
        found = self.table.read((F.col("bucket") == key_bucket(F.lit(key))) & (F.col("key") == key))
        return found.select(*VERSION_COLUMNS).distinct()

    def of_keys(self, rows: DataFrame, upto: int) -> DataFrame:
        """The versions that batches up to ``upto`` brought for the keys of some rows; opens only their buckets."""
        buckets = [r.bucket for r in rows.select(key_bucket("key").alias("bucket")).distinct().collect()]
        found = self.table.read(F.col("bucket").isin(buckets) if buckets else F.lit(False), until=upto + 1)
        return found.join(rows.select("key").distinct(), "key", "left_semi").select(*VERSION_COLUMNS).distinct()

    def all(self) -> DataFrame:
        return self.table.read().select(*VERSION_COLUMNS).distinct()


def key_bucket(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")
