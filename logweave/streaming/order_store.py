"""The store of combined orders: each user's latest one, kept while the logs arrive as streams.

A combined order pairs an appliance and an electronic order of one user at most
30 minutes apart.  Both orders of a pair may arrive in any batch, in any order and
at any age, so every batch joins its new orders with all stored ones of the other
log.  Orders are stored by day, and a batch opens only the days near its own orders:
its cost follows what it brings, not how long the logs are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.tables import latest_by_key
from logweave.plans import orders
from logweave.sources.batch_tables import BatchTable
from logweave.streaming.arrivals import Versions, unseen

PROFILE, APPLIANCE, ELECTRONIC = 0, 1, 2

_ORDERS = ("side int, key string, ts timestamp, partition int, offset bigint, order_id string, "
           "appliance_id string, day int")
PAIR_COLUMNS = ("user_id string, appliance_partition int, appliance_offset bigint, electronic_partition int, "
          "electronic_offset bigint, ts timestamp, electronic_order_id string, appliance_order_id string, "
          "appliance_id string")


def _latest(pairs: DataFrame) -> DataFrame:
    return latest_by_key(pairs, ["user_id"], orders.STORE_ORDER)


class RecentOrders:
    """The pairs that each batch of orders completes, with orders up to ``allowance_hours`` late.

    An order is late by its distance from the newest one of earlier batches, in the log that
    is less far on.  One later than allowed is left out, and stored orders that only such
    ones could meet aren't opened again.
    """

    def __init__(self, spark: SparkSession, path: str, allowance_hours: int):
        self.orders = BatchTable(spark, f"{path}/orders", _ORDERS, "day")
        self.newest = BatchTable(spark, f"{path}/newest", "side int, micros bigint")
        self.spark, self.allowance = spark, allowance_hours * 3_600_000_000

    def pairs(self, arrived: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch of orders and join it with itself and those near it; running a batch again changes nothing."""
        micros = F.unix_micros("ts")
        placed = arrived.withColumn("day", F.unix_date(F.to_date("ts")))
        newest = {r.side: r.micros for r in self.newest.read(until=batch_id).groupBy("side").agg(
            F.max("micros").alias("micros")).collect()}
        if len(newest) == 2:
            placed = placed.where(micros > min(newest.values()) - self.allowance)
        # at most one row per log and day that the batch spans
        found = placed.groupBy("side", "day").agg(F.max(micros).alias("micros")).collect()
        self.newest.add(self.spark.createDataFrame([(r.side, r.micros) for r in found], "side int, micros bigint"),
                        batch_id)
        days = {r.day + d for r in found for d in (-1, 0, 1)}
        before = self.orders.read(F.col("day").isin(days) if days else F.lit(False), until=batch_id)
        return _new_pairs(before, self.orders.add(placed, batch_id))


class OrderStore:
    """Stored orders, user profiles and each user's latest pair, in tables under ``path``.

    Names are looked up when the store is read, so a profile that arrives after
    an order still names it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.orders = BatchTable(spark, f"{path}/orders", _ORDERS, "day")
        self.profiles = Versions(spark, f"{path}/profiles")
        self.pairs = BatchTable(spark, f"{path}/latest", PAIR_COLUMNS, fold=_latest)

    def add(self, arrived: DataFrame, batch_id: int) -> None:
        """Take in a batch of orders and profiles, told apart by ``side``; running a batch again changes nothing."""
        *_, pairs = self.combine(arrived, batch_id)
        self.pairs.add(_latest(pairs), batch_id)

    def combine(self, arrived: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Store a batch; returns its profiles, its orders that hadn't arrived before, and the pairs that these complete."""
        profiles = self.profiles.add(arrived.where(F.col("side") == PROFILE), batch_id)
        placed = arrived.where(F.col("side") != PROFILE)
        before, new = unseen(placed, self.orders, ["side", "partition", "offset"], batch_id, days_around=1)
        new = self.orders.add(new, batch_id)
        return profiles, new, _new_pairs(before, new)

    def read(self, user_id: str | None = None) -> DataFrame:
        """The latest combined order of every user that has one, or of one user."""
        latest = self.pairs.read()
        if user_id is not None:
            latest = latest.where(F.col("user_id") == user_id)
        profiles = self.profiles.all() if user_id is None else self.profiles.of_key(user_id)
        named = orders.with_user_name(_latest(latest), profiles, "user_id", "ts", orders.PAIR_KEY)
        return named.withColumn("user_name", F.coalesce("user_name", F.lit(""))).select(*orders.BUNDLE_COLUMNS)


def _new_pairs(before: DataFrame, new: DataFrame) -> DataFrame:
    """The pairs among stored and new orders that have a new one.

    The new orders of a log meet the stored and the new ones of the other log in joins
    of their own, so that Spark reads and shuffles them once for both.
    """
    appliance, electronic = _side(new, APPLIANCE), _side(new, ELECTRONIC)
    return orders.order_pairs(appliance, electronic).unionByName(
        orders.order_pairs(appliance, _side(before, ELECTRONIC))).unionByName(
        orders.order_pairs(_side(before, APPLIANCE), electronic))


def _side(rows: DataFrame, side: int) -> DataFrame:
    return rows.where((F.col("side") == side) & F.col("key").isNotNull())
