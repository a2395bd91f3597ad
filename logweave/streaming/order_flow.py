"""Daily counts of what passes each stage of combining orders, kept while the logs arrive as streams.

Every batch adds differences to the counts.  A profile can arrive after the
orders that it names, so a batch also counts anew the stored pairs of the users
whose profiles it brings; no other pair is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.plans import orders
from logweave.sources.batch_tables import BatchTable
from logweave.streaming.arrivals import key_bucket
from logweave.streaming.order_store import APPLIANCE, PAIR_COLUMNS, OrderStore

_COUNTS = "day date, stage string, records bigint"


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "stage").agg(F.sum("records").alias("records"))


class OrderFlow:
    """Counts per UTC day and stage, with the orders, pairs and profiles that later batches need, under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = OrderStore(spark, path)
        self.pairs = BatchTable(spark, f"{path}/pairs", f"{PAIR_COLUMNS}, bucket int", "bucket")
        self.daily = BatchTable(spark, f"{path}/counts", _COUNTS, fold=_totals)

    def add(self, arrived: DataFrame, batch_id: int) -> None:
        """Count a batch of orders and profiles; running a batch again changes nothing."""
        profiles, new, pairs = self.store.combine(arrived, batch_id)
        pairs = self.pairs.add(pairs.withColumn("bucket", key_bucket("user_id")), batch_id)
        source = F.when(F.col("side") == APPLIANCE, "appliance_orders").otherwise("electronic_orders")

        renamed = profiles.where(F.col("key").isNotNull()).select(F.col("key").alias("user_id")).distinct()
        # at most one value per bucket
        buckets = [r.bucket for r in renamed.select(key_bucket("user_id").alias("bucket")).distinct().collect()]
        earlier = self.pairs.read(F.col("bucket").isin(buckets) if buckets else F.lit(False), until=batch_id).join(
            renamed, "user_id", "left_semi").select(*pairs.columns)
        changes = [_count(new, source), _count(pairs, F.lit("paired")),
                   _count(self._named(pairs.unionByName(earlier), batch_id), F.lit("named")),
                   _count(self._named(earlier, batch_id - 1), F.lit("named"), -1)]
        self.daily.add(_totals(changes[0].unionByName(changes[1]).unionByName(changes[2]).unionByName(changes[3])),
                       batch_id)

    def _named(self, pairs: DataFrame, upto: int) -> DataFrame:
        """The pairs whose user has a name in the profiles that batches up to ``upto`` brought."""
        versions = self.store.profiles.of_keys(pairs.select(F.col("user_id").alias("key")), upto)
        return orders.with_user_name(pairs, versions, "user_id", "ts", orders.PAIR_KEY).where("user_name <> ''")

    def counts(self) -> DataFrame:
        """Records per day and stage, up to the last batch."""
        return _totals(self.daily.read()).where("records > 0")

    def combined_orders(self) -> DataFrame:
        """Every combined order so far, named from all profiles that have arrived."""
        named = orders.with_user_name(self.pairs.read(), self.store.profiles.all(), "user_id", "ts", orders.PAIR_KEY)
        return named.withColumn("user_name", F.coalesce("user_name", F.lit(""))).select(*orders.BUNDLE_COLUMNS)


def _count(rows: DataFrame, stage, sign: int = 1) -> DataFrame:
    return rows.groupBy(F.to_date("ts").alias("day"), stage.alias("stage")).agg(
        (F.count(F.lit(1)) * sign).alias("records"))
