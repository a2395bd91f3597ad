"""Daily stage counts while logs arrive late, out of order and twice."""

import os

from pyspark.sql import functions as F
from logweave.plans import orders
from logweave.sources.batch_tables import BatchTable
from logweave.sources.log_writer import read_log_folder
from logweave.sources.logs import read_table
from logweave.streaming.arrivals import unseen
from logweave.streaming.order_store import APPLIANCE, ELECTRONIC, OrderStore, _new_pairs

LOGS = ["appliance_orders", "electronic_orders", "user_changes"]


def daily(rows, stage):
    return rows.groupBy(F.to_date("ts").alias("day"), F.lit(stage).alias("stage")).agg(F.count("*").alias("records"))


def test_copies_in_a_batch_are_dropped_without_sorting_it(spark, scratch):
    seen = BatchTable(spark, f"{scratch}/seen", "offset bigint, day int", "day")
    rows = spark.range(5).select(F.col("id").alias("offset"), F.col("id").cast("string").alias("order_id"),
                                 F.timestamp_seconds("id").alias("ts"))
    _, new = unseen(rows.unionByName(rows), seen, ["offset"], 0)
    assert "SortAggregate" not in new._jdf.queryExecution().executedPlan().toString()
    assert new.count() == 5


def _orders(spark, *rows):
    """Orders as the store keeps them: log, user, minute of the first hour, offset."""
    return spark.createDataFrame(rows, "side int, key string, minute int, offset bigint").select(
        "side", "key", F.timestamp_seconds(F.col("minute") * 60).alias("ts"), F.lit(0).alias("partition"), "offset",
        F.lit("order").alias("order_id"), F.lit("appliance").alias("appliance_id"), F.lit(0).alias("day"))


def test_new_orders_are_shuffled_once_to_meet_stored_and_new_ones(spark, scratch):
    table = OrderStore(spark, scratch).orders
    nothing = table.read(until=0)
    before = table.add(_orders(spark, (APPLIANCE, "a", 0, 0), (ELECTRONIC, "a", 5, 0), (ELECTRONIC, None, 5, 1),
                               (APPLIANCE, "b", 0, 1)), 0)
    new = table.add(_orders(spark, (APPLIANCE, "a", 10, 2), (ELECTRONIC, "a", 30, 2), (ELECTRONIC, "a", 59, 3),
                            (APPLIANCE, None, 5, 3), (ELECTRONIC, "b", 31, 4)), 1)

    def offsets(pairs):
        return sorted((r.appliance_offset, r.electronic_offset) for r in pairs.collect())

    first = _new_pairs(nothing, new)
    assert first._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 1
    assert offsets(first) == [(2, 2)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        later = _new_pairs(before, new)
        assert offsets(later) == [(0, 2), (2, 0), (2, 2)]
        assert later._jdf.queryExecution().executedPlan().toString().count("ReusedExchange") >= 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_first_batch_is_not_read_for_its_days(spark, scratch):
    seen = BatchTable(spark, f"{scratch}/seen", "offset bigint, day int", "day")
    rows = spark.range(5).select(F.col("id").alias("offset"), F.timestamp_seconds("id").alias("ts"))
    spark.sparkContext.setJobGroup("first batch", "find new records")
    before, new = unseen(rows.where("offset < 3"), seen, ["offset"], 0)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("first batch")
    seen.add(new, 0)
    assert before.count() == 0
    assert sorted(r.offset for r in unseen(rows, seen, ["offset"], 1)[1].collect()) == [3, 4]
    # running the first batch again finds the same records
    assert sorted(r.offset for r in unseen(rows.where("offset < 3"), seen, ["offset"], 0)[1].collect()) == [0, 1, 2]
