"""Operators on small hand-built rows, each checked against a brute-force answer."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.operators.joins import asof_join, interval_join
from logweave.operators.partitioning import odd_even_partition
from logweave.operators.scan import CarryForward, row_position, running_sum, segmented_scan
from logweave.operators.tables import latest_log_record, latest_table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_scan_matches_windows_with_hot_segment(spark):
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 20)}", i, rnd.random(),
             rnd.random() < 0.1, f"v{i}") for i in range(3000)]
    rows.append((None, 5000, 1.0, True, "null-seg"))
    df = spark.createDataFrame(rows, "seg string, o long, x double, p boolean, name string")
    for chunks in (1, 3, 16):
        r = running_sum(df, ["seg"], ["o"], "x", "rs", chunks=chunks)
        r = row_position(r, ["seg"], ["o"], "pos", chunks=chunks)
        r = segmented_scan(r, ["seg"], ["o"], carries=[CarryForward("p", ["name"], prefix="c_")],
                           chunks=chunks)
        w = Window.partitionBy("seg").orderBy("o")
        ref = df.select("seg", "o", F.sum("x").over(w).alias("rs2"),
                        (F.row_number().over(w) - 1).alias("pos2"),
                        F.last(F.when(F.col("p"), F.col("name")), True).over(w).alias("c2"))
        j = r.join(ref, ["o"])
        bad = j.where((F.abs(F.col("rs") - F.col("rs2")) > 1e-9) | (F.col("pos") != F.col("pos2"))
                      | ~F.col("c_name").eqNullSafe(F.col("c2"))
                      | (F.col("c_found") != F.col("c2").isNotNull()))
        assert j.count() == len(rows)
        assert bad.count() == 0


def test_interval_join_bounds_and_pairs(spark):
    left = spark.createDataFrame(
        [("u", at(0), 1), ("u", at(10), 2), (None, at(0), 3), ("v", at(0), 4)],
        "lk string, lt timestamp, lid int")
    ms = dt.timedelta(milliseconds=1)
    right = spark.createDataFrame(
        [("u", at(1800), 10), ("u", at(-1800), 11), ("u", at(5), 12),
         (None, at(0), 13), ("v", at(1800) + ms, 14), ("v", at(-1800) - ms, 15)],
        "rk string, rt timestamp, rid int")
    got = sorted((r.lid, r.rid) for r in
                 interval_join(left, right, "lk", "rk", "lt", "rt", 1800).collect())
    # left 1 at 0s sees 10 (+30 min), 11 (-30 min) and 12; left 2 at 10s sees 10 and 12;
    # 30 minutes and 1 ms is out; null keys never match
    assert got == [(1, 10), (1, 11), (1, 12), (2, 10), (2, 12)]


def test_interval_join_every_pair(spark):
    left = spark.createDataFrame([("k", at(0), i) for i in range(2)], "lk string, lt timestamp, lid int")
    right = spark.createDataFrame([("k", at(60), i) for i in range(3)], "rk string, rt timestamp, rid int")
    assert interval_join(left, right, "lk", "rk", "lt", "rt", 1800).count() == 6


def test_asof_join_tombstones_and_order(spark):
    table = spark.createDataFrame(
        [("k", at(10), 0, 0, False, "A"), ("k", at(20), 1, 0, False, "B"),
         ("k", at(30), 2, 0, True, None)],
        "k string, t timestamp, offset long, partition int, deleted boolean, name string")
    events = spark.createDataFrame([("k", at(s), i, 0) for i, s in enumerate([5, 10, 25, 35])]
                                   + [("other", at(40), 9, 0)],
                                   "k string, t timestamp, offset long, partition int")
    got = asof_join(events, table, "k", "t", ["partition", "offset"], ["offset", "partition"],
                    ["deleted", "name"], prefix="u_")
    res = {r.offset: (r.u_found, r.u_deleted, r.u_name) for r in got.collect()}
    assert res == {0: (False, None, None), 1: (True, False, "A"), 2: (True, False, "B"),
                   3: (True, True, None), 9: (False, None, None)}


def test_latest_table_rules(spark):
    rows = [("a", 0, 0, at(50), "old"), ("a", 0, 1, at(10), "new"),          # higher offset wins
            ("b", 0, 2, at(1), "x"), ("b", 0, 3, at(2), None),               # value then tombstone
            ("c", 0, 4, at(1), "x"), ("c", 0, 5, at(2), None), ("c", 0, 6, at(3), "y"),
            (None, 0, 7, at(1), "nokey")]
    df = spark.createDataFrame(rows, "key string, partition int, offset long, ts timestamp, value string")
    got = {r.key: r.value for r in latest_table(df, "key", ["offset"], F.col("value").isNull()).collect()}
    assert got == {"a": "new", "c": "y"}


def test_latest_log_record_across_partitions(spark):
    rows = [("a", 0, 5, at(30), "p0"), ("a", 1, 1, at(20), "p1"),   # several partitions: time wins
            ("b", 0, 9, at(1), "late-offset"), ("b", 0, 2, at(99), "early-offset")]
    df = spark.createDataFrame(rows, "key string, partition int, offset long, ts timestamp, value string")
    got = {r.key: r.value for r in latest_log_record(df, "key").collect()}
    assert got == {"a": "p0", "b": "late-offset"}


def test_odd_even_partition_negative(spark):
    df = spark.createDataFrame([(-3,), (-2,), (0,), (7,)], "k int")
    assert [r.p for r in df.select(odd_even_partition(F.col("k")).alias("p")).collect()] == [1, 0, 0, 1]


def test_scan_without_exchange_reuse(spark):
    """Chunks must agree between passes even when the input is computed twice."""
    rnd = random.Random(11)
    rows = [("hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 200)}", i, float(rnd.randint(1, 5)))
            for i in range(20000)]
    base = spark.createDataFrame(rows, "seg string, o long, x double")
    src = base.repartition(7)  # row order within partitions is not fixed
    w = Window.partitionBy("seg").orderBy("o")
    ref = base.select("seg", "o", F.sum("x").over(w).alias("rs2"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        r = running_sum(src, ["seg"], ["o"], "x", "rs")
        bad = r.join(ref, ["seg", "o"]).where(F.abs(F.col("rs") - F.col("rs2")) > 1e-9)
        assert bad.count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
