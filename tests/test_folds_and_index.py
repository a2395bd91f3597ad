"""Order-dependent folds, the time index and named logs."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from logweave.operators.folds import Fold, ordered_fold
from logweave.plans import orders, time_index
from logweave.sources.logs import read_table


def test_last_price_change_equals_a_loop(spark):
    """A fold that depends on order, over made-up prices: one product has most of them."""
    pick = random.Random(3)
    rows = [(pick.choice(["hot"] * 9 + ["a", None]), i, pick.choice([1.0, 1.0, 1.0, 2.0, 5.0, None])) for i in range(3_000)]

    def step(state, price):  # first price, last price, last change
        if price is None:
            return state
        first, last, change = state
        return (price if first is None else first, price, change if last in (None, price) else price - last)

    def merge(left, right):
        if right[0] is None:
            return left
        between = step(left, right[0])
        return between[0], right[1], between[2] if right[2] is None else right[2]

    expected, states = {}, {}
    for key, i, price in rows:
        states[key] = step(states.get(key, (None, None, None)), price)
        expected[i] = states[key][2]
    fold = Fold((None, None, None), step, merge, lambda state: state[2])
    for chunks in (1, 7):
        found = ordered_fold(spark.createDataFrame(rows, "k string, i int, price double"), ["k"], ["i"], ["price"], fold,
                             "change", "double", chunks)
        assert {r.i: r.change for r in found.collect()} == expected
    empty = ordered_fold(spark.createDataFrame([], "k string, i int, price double"), ["k"], ["i"], ["price"], fold,
                         "change", "double")
    assert empty.columns == ["k", "i", "price", "change"] and empty.count() == 0


def test_reading_since_an_instant_opens_only_later_segments(spark, sf, scratch):
    log, path = read_table(spark, sf, "electronic_orders"), os.path.join(scratch, "log")
    time_index.store_indexed(spark, log, path, blocks_per_segment=1)
    opened = {}
    for day in (1, 20, 30):
        instant = dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)
        found = time_index.read_since(spark, path, instant)
        firsts = dict(log.where(F.col("ts") >= F.lit(instant)).groupBy("partition").agg(F.min("offset")).collect())
        assert found.count() == sum(log.where((F.col("partition") == p) & (F.col("offset") >= o)).count()
                                    for p, o in firsts.items())
        opened[day] = len(found.inputFiles())
    assert opened[30] < opened[1]
    none = time_index.read_since(spark, path, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    assert none.count() == 0 and none.columns == log.columns
