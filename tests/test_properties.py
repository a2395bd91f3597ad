"""Properties over generated logs, and checks on the physical plans of jobs."""

import datetime as dt

from hypothesis import  strategies as st

from logweave.operators.partitioning import place_by_hash
from logweave.plans import logs, orders
from logweave.sources.logs import read_table

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

records = st.lists(st.tuples(st.integers(0, 2), st.sampled_from(["a", "b", "c", None]),
                             st.one_of(st.none(), st.text(max_size=3)), st.integers(0, 10_000)),
                   min_size=1, max_size=40)


def as_log(spark, rows):
    # offsets dense per partition in list order; times arbitrary
    counters = {}
    out = []
    for p, k, v, secs in rows:
        o = counters.get(p, 0)
        counters[p] = o + 1
        out.append((p, o, T0 + dt.timedelta(seconds=secs), k, v))
    return spark.createDataFrame(out, "partition int, offset long, ts timestamp, key string, value string")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cross_products(spark, sf):
    for df in [orders.interval_join_orders(spark, sf), orders.table_left_join(spark, sf),
               logs.log_seek(spark, sf), logs.partition_growth(spark, sf)]:
        plan = plan_of(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def exchanges(df) -> list[str]:
    df.count()  # the final plan is known once it has run
    return [line for line in plan_of(df).split("\n") if "Exchange" in line]


def test_placement_and_sizes_shuffle_no_records(spark, sf):
    e = read_table(spark, sf, "electronic_orders")
    assert exchanges(place_by_hash(e.drop("partition"), "electronic_id", 8)) == []
    for df in [logs.log_profile(spark, sf), logs.size_gate(spark, sf)]:
        assert all("value" not in line for line in exchanges(df))
