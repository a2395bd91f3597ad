"""Streaming jobs over logs that land as several files, stopped and restarted midway.

The landed sf0.01 tables are split into files by offset range (as a broker
log lands segment by segment); half arrive, the job runs one micro-batch per
file and stops, the rest arrive, and the job restarts on the same checkpoint.
The final result must equal the batch job over the whole table.
"""

import os

import pytest
from pyspark.sql import functions as F

from compare import normalise, spark_rows
from logweave.plans import orders, users
from logweave.sources.batch_tables import BatchTable
from logweave.sources.logs import read_table
from logweave.streaming import jobs
from logweave.streaming.order_store import OrderStore

PIECES = 4


def land(spark, sf, base, name, pieces, upto):
    df = read_table(spark, sf, name)
    top = df.agg(F.max("offset")).first()[0] + 1
    step = -(-top // PIECES)
    for i in pieces[:upto]:
        part = df.where((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(base, name, f"piece={i}"))


def same(a, b):
    cols = list(a.columns)
    assert normalise(spark_rows(a), cols) == normalise(spark_rows(b.select(*cols)), cols)


@pytest.mark.parametrize("job,batch,tables", [
    (jobs.current_users_stream, users.current_users, ["user_changes"]),
    (jobs.product_totals_stream, orders.product_price_totals, ["electronic_orders"]),
])
def test_restart_midway_equals_batch(spark, sf, scratch, job, batch, tables):
    base = os.path.join(scratch, "landing")
    read_table(spark, sf, "schema_versions").write.parquet(os.path.join(base, "schema_versions.parquet"))
    work = os.path.join(scratch, "job")
    pieces = list(range(PIECES))
    for t in tables:
        land(spark, sf, base, t, pieces, 2)
    job(spark, base, work=work, max_files_per_trigger=1, runs=1)
    for t in tables:
        land(spark, sf, base, t, pieces[2:], 2)
    result = job(spark, base, work=work, max_files_per_trigger=1, runs=1)
    same(result, batch(spark, sf))


def test_late_records_join_within_allowance(spark, scratch):
    """Made-up orders: a partner an hour late still joins, one three days late does not."""
    import datetime as dt
    from logweave.sources.logs import stream_folder
    from logweave.streaming.runner import batch_writer, read_batches, run_available

    t0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
    a_schema = "partition int, offset long, ts timestamp, key string, order_id string, appliance_id string"
    e_schema = "partition int, offset long, ts timestamp, key string, order_id string"
    a_dir, e_dir = os.path.join(scratch, "a"), os.path.join(scratch, "e")

    def put(path, name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(path, name))

    h = dt.timedelta(hours=1)
    put(a_dir, "1", [(0, 0, t0, "u1", "a0", "x"), (0, 1, t0, "u2", "a1", "y")], a_schema)
    put(e_dir, "1", [(0, 0, t0 + 72 * h, "u9", "e0")], e_schema)  # moves the watermark forward
    put(a_dir, "0", [(0, 2, t0 + 72 * h, "u9", "a2", "z"), (0, 3, t0 + 71 * h, "u3", "a3", "w")],
        a_schema)
    a = stream_folder(spark, a_dir, a_schema).withWatermark("ts", "24 hours")
    e = stream_folder(spark, e_dir, e_schema).withWatermark("ts", "24 hours")
    pairs = orders.order_pairs(a.withColumn("appliance_id", F.col("appliance_id")), e)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_available(pairs, ck, batch_writer(out))
    # next arrivals: u9's partner on time, u3's an hour behind, u1's three days behind
    put(e_dir, "2", [(0, 1, t0 + 72 * h + 10 * dt.timedelta(minutes=1), "u9", "e1"),
                     (0, 2, t0 + 10 * dt.timedelta(minutes=1), "u1", "e2"),
                     (0, 3, t0 + 71 * h + 10 * dt.timedelta(minutes=1), "u3", "e3")], e_schema)
    run_available(pairs, ck, batch_writer(out))
    got = sorted((r.user_id, r.electronic_offset) for r in read_batches(spark, out).collect())
    assert ("u9", 1) in got
    assert ("u3", 3) in got      # an hour behind the newest record: still joins
    assert ("u1", 2) not in got  # 72 hours behind: its partner's state has expired


@pytest.mark.parametrize("job", [jobs.late_join, jobs.order_bundle_stream])
def test_jobs_join_late_orders_without_streaming_state(spark, sf, scratch, job):
    """Made-up orders: after a restart an hour late joins, three days late doesn't, and nothing is joined twice."""
    base, work = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    for name in ("schema_versions", "user_changes"):
        read_table(spark, sf, name).write.parquet(os.path.join(base, f"{name}.parquet"))

    def put(name, *placed):
        rows = spark.createDataFrame(placed, "offset long, key string, minute int").select(
            F.lit(0).alias("partition"), "offset", "key", F.col("offset").cast("string").alias("order_id"),
            F.lit("stove").alias("appliance_id"),
            (F.lit("2026-03-10 23:50:00").cast("timestamp") + F.make_dt_interval(mins="minute")).alias("ts"))
        rows.write.mode("append").parquet(os.path.join(base, f"{name}.parquet"))

    day = 24 * 60
    put("appliance_orders", (0, "u1", 0), (1, "u2", 0), (2, "u3", 3 * day - 60), (3, "u4", 3 * day))
    put("electronic_orders", (0, "u2", 20), (1, "u2", 31), (2, "u4", 3 * day))
    job(spark, base, work=work, runs=1)
    put("electronic_orders", (3, "u1", 10), (4, "u3", 3 * day - 50), (5, "u4", 3 * day + 30))
    found = job(spark, base, work=work, runs=2)
    assert sorted((r.user_id, r.electronic_offset) for r in found.collect()) == [
        ("u2", 0), ("u3", 4), ("u4", 2), ("u4", 5)]
    assert not [name for name in os.listdir(work) if os.path.exists(os.path.join(work, name, "state"))]


def test_orders_that_land_after_profile_changes_keep_their_names(spark, sf, scratch):
    base, work = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    read_table(spark, sf, "schema_versions").write.parquet(os.path.join(base, "schema_versions.parquet"))
    land(spark, sf, base, "user_changes", list(range(PIECES)), PIECES)
    land(spark, sf, base, "electronic_orders", [0], 1)
    jobs.table_join_stream(spark, base, work=work, runs=1)
    land(spark, sf, base, "electronic_orders", [1, 2, 3], 3)
    named = jobs.table_join_stream(spark, base, work=work, max_files_per_trigger=2, runs=1)
    same(named.where("user_name <> ''").select("partition", "offset", "user_name"),
         orders.table_join(spark, sf).where("user_name <> ''"))


@pytest.mark.parametrize("split", ["partition", "time", "random"])
def test_order_store_equals_the_batch_job_whatever_order_files_land_in(spark, sf, scratch, split):
    base, work = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    read_table(spark, sf, "schema_versions").write.parquet(os.path.join(base, "schema_versions.parquet"))
    early = {"partition": F.col("partition") % 2 == 1, "time": F.col("ts") >= "2026-03-16",
             "random": F.xxhash64("partition", "offset") % 2 == 0}[split]
    for load in (early, ~early):
        for name in ("appliance_orders", "electronic_orders", "user_changes"):
            read_table(spark, sf, name).where(load).coalesce(1).write.mode("append").parquet(
                os.path.join(base, f"{name}.parquet"))
        store = jobs.order_bundle_store(spark, base, work=work, runs=1)
    again = read_table(spark, sf, "appliance_orders").where(early)
    again.coalesce(1).write.mode("append").parquet(os.path.join(base, "appliance_orders.parquet"))
    store = jobs.order_bundle_store(spark, base, work=work, runs=1)
    same(store, orders.latest_bundles(orders.bundles(spark, sf)))
    one = OrderStore(spark, os.path.join(work, "order-store")).read("999999001")
    same(one, store.where("user_id = '999999001'"))
    assert one.count() == 1


def test_batch_tables_merge_and_survive_broken_off_writes(spark, scratch):
    table = BatchTable(spark, os.path.join(scratch, "table"), "k int, v int, b int", "b",
                       lambda rows: rows.groupBy("k", "b").agg(F.max("v").alias("v")))

    def latest():
        return {r.k: r.v for r in table.read().groupBy("k").agg(F.max("v").alias("v")).collect()}

    for batch in range(20):
        rows = spark.createDataFrame([(0, batch, 0), (batch, batch, batch % 2)], "k int, v int, b int")
        if batch in (8, 13):  # a merge and a batch that broke off: folders without their marker
            span = "0-7" if batch == 8 else "13-13"
            rows.withColumn("v", F.lit(999)).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("b").parquet(
                os.path.join(scratch, "table", f"batches={span}"))
        table.add(rows, batch)
        table.add(rows, batch)
        assert latest() == {0: batch} | {k: k for k in range(1, batch + 1)}
    assert len(table._spans()) == 6
    assert table.read(until=5).count() == 10 and table.read(F.col("b") == 1).where("b = 0").count() == 0


@pytest.mark.parametrize("shape", ["file", "folder.parquet", "folder"])
def test_streams_read_every_shape_of_a_log(spark, sf, scratch, shape):
    log = read_table(spark, sf, "electronic_orders")
    base = sf
    if shape != "file":
        base = os.path.join(scratch, "landing")
        log.repartition(3).write.parquet(os.path.join(base, "electronic_orders" + shape.removeprefix("folder")))
    same(jobs.log_stream(spark, base), log)


def test_labels_and_running_totals_come_once_and_go_on_after_a_restart(spark, sf, scratch):
    """The catalogue lands first, the orders in two parts and out of order, and some of them land twice."""
    base, work = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    land(spark, sf, base, "product_changes", list(range(PIECES)), PIECES)
    results = []
    for pieces in ([3, 1], [0, 2]):
        land(spark, sf, base, "electronic_orders", pieces, 2)
        if pieces[0] == 0:
            again = spark.read.parquet(os.path.join(base, "electronic_orders", "piece=3"))
            again.coalesce(1).write.parquet(os.path.join(base, "electronic_orders", "again=3"))
        # the catalogue is in the first batch of the labels, as it arrives before the orders do
        results = [job(spark, base, work=os.path.join(work, job.__name__), max_files_per_trigger=files, runs=1)
                   for job, files in ((jobs.product_order_labels_stream, None), (jobs.product_price_running_stream, 1))]
    same(results[0], orders.product_order_labels(spark, sf))
    updates = results[1].toPandas().sort_values(["electronic_id", "update_no"])
    assert len(updates) == read_table(spark, sf, "electronic_orders").count()
    by_product = updates.groupby("electronic_id")
    assert (by_product.cumcount() + 1 == updates["update_no"]).all()
    assert (by_product["price"].cumsum() - updates["running_total"]).abs().max() < 1e-6
    assert not updates.duplicated(["partition", "offset"]).any()


def test_orders_delivered_again_are_named_once(spark, sf, scratch):
    base, work = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    read_table(spark, sf, "schema_versions").write.parquet(os.path.join(base, "schema_versions.parquet"))
    land(spark, sf, base, "user_changes", list(range(PIECES)), PIECES)
    for name in ("piece=0", "again=0"):
        read_table(spark, sf, "electronic_orders").where("offset < 100").coalesce(1).write.parquet(
            os.path.join(base, "electronic_orders", name))
        named = jobs.table_join_stream(spark, base, work=work, runs=1)
    assert named.count() == named.select("partition", "offset").distinct().count() > 0


def test_new_events_are_derived_once_for_all_passes_that_name_them(spark, scratch, monkeypatch):
    plans, named, name_events = [], [], orders.with_user_name

    def watched(events, *rest):
        nodes, node = [], events._jdf.queryExecution().optimizedPlan()
        while not node.children().isEmpty():
            nodes, node = [*nodes, node.nodeName()], node.children().apply(0)
        plans.append(nodes)
        return name_events(events, *rest)

    monkeypatch.setattr(orders, "with_user_name", watched)
    sink = jobs._named_as_of_arrival(spark, scratch, ["partition", "offset"], lambda rows, _: named.append(
        sorted((r.offset, r.user_name) for r in rows.collect())))

    def arrive(batch_id, *rows):
        sink(spark.createDataFrame(rows, "side int, key string, second int, offset bigint, name string").select(
            "side", "key", F.timestamp_seconds("second").alias("ts"), F.lit(0).alias("partition"), "offset",
            F.lit(False).alias("deleted"), "name"), batch_id)

    order = (1, "a", 60, 0, None)
    arrive(0, (0, "a", 0, 0, "first"), order, order, (1, None, 60, 1, None), (1, "b", 60, 2, None))
    arrive(1, order, (1, "a", 90, 3, None))
    assert named == [[(0, "first"), (2, None)], [(3, "first")]]
    assert not any(node in ("Aggregate", "Join") for nodes in plans for node in nodes)
