"""Continuous forms of the log jobs, run as Structured Streaming queries.

Each job reads its log as a stream, keeps its progress (and any state) in
a checkpoint folder, and writes idempotently per micro-batch.  Running a
job twice on one checkpoint is a stop and restart: the second run picks
up only what arrived since.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.tables import latest_by_key
from logweave.plans import index_export, orders, sql_orders, users, widgets
from logweave.sources.batch_tables import BatchTable
from logweave.sources.logs import distinct_positions, stream_table
from logweave.sources.search_index import index_documents, read_index
from logweave.sources.snapshots import changed_keys, next_batch, read_changes, write_changes
from logweave.streaming.arrivals import VERSION_COLUMNS, Versions, unseen
from logweave.streaming.order_flow import OrderFlow
from logweave.streaming.order_store import APPLIANCE, ELECTRONIC, PROFILE, OrderStore, RecentOrders
from logweave.streaming.runner import batch_writer, read_batches, run_available
from logweave.session import fresh_path

RUNS = 2  # a run to the end of the input, then a restart on the same checkpoint


def _path(spark: SparkSession, work: str | None, name: str) -> str:
    """A job folder: under ``work`` when the caller keeps one across restarts, else fresh."""
    return f"{work.rstrip('/')}/{name}" if work else fresh_path(spark, name)


def _runs(fn, runs: int = RUNS) -> None:
    for _ in range(runs):
        fn()


def log_stream(spark: SparkSession, base: str) -> DataFrame:
    """Read the electronic orders log as a stream and deliver every record once."""
    src = stream_table(spark, base, "electronic_orders")
    out, ck = fresh_path(spark, "log-stream-out"), fresh_path(spark, "log-stream-ck")
    _runs(lambda: run_available(src, ck, batch_writer(out)))
    return read_batches(spark, out, src.schema).select(*src.columns)


def red_widget_alerts_stream(spark: SparkSession, base: str, work: str | None = None,
                             max_files_per_trigger: int | None = None,
                             runs: int = RUNS) -> DataFrame:
    src = stream_table(spark, base, "json_log", max_files_per_trigger) \
        .where(F.col("topic") == "widgets")
    out, ck = _path(spark, work, "widgets-red-stream"), _path(spark, work, "widgets-red-ck")
    bad = _path(spark, work, "widgets-invalid-stream")

    def sink(df: DataFrame, batch_id: int) -> None:
        d = widgets.decode_widgets(distinct_positions(df))
        d.where(~F.col("valid")).select("partition", "offset", "key", "value") \
            .write.mode("overwrite").parquet(f"{bad}/batch={batch_id}")
        (widgets.alerts(d).select(F.lit("widgets-red").alias("topic"), "partition", "offset",
                                  "key", "id", "colour", "size")
         .write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))

    _runs(runs=runs, fn=lambda: run_available(src, ck, sink))
    schema = "topic string, partition int, offset bigint, key string, id string, colour string, size int"
    # without the folder column, by which copies from different batches differ
    return read_batches(spark, out, schema).select("partition", "offset", "key", "id", "colour",
                                                   "size").distinct()


def genre_split_stream(spark: SparkSession, base: str) -> DataFrame:
    src = stream_table(spark, base, "acting_events")
    out, ck = fresh_path(spark, "acting-stream"), fresh_path(spark, "acting-stream-ck")
    sink = batch_writer(out, ["output_log"], widgets.route_by_genre)
    _runs(lambda: run_available(src, ck, sink))
    return read_batches(spark, out).select(*widgets.ACTING_COLUMNS, "output_log")


def app_log_index_stream(spark: SparkSession, base: str) -> DataFrame:
    src = stream_table(spark, base, "json_log").where(F.col("topic") == index_export.LOG_TOPIC)
    index, ck = fresh_path(spark, "mylogs-index-stream"), fresh_path(spark, "mylogs-index-ck")

    def sink(df: DataFrame, batch_id: int) -> None:
        docs = index_export.app_log_docs(df).distinct()
        index_documents(spark, index, docs, batch_id, ["ts"])

    _runs(lambda: run_available(src, ck, sink))
    return read_index(spark, index, ["ts"]).select("_index", "_id", "_source", "event_time")


def sql_orders_push(spark: SparkSession, base: str) -> DataFrame:
    src = stream_table(spark, base, "json_log").where(F.col("topic") == "orders")
    out, ck = fresh_path(spark, "orders-push"), fresh_path(spark, "orders-push-ck")
    sink = batch_writer(out, None, lambda df: sql_orders.decode_orders(distinct_positions(df)))
    _runs(lambda: run_available(src, ck, sink))
    schema = "partition int, offset bigint, ts timestamp, order_id string, product_id string, quantity int"
    return read_batches(spark, out, schema).select(*sql_orders.ORDER_COLUMNS).distinct()


def product_totals_stream(spark: SparkSession, base: str, work: str | None = None,
                          max_files_per_trigger: int | None = None,
                          runs: int = RUNS) -> DataFrame:
    """Running product totals kept in streaming state; each batch's updates merge into a table."""
    src = stream_table(spark, base, "electronic_orders", max_files_per_trigger)
    totals = src.groupBy("electronic_id").agg(
        (F.lit(0.0) + F.sum("price")).alias("total_price"), F.count(F.lit(1)).alias("records"))
    table, ck = _path(spark, work, "product-totals-stream"), _path(spark, work, "product-totals-ck")

    def sink(df: DataFrame, batch_id: int) -> None:
        write_changes(df, table, batch_id)

    _runs(runs=runs, fn=lambda: run_available(totals, ck, sink, output_mode="update"))
    schema = "electronic_id string, total_price double, records bigint"
    return read_changes(spark, table, ["electronic_id"], schema=schema) \
        .select("electronic_id", "total_price", "records")


def current_users_stream(spark: SparkSession, base: str, work: str | None = None,
                         max_files_per_trigger: int | None = None,
                         runs: int = RUNS) -> DataFrame:
    """The current-users table maintained from the changelog stream."""
    work = work or fresh_path(spark, "current-users-job")
    _runs(runs=runs, fn=lambda: keep_current_users(spark, base, work, max_files_per_trigger))
    return read_current_users(spark, work)


def keep_current_users(spark: SparkSession, base: str, work: str, max_files_per_trigger: int | None = None) -> None:
    """Bring the table of current users under ``work`` up to date with the changes that have arrived.

    Per user the streaming state keeps the candidate latest records (by
    offset and by time) and the partitions seen; each micro-batch writes
    the users whose state changed to the table's change log.
    """
    vs = users.user_versions(spark, base)
    src = stream_table(spark, base, "user_changes", max_files_per_trigger)
    d = users.decode_users(src, vs).where(F.col("status").isin("ok", "deleted")
                                          & F.col("key").isNotNull())
    rest = ["partition", "offset", "ts", "status", *users.V2_FIELDS]
    row = F.struct(*[F.col(c) for c in rest])
    state = d.groupBy("key").agg(
        F.min("partition").alias("_pmin"), F.max("partition").alias("_pmax"),
        F.max_by(row, F.col("offset")).alias("_by_offset"),
        F.max_by(row, F.struct("ts", "partition", "offset")).alias("_by_time"))
    table, ck = _path(spark, work, CURRENT_USERS), _path(spark, work, "current-users-ck")

    def sink(df: DataFrame, batch_id: int) -> None:
        pick = F.when(F.col("_pmin") == F.col("_pmax"), F.col("_by_offset")) \
            .otherwise(F.col("_by_time"))
        changed = df.select("key", *[pick[c].alias(c) for c in rest])
        write_changes(changed.withColumn("_deleted", F.col("status") != "ok"), table, batch_id)

    run_available(state, ck, sink, output_mode="update")


CURRENT_USERS = "current-users-stream"
_USER_ROW = ("key string, partition int, offset bigint, ts timestamp, status string, "
             + ", ".join(f"{c} string" for c in users.V2_FIELDS) + ", _deleted boolean")


def read_current_users(spark: SparkSession, work: str, until: int | None = None) -> DataFrame:
    """The table of current users, now or as it was before batch ``until``."""
    latest = read_changes(spark, f"{work.rstrip('/')}/{CURRENT_USERS}", ["key"], deleted="_deleted",
                          schema=_USER_ROW, until=until)
    return latest.select("key", "partition", "offset",
                         F.coalesce(F.col("email"), F.lit("")).alias("email"), *users.V1_FIELDS)


def users_reading(spark: SparkSession, work: str) -> int:
    """A reader's place in the table of current users: the batch that it will see next."""
    return next_batch(spark, f"{work.rstrip('/')}/{CURRENT_USERS}")


def current_users_changes(spark: SparkSession, work: str, since: int) -> DataFrame:
    """Users added, changed and deleted since a reader was at ``since``, with their profile now.

    Only users that a batch touched since then are compared.  One written again
    unchanged, or deleted and restored as before, isn't a change.
    """
    touched = changed_keys(spark, f"{work.rstrip('/')}/{CURRENT_USERS}", "key", since)
    if touched is None:
        return spark.createDataFrame([], "key string, change string, " + ", ".join(
            f"{c} string" for c in PROFILE_COLUMNS))

    def profiles(until: int | None, name: str) -> DataFrame:
        now = read_current_users(spark, work, until).join(touched, "key", "left_semi")
        return now.select("key", F.struct(*PROFILE_COLUMNS).alias(name))

    both = profiles(since, "before").join(profiles(None, "after"), "key", "full")
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "deleted").otherwise("changed")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "key", change.alias("change"), *[F.col("after")[c].alias(c) for c in PROFILE_COLUMNS])


PROFILE_COLUMNS = ["email", *users.V1_FIELDS]


def sql_product_totals_stream(spark: SparkSession, base: str, work: str | None = None,
                              max_files_per_trigger: int | None = None,
                              runs: int = RUNS) -> DataFrame:
    """The SQL totals table maintained continuously, emitting changed rows per micro-batch.

    The state store keeps the positions seen and the totals, so a replayed
    copy counts once and files may land in any order.  Each micro-batch
    writes only the totals that it changed.
    """
    records = stream_table(spark, base, "json_log", max_files_per_trigger).where(F.col("topic") == "orders")
    table = _path(spark, work, "product-quantity-stream")
    ck = _path(spark, work, "product-quantity-stream-ck")
    _runs(runs=runs, fn=lambda: keep_quantities(records, table, ck))
    return read_quantities(spark, table)


def keep_quantities(records: DataFrame, table: str, checkpoint: str) -> None:
    """Add the order records that have arrived in a stream to the total quantities in ``table``."""
    src = records.dropDuplicates(["partition", "offset"])
    totals = sql_orders.decode_orders(src).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"))
    run_available(totals, checkpoint, lambda df, batch_id: write_changes(df, table, batch_id), output_mode="update")


def read_quantities(spark: SparkSession, table: str) -> DataFrame:
    return read_changes(spark, table, ["product_id"], schema="product_id string, total_quantity bigint") \
        .select("product_id", "total_quantity")


LATE_ALLOWANCE_HOURS = 24


def late_join(spark: SparkSession, base: str, work: str | None = None,
              max_files_per_trigger: int | None = None, runs: int = RUNS) -> DataFrame:
    """Join of the two order logs, read as streams; records up to 24 hours late still join."""
    logs = _order_streams(spark, base, max_files_per_trigger)
    recent = RecentOrders(spark, _path(spark, work, "late-join-orders"), LATE_ALLOWANCE_HOURS)
    out, ck = _path(spark, work, "late-join"), _path(spark, work, "late-join-ck")

    def sink(df: DataFrame, batch_id: int) -> None:
        recent.pairs(df, batch_id).select("user_id", *orders.PAIR_KEY, "ts") \
            .write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    _runs(runs=runs, fn=lambda: run_available(logs[0].unionByName(logs[1]), ck, sink))
    return read_batches(spark, out, orders.BUNDLE_SCHEMA).select("user_id", *orders.PAIR_KEY, "ts")


def _profile_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None) -> DataFrame:
    """The user changelog as a stream of profile rows (decodable values and deletions)."""
    vs = users.user_versions(spark, base)
    u = users.decode_users(stream_table(spark, base, "user_changes", max_files_per_trigger), vs)
    return users.profile_rows(u.where(F.col("key").isNotNull())).withColumn("side", F.lit(0))


def _named_as_of_arrival(spark: SparkSession, state: str, position: list[str], deliver):
    """``foreachBatch`` sink naming each batch's events (side 1) from versions of their keys (side 0).

    Each batch adds its own versions to those in ``state`` and names its events as
    of their time from all that have arrived, however old the event is.  An event
    delivered before, by its ``position``, is left out.  Of what earlier batches
    left, only the events' days and keys are opened.  Tables follow batch ids, so a
    replayed batch sees the same state and gives ``deliver`` the same rows.
    """
    versions = Versions(spark, f"{state}/versions")
    seen = BatchTable(spark, f"{state}/seen", ", ".join(
        f"{c} {'bigint' if c.endswith('offset') else 'int'}" for c in [*position, "day"]), "day")

    def sink(df: DataFrame, batch_id: int) -> None:
        # several passes read the batch, then its new events; these are kept on disk, so as not to hold both in memory
        df = df.persist()
        versions.add(df.where(F.col("side") == 0), batch_id)
        _, new = unseen(df.where(F.col("side") == 1), seen, position, batch_id)
        new = new.drop("side", "deleted", "name").persist(StorageLevel.DISK_ONLY)
        seen.add(new, batch_id)
        df.unpersist()
        events = new.drop("day")
        deliver(orders.with_user_name(events, versions.of_keys(events, batch_id), "key", "ts", position), batch_id)
        new.unpersist()
    return sink


def order_bundle_stream(spark: SparkSession, base: str, work: str | None = None,
                        max_files_per_trigger: int | None = None, runs: int = RUNS) -> DataFrame:
    """Every combined order, from the three logs read as streams.

    Orders up to 24 hours late still join.  The pairs that a batch completes are
    named as of their time from the profiles that have arrived.
    """
    arrived = _orders_and_profiles(spark, base, max_files_per_trigger)
    recent = RecentOrders(spark, _path(spark, work, "bundle-orders"), LATE_ALLOWANCE_HOURS)
    state = _path(spark, work, "bundle-profile-state")
    out, ck = _path(spark, work, "bundle-stream"), _path(spark, work, "bundle-stream-ck")

    def deliver(named: DataFrame, batch_id: int) -> None:
        combined = named.withColumnRenamed("key", "user_id").withColumn(
            "user_name", F.coalesce(F.col("user_name"), F.lit("")))
        combined.select(*orders.BUNDLE_COLUMNS).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    name_pairs = _named_as_of_arrival(spark, state, orders.PAIR_KEY, deliver)

    def sink(df: DataFrame, batch_id: int) -> None:
        pairs = recent.pairs(df.where(F.col("side") != PROFILE), batch_id)
        profiles = df.where(F.col("side") == PROFILE).select("side", *VERSION_COLUMNS)
        name_pairs(profiles.unionByName(pairs.withColumnRenamed("user_id", "key").withColumn("side", F.lit(1)),
                                        allowMissingColumns=True), batch_id)

    _runs(runs=runs, fn=lambda: run_available(arrived, ck, sink))
    return read_batches(spark, out, orders.BUNDLE_SCHEMA).select(*orders.BUNDLE_COLUMNS)


def _order_streams(spark: SparkSession, base: str, max_files_per_trigger: int | None) -> list[DataFrame]:
    """The appliance and the electronic order log as streams with the same columns, told apart by ``side``."""
    logs = []
    for side, name in ((APPLIANCE, "appliance_orders"), (ELECTRONIC, "electronic_orders")):
        log = stream_table(spark, base, name, max_files_per_trigger)
        product = F.col("appliance_id") if side == APPLIANCE else F.lit(None).cast("string")
        logs.append(log.select(F.lit(side).alias("side"), "key", "ts", "partition", "offset", "order_id",
                               product.alias("appliance_id")))
    return logs


def _orders_and_profiles(spark: SparkSession, base: str, max_files_per_trigger: int | None) -> DataFrame:
    """Both order logs and the user changelog as one stream, told apart by ``side``."""
    both = _profile_stream(spark, base, max_files_per_trigger)
    for log in _order_streams(spark, base, max_files_per_trigger):
        both = both.unionByName(log, allowMissingColumns=True)
    return both


def keep_order_store(spark: SparkSession, base: str, work: str, max_files_per_trigger: int | None = None) -> OrderStore:
    """Bring the store of combined orders under ``work`` up to date with what has arrived since the last time."""
    arrived = _orders_and_profiles(spark, base, max_files_per_trigger)
    store = OrderStore(spark, f"{work.rstrip('/')}/order-store")
    run_available(arrived, f"{work.rstrip('/')}/order-store-ck", store.add)
    return store


def order_bundle_store(spark: SparkSession, base: str, work: str | None = None,
                       max_files_per_trigger: int | None = None, runs: int = RUNS) -> DataFrame:
    """The latest combined order per user, from a store that the streams keep."""
    work = work or fresh_path(spark, "order-store-job")
    _runs(runs=runs, fn=lambda: keep_order_store(spark, base, work, max_files_per_trigger))
    return OrderStore(spark, f"{work.rstrip('/')}/order-store").read()


def order_flow_daily(spark: SparkSession, base: str, work: str | None = None,
                     max_files_per_trigger: int | None = None, runs: int = RUNS) -> DataFrame:
    """How many records of each day passed each stage of combining orders, counted while the logs are read.

    The counts are up to date after every micro-batch.  Once the logs are read to
    their end, the combined orders log is written from what the stream has stored.
    """
    work = work or fresh_path(spark, "order-flow-job")
    flow = OrderFlow(spark, f"{work.rstrip('/')}/order-flow")
    arrived = _orders_and_profiles(spark, base, max_files_per_trigger)
    _runs(runs=runs, fn=lambda: run_available(arrived, f"{work.rstrip('/')}/order-flow-ck", flow.add))
    orders.write_combined_orders(spark, base, flow.combined_orders())
    return flow.counts()


ENRICH_COLUMNS = ["partition", "offset", "user_id", "order_id", "price", "user_name"]


def table_join_stream(spark: SparkSession, base: str, work: str | None = None,
                      max_files_per_trigger: int | None = None,
                      runs: int = RUNS) -> DataFrame:
    """Orders enriched with the user's name as of arrival, both logs read as streams.

    Both logs are unioned into one stream; see :func:`_named_as_of_arrival`
    for how each micro-batch is named from the profiles that have arrived.
    """
    e = stream_table(spark, base, "electronic_orders", max_files_per_trigger) \
        .where(F.col("key").isNotNull())
    orders_in = e.select("key", "ts", "partition", "offset", "order_id", "price",
                         F.lit(1).alias("side"))
    both = _profile_stream(spark, base, max_files_per_trigger).unionByName(
        orders_in, allowMissingColumns=True)
    state = _path(spark, work, "user-profile-state")
    out, ck = _path(spark, work, "table-join-stream"), _path(spark, work, "table-join-stream-ck")

    def deliver(named: DataFrame, batch_id: int) -> None:
        named.select("partition", "offset", F.col("key").alias("user_id"), "order_id", "price",
                     F.coalesce(F.col("user_name"), F.lit("")).alias("user_name")) \
            .write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    sink = _named_as_of_arrival(spark, state, ["partition", "offset"], deliver)
    _runs(runs=runs, fn=lambda: run_available(both, ck, sink))
    schema = ("partition int, offset bigint, user_id string, order_id string, price double, "
              "user_name string")
    return read_batches(spark, out, schema).select(*ENRICH_COLUMNS)


def product_order_labels_stream(spark: SparkSession, base: str, work: str | None = None,
                                max_files_per_trigger: int | None = None, runs: int = RUNS) -> DataFrame:
    """Orders labelled with their product's name, from the order log and the catalogue read as streams.

    An order is labelled once, with the name as of its time from the catalogue changes
    that have arrived; orders of products unlisted until then get no label.  The labels
    are a log keyed by product.
    """
    catalogue = stream_table(spark, base, "product_changes", max_files_per_trigger)
    names = catalogue.where(F.col("key").isNotNull()).select(
        "key", "ts", "partition", "offset", F.col("value").isNull().alias("deleted"),
        F.col("value").alias("name"), F.lit(0).alias("side"))
    placed = stream_table(spark, base, "electronic_orders", max_files_per_trigger).select(
        F.col("electronic_id").alias("key"), "ts", "partition", "offset", "order_id", F.lit(1).alias("side"))
    log, ck = _path(spark, work, "order-labels-log"), _path(spark, work, "order-labels-stream-ck")

    def deliver(named: DataFrame, batch_id: int) -> None:
        orders.append_product_log(spark, log, named.where("has_user").select(
            "partition", "offset", "ts", F.col("key").alias("electronic_id"),
            orders.order_label(F.col("order_id"), F.col("user_name")).alias("label")), str(batch_id), "order_labels")

    sink = _named_as_of_arrival(spark, _path(spark, work, "product-names"), ["partition", "offset"], deliver)
    both = names.unionByName(placed, allowMissingColumns=True)
    _runs(runs=runs, fn=lambda: run_available(both, ck, sink))
    return orders.read_product_log(spark, log, "electronic_id string, label string")


def product_price_running_stream(spark: SparkSession, base: str, work: str | None = None,
                                 max_files_per_trigger: int | None = None, runs: int = RUNS) -> DataFrame:
    """Every successive price total per product, in the order in which the orders arrive.

    The updates are a log keyed by product; ``update_no`` numbers those of each
    product.  A batch goes on from the latest totals of its products.  An order
    delivered again gives no update, and a replayed batch the same ones.
    """
    src = stream_table(spark, base, "electronic_orders", max_files_per_trigger).select(
        "partition", "offset", "ts", "electronic_id", "price")
    state, log = _path(spark, work, "running-totals"), _path(spark, work, "running-updates-log")
    ck = _path(spark, work, "running-updates-ck")

    def latest(totals: DataFrame) -> DataFrame:
        return latest_by_key(totals, ["electronic_id"], ["update_no"])

    totals = BatchTable(spark, f"{state}/totals", "electronic_id string, price double, update_no bigint", fold=latest)
    seen = BatchTable(spark, f"{state}/seen", "partition int, offset bigint, day int", "day")

    def sink(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        _, new = unseen(df, seen, ["partition", "offset"], batch_id)
        seen.add(new, batch_id)
        updates = orders.running_updates(new.drop("day"), latest(totals.read(until=batch_id)))
        written = orders.append_product_log(spark, log, updates, str(batch_id), "product_totals")
        totals.add(latest(written.select("electronic_id", F.col("running_total").alias("price"), "update_no")), batch_id)
        df.unpersist()

    _runs(runs=runs, fn=lambda: run_available(src, ck, sink))
    return orders.read_product_log(
        spark, log, "electronic_id string, price double, update_no bigint, running_total double")
