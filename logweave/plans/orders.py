"""Order jobs: joining the appliance and electronic order logs, enriching
orders with user and product state as of their time, and product totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import avro
from logweave.operators.aggregates import keyed_total, running_total
from logweave.operators.joins import asof_join, interval_join
from logweave.operators.partitioning import place_by_hash
from logweave.operators.scan import CarryForward, RunningSum, segmented_scan
from logweave.operators.tables import latest_by_key, point_lookup
from logweave.plans.users import user_state_table
from logweave.session import fresh_path
from logweave.sources import log_writer
from logweave.sources.catalogue import NamedLog, register_log
from logweave.sources.logs import read_table
from logweave.sources.snapshots import current, merge_latest

BAND_SECONDS = 30 * 60
OUTPUT_PARTITIONS = 8
COMBINED_LOG, COMBINED_SUBJECT = "combined_orders", "combined_orders-value"

PAIR_KEY = ["appliance_partition", "appliance_offset", "electronic_partition", "electronic_offset"]


def order_pairs(appliance: DataFrame, electronic: DataFrame,
                within_seconds: int = BAND_SECONDS) -> DataFrame:
    """Appliance and electronic orders of one user at most ``within`` apart.

    ``ts`` of a pair is the later of the two record times.
    """
    a = appliance.select(F.col("key").alias("a_key"), F.col("ts").alias("a_ts"),
                         F.col("partition").alias("appliance_partition"),
                         F.col("offset").alias("appliance_offset"),
                         F.col("order_id").alias("appliance_order_id"), "appliance_id")
    e = electronic.select(F.col("key").alias("e_key"), F.col("ts").alias("e_ts"),
                          F.col("partition").alias("electronic_partition"),
                          F.col("offset").alias("electronic_offset"),
                          F.col("order_id").alias("electronic_order_id"))
    j = interval_join(a, e, "a_key", "e_key", "a_ts", "e_ts", within_seconds)
    return j.select(F.col("a_key").alias("user_id"), *PAIR_KEY,
                    F.greatest("a_ts", "e_ts").alias("ts"),
                    "electronic_order_id", "appliance_order_id", "appliance_id")


# Pairs of one user's appliance and electronic orders within 30 minutes.
INTERVAL_JOIN_SQL = """
SELECT a.key AS user_id, a.partition AS appliance_partition, a."offset" AS appliance_offset,
       e.partition AS electronic_partition, e."offset" AS electronic_offset,
       greatest(a.ts, e.ts) AS ts
FROM appliance_orders a JOIN electronic_orders e
  ON a.key = e.key AND e.ts BETWEEN a.ts - INTERVAL 30 MINUTE AND a.ts + INTERVAL 30 MINUTE
"""


def interval_join_orders(spark: SparkSession, base: str) -> DataFrame:
    pairs = order_pairs(read_table(spark, base, "appliance_orders"),
                        read_table(spark, base, "electronic_orders"))
    return pairs.select("user_id", *PAIR_KEY, "ts")


def with_user_name(events: DataFrame, users: DataFrame, key: str, ts: str,
                   order: list[str]) -> DataFrame:
    """Add ``user_name`` (the user's name at ``ts``, or null without a user) and ``has_user``."""
    j = asof_join(events.withColumnRenamed(key, "_k").withColumnRenamed(ts, "_t"),
                  users.withColumnRenamed("key", "_k").withColumnRenamed("ts", "_t"),
                  "_k", "_t", order, ["offset", "partition"], ["deleted", "name"], prefix="u_")
    has_user = F.col("u_found") & ~F.coalesce(F.col("u_deleted"), F.lit(True))
    return (j.withColumnRenamed("_k", key).withColumnRenamed("_t", ts)
            .withColumn("has_user", has_user)
            .withColumn("user_name", F.when(has_user, F.col("u_name")))
            .drop("u_found", "u_deleted", "u_name"))


def enrich_orders(spark: SparkSession, base: str) -> DataFrame:
    e = read_table(spark, base, "electronic_orders").where(F.col("key").isNotNull())
    ev = e.select("key", "ts", "partition", "offset", "order_id", "price")
    return with_user_name(ev, user_state_table(spark, base), "key", "ts", ["partition", "offset"])


def table_join(spark: SparkSession, base: str) -> DataFrame:
    """Electronic orders with their user's name at order time; orders without a user drop."""
    j = enrich_orders(spark, base)
    return j.where(F.col("has_user")).select("partition", "offset", F.col("key").alias("user_id"),
                                             "order_id", "price", "user_name")


def table_left_join(spark: SparkSession, base: str) -> DataFrame:
    """As :func:`table_join`, keeping orders without a user with an empty name."""
    j = enrich_orders(spark, base)
    return j.select("partition", "offset", F.col("key").alias("user_id"), "order_id", "price",
                    F.coalesce(F.col("user_name"), F.lit("")).alias("user_name"))


BUNDLE_SCHEMA = ("user_id string, appliance_partition int, appliance_offset bigint, electronic_partition int, "
                 "electronic_offset bigint, ts timestamp, electronic_order_id string, "
                 "appliance_order_id string, appliance_id string, user_name string")
BUNDLE_COLUMNS = ["user_id", *PAIR_KEY, "ts", "electronic_order_id", "appliance_order_id",
                  "appliance_id", "user_name"]


def bundles(spark: SparkSession, base: str, user_id: str | None = None) -> DataFrame:
    """Combined orders, of all users or of one: pairs within 30 minutes plus the user's name as of the pair."""
    sides = [read_table(spark, base, name) for name in ("appliance_orders", "electronic_orders")]
    if user_id is not None:
        sides = [point_lookup(side, "key", user_id) for side in sides]
    named = with_user_name(order_pairs(*sides), user_state_table(spark, base, user_id), "user_id", "ts", PAIR_KEY)
    return named.withColumn("user_name", F.coalesce(F.col("user_name"), F.lit(""))) \
        .select(*BUNDLE_COLUMNS)


def combined_order_values(spark: SparkSession, base: str, rows: DataFrame) -> DataFrame:
    """Combined orders framed as Avro ``combined_orders-value`` records, keyed by user id.

    The record's ``time`` is the processing clock, as when the join runs.
    """
    schemas = read_table(spark, base, "schema_versions")
    sid = avro.schema_id_of(schemas, COMBINED_SUBJECT)
    fields = avro.schema_of_id(schemas, sid)
    vals = {f: F.col(f) for f, _, _ in fields}
    vals["time"] = F.unix_millis(F.current_timestamp())
    framed = rows.select("*", F.col("user_id").alias("key"),
                         avro.framed_value(sid, fields, vals).alias("value"))
    return place_by_hash(framed, "key", OUTPUT_PARTITIONS)


def order_bundle_join(spark: SparkSession, base: str) -> DataFrame:
    """Combine the orders of both logs, write the combined orders log and return its records."""
    return write_combined_orders(spark, base, bundles(spark, base))


def write_combined_orders(spark: SparkSession, base: str, rows: DataFrame) -> DataFrame:
    """Write the combined orders log, which later jobs find by its name, and return its records."""
    framed = combined_order_values(spark, base, rows)
    log = fresh_path(spark, "combined-orders")
    receipts = log_writer.append(spark, log, framed.withColumnRenamed("ts", "pair_ts")
                                 .withColumn("ts", F.col("pair_ts")),
                                 "0", ["pair_ts", *PAIR_KEY], COMBINED_LOG)
    schema_id = avro.schema_id_of(read_table(spark, base, "schema_versions"), COMBINED_SUBJECT)
    register_log(spark, COMBINED_LOG, NamedLog(log, schema_id))
    return receipts.select(*[F.col(c) for c in BUNDLE_COLUMNS])


STORE_ORDER = ["ts", "appliance_offset", "electronic_offset", "appliance_partition",
               "electronic_partition"]


def latest_bundles(rows: DataFrame) -> DataFrame:
    """The latest combined order per user, whatever order they come in."""
    return latest_by_key(rows, ["user_id"], STORE_ORDER).select(*BUNDLE_COLUMNS)


def order_bundle_lookup(spark: SparkSession, base: str, user_id: str = "999999001") -> DataFrame:
    """One user's latest combined order, from that user's own log records.

    Where a job keeps the store of combined orders, its ``read(user_id)`` answers this without the logs.
    """
    return latest_bundles(bundles(spark, base, user_id))


# Final price total and record count per product.
PRODUCT_PRICE_TOTALS_SQL = """
SELECT electronic_id, 0.0 + sum(price) AS total_price, count(*) AS records
FROM electronic_orders GROUP BY electronic_id
"""


def product_totals(orders: DataFrame) -> DataFrame:
    return keyed_total(orders, "electronic_id", F.col("price"), 0.0, "total_price", "records")


def product_price_totals(spark: SparkSession, base: str) -> DataFrame:
    """Re-key orders by product and keep the price totals as a table keyed by product."""
    totals = product_totals(read_table(spark, base, "electronic_orders"))
    table = fresh_path(spark, "product-totals")
    merge_latest(spark, table, totals.withColumn("_v", F.lit(0)), ["electronic_id"], ["_v"], 0)
    return current(spark, table).select("electronic_id", "total_price", "records")


def append_product_log(spark: SparkSession, log: str, rows: DataFrame, batch_id: str, topic: str) -> DataFrame:
    """Append rows about orders to a log keyed by product; their order's position is kept as ``source_*``."""
    placed = place_by_hash(rows.withColumn("key", F.col("electronic_id")).withColumnRenamed(
        "partition", "source_partition").withColumnRenamed("offset", "source_offset"), "key", OUTPUT_PARTITIONS)
    return log_writer.append(spark, log, placed, batch_id, ["ts", "source_partition", "source_offset"], topic)


def read_product_log(spark: SparkSession, log: str, values: str) -> DataFrame:
    """All rows of a log that :func:`append_product_log` wrote, at the position of their order."""
    schema = f"source_partition int, source_offset bigint, {values}"
    rows = log_writer.read_log_folder(spark, log, schema)
    return rows.select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
                       *spark.createDataFrame([], values).columns)


def running_updates(new: DataFrame, before: DataFrame) -> DataFrame:
    """``running_total`` and ``update_no`` of new orders, going on from each product's last ones in ``before``.

    A product's last total comes first in the scan of its orders, so a product with
    most of the orders is spread like any other.
    """
    carried = before.join(new.select("electronic_id").distinct(), "electronic_id", "left_semi").select(
        "electronic_id", "price", F.col("update_no").alias("step"), F.lit(0).alias("new"))
    rows = new.select("*", F.lit(1).cast("bigint").alias("step"), F.lit(1).alias("new")).unionByName(
        carried, allowMissingColumns=True).withColumn("amount", F.coalesce("price", F.lit(0.0)))
    scanned = segmented_scan(rows, ["electronic_id"], ["new", "ts", "partition", "offset"], sums=[
        RunningSum("amount", "running_total"), RunningSum("step", "update_no")])
    return scanned.where(F.col("new") == 1).drop("new", "step", "amount")


def product_price_running(spark: SparkSession, base: str) -> DataFrame:
    """Every successive price total per product, written as a changelog keyed by product."""
    e = read_table(spark, base, "electronic_orders").select(
        "partition", "offset", "ts", "electronic_id", "price")
    run = running_total(e, "electronic_id", ["ts", "partition", "offset"], F.col("price"),
                        "running_total", 0.0)
    changelog = place_by_hash(run.select(
        F.col("electronic_id").alias("key"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "ts", "electronic_id", "price", "running_total"), "key", OUTPUT_PARTITIONS)
    log = fresh_path(spark, "product-totals-changelog")
    receipts = log_writer.append(spark, log, changelog, "0",
                                 ["ts", "source_partition", "source_offset"], "product_totals")
    return receipts.select(F.col("source_partition").alias("partition"),
                           F.col("source_offset").alias("offset"), "electronic_id", "price",
                           "running_total")


# A price of 0.0 is unset and takes the product's last set price.
UNSET_PRICES_FILLED_SQL = """
SELECT partition, "offset", electronic_id, price, CASE WHEN price <> 0 THEN price ELSE coalesce(last_value(
  CASE WHEN price <> 0 THEN price END IGNORE NULLS) OVER (PARTITION BY electronic_id ORDER BY ts, partition, "offset"
  ROWS UNBOUNDED PRECEDING), 0.0) END AS filled_price
FROM electronic_orders
"""


def unset_prices_filled(spark: SparkSession, base: str) -> DataFrame:
    """Orders without a price take the one at which their product last sold; written as a log keyed by product."""
    e = read_table(spark, base, "electronic_orders").select("partition", "offset", "ts", "electronic_id", "price")
    scanned = segmented_scan(e.withColumns({"is_set": F.col("price") != 0, "sold_at": F.col("price")}), ["electronic_id"],
                             ["ts", "partition", "offset"], carries=[CarryForward("is_set", ["sold_at"])])
    filled = scanned.select(*e.columns, F.coalesce("last_sold_at", "price").alias("filled_price"))
    log = fresh_path(spark, "orders-completed")
    append_product_log(spark, log, filled, "0", "electronic_orders_completed")
    return read_product_log(spark, log, "electronic_id string, price double, filled_price double")


def order_label(order_id: Column, product: Column) -> Column:
    return F.concat(F.lit("Order="), order_id, F.lit(", Product="), product)


def product_order_labels(spark: SparkSession, base: str) -> DataFrame:
    """Orders labelled with their product's display name at order time."""
    e = read_table(spark, base, "electronic_orders").select(
        F.col("electronic_id").alias("_k"), F.col("ts").alias("_t"), "partition", "offset",
        "order_id")
    p = read_table(spark, base, "product_changes").select(
        F.col("key").alias("_k"), F.col("ts").alias("_t"), "partition", "offset", "value")
    j = asof_join(e, p, "_k", "_t", ["partition", "offset"], ["offset", "partition"], ["value"],
                  prefix="p_")
    labelled = j.where(F.col("p_found") & F.col("p_value").isNotNull()).select(
        "partition", "offset", F.col("_k").alias("electronic_id"), F.col("_t").alias("ts"),
        order_label(F.col("order_id"), F.col("p_value")).alias("label"))
    out = place_by_hash(labelled.select(F.col("electronic_id").alias("key"),
                                        F.col("partition").alias("source_partition"),
                                        F.col("offset").alias("source_offset"), "ts",
                                        "electronic_id", "label"), "key", OUTPUT_PARTITIONS)
    log = fresh_path(spark, "order-labels")
    receipts = log_writer.append(spark, log, out, "0", ["ts", "source_partition", "source_offset"],
                                 "order_labels")
    return receipts.select(F.col("source_partition").alias("partition"),
                           F.col("source_offset").alias("offset"), "electronic_id", "label")
