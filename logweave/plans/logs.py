"""Log-level jobs: replay, export, profiling, upkeep, seeking, placement and appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.lookups import java_text
from logweave.functions.murmur2 import default_partition
from logweave.functions.primitives import (bytes_to_double, bytes_to_string, double_to_bytes,
                                           int_to_bytes, string_to_bytes)
from logweave.functions.time import from_epoch_millis, plus_seconds, to_epoch_millis
from logweave.operators import upkeep
from logweave.operators.partitioning import (key_counts, odd_even_partition, place_by_hash,
                                             partition_growth as growth, partition_positions)
from logweave.operators.positions import offset_ranges, outside_ranges
from logweave.session import fresh_path
from logweave.sources import log_writer
from logweave.sources.logs import distinct_positions, read_log, read_table
from logweave.sources.storage import exists, write_and_read

UTC = dt.timezone.utc
RETENTION = dt.timedelta(days=7)
AS_OF = dt.datetime(2026, 3, 30, tzinfo=UTC)

LOG_COLUMNS = ["topic", "partition", "offset", "ts", "key", "value"]

# Every record of the multi-topic JSON log once, as stored.
LOG_SCAN_SQL = """
SELECT DISTINCT topic, partition, "offset", ts, key, value FROM json_log
"""


# The electronic orders log as stored.
ELECTRONIC_ORDERS_SQL = """
SELECT * FROM electronic_orders
"""


def log_scan(spark: SparkSession, base: str) -> DataFrame:
    """Replay the multi-topic JSON log from its start, each record once."""
    return read_log(spark, base, "json_log").select(*LOG_COLUMNS)


# Console rendering of every record: key, tab, value; nulls print as null.
CONSOLE_KEYED_EXPORT_SQL = """
SELECT DISTINCT topic, partition, "offset",
       coalesce(key, 'null') || chr(9) || coalesce(value, 'null') AS line
FROM json_log
"""


def console_lines_of(records: DataFrame) -> DataFrame:
    return records.select("topic", "partition", "offset",
                          F.concat(java_text(F.col("key")), F.lit("\t"),
                                   java_text(F.col("value"))).alias("line"))


def console_keyed_export(spark: SparkSession, base: str) -> DataFrame:
    """Render log records as console lines and write them as text files."""
    lines = console_lines_of(read_log(spark, base, "json_log"))
    path = fresh_path(spark, "console-export")
    lines.write.mode("overwrite").partitionBy("topic", "partition").parquet(path + "/index")
    lines.select("line").write.mode("overwrite").text(path + "/text")
    return spark.read.parquet(path + "/index").select("topic", "partition", "offset", "line")


# Split of console lines at the first ':' into key and value.
CONSOLE_KEYED_INGEST_SQL = """
SELECT line_no, substr(line, 1, strpos(line, ':') - 1) AS key,
       substr(line, strpos(line, ':') + 1) AS value
FROM console_lines WHERE strpos(line, ':') > 0
"""


def split_keyed_lines(lines: DataFrame, sep: str = ":") -> DataFrame:
    """Split each line at the first separator; ``has_sep`` is false for bad lines."""
    pos = F.instr(F.col("line"), sep)
    return lines.select(
        "line_no", "line", (pos > 0).alias("has_sep"),
        F.when(pos > 0, F.expr("substring(line, 1, instr(line, '%s') - 1)" % sep)).alias("key"),
        F.when(pos > 0, F.expr("substring(line, instr(line, '%s') + %d)" % (sep, len(sep))))
        .alias("value"))


def console_keyed_ingest(spark: SparkSession, base: str) -> DataFrame:
    split = split_keyed_lines(read_table(spark, base, "console_lines"))
    split.where(~F.col("has_sep")).select("line_no", "line").write.mode("overwrite") \
        .parquet(fresh_path(spark, "console-errors"))
    return split.where(F.col("has_sep")).select("line_no", "key", "value")


# Odd-or-even placement of integer keys and their send order per partition.
KEY_PLACEMENT_ODD_EVEN_SQL = """
WITH r AS (
  SELECT line_no, TRY_CAST(substr(line, 1, strpos(line, ':') - 1) AS INTEGER) AS key
  FROM console_lines
  WHERE strpos(line, ':') > 0
    AND regexp_full_match(substr(line, 1, strpos(line, ':') - 1), '-?[0-9]+'))
SELECT line_no, key, CAST(((key % 2) + 2) % 2 AS INTEGER) AS partition,
       row_number() OVER (PARTITION BY ((key % 2) + 2) % 2 ORDER BY line_no) - 1 AS position
FROM r WHERE key IS NOT NULL
"""


def key_placement_odd_even(spark: SparkSession, base: str) -> DataFrame:
    split = split_keyed_lines(read_table(spark, base, "console_lines"))
    keyed = (split.where(F.col("has_sep") & F.col("key").rlike(r"^-?[0-9]+$"))
             .select("line_no", F.col("key").try_cast("int").alias("key"))
             .where(F.col("key").isNotNull())
             .withColumn("partition", odd_even_partition(F.col("key"))))
    return partition_positions(keyed, "partition", ["line_no"], "position") \
        .select("line_no", "key", "partition", "position")


def key_placement_hash(spark: SparkSession, base: str, partitions: int = 8) -> DataFrame:
    counts = key_counts(read_table(spark, base, "electronic_orders"), "key")
    return counts.select("key", default_partition(F.col("key"), partitions).alias("partition"),
                         "records")


def partition_growth(spark: SparkSession, base: str) -> DataFrame:
    return growth(read_table(spark, base, "electronic_orders"), "key", 8, 12)


def rekey_orders_by_product(spark: SparkSession, base: str, partitions: int = 8) -> DataFrame:
    """Re-key orders by product and write them partitioned by the default key hash."""
    e = read_table(spark, base, "electronic_orders")
    rekeyed = place_by_hash(
        e.select(F.col("partition").alias("source_partition"),
                 F.col("offset").alias("source_offset"),
                 F.col("electronic_id").alias("key"),
                 "order_id", "price", "ts", "electronic_id", "user_id", "time"),
        "key", partitions)
    path = fresh_path(spark, "orders-by-product")
    return write_and_read(rekeyed, path, ["partition"]).select("source_partition", "source_offset", "key",
                                           "partition", "order_id", "price")


# Records, offset and time ranges and key+value bytes per topic partition.
LOG_PROFILE_SQL = """
SELECT topic, partition, count(*) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, min(ts) AS min_ts, max(ts) AS max_ts,
       CAST(sum(coalesce(octet_length(encode(key)), 0)
              + coalesce(octet_length(encode(value)), 0)) AS BIGINT) AS bytes
FROM (SELECT DISTINCT * FROM json_log) GROUP BY topic, partition
"""


def log_profile(spark: SparkSession, base: str) -> DataFrame:
    records = read_log(spark, base, "json_log", dedupe=False)
    sized = records.select("topic", "partition", "offset", "ts",
                           upkeep.record_size(F.col("key"), F.col("value")).alias("size"))
    return upkeep.profile(distinct_positions(sized), ["topic", "partition"])


# Record sizes of the JSON log against a 2048-byte limit.
SIZE_GATE_SQL = """
SELECT topic, partition, "offset", size, size <= 2048 AS accepted FROM (
  SELECT DISTINCT topic, partition, "offset",
         CAST(coalesce(octet_length(encode(key)), 0)
            + coalesce(octet_length(encode(value)), 0) AS BIGINT) AS size
  FROM json_log)
"""


def size_gate(spark: SparkSession, base: str, limit: int = 2048) -> DataFrame:
    """Split records by size; accepted and rejected go to separate outputs.

    The outputs are logs like the input, so a replayed copy of a record stays
    beside it; the returned sizes have each position once.
    """
    recs = read_log(spark, base, "json_log", dedupe=False)
    gated = upkeep.size_gate(recs, limit, upkeep.record_size(F.col("key"), F.col("value")))
    path = fresh_path(spark, "size-gate")
    return distinct_positions(write_and_read(gated, path, ["accepted"]).select(
        "topic", "partition", "offset", "size", "accepted"))


SEEK_INSTANT = dt.datetime(2026, 3, 20, tzinfo=UTC)

# Rows from each partition's first offset at or after 2026-03-20.
LOG_SEEK_SQL = """
WITH s AS (SELECT partition, min("offset") AS seek_offset FROM electronic_orders
           WHERE ts >= TIMESTAMPTZ '2026-03-20 00:00:00+00' GROUP BY partition)
SELECT e.partition, e."offset", e.ts, s.seek_offset
FROM electronic_orders e JOIN s ON e.partition = s.partition AND e."offset" >= s.seek_offset
"""


def log_seek(spark: SparkSession, base: str, instant: dt.datetime = SEEK_INSTANT) -> DataFrame:
    e = read_table(spark, base, "electronic_orders")
    starts = upkeep.seek_offsets(e, instant, ["partition"])
    return upkeep.read_from(e, starts, ["partition"]).select("partition", "offset", "ts",
                                                            "seek_offset")


# Orders within the seven days before 2026-03-30.
RETAIN_BY_TIME_SQL = """
SELECT partition, "offset", ts, key, order_id FROM electronic_orders
WHERE ts >= TIMESTAMPTZ '2026-03-23 00:00:00+00'
"""


def retain_by_time(spark: SparkSession, base: str) -> DataFrame:
    e = read_table(spark, base, "electronic_orders")
    kept = upkeep.retain_by_time(e, AS_OF, RETENTION)
    path = fresh_path(spark, "orders-retained")
    return write_and_read(kept, path, ["partition"]).select("partition", "offset", "ts", "key", "order_id")


# Newest user changelog records per partition within 4096 bytes.
RETAIN_BY_SIZE_SQL = """
SELECT partition, "offset", size FROM (
  SELECT partition, "offset", size,
         sum(size) OVER (PARTITION BY partition ORDER BY "offset" DESC) AS newer
  FROM (SELECT partition, "offset",
               CAST(coalesce(octet_length(encode(key)), 0)
                  + coalesce(octet_length(value), 0) AS BIGINT) AS size
        FROM user_changes))
WHERE newer <= 4096
"""


def retain_by_size(spark: SparkSession, base: str, budget: int = 4096) -> DataFrame:
    u = read_table(spark, base, "user_changes")
    kept = upkeep.retain_by_size(u, budget, upkeep.record_size(F.col("key"), F.col("value")))
    path = fresh_path(spark, "users-retained")
    return write_and_read(kept, path, ["partition"]).select("partition", "offset", "size")


# Per (partition, key) the highest offset of the product catalogue, printed.
COMPACTED_PRODUCT_LOG_SQL = """
SELECT partition, "offset", key, value,
       'Key=' || key || ', Value=' || coalesce(value, 'null') || ', Partition=' ||
       partition || ', Offset=' || "offset" AS line
FROM product_changes
WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) = 1
"""


def compacted_product_log(spark: SparkSession, base: str) -> DataFrame:
    p = read_table(spark, base, "product_changes")
    kept = upkeep.compact(p, keep_null_keys=False)
    path = fresh_path(spark, "products-compacted")
    out = write_and_read(kept, path, ["partition"])
    return out.select("partition", "offset", "key", "value", F.concat(
        F.lit("Key="), java_text(F.col("key")), F.lit(", Value="), java_text(F.col("value")),
        F.lit(", Partition="), F.col("partition").cast("string"),
        F.lit(", Offset="), F.col("offset").cast("string")).alias("line"))


# Compaction per (partition, key) then seven-day retention; null keys kept as they are.
LOG_UPKEEP_SQL = """
SELECT partition, "offset", key, value FROM (
  SELECT * FROM user_changes WHERE key IS NULL
  UNION ALL
  SELECT * FROM user_changes WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) = 1)
WHERE ts >= TIMESTAMPTZ '2026-03-23 00:00:00+00'
"""


def log_upkeep(spark: SparkSession, base: str) -> DataFrame:
    u = read_table(spark, base, "user_changes")
    kept = upkeep.retain_by_time(upkeep.compact(u, keep_null_keys=True), AS_OF, RETENTION)
    path = fresh_path(spark, "users-upkeep")
    return write_and_read(kept, path, ["partition"]).select("partition", "offset", "key", "value")


# Payload time and record time as epoch milliseconds, and ten seconds later.
EPOCH_MILLIS_SQL = """
SELECT partition, "offset", make_timestamptz(time * 1000) AS time_ts, epoch_ms(ts) AS ts_ms,
       epoch_ms(ts) - time AS skew_ms, ts + INTERVAL 10 SECOND AS ts_plus_10s
FROM electronic_orders
"""


def epoch_millis(spark: SparkSession, base: str) -> DataFrame:
    e = read_table(spark, base, "electronic_orders")
    return e.select("partition", "offset",
                    from_epoch_millis(F.col("time")).alias("time_ts"),
                    to_epoch_millis(F.col("ts")).alias("ts_ms"),
                    (to_epoch_millis(F.col("ts")) - F.col("time")).alias("skew_ms"),
                    plus_seconds(F.col("ts"), 10).alias("ts_plus_10s"))


def primitive_columns(spark: SparkSession, base: str) -> DataFrame:
    e = read_table(spark, base, "electronic_orders")
    enc = e.select("partition", "offset",
                   string_to_bytes(F.col("key")).alias("key_bytes"),
                   double_to_bytes(F.col("price")).alias("price_bytes"),
                   int_to_bytes(F.col("partition")).alias("partition_bytes"))
    return enc.select("*", bytes_to_string(F.col("key_bytes")).alias("key_back"),
                      bytes_to_double(F.col("price_bytes")).alias("price_back"))


APPEND_CUT = dt.datetime(2026, 3, 16, tzinfo=UTC)


def append_in_batches(spark: SparkSession, log: str, records: DataFrame, cut: dt.datetime,
                      topic: str) -> DataFrame:
    """Append records before ``cut`` as batch 1 and the rest as batch 2; return receipts."""
    src = records.withColumnRenamed("offset", "source_offset")
    first = src.where(F.col("ts") < F.lit(cut))
    second = src.where(F.col("ts") >= F.lit(cut))
    r1 = log_writer.append(spark, log, first, "1", ["ts", "source_offset"], topic)
    r2 = log_writer.append(spark, log, second, "2", ["ts", "source_offset"], topic)
    return r1.unionByName(r2)


# Receipts of the two-batch copy: dense offsets per partition, batch 1 first.
LOG_APPEND_SQL = """
SELECT 'appliance_orders_copy' AS topic, partition,
       row_number() OVER (PARTITION BY partition
                          ORDER BY ts >= TIMESTAMPTZ '2026-03-16 00:00:00+00', ts, "offset") - 1
         AS "offset",
       "offset" AS source_offset, key, ts
FROM appliance_orders
"""


def log_append(spark: SparkSession, base: str) -> DataFrame:
    """Copy appliance orders to a new log in two batches and report where each landed."""
    a = read_table(spark, base, "appliance_orders")
    log = fresh_path(spark, "appliance-orders-copy")
    receipts = append_in_batches(spark, log, a, APPEND_CUT, "appliance_orders_copy")
    # a replayed batch is recognised by its id and adds nothing
    log_writer.append(spark, log, a.withColumnRenamed("offset", "source_offset")
                      .where(F.col("ts") >= F.lit(APPEND_CUT)), "2", ["ts", "source_offset"],
                      "appliance_orders_copy")
    return receipts.select("topic", "partition", "offset", "source_offset", "key", "ts")


def consume(spark: SparkSession, log: DataFrame, group_dir: str, run_id: str,
            max_records_per_partition: int | None = None) -> DataFrame:
    """Read a log as a consumer group: from the committed position, then commit.

    Each run commits the ranges of offsets that it read, under
    ``group_dir/commits``; a later run reads all other records, also those
    that landed late at lower offsets.  A group without a commit starts from
    the earliest record; a new group folder replays everything.  ``max_records_per_partition`` stops a run early (like a
    poll limit); the next run continues from where it stopped.  Returns the
    records read by this run.
    """
    commits = f"{group_dir}/commits"
    out = f"{group_dir}/records/run={run_id}"
    if not exists(spark, f"{commits}/run={run_id}/_SUCCESS"):
        todo = log
        if exists(spark, commits):
            todo = outside_ranges(log, spark.read.parquet(commits))
        if max_records_per_partition is not None:
            first = (todo.groupBy("topic", "partition")
                     .agg(F.min("offset").alias("_first")))
            todo = (todo.join(F.broadcast(first), ["topic", "partition"])
                    .where(F.col("offset") < F.col("_first") + max_records_per_partition)
                    .drop("_first"))
        todo.write.mode("overwrite").parquet(out)
        offset_ranges(spark.read.parquet(out)).write.mode("overwrite").parquet(f"{commits}/run={run_id}")
    return spark.read.parquet(out)


def group_resume(spark: SparkSession, base: str) -> DataFrame:
    """Two runs of one consumer group over the JSON log: the second resumes the first."""
    log = read_log(spark, base, "json_log").select(*LOG_COLUMNS)
    group = fresh_path(spark, "group-json-log")
    first = consume(spark, log, group, "1", max_records_per_partition=100)
    second = consume(spark, log, group, "2")
    return first.unionByName(second).select(*LOG_COLUMNS)


ORDER_IDENTITY = ["order_id", "user_id", "electronic_id", "price"]


def orders_without_retries(spark: SparkSession, base: str, log: str | None = None) -> DataFrame:
    """The electronic orders log with each order once, written as a log of its own.

    Records that agree in order, user, product and price are one order and
    its retries; the earliest position stays, with the number of the others.
    """
    orders = read_table(spark, base, "electronic_orders")
    first = F.min_by(F.struct(*orders.columns), F.struct("partition", "offset")).alias("first")
    once = orders.groupBy(*ORDER_IDENTITY).agg(first, (F.count("*") - 1).alias("retries"))
    path = log or fresh_path(spark, "orders-without-retries")
    once.select("first.*", "retries").write.parquet(path)
    return spark.read.parquet(path)


ORDERS_WITHOUT_RETRIES_SQL = """
SELECT * EXCLUDE (place, records), records - 1 AS retries FROM (
    SELECT *, row_number() OVER (same ORDER BY partition, "offset") AS place,
           count(*) OVER (PARTITION BY order_id, user_id, electronic_id, price) AS records
    FROM electronic_orders WINDOW same AS (PARTITION BY order_id, user_id, electronic_id, price))
WHERE place = 1
"""
