"""Copying relational tables to logs and logs to relational tables.

The source side polls a table in incrementing-id mode: each poll reads
the rows whose id is above the highest id read so far (the filter is
pushed down to the scan or the JDBC query), appends them to a log with a
schema-and-payload JSON envelope, and stores the new mark.  That mode sees
new ids only: updates of rows already read and ids that commit late below
the mark are never read.

The sink side upserts records into a keyed table (the last record per key
wins) and widens the table when records bring a new optional field.
Tables are Parquet snapshot folders (see :mod:`logweave.sources.snapshots`);
sources may be any DataFrame, e.g. ``spark.read.jdbc``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.operators.tables import latest_by_key
from logweave.session import fresh_path
from logweave.sources import log_writer
from logweave.sources.logs import read_table
from logweave.sources.snapshots import next_batch, read_changes, write_changes
from logweave.sources.storage import exists

# Connector JSON schema types of Spark column types.
CONNECT_TYPES = {"bigint": "int64", "int": "int32", "string": "string", "double": "float64",
                 "boolean": "boolean"}
SPARK_TYPES = {v: k for k, v in CONNECT_TYPES.items()}


def connect_schema(df: DataFrame, name: str, required: list[str]) -> dict:
    fields = [{"type": CONNECT_TYPES[f.dataType.simpleString()], "optional": f.name not in required,
               "field": f.name} for f in df.schema.fields]
    return {"type": "struct", "fields": fields, "optional": False, "name": name}


def envelope(rows: DataFrame, schema: dict) -> DataFrame:
    """``{"schema": ..., "payload": {...}}`` JSON values; SQL nulls become JSON nulls."""
    payload = F.to_json(F.struct(*[F.col(f["field"]) for f in schema["fields"]]),
                        {"ignoreNullFields": "false"})
    value = F.concat(F.lit('{"schema":' + json.dumps(schema, separators=(",", ":")) + ',"payload":'),
                     payload, F.lit("}"))
    return rows.withColumn("value", value)


def read_mark(spark: SparkSession, state: str) -> int | None:
    if not exists(spark, f"{state}/marks"):
        return None
    row = spark.read.parquet(f"{state}/marks").agg(F.max("mark").alias("m")).first()
    return None if row.m is None else int(row.m)


def incrementing_poll(spark: SparkSession, table: DataFrame, id_col: str, log: str, state: str,
                      poll_id: str, topic: str, mark: int | None = None) -> DataFrame:
    """One poll: rows with id above the stored mark go to the log; the new mark is stored.

    ``mark`` overrides the stored mark for a first poll.  Returns the rows
    read by this poll.  Polling again with the same ``poll_id`` writes
    nothing new.
    """
    last = read_mark(spark, state)
    start = last if last is not None else mark
    rows = table if start is None else table.where(F.col(id_col) > F.lit(start))
    schema = connect_schema(table, "users", [id_col])
    recs = envelope(rows, schema).select(F.lit(0).alias("partition"),
                                         F.lit(None).cast("string").alias("key"),
                                         F.col(id_col).alias("id"), "value",
                                         *[c for c in table.columns if c != id_col])
    receipts = log_writer.append(spark, log, recs, poll_id, ["id"], topic)
    if not exists(spark, f"{state}/marks/poll={poll_id}/_SUCCESS"):
        got = receipts.agg(F.max("id").alias("mark")).first().mark
        new_mark = got if got is not None else start
        spark.createDataFrame([(new_mark,)], "mark bigint").write.mode("overwrite") \
            .parquet(f"{state}/marks/poll={poll_id}")
    return receipts


# Enveloped records of users above id 50, offsets in id order.
DB_USERS_TO_LOG_SQL = """
SELECT 0 AS partition, row_number() OVER (ORDER BY id) - 1 AS "offset", id,
       '{"schema":{"type":"struct","fields":[{"type":"int64","optional":false,"field":"id"},'
       || '{"type":"string","optional":true,"field":"name"},'
       || '{"type":"string","optional":true,"field":"email"}],"optional":false,"name":"users"},'
       || '"payload":{"id":' || id || ',"name":' || coalesce(to_json(name)::VARCHAR, 'null')
       || ',"email":' || coalesce(to_json(email)::VARCHAR, 'null') || '}}' AS value
FROM db_users WHERE id > 50
"""

# Unwrapped envelopes give back the source rows.
JSON_ENVELOPE_UNWRAP_SQL = """
SELECT id, name, email FROM db_users
"""


def db_users_to_log(spark: SparkSession, base: str, mark: int = 50) -> DataFrame:
    """Poll db_users above ``mark`` into log pg-users; a second poll finds nothing new."""
    users = read_table(spark, base, "db_users")
    log = fresh_path(spark, "pg-users")
    state = fresh_path(spark, "pg-users-source")
    first = incrementing_poll(spark, users, "id", log, state, "1", "pg-users", mark=mark)
    incrementing_poll(spark, users, "id", log, state, "2", "pg-users")
    return first.select("partition", "offset", "id", "value")


def unwrap_envelopes(spark: SparkSession, values: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Rows of JSON values, with or without a schema part, in the columns that any of them has.

    A value with exactly the fields ``schema`` and ``payload`` is an envelope;
    any other object is itself the payload.  Fields take the type that the
    schema parts give them, or string where those disagree or lack them.  Schema
    parts are few, as each comes from one version of the source table.
    """
    enveloped = F.array_sort(F.json_object_keys("value")) == F.array(F.lit("payload"), F.lit("schema"))
    split = values.withColumn("_payload", F.when(enveloped, F.get_json_object("value", "$.payload")).otherwise(
        F.col("value"))).withColumn("_schema", F.when(enveloped, F.get_json_object("value", "$.schema")))
    types: dict[str, str] = {}
    for row in split.where("_schema is not null").select("_schema").distinct().orderBy("_schema").collect():
        for field in json.loads(row["_schema"])["fields"]:
            kind = SPARK_TYPES[field["type"]]
            types[field["field"]] = kind if types.get(field["field"], kind) == kind else "string"
    bare = split.where("_schema is null").select(F.explode(F.json_object_keys("_payload")).alias("name")).distinct()
    for row in bare.orderBy("name").collect():
        types.setdefault(row["name"], "string")
    if not types:
        raise ValueError("no records with fields")
    schema = T.StructType([T.StructField(name, T._parse_datatype_string(kind)) for name, kind in types.items()])
    return split.select(F.from_json("_payload", schema).alias("p"), *keep).select("p.*", *keep)


def json_envelope_unwrap(spark: SparkSession, base: str) -> DataFrame:
    users = read_table(spark, base, "db_users")
    log = fresh_path(spark, "pg-users")
    incrementing_poll(spark, users, "id", log, fresh_path(spark, "pg-users-source"), "1",
                      "pg-users", mark=0)
    return unwrap_envelopes(spark, log_writer.read_log_folder(spark, log))


def upsert(spark: SparkSession, table: str, records: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Insert or update ``records`` into ``table`` on ``key``; the last record per key wins.

    The table is created if missing.  Only the keys in ``records`` are written;
    readers take the last write of each key.  Applying the same records again
    changes nothing.
    """
    write_changes(latest_by_key(records, [key], order), table, next_batch(spark, table))
    return read_changes(spark, table, [key], gains_columns=True)


def evolving_load(spark: SparkSession, table: str, batch: DataFrame, key: str,
                  order: list[str]) -> DataFrame:
    """Load a batch into a table created from its fields and widened as fields appear.

    Rows written before a column existed are null in it, as are rows of a
    batch that lacks it; nothing is rewritten.  Columns keep their types.
    """
    if next_batch(spark, table):
        have = read_changes(spark, table, [key], gains_columns=True).schema
        for f in batch.schema:
            if f.name in have.names and have[f.name].dataType != f.dataType:
                raise ValueError(f"column {f.name} would change type {have[f.name].dataType} -> {f.dataType}")
    return upsert(spark, table, batch, key, order)
