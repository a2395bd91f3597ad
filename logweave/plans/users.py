"""User profile jobs over the registry-framed Avro user changelog.

``user_changes`` is keyed by user id; its values are registry-framed Avro
records written with version 1 or 2 of the ``users-value`` subject (version
2 adds ``email`` with default ``""``); a null value deletes the user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import avro
from logweave.operators.tables import latest_log_record, point_lookup
from logweave.sources import log_writer
from logweave.sources.logs import read_table
from logweave.sources.snapshots import current, merge_latest
from logweave.session import fresh_path
from logweave.sources.storage import write_and_read

SUBJECT = "users-value"
V1_FIELDS = ["name", "address", "user_id", "country", "phone"]
V2_FIELDS = V1_FIELDS + ["email"]


def user_versions(spark: SparkSession, base: str) -> dict[int, dict]:
    return avro.schema_versions_of(read_table(spark, base, "schema_versions"), SUBJECT)


def decode_users(changes: DataFrame, versions: dict[int, dict]) -> DataFrame:
    """Classify every changelog row and decode its value by the writer schema."""
    layouts = {sid: v["fields"] for sid, v in versions.items()}
    d = avro.decode_framed(F.col("value"), layouts)
    out = changes.withColumn("_d", d)
    fields = [f for f in V2_FIELDS]
    return out.select(
        "partition", "offset", "ts", "key", "value",
        F.col("_d.status").alias("status"), F.col("_d.schema_id").alias("schema_id"),
        *[F.col(f"_d.{f}").alias(f) for f in fields])


def decoded_changes(spark: SparkSession, base: str) -> DataFrame:
    return decode_users(read_table(spark, base, "user_changes"), user_versions(spark, base))


def usable() -> Column:
    """Whether a decoded record is a profile or a deletion."""
    return F.col("status").isin("ok", "deleted")


def stored_changes(spark: SparkSession, base: str) -> DataFrame:
    """The decoded changelog, written once for jobs that read it several times.

    The raw value stays only where it could not be decoded.
    """
    decoded = decoded_changes(spark, base).withColumn("value", F.when(~usable(), F.col("value")))
    return write_and_read(decoded, fresh_path(spark, "user-changes-decoded"))


# Classification of every user changelog record by its writer schema.
AVRO_DECODE_COLUMNS = ["partition", "offset", "key", "status", "schema_id", "email", "name",
                       "address", "user_id", "country", "phone"]


def avro_decode(spark: SparkSession, base: str) -> DataFrame:
    d = stored_changes(spark, base)
    set_aside(spark, d)
    return d.select(
        "partition", "offset", "key", "status",
        F.when(F.col("status").isin("ok", "unknown_schema", "bad_body"),
               F.col("schema_id")).alias("schema_id"),
        *[F.col(c) for c in AVRO_DECODE_COLUMNS[5:]])


def read_as(decoded: DataFrame, reader_fields: list[tuple[str, str, object]]) -> DataFrame:
    """Resolve decoded records to a reader schema.

    Fields the writer lacks take the reader's default; fields the reader
    lacks are dropped.  Only decodable, non-deleted records are returned.
    """
    ok = decoded.where(F.col("status") == "ok")
    cols = []
    for name, _t, default in reader_fields:
        if default is avro.MISSING:
            cols.append(F.col(name))
        else:
            cols.append(F.coalesce(F.col(name), F.lit(default)).alias(name))
    return ok.select("partition", "offset", "key", *cols)


def set_aside(spark: SparkSession, decoded: DataFrame, folder: str | None = None) -> None:
    """Write the records whose value doesn't decode, raw value included."""
    decoded.where(~usable()).select("partition", "offset", "ts", "key", "value", "status").write.parquet(
        folder or fresh_path(spark, "user-changes-undecodable"))


def user_read_v1(spark: SparkSession, base: str, undecodable: str | None = None) -> DataFrame:
    """The user log as version 1; undecodable records are written to a folder of their own."""
    vs = user_versions(spark, base)
    reader = next(v["fields"] for v in vs.values() if v["version"] == 1)
    decoded = stored_changes(spark, base)
    set_aside(spark, decoded, undecodable)
    return read_as(decoded, reader)


def user_read_v2(spark: SparkSession, base: str, undecodable: str | None = None) -> DataFrame:
    """The user log as version 2; undecodable records are written to a folder of their own."""
    vs = user_versions(spark, base)
    reader = next(v["fields"] for v in vs.values() if v["version"] == 2)
    decoded = stored_changes(spark, base)
    set_aside(spark, decoded, undecodable)
    out = read_as(decoded, reader)
    return out.select("partition", "offset", "key", "email", *V1_FIELDS)


def current_users_from(decoded: DataFrame) -> DataFrame:
    """Latest profile per user key, deletions applied, undecodable values ignored."""
    latest = latest_log_record(decoded.where(usable()).select("key", "partition", "offset", "ts", "status",
                                             *V2_FIELDS), "key")
    return (latest.where(F.col("status") == "ok")
            .select("key", "partition", "offset",
                    F.coalesce(F.col("email"), F.lit("")).alias("email"), *V1_FIELDS))


CURRENT_USERS_COLUMNS = ["key", "partition", "offset", "email"] + V1_FIELDS


def current_users(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Latest profile per user, kept as the table at ``table``."""
    table = table or fresh_path(spark, "current_users")
    merge_latest(spark, table, current_users_from(decoded_changes(spark, base))
                 .withColumn("_deleted", F.lit(False)), ["key"], ["partition", "offset"],
                 0, deleted="_deleted")
    return current(spark, table)


def user_lookup(spark: SparkSession, base: str, key: str = "999999002", table: str | None = None) -> DataFrame:
    """One user's profile: from the stored ``table`` if given, else from that user's own log records."""
    if table:
        return point_lookup(current(spark, table), "key", key)
    own = point_lookup(read_table(spark, base, "user_changes"), "key", key)
    return current_users_from(decode_users(own, user_versions(spark, base)))


def user_avro_publish(spark: SparkSession, base: str) -> DataFrame:
    """Re-encode every decodable user record as version 2 and append it to log users-v2."""
    vs = user_versions(spark, base)
    v2_id = next(sid for sid, v in vs.items() if v["version"] == 2)
    fields = vs[v2_id]["fields"]
    guard_write(fields, vs)
    records = read_as(stored_changes(spark, base), fields)
    rejected = records.where(F.greatest(*[F.col(f).isNull() for f, _, _ in fields]))
    rejected.write.mode("overwrite").parquet(fresh_path(spark, "users-v2-rejected"))
    good = records.where(~F.greatest(*[F.col(f).isNull() for f, _, _ in fields]))
    framed = good.select(
        "partition", F.col("offset").alias("source_offset"), "key",
        avro.framed_value(v2_id, fields, {f: F.col(f) for f, _, _ in fields}).alias("value"))
    log = fresh_path(spark, "users-v2")
    receipts = log_writer.append(spark, log, framed, "0", ["source_offset"], "users-v2")
    return receipts.select("partition", "offset", "source_offset", "key", "value")


# Candidate schema changes judged against the stored versions.
CANDIDATES = {
    "v3_user_id_int": [("name", "string", avro.MISSING), ("address", "string", avro.MISSING),
                       ("user_id", "int", avro.MISSING), ("country", "string", "undefined"),
                       ("phone", "string", avro.MISSING)],
    "v3_add_loyalty": [("name", "string", avro.MISSING), ("address", "string", avro.MISSING),
                       ("user_id", "string", avro.MISSING), ("country", "string", "undefined"),
                       ("phone", "string", avro.MISSING), ("email", "string", ""),
                       ("loyalty", "string", "")],
}


def can_read(reader: list, writer: list) -> bool:
    """Whether data written with ``writer`` resolves to ``reader``.

    Every reader field the writer lacks needs a default, and shared fields
    must keep their type (no string/int promotion).
    """
    w = {n: t for n, t, _ in writer}
    for name, t, default in reader:
        if name in w:
            if w[name] != t:
                return False
        elif default is avro.MISSING:
            return False
    return True


def user_schema_audit(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts of each candidate against each stored version, with the records it covers."""
    vs = user_versions(spark, base)
    verdicts = [(cand, int(v["version"]), int(sid), can_read(cf, v["fields"]), can_read(v["fields"], cf))
                for cand, cf in CANDIDATES.items() for sid, v in vs.items()]
    judged = spark.createDataFrame(verdicts, "candidate string, version int, schema_id int, "
                                             "backward boolean, forward boolean")
    ok, sid = avro.framed_header(F.col("value"))
    counts = (read_table(spark, base, "user_changes").where(ok)
              .where(sid.isin(*[int(i) for i in vs]))
              .groupBy(sid.alias("schema_id")).agg(F.count(F.lit(1)).alias("records")))
    # only registered ids survive the filter: one row per stored version
    return (judged.join(F.broadcast(counts), "schema_id", "left")
            .select("candidate", "version", "schema_id",
                    F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
                    "backward", "forward"))


def guard_write(candidate: str | list, versions: dict[int, dict]) -> None:
    """Refuse a write under a schema (or named candidate) that fails BACKWARD against the latest version."""
    latest = max(versions.values(), key=lambda v: v["version"])
    fields = CANDIDATES[candidate] if isinstance(candidate, str) else candidate
    if not can_read(fields, latest["fields"]):
        name = candidate if isinstance(candidate, str) else [f for f, _, _ in fields]
        raise ValueError(f"schema {name} is not backward compatible with version "
                         f"{latest['version']}")


def conform_db_users(db_users: DataFrame, v2_fields: list) -> DataFrame:
    """Version-2 user records from database rows; defaults fill only unset fields.

    ``user_id`` is the id as text, ``name``/``email`` come from the row,
    ``address``/``phone`` are set to ``""`` and ``country`` is left unset
    (so it takes its default).  A field that is still null rejects the row.
    """
    given = {"user_id": F.col("id").cast("string"), "name": F.col("name"),
             "email": F.col("email"), "address": F.lit(""), "phone": F.lit("")}
    cols = {}
    for name, _t, default in v2_fields:
        if name in given:
            cols[name] = given[name]
        elif default is not avro.MISSING:
            cols[name] = F.lit(default)
        else:
            cols[name] = F.lit(None).cast("string")
    missing = F.concat_ws(",", *[F.when(c.isNull(), F.lit(n)) for n, c in cols.items()])
    return db_users.select("id", *[c.alias(n) for n, c in cols.items()],
                           missing.alias("missing"))


def conform_records(spark: SparkSession, base: str) -> DataFrame:
    vs = user_versions(spark, base)
    v2 = next(v["fields"] for v in vs.values() if v["version"] == 2)
    conformed = conform_db_users(read_table(spark, base, "db_users"), v2)
    accepted = F.col("missing") == ""
    conformed.where(~accepted).select("id", "missing").write.mode("overwrite").parquet(
        fresh_path(spark, "conform-rejected"))
    return conformed.select("id", accepted.alias("accepted"),
                            *[F.when(accepted, F.col(c)).alias(c) for c in
                              ["name", "address", "user_id", "country", "phone", "email"]])


def profile_rows(decoded: DataFrame, fields: list[str] = ["name"]) -> DataFrame:
    """Usable user changelog rows (decodable or deletions) with some profile fields, for as-of joins."""
    return decoded.where(usable()).select("key", "ts", "partition", "offset",
                                        (F.col("status") == "deleted").alias("deleted"), *fields)


def user_state_table(spark: SparkSession, base: str, key: str | None = None) -> DataFrame:
    """The profile rows of all users, or of the one with ``key``."""
    changes = read_table(spark, base, "user_changes")
    if key is not None:
        changes = point_lookup(changes, "key", key)
    return profile_rows(decode_users(changes, user_versions(spark, base)))


def avro_encode(spark: SparkSession, base: str) -> DataFrame:
    """Electronic orders as registry-framed Avro values, written as a log keyed like the input."""
    schemas = read_table(spark, base, "schema_versions")
    sid = avro.schema_id_of(schemas, "electronic_orders-value")
    fields = avro.schema_of_id(schemas, sid)
    e = read_table(spark, base, "electronic_orders")
    framed = e.select("partition", "offset", "key",
                      avro.framed_value(sid, fields, {f: F.col(f) for f, _, _ in fields})
                      .alias("value"))
    path = fresh_path(spark, "electronic-orders-avro")
    return write_and_read(framed, path, ["partition"]).select("partition", "offset", "key", "value")
