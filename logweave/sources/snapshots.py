"""Durable keyed tables kept as Parquet snapshots.

Each update writes a new snapshot version ``<table>/v=<n>`` holding the
merged table; the current table is the highest committed version.
Versions are numbered by the caller (a streaming batch id), so replaying
an update that was already committed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.tables import latest_by_key
from logweave.sources.storage import exists, list_dirs


def versions(spark: SparkSession, table: str) -> list[int]:
    out = []
    for name in list_dirs(spark, table):
        if name.startswith("v=") and exists(spark, f"{table}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def current(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    vs = versions(spark, table)
    if not vs:
        return spark.createDataFrame([], schema) if schema is not None else None
    return spark.read.parquet(f"{table}/v={vs[-1]}")


def merge_latest(spark: SparkSession, table: str, updates: DataFrame, key: list[str],
                 order: list[str], version: int, deleted: str | None = None) -> None:
    """Merge ``updates`` into the table: per key the row with the greatest ``order`` wins.

    With ``deleted`` (a boolean column of ``updates``), a winning row marked
    deleted removes the key.  The previous snapshot and the updates are
    unioned and reduced with one hash aggregate.
    """
    if version in versions(spark, table):
        return
    prev_vs = [v for v in versions(spark, table) if v < version]
    cols = updates.columns
    merged = updates
    if prev_vs:
        prev = spark.read.parquet(f"{table}/v={prev_vs[-1]}")
        if deleted:
            prev = prev.withColumn(deleted, F.lit(False))
        merged = prev.select(*cols).unionByName(updates)
    latest = latest_by_key(merged, key, order)
    if deleted:
        latest = latest.where(~F.col(deleted)).drop(deleted)
    latest.write.mode("overwrite").parquet(f"{table}/v={version}")


def before(spark: SparkSession, table: str, version: int) -> DataFrame | None:
    """The snapshot committed before ``version`` (None when there is none)."""
    vs = [v for v in versions(spark, table) if v < version]
    return spark.read.parquet(f"{table}/v={vs[-1]}") if vs else None


# ------------------------------------------------------------ change tables
#
# A streaming job keeps its per-key state in Spark's state store and, per
# micro-batch, writes only the keys that changed to ``<table>/changes/batch=<id>``
# (overwritten on a replay, so idempotent).  Readers take the latest change
# per key; the work per batch is proportional to the batch, not the table.

def write_changes(changes: DataFrame, table: str, batch_id: int) -> None:
    (changes.withColumn("_batch", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id}"))


def next_batch(spark: SparkSession, table: str) -> int:
    """The number for a caller that has none of its own; a batch that broke off is written again."""
    changes = f"{table}/changes"
    return sum(exists(spark, f"{changes}/{name}/_SUCCESS") for name in list_dirs(spark, changes))


def changed_keys(spark: SparkSession, table: str, key: str, since: int) -> DataFrame | None:
    """The keys that batches from ``since`` on have written; None for a table without changes."""
    if not exists(spark, f"{table}/changes"):
        return None
    return spark.read.parquet(f"{table}/changes").where(F.col("batch") >= since).select(key).distinct()


def read_changes(spark: SparkSession, table: str, key: list[str], order: list[str] = (),
                 deleted: str | None = None, schema=None, batch_first: bool = True,
                 gains_columns: bool = False, until: int | None = None) -> DataFrame:
    """The table as of its last change: per key the change of the latest batch wins.

    Without ``batch_first`` the change with the greatest ``order`` wins, whichever batch brought it.
    With ``gains_columns`` the columns of all batches are read, not those of any one;
    with ``until`` only the batches before that one.
    """
    path = f"{table}/changes"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.option("mergeSchema", gains_columns).parquet(path)
    if until is not None:
        df = df.where(F.col("batch") < until)
    df = df.drop("batch")
    latest = latest_by_key(df, key, ["_batch", *order] if batch_first else [*order, "_batch"]).drop("_batch")
    if deleted:
        latest = latest.where(~F.col(deleted)).drop(deleted)
    return latest
