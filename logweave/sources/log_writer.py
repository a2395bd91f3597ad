"""Appending records to a Parquet log with dense per-partition offsets.

Layout of a log folder::

    <log>/data/batch=<id>/partition=<p>/...   the records
    <log>/end_offsets/batch=<id>/...          next offset per partition after the batch

End offsets are kept apart from the rows, so retention that empties a
partition does not reset its numbering.  A batch is committed when its
end offsets are written; appending a committed batch id again writes
nothing and returns the earlier receipts, so a replayed batch (after a
retry or a restart) never duplicates records.  A batch that failed before
its commit is rewritten in full by the retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.operators.scan import row_position
from logweave.sources.storage import exists, list_dirs


def end_offsets(spark: SparkSession, log: str) -> DataFrame:
    """Next free offset per partition of a log (no rows for an empty log)."""
    path = f"{log}/end_offsets"
    if not exists(spark, path):
        return spark.createDataFrame([], "partition int, end_offset bigint")
    return (spark.read.parquet(path).groupBy("partition")
            .agg(F.max("end_offset").alias("end_offset")))


def committed(spark: SparkSession, log: str, batch_id: str) -> bool:
    return exists(spark, f"{log}/end_offsets/batch={batch_id}/_SUCCESS")


def read_log_folder(spark: SparkSession, log: str, schema: str | None = None) -> DataFrame:
    """All committed records of a log written by :func:`append`; those of a broken-off batch are left out.

    A log without any batch has no rows if ``schema`` says what they would look like.
    """
    batches = [b for b in list_dirs(spark, f"{log}/data") if exists(spark, f"{log}/end_offsets/{b}/_SUCCESS")]
    if not batches and schema:
        return spark.createDataFrame([], schema)
    if not batches:
        raise FileNotFoundError(f"{log} has no committed batch")
    return spark.read.option("mergeSchema", "true").option("basePath", f"{log}/data").parquet(
        *(f"{log}/data/{b}" for b in batches))


def stream_log_folder(spark: SparkSession, log: str, columns: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Positions and ``columns`` of a log written by :func:`append`, as a stream.

    A broken-off append and its retry may both be delivered; they give a record the
    same position, by which readers must tell copies.
    """
    reader = spark.readStream.schema(f"offset bigint, {columns}, batch string, partition int")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{log}/data").drop("batch")


def append(spark: SparkSession, log: str, records: DataFrame, batch_id: str,
           order: list[str], topic: str) -> DataFrame:
    """Append ``records`` (with a ``partition`` column) as one batch; return receipts.

    Within the batch, each partition's records get offsets in ``order``,
    continuing from the partition's end offset.  Receipts are the written
    rows read back with ``topic``, ``partition`` and ``offset``; a failed
    write raises.  A committed batch is returned as it was written.
    """
    if committed(spark, log, batch_id):
        return _stored(spark, log, records, batch_id)
    written = store(spark, log, records, batch_id, order, topic)
    ends = written.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    ends.write.mode("overwrite").parquet(f"{log}/end_offsets/batch={batch_id}")
    return written


def store(spark: SparkSession, log: str, records: DataFrame, batch_id: str, order: list[str], topic: str) -> DataFrame:
    """The first half of :func:`append`: write a batch's records, which readers don't see until it is committed."""
    positioned = row_position(records, ["partition"], order, "_pos")
    # one row per log partition: bounded by the partition count
    numbered = (positioned.join(F.broadcast(end_offsets(spark, log)), on="partition", how="left")
                .withColumn("offset", F.coalesce(F.col("end_offset"), F.lit(0)) + F.col("_pos"))
                .drop("_pos", "end_offset")
                .withColumn("topic", F.lit(topic)))
    numbered.write.mode("overwrite").partitionBy("partition").parquet(f"{log}/data/batch={batch_id}")
    return _stored(spark, log, records, batch_id)


def _stored(spark: SparkSession, log: str, records: DataFrame, batch_id: str) -> DataFrame:
    schema = T.StructType([*(f for f in records.schema if f.name != "offset"), T.StructField("offset", T.LongType()),
                           T.StructField("topic", T.StringType())])
    return spark.read.schema(schema).parquet(f"{log}/data/batch={batch_id}")
