"""Reading keyed logs landed as Parquet tables, in batch or as a stream.

A log row carries its position: ``partition`` and ``offset`` (dense per
partition), plus ``ts`` (record time).  Multi-topic logs also carry
``topic``.  A broker replay can land the same record twice; such copies
share their position and are collapsed by :func:`distinct_positions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.storage import exists, list_dirs


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per log position; replayed copies are identical, keep one.

    Copies of a position are equal in every column, so this is a plain
    ``distinct``: a hash aggregate keyed by the whole row, with map-side
    partial aggregation removing most copies before the shuffle.  (Keeping
    the first row per position instead would need a sort-based aggregate.)
    Copies of one position are few, so no group is large.
    """
    return df.distinct()


def read_log(spark: SparkSession, base: str, name: str, topic: str | None = None,
             dedupe: bool = True) -> DataFrame:
    """Read a log, optionally one topic of a multi-topic log, one row per position."""
    df = read_table(spark, base, name)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return distinct_positions(df) if dedupe else df


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed log as a stream, whichever way it lands.

    ``<base>/<name>.parquet`` may be a single file, or a folder of files as Spark
    writes it; a log may also land in the folder ``<base>/<name>/``.  In a folder,
    at any depth, each new file is picked up as it arrives.
    """
    file = f"{name}.parquet"
    folders = [f for f in list_dirs(spark, base.rstrip("/")) if f in (file, name)]
    if file in folders or (folders and not exists(spark, table_path(base, name))):
        folder = f"{base.rstrip('/')}/{file if file in folders else name}"
        schema = spark.read.option("recursiveFileLookup", "true").parquet(folder).schema
        return stream_folder(spark, folder, schema, max_files_per_trigger)
    reader = spark.readStream.schema(read_table(spark, base, name).schema).option("pathGlobFilter", file)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(base.rstrip("/"))


def stream_folder(spark: SparkSession, path: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files, at any depth, as a stream (files arrive over time)."""
    r = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)
