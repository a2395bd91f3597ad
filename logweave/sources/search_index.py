"""Exporting records as search-index documents.

An index is kept as a document table keyed by ``_id`` (so writing the same
document again overwrites it and replays leave the index unchanged) plus
the bulk-format newline-delimited files sent to the index: an action line
``{"index": {"_index": ..., "_id": ...}}`` (or ``delete``) followed by the
document source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.snapshots import read_changes, write_changes


def bulk_lines(docs: DataFrame) -> DataFrame:
    """Bulk-format text: one action line plus one source line per document.

    In JSON a raw line break can only stand between values, so a space does as well.
    """
    meta = F.to_json(F.struct(F.col("_index"), F.col("_id")))
    index_action = F.concat(F.lit('{"index":'), meta, F.lit("}"))
    delete_action = F.concat(F.lit('{"delete":'), meta, F.lit("}"))
    deleted = F.col("_source").isNull()
    return docs.select(F.when(deleted, delete_action)
                       .otherwise(F.concat_ws("\n", index_action, F.regexp_replace("_source", r"[\r\n]+", " "))).alias("value"))


def write_bulk(docs: DataFrame, path: str) -> None:
    bulk_lines(docs).write.mode("overwrite").text(path)


def index_documents(spark: SparkSession, index_dir: str, docs: DataFrame, version: int,
                    order: list[str]) -> DataFrame:
    """Apply a batch of documents (``_source`` null deletes) to the index; return the index.

    The batch's bulk file goes to ``<index>/bulk/batch=<version>`` and its
    documents to the index's change table; the index is the latest document
    per ``_id`` (greatest ``order``, then later batch), deletions removed, so
    sending an old record again doesn't bring its document back.
    Writing a version again overwrites it, so a replayed batch changes nothing.
    """
    write_bulk(docs, f"{index_dir}/bulk/batch={version}")
    latest = docs.withColumn("_deleted", F.col("_source").isNull())
    write_changes(latest, f"{index_dir}/docs", version)
    return read_index(spark, index_dir, order)


def read_index(spark: SparkSession, index_dir: str, order: list[str]) -> DataFrame:
    return read_changes(spark, f"{index_dir}/docs", ["_id"], order, deleted="_deleted", batch_first=False)


def event_docs(records: DataFrame, index: str, source: Column, topic: Column,
               extra: list[str] = ()) -> DataFrame:
    """One document per record with id ``topic+partition+offset``."""
    doc_id = F.concat_ws("+", topic, F.col("partition").cast("string"), F.col("offset").cast("string"))
    return records.select(F.lit(index).alias("_index"), doc_id.alias("_id"), source.alias("_source"),
                          *extra)
