"""Running streaming queries to the end of their input, with restarts.

Queries use ``trigger(availableNow=True)``: each run processes everything
that has arrived since the checkpoint and stops, so a stop and restart is
two runs on the same checkpoint folder.  Sinks are ``foreachBatch``
functions that write per batch id with overwrite, so a batch replayed
after a failure rewrites its own output instead of adding to it.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession


def run_available(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                  output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available in ``stream`` through ``sink`` and stop."""
    w = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True))
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")


def batch_writer(path: str, partition_by: list[str] | None = None,
                 transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` sink writing each batch to ``path/batch=<id>`` (idempotent)."""
    def sink(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform else df
        w = out.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path}/batch={batch_id}")
    return sink


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batches written by :func:`batch_writer`."""
    from logweave.sources.storage import exists
    if not exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)
