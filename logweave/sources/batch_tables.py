"""Tables that grow by numbered batches and merge their files as they grow.

A streaming job adds one folder of rows per micro-batch.  Left alone, such a
table gets slower to read with every batch, so runs of folders of equal width
are merged into one, eight at a time: after n batches a reader opens about
8 * log8(n) folders, and every row was written log8(n) times.

Layout::

    <table>/batches=<first>-<last>/[<bucket column>=<value>/]...

A folder counts once it is complete.  The rows of a batch are those of the
widest complete folder that covers it, so a merge that broke off changes
nothing, and a batch that runs again overwrites its own folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.storage import exists, list_dirs

MERGED_AT_ONCE = 8


class BatchTable:
    """A table under ``path`` with the columns of ``schema``.

    With ``bucket``, an integer column of the schema, rows lie in a folder per
    value, and a reader that filters on it opens only those.  ``fold`` reduces
    rows when batches merge, for example to the latest one of each key; readers
    apply it themselves.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, bucket: str | None = None,
                 fold: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.path, self.schema, self.bucket, self.fold = spark, path.rstrip("/"), schema, bucket, fold

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch, after merging earlier ones that are due; returns its rows as written."""
        self._merge(batch_id)
        return self._write(rows, batch_id, batch_id)

    def read(self, where: Column | None = None, until: int | None = None) -> DataFrame:
        """The rows of all batches, or of those before ``until``; ``where`` selects buckets."""
        rows = self._read([_folder(*span) for span in self._spans(until)])
        return rows if where is None else rows.where(where)

    def is_empty(self, until: int | None = None) -> bool:
        """Whether there is no batch, or none before ``until``."""
        return not self._spans(until)

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            # the filter tells the optimizer that there are no rows, so it leaves out joins with them
            return self.spark.createDataFrame([], self.schema).where(F.lit(False))
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in folders)).drop("batches")

    def _write(self, rows: DataFrame, first: int, last: int) -> DataFrame:
        columns = self.spark.createDataFrame([], self.schema).columns
        rows = rows.select(*columns)
        if self.bucket:
            # few files per bucket, and a large bucket still written by several tasks
            rows = rows.hint("rebalance", self.bucket)
        writer = rows.write.mode("overwrite")
        if self.bucket:
            writer = writer.partitionBy(self.bucket)
        writer.parquet(f"{self.path}/{_folder(first, last)}")
        return self._read([_folder(first, last)])

    def _spans(self, until: int | None = None) -> list[tuple[int, int]]:
        """The widest complete folders that together hold every batch once, in order."""
        found = []
        for name in list_dirs(self.spark, self.path):
            first, last = map(int, name.removeprefix("batches=").split("-"))
            if until is None or last < until:
                found.append((first, last))
        spans: list[tuple[int, int]] = []
        for first, last in sorted(found, key=lambda span: (span[0], -span[1])):
            if (not spans or first > spans[-1][1]) and exists(
                    self.spark, f"{self.path}/{_folder(first, last)}/_SUCCESS"):
                spans.append((first, last))
        return spans

    def _merge(self, until: int) -> None:
        spans = self._spans(until)
        while len(spans) >= MERGED_AT_ONCE:
            due = spans[-MERGED_AT_ONCE:]
            if len({last - first for first, last in due}) > 1:
                return
            self._write(self.fold(self._read([_folder(*span) for span in due])), due[0][0], due[-1][1])
            spans = [*spans[:-MERGED_AT_ONCE], (due[0][0], due[-1][1])]


def _folder(first: int, last: int) -> str:
    return f"batches={first}-{last}"
