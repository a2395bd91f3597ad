"""Which log positions have been seen, kept as ranges of offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOG = ["topic", "partition"]


def offset_ranges(records: DataFrame) -> DataFrame:
    """Maximal runs of consecutive offsets: ``topic``, ``partition``, ``first``, ``last``.

    A position starts a range if the one before it is absent and ends one if
    the next is absent; both are joins on the position itself, so a large
    partition is spread over all tasks.
    """
    at = records.select(*_LOG, "offset").distinct()

    def edges(step: int, name: str) -> DataFrame:
        beside = at.select(*_LOG, (F.col("offset") + step).alias("offset"))
        order = Window.partitionBy(*_LOG).orderBy("offset")
        return at.join(beside, [*_LOG, "offset"], "left_anti").select(
            *_LOG, F.col("offset").alias(name), F.row_number().over(order).alias("_n"))

    return edges(1, "first").join(edges(-1, "last"), [*_LOG, "_n"]).drop("_n")


def outside_ranges(records: DataFrame, seen: DataFrame) -> DataFrame:
    """The records whose position lies in none of the ``seen`` ranges, in whatever order they landed."""
    r, s = records.alias("r"), seen.alias("s")
    inside = (F.col("r.topic").eqNullSafe(F.col("s.topic")) & (F.col("r.partition") == F.col("s.partition"))
              & F.col("r.offset").between(F.col("s.first"), F.col("s.last")))
    return r.join(s, inside, "left_anti")
