"""Joins of keyed logs: time-band stream joins and as-of (stream-to-table) joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.scan import CarryForward, segmented_scan


def _bucket(ts, width_seconds: int):
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("bigint")


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, within_seconds: int = 1800) -> DataFrame:
    """Inner join of rows with equal non-null keys whose times differ by at most ``within``.

    Both bounds are inclusive and every matching pair is returned.  Column
    names of the two sides must not clash.  The join key is extended with
    a time bucket as wide as the band: the left side is replicated into
    its own bucket and the two neighbours, the right side is not.  A key
    with very many rows (a bulk buyer) is then compared only against rows
    near it in time instead of against all of its rows, and adaptive skew
    handling can split a hot (key, bucket) pair across tasks.
    """
    band = F.expr(f"INTERVAL {int(within_seconds)} SECONDS")
    lb = "_band_l"
    rb = "_band_r"
    l2 = (left.where(F.col(left_key).isNotNull())
          .withColumn(lb, F.explode(F.array(*[_bucket(F.col(left_ts), within_seconds) + d
                                              for d in (-1, 0, 1)]))))
    r2 = (right.where(F.col(right_key).isNotNull())
          .withColumn(rb, _bucket(F.col(right_ts), within_seconds)))
    cond = ((F.col(left_key) == F.col(right_key)) & (F.col(lb) == F.col(rb))
            & (F.col(right_ts) >= F.col(left_ts) - band)
            & (F.col(right_ts) <= F.col(left_ts) + band))
    return l2.join(r2, cond, "inner").drop(lb, rb)


def asof_join(events: DataFrame, table: DataFrame, key: str, ts: str,
              event_order: list[str], table_order: list[str], values: list[str],
              prefix: str = "asof_") -> DataFrame:
    """Attach to each event the table row that was current at the event's time.

    ``events`` and ``table`` both have columns ``key`` and ``ts``.  The
    current table row for an event is the one with the greatest
    ``(ts, *table_order)`` among table rows with the same key and
    ``ts`` not after the event's; table rows at the same instant as the
    event are visible to it.  Later table rows never change earlier
    events.  Output: the event columns plus ``prefix + v`` for each table
    column in ``values`` and ``prefix + 'found'``.  A table row whose values
    mean "deleted" (a tombstone) is still a row: callers decide what it
    means, so a deletion hides older values.

    Implemented as one ordered scan over the union of both inputs per key
    (see :mod:`logweave.operators.scan`), so a hot key is spread over
    many tasks and no pairs are formed.
    """
    width = max(len(event_order), len(table_order))
    ocols = [f"_asof_o{i}" for i in range(width)]
    pad = F.lit(0).cast("bigint")
    ev_o = [F.col(c).cast("bigint") for c in event_order] + [pad] * (width - len(event_order))
    tb_o = [F.col(c).cast("bigint") for c in table_order] + [pad] * (width - len(table_order))
    ev_cols = [c for c in events.columns if c not in (key, ts)]
    tb_vals = [f"_asof_v_{v}" for v in values]
    ev = events.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_asof_k"), F.col(ts).alias("_asof_t"), F.lit(1).alias("_asof_side"),
        *[c.alias(o) for c, o in zip(ev_o, ocols)],
        *[F.col(c) for c in ev_cols],
        F.lit(False).alias("_asof_present"))
    tb = table.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_asof_k"), F.col(ts).alias("_asof_t"), F.lit(0).alias("_asof_side"),
        *[c.alias(o) for c, o in zip(tb_o, ocols)],
        *[F.col(v).alias(t) for v, t in zip(values, tb_vals)],
        F.lit(True).alias("_asof_present"))
    both = ev.unionByName(tb, allowMissingColumns=True)
    scanned = segmented_scan(
        both, ["_asof_k"], ["_asof_t", "_asof_side"] + ocols,
        carries=[CarryForward("_asof_present", tb_vals, prefix="_asof_last",
                              found=f"{prefix}found")])
    out = scanned.where(F.col("_asof_side") == 1).select(
        F.col("_asof_k").alias(key), F.col("_asof_t").alias(ts),
        *[F.col(c) for c in ev_cols],
        *[F.col("_asof_last" + t).alias(prefix + v) for v, t in zip(values, tb_vals)],
        F.col(f"{prefix}found"))
    return out
