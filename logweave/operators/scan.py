"""Segmented ordered scans that stay parallel when one segment is huge.

Running totals, dense offsets, positions and "last table value so far"
are scans: each row's result depends on the rows before it in its
segment.  A window ``partitionBy(segment)`` would send a whole segment to
one task, and logs have hot keys (one product, one bulk buyer, or one of
only a few log partitions can hold a large share of all rows).

The scan here works in three steps inside one query plan:

1. ``repartitionByRange(n, *segment, *order)`` cuts the globally sorted
   rows into ``n`` balanced chunks; a hot segment spans several chunks.
2. A vectorised Arrow pass scans each chunk in order (``mapInArrow``),
   producing chunk-local results.
3. Each chunk contributes one summary row (its first and last segment and
   the local result at its end).  From these at most ``n`` rows the
   carry-in of every chunk's first segment is computed and broadcast back;
   the broadcast is bounded by the chunk count, not by the data.

The chunk-local result is checkpointed between steps 2 and 3 so that both
read one fixed set of chunks.

The ``order`` columns must form a total order within a segment.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


_CHUNK = "_scan_chunk"


@dataclass
class RunningSum:
    """Inclusive running sum of ``value`` (a non-null numeric column) into ``out``."""
    value: str
    out: str


@dataclass
class CarryForward:
    """Values of ``columns`` from the last row (inclusive) where ``present`` is true.

    Output columns are ``prefix + column``; ``prefix + 'found'`` tells
    whether any such row precedes.
    """
    present: str
    columns: list[str]
    prefix: str = "last_"
    found: str = field(default="")

    def found_col(self) -> str:
        return self.found or f"{self.prefix}found"


def _same_as_previous(col) -> np.ndarray:
    """Row i equals row i-1 (nulls equal to nulls); row 0 is never equal."""
    import pyarrow.compute as pc
    n = len(col)
    if n <= 1:
        return np.zeros(n, dtype=bool)
    a, b = col.slice(1), col.slice(0, n - 1)
    both_null = pc.and_(pc.is_null(a), pc.is_null(b))
    same = pc.or_(pc.fill_null(pc.equal(a, b), False), both_null)
    return np.concatenate([[False], np.asarray(same.to_numpy(zero_copy_only=False), dtype=bool)])


def _local_scan_fn(segment: list[str], sums: list[RunningSum], carries: list[CarryForward]):
    """Arrow batches of one sorted chunk in, the same batches with local results out.

    Columns that are only carried along stay Arrow arrays; segment resets
    come from running maxima of row indexes, so no per-group Python runs.
    State crosses batch boundaries within the chunk.
    """
    def scan(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        prev_key = None
        prev_sum: dict[str, object] = {}
        prev_carry: dict[str, tuple] = {}
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            same = np.ones(n, dtype=bool)
            for c in segment:
                same &= _same_as_previous(rb.column(c))
            idx = np.arange(n)
            seg_start = np.maximum.accumulate(np.where(same, 0, idx))
            first_key = [rb.column(c)[0].as_py() for c in segment]
            cont = prev_key is not None and first_key == prev_key
            head = seg_start == 0
            arrays, names = list(rb.columns), list(rb.schema.names)
            for s in sums:
                col = rb.column(s.value)
                v = np.asarray(col.to_numpy(zero_copy_only=False))
                if np.issubdtype(v.dtype, np.floating):
                    # each segment on its own: a difference of sums over several
                    # loses small values next to large ones, and spreads NaN
                    local = np.empty_like(v)
                    starts = np.flatnonzero(seg_start == idx)
                    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), n]):
                        np.cumsum(v[a:b], out=local[a:b])
                else:
                    cs = np.cumsum(v)
                    local = cs - np.where(seg_start > 0, cs[np.maximum(seg_start - 1, 0)], 0)
                if cont:
                    local = local + np.where(head, prev_sum[s.out], 0)
                arrays.append(pa.array(local, type=col.type))
                names.append(s.out)
                prev_sum[s.out] = local[-1]
            for c in carries:
                present = np.asarray(pc.fill_null(rb.column(c.present), False)
                                     .to_numpy(zero_copy_only=False), dtype=bool)
                last = np.maximum.accumulate(np.where(present, idx, -1))
                has = last >= seg_start
                take = pa.array(np.where(has, last, 0))
                use_prev = cont and prev_carry[c.prefix][0]
                fill = (head & ~has) if use_prev else np.zeros(n, dtype=bool)
                has_arr, fill_arr = pa.array(has), pa.array(fill)
                last_vals = {}
                for col in c.columns:
                    src = rb.column(col)
                    vals = pc.if_else(has_arr, src.take(take), pa.nulls(n, type=src.type))
                    if fill.any():
                        vals = pc.if_else(fill_arr, prev_carry[c.prefix][1][col], vals)
                    arrays.append(vals)
                    names.append(c.prefix + col)
                    last_vals[col] = vals[n - 1]
                found = has | fill
                arrays.append(pa.array(found))
                names.append(c.found_col())
                prev_carry[c.prefix] = (bool(found[-1]), last_vals)
            prev_key = [rb.column(c)[n - 1].as_py() for c in segment]
            yield pa.RecordBatch.from_arrays(arrays, names=names)
    return scan


def segmented_scan(df: DataFrame, segment: list[str], order: list[str],
                   sums: list[RunningSum] = (), carries: list[CarryForward] = (),
                   chunks: int | None = None) -> DataFrame:
    """Run running sums and carry-forwards over ``df`` per ``segment`` in ``order``.

    Returns ``df`` with the output columns added.  See the module docstring
    for how the work is spread when a segment is hot.
    """
    sums = list(sums)
    carries = list(carries)
    keys = [F.col(c) for c in segment + order]
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges of a small input; merged ranges stay contiguous and in order.
    ranged = (df.repartitionByRange(chunks, *keys) if chunks else df.repartitionByRange(*keys))
    ranged = (ranged
              .sortWithinPartitions(*keys)
              .withColumn(_CHUNK, F.spark_partition_id()))
    in_schema = ranged.schema
    out_fields = list(in_schema.fields)
    for s in sums:
        out_fields.append(T.StructField(s.out, in_schema[s.value].dataType, True))
    for c in carries:
        for col in c.columns:
            out_fields.append(T.StructField(c.prefix + col, in_schema[col].dataType, True))
        out_fields.append(T.StructField(c.found_col(), T.BooleanType(), True))
    local = ranged.mapInArrow(_local_scan_fn(segment, sums, carries), T.StructType(out_fields))
    # The summary and the final pass must see the same chunks.  Chunk
    # boundaries come from sampling the input; two executions of the input
    # (no exchange reuse, or a recomputation after a lost executor) may
    # sample differently, so the chunk-local result is written once to the
    # reliable checkpoint folder and both passes read that.
    local = local.checkpoint(eager=True)

    seg_struct = F.struct(*[F.col(c) for c in segment])
    pos_struct = F.struct(*[F.col(c) for c in segment + order])
    end_fields = [F.col(s.out) for s in sums]
    for c in carries:
        end_fields += [F.col(c.found_col())] + [F.col(c.prefix + col) for col in c.columns]
    summary = local.groupBy(_CHUNK).agg(
        F.min(seg_struct).alias("first_seg"),
        F.max(seg_struct).alias("last_seg"),
        F.max_by(F.struct(*end_fields), pos_struct).alias("end"),
    )
    # Each chunk gives two rows: a contribution (its end state belongs to its
    # last segment) and a query (its first segment asks for everything before).
    end_t = summary.schema["end"].dataType
    both = summary.select(F.explode(F.array(
        F.struct(F.col("last_seg").alias("seg"), (F.col(_CHUNK) * 2 + 1).alias("pos"),
                 F.col("end").alias("end"), F.lit(None).cast("int").alias("q_chunk")),
        F.struct(F.col("first_seg").alias("seg"), (F.col(_CHUNK) * 2).alias("pos"),
                 F.lit(None).cast(end_t).alias("end"), F.col(_CHUNK).alias("q_chunk")),
    )).alias("r")).select("r.*")
    w = (Window.partitionBy("seg").orderBy("pos")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = [F.col("seg").alias("carry_seg"), F.col("q_chunk").alias(_CHUNK)]
    for s in sums:
        carried.append(F.sum(F.col("end")[s.out]).over(w).alias("carry_" + s.out))
    for c in carries:
        st = F.when(F.col("end")[c.found_col()],
                    F.struct(*[F.col("end")[c.prefix + col].alias(col) for col in c.columns]))
        carried.append(F.last(st, ignorenulls=True).over(w).alias("carry_" + c.prefix))
    carry = both.select(*carried).where(F.col(_CHUNK).isNotNull())

    joined = local.join(F.broadcast(carry), on=_CHUNK, how="left")
    same = F.coalesce(seg_struct == F.col("carry_seg"), F.lit(False))
    out = joined
    for s in sums:
        out = out.withColumn(s.out, F.col(s.out) + F.when(same, F.coalesce(
            F.col("carry_" + s.out), F.lit(0))).otherwise(F.lit(0)))
    for c in carries:
        use = (~F.col(c.found_col())) & same & F.col("carry_" + c.prefix).isNotNull()
        for col in c.columns:
            out = out.withColumn(c.prefix + col, F.when(
                use, F.col("carry_" + c.prefix)[col]).otherwise(F.col(c.prefix + col)))
        out = out.withColumn(c.found_col(), F.col(c.found_col()) | use)
    drop = [_CHUNK, "carry_seg"] + ["carry_" + s.out for s in sums] + ["carry_" + c.prefix for c in carries]
    return out.drop(*drop)


def running_sum(df: DataFrame, segment: list[str], order: list[str], value, out: str,
                chunks: int | None = None) -> DataFrame:
    """Inclusive running sum of ``value`` per segment; nulls add nothing."""
    tmp = f"_{out}_v"
    src = df.withColumn(tmp, F.coalesce(value if not isinstance(value, str) else F.col(value),
                                        F.lit(0)))
    res = segmented_scan(src, segment, order, sums=[RunningSum(tmp, out)], chunks=chunks)
    return res.drop(tmp)


def row_position(df: DataFrame, segment: list[str], order: list[str], out: str,
                 chunks: int | None = None) -> DataFrame:
    """0-based position of each row within its segment in ``order``."""
    tmp = f"_{out}_one"
    src = df.withColumn(tmp, F.lit(1).cast("long"))
    res = segmented_scan(src, segment, order, sums=[RunningSum(tmp, out)], chunks=chunks)
    return res.withColumn(out, F.col(out) - 1).drop(tmp)
