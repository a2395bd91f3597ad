"""Registry-framed Avro values for flat records.

A framed value is a zero byte, the writer's schema id as four big-endian
bytes, then the Avro binary body.  Bodies here are flat records of
``string``, ``long``, ``int`` and ``double`` fields (the only types the
logs use): strings are a zigzag varint byte length plus UTF-8 bytes,
longs and ints are zigzag varints, doubles are 8 little-endian bytes.

Encoding is a pure column expression.  Decoding needs a byte cursor that
moves by variable amounts, so it runs over Arrow batches: an array holds the
cursors of all records, and each step reads one field of the whole batch.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from logweave.functions.buffers import byte_spans, cut

MAGIC = 0

# Avro primitive type -> Spark type, for the flat records handled here.
SPARK_TYPES = {"string": T.StringType(), "long": T.LongType(), "int": T.IntegerType(),
               "double": T.DoubleType()}


def parse_schema(schema_json: str) -> list[tuple[str, str, object]]:
    """Fields of a flat record schema as ``(name, type, default-or-MISSING)``."""
    s = json.loads(schema_json)
    out = []
    for f in s["fields"]:
        t = f["type"]
        if not isinstance(t, str) or t not in SPARK_TYPES:
            raise ValueError(f"unsupported Avro field type {t!r} in {f['name']}")
        out.append((f["name"], t, f.get("default", MISSING)))
    return out


class _Missing:
    def __repr__(self):
        return "MISSING"


MISSING = _Missing()


# ---------------------------------------------------------------- encoding

def _hex_byte(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def _varint_hex(z: Column, width: int = 10) -> Column:
    """Hex of the unsigned varint of a bigint (treated as 64 unsigned bits).

    ``width`` is the most bytes the value can need: 10 for any long, 5 for
    a zigzag int such as a string length.
    """
    parts = []
    for i in range(width):
        rest = F.shiftrightunsigned(z, 7 * i)
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != 0
        byte = rest.bitwiseAND(F.lit(0x7F)).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        present = F.lit(True) if i == 0 else (rest != 0)
        parts.append(F.when(present, _hex_byte(byte)).otherwise(F.lit("")))
    return F.concat(*parts)


def zigzag(n: Column) -> Column:
    n = n.cast("bigint")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def long_hex(n: Column, width: int = 10) -> Column:
    return _varint_hex(zigzag(n), width)


def string_hex(s: Column) -> Column:
    data = F.encode(s, "UTF-8")
    return F.concat(long_hex(F.octet_length(data), 5), F.hex(data))


def double_bits(x: Column) -> Column:
    """IEEE 754 bit pattern of a double as a bigint."""
    return F.call_function("reflect", F.lit("java.lang.Double"), F.lit("doubleToLongBits"),
                           x.cast("double")).cast("bigint")


def bits_to_double(bits: Column) -> Column:
    return F.call_function("reflect", F.lit("java.lang.Double"), F.lit("longBitsToDouble"),
                           bits.cast("bigint")).cast("double")


def long_be_hex(n: Column, width: int) -> Column:
    """Big-endian two's-complement hex of an integer in ``width`` bytes."""
    h = F.hex(n.cast("bigint"))
    return F.substring(F.lpad(h, 16, "0"), 17 - 2 * width, 2 * width)


def _reverse_bytes_hex(h: Column, width: int) -> Column:
    return F.concat(*[h.substr(2 * i + 1, 2) for i in reversed(range(width))])


def double_le_hex(x: Column) -> Column:
    return _reverse_bytes_hex(long_be_hex(double_bits(x), 8), 8)


def field_hex(col: Column, avro_type: str) -> Column:
    if avro_type == "string":
        return string_hex(col)
    if avro_type == "long":
        return long_hex(col)
    if avro_type == "int":
        return long_hex(col, 5)
    if avro_type == "double":
        return double_le_hex(col)
    raise ValueError(avro_type)


def framed_value(schema_id: int, fields: list[tuple[str, str, object]],
                 values: dict[str, Column]) -> Column:
    """Registry-framed Avro value of a flat record (binary column)."""
    parts = [F.lit("00"), long_be_hex(F.lit(schema_id), 4)]
    parts += [field_hex(values[name], t) for name, t, _ in fields]
    return F.unhex(F.concat(*parts))


# ---------------------------------------------------------------- decoding

def _read_varints(data: np.ndarray, pos: np.ndarray, end: np.ndarray, ok: np.ndarray) -> np.ndarray:
    """The zigzag varint at each cursor; moves ``pos`` past it, clears ``ok`` where none is whole."""
    value = np.zeros(len(pos), np.uint64)
    live = np.flatnonzero(ok)
    for i in range(10):
        inside = pos[live] < end[live]
        ok[live[~inside]] = False
        live = live[inside]
        byte = data[pos[live]]
        value[live] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * i)
        pos[live] += 1
        if i == 9:  # only one of its 64 bits is left
            ok[live[byte > 1]] = False
        live = live[byte > 0x7F]
    return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64)


def _not_utf8(values: pa.Array, first: int = 0) -> list[int]:
    """Which values aren't UTF-8, found by halving the array as long as its check fails."""
    try:
        values.cast(pa.large_string())
        return []
    except pa.ArrowInvalid:
        if len(values) == 1:
            return [first]
        half = len(values) // 2
        return _not_utf8(values[:half], first) + _not_utf8(values[half:], first + half)


def decode_bodies(data: np.ndarray, pos: np.ndarray, end: np.ndarray, fields) -> tuple[np.ndarray, dict]:
    """Decode the Avro bodies between ``pos`` and ``end``, one field of all of them at a time.

    Returns which bodies are exactly one record, and an Arrow array per field.
    """
    pos, ok, out = pos.copy(), np.ones(len(pos), bool), {}
    for name, kind, _ in fields:
        if kind == "double":
            ok &= end - pos >= 8
            out[name] = pa.array(data[np.where(ok, pos, 0)[:, None] + np.arange(8)].view("<f8").ravel())
            pos += 8
            continue
        value = _read_varints(data, pos, end, ok)
        if kind == "string":
            ok &= (value >= 0) & (value <= end - pos)
            size = np.where(ok, value, 0)
            out[name] = cut(data, pos, size)
            ok[_not_utf8(out[name])] = False
            pos += size
        elif kind == "int":
            ok &= (value >= -2 ** 31) & (value < 2 ** 31)
            out[name] = pa.array(value)
        else:
            out[name] = pa.array(value)
    return ok & (pos == end), out


def decoder_type(versions: dict[int, list]) -> T.StructType:
    """Struct returned by :func:`decode_framed`: status, schema_id and the union of fields."""
    names: dict[str, T.DataType] = {}
    for fields in versions.values():
        for name, t, _ in fields:
            names.setdefault(name, SPARK_TYPES[t])
    return T.StructType([T.StructField("status", T.StringType()),
                         T.StructField("schema_id", T.IntegerType())]
                        + [T.StructField(n, dt) for n, dt in names.items()])


def decode_framed(value: Column, versions: dict[int, list]) -> Column:
    """Classify and decode registry-framed values by their writer schema.

    ``status`` is ``deleted`` (null value), ``bad_magic`` (shorter than five
    bytes or a non-zero first byte), ``unknown_schema`` (id not in
    ``versions``), ``bad_body`` (not exactly one record of that version) or
    ``ok``.  Fields are set only when ``ok``; fields the writer lacks are null.
    """
    rtype = decoder_type(versions)
    types = {f.name: to_arrow_type(f.dataType) for f in rtype.fields}

    def decode(values: pa.Array) -> pa.Array:
        data, start, end = byte_spans(values)
        framed = (end - start >= 5) & (data[start] == MAGIC)
        ids = data[np.where(framed, start, 0)[:, None] + np.arange(1, 5)].view(">i4").ravel().astype(np.int32)
        status = np.where(np.asarray(values.is_null()), "deleted", np.where(framed, "unknown_schema", "bad_magic"))
        status = status.astype(object)
        # per version the rows it wrote; taking from all parts in row order puts them together
        rows, parts = [np.flatnonzero(~(framed & np.isin(ids, list(versions))))], {n: [] for n in types}
        for name, kind in list(types.items())[2:]:
            parts[name].append(pa.nulls(len(rows[0]), kind))
        for schema_id, fields in versions.items():
            mine = np.flatnonzero(framed & (ids == schema_id))
            ok, decoded = decode_bodies(data, start[mine] + 5, end[mine], fields)
            status[mine] = np.where(ok, "ok", "bad_body")
            rows.append(mine)
            for name, kind in list(types.items())[2:]:
                known = pc.if_else(pa.array(ok), decoded[name], None) if name in decoded else pa.nulls(len(mine))
                parts[name].append(known.cast(kind))
        place = pa.array(np.argsort(np.concatenate(rows)))
        columns = [pa.array(status, types["status"]), pa.array(ids, mask=~framed)]
        columns += [pa.concat_arrays(parts[name]).take(place) for name in list(types)[2:]]
        return pa.StructArray.from_arrays(columns, names=list(types))

    # so that a filter on the status doesn't have every value decoded again
    return F.arrow_udf(decode, rtype).asNondeterministic()(value)


def schema_versions_of(schema_df: DataFrame, subject: str) -> dict[int, dict]:
    """Registered versions of one subject: ``{schema_id: {version, fields}}``.

    The registry table holds a handful of rows per subject, so it is read
    on the driver to build the decoder.
    """
    rows = (schema_df.where(F.col("subject") == subject)
            .select("schema_id", "version", "schema_json").collect())
    return {int(r.schema_id): {"version": int(r.version), "fields": parse_schema(r.schema_json)}
            for r in rows}


def schema_of_id(schema_df: DataFrame, schema_id: int) -> list:
    row = schema_df.where(F.col("schema_id") == schema_id).select("schema_json").first()
    if row is None:
        raise KeyError(f"schema id {schema_id} is not registered")
    return parse_schema(row.schema_json)


def schema_id_of(schema_df: DataFrame, subject: str, version: int | None = None) -> int:
    df = schema_df.where(F.col("subject") == subject)
    if version is not None:
        df = df.where(F.col("version") == version)
    row = df.orderBy(F.col("version").desc()).select("schema_id").first()
    if row is None:
        raise KeyError(f"no schema registered for {subject}")
    return int(row.schema_id)


def framed_header(value: Column) -> tuple[Column, Column]:
    """(magic byte ok, schema id) of a framed value, as columns."""
    ok = (F.octet_length(value) >= 5) & (F.hex(F.substring(value, 1, 1)) == "00")
    sid = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    sid = F.when(sid >= 2 ** 31, sid - 2 ** 32).otherwise(sid).cast("int")
    return ok, F.when(ok, sid)
