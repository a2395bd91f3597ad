"""Scalar encodings checked against fixed bytes and small independent implementations."""

import json
import struct

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from logweave.functions import avro
from logweave.functions.json import lenient_record, strict_record, to_json_all_fields
from logweave.functions.murmur2 import default_partition, murmur2
from logweave.functions.primitives import (bytes_to_double, bytes_to_int, double_to_bytes,
                                           int_to_bytes)


def py_murmur2(data: bytes) -> int:
    """Plain Python implementation of 32-bit MurmurHash2 (seed 0x9747b28c)."""
    m, r = 0x5BD1E995, 24
    n = len(data)
    h = (0x9747B28C ^ n) & 0xFFFFFFFF
    for i in range(n // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> r
        k = (k * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    t = n & ~3
    rem = n % 4
    if rem == 3:
        h ^= data[t + 2] << 16
    if rem >= 2:
        h ^= data[t + 1] << 8
    if rem >= 1:
        h ^= data[t]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h - (1 << 32) if h >= 1 << 31 else h


def test_murmur2_published_values(spark):
    df = spark.createDataFrame([("abc",), ("foobar",), ("21",), (None,)], "k string")
    got = {r.k: r.h for r in df.select("k", murmur2(F.col("k")).alias("h")).collect()}
    assert got == {"abc": 479470107, "foobar": -790332482, "21": -973932308, None: None}


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(max_size=23), min_size=30, max_size=60))
def test_murmur2_matches_plain_python(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select("k", murmur2(F.col("k")).alias("h"),
                     default_partition(F.col("k"), 12).alias("p")).collect()
    for r in rows:
        h = py_murmur2(r.k.encode("utf-8"))
        assert r.h == h
        assert r.p == (h & 0x7FFFFFFF) % 12


def test_avro_encode_fixed_bytes(spark):
    fields = [("s", "string", avro.MISSING), ("n", "long", avro.MISSING),
              ("x", "double", 0.0)]
    df = spark.createDataFrame([("ab", 1, 1.5), ("", -1, 0.0), ("é" * 70, 1772454751852, -2.25)],
                               "s string, n long, x double")
    out = df.select(avro.framed_value(7, fields, {"s": F.col("s"), "n": F.col("n"),
                                                  "x": F.col("x")}).alias("v")).collect()
    assert bytes(out[0].v) == b"\x00\x00\x00\x00\x07" + b"\x04ab" + b"\x02" + struct.pack("<d", 1.5)
    assert bytes(out[1].v) == b"\x00\x00\x00\x00\x07" + b"\x00" + b"\x01" + struct.pack("<d", 0.0)
    # 140 UTF-8 bytes: zigzag 280 needs two varint bytes
    assert bytes(out[2].v)[5:7] == bytes([280 & 0x7F | 0x80, 280 >> 7])


def test_avro_decode_classifies(spark):
    v1 = [("name", "string", avro.MISSING), ("email", "string", "")]
    good = b"\x00\x00\x00\x00\x01" + b"\x02a" + b"\x02b"
    rows = [(None,), (good,), (b"\x01\x00\x00\x00\x01\x02a\x02b",), (b"\x00\x00\x00\x00\x09\x02a\x02b",),
            (good[:-1],), (good + b"\x00",), (b"\x00\x00",)]
    df = spark.createDataFrame(rows, "v binary")
    got = [(r.d.status, r.d.name) for r in
           df.select(avro.decode_framed(F.col("v"), {1: v1}).alias("d")).collect()]
    assert got == [("deleted", None), ("ok", "a"), ("bad_magic", None), ("unknown_schema", None),
                   ("bad_body", None), ("bad_body", None), ("bad_magic", None)]


def test_strict_json_rules(spark):
    # made-up widget records covering each rule
    vals = [None, '{bad', '{"id": "1", "colour": "RED", "weight": 2}', '{"id": "1"}',
            '{"id": "1", "size": "1"}', '{"id": "1", "size": 1.5}', '[1]', '{"id": "1", "size": null}',
            '{"id": "1", "colour": "Red", "size": 7}', '{"id": {"a": 1}}']
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [(r.w.deleted, r.w.valid, r.w.id, r.w.colour, r.w.size) for r in
           df.select(strict_record(F.col("v"), ["id", "colour"], ["size"]).alias("w")).collect()]
    assert got == [
        (True, True, None, None, None),
        (False, False, None, None, None),
        (False, False, None, None, None),
        (False, True, "1", None, 0),
        (False, True, "1", None, 1),
        (False, False, None, None, None),
        (False, False, None, None, None),
        (False, True, "1", None, 0),
        (False, True, "1", "Red", 7),
        (False, False, None, None, None),
    ]


def test_lenient_json_rules(spark):
    vals = ['{"ORDER_ID": "a", "Product_Id": "p", "QUANTITY": 5}', '{"order_id": "b", "quantity": "5"}',
            '{"order_id": "c", "quantity": 5.0, "extra": 1}', 'not json', '[1]']
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [None if r.o is None else tuple(r.o) for r in
           df.select(lenient_record(F.col("v"), ["order_id", "product_id"], ["quantity"])
                     .alias("o")).collect()]
    assert got == [("a", "p", 5), ("b", None, None), ("c", None, None), None, None]


def test_json_encode_writes_nulls(spark):
    df = spark.createDataFrame([("1", None, 0), ("ü\"", "RED", None)], "id string, colour string, size int")
    got = [r.j for r in df.select(to_json_all_fields(F.struct("id", "colour", "size")).alias("j")).collect()]
    assert got == ['{"id":"1","colour":null,"size":0}', '{"id":"ü\\"","colour":"RED","size":null}']
    assert json.loads(got[1])["id"] == 'ü"'


def test_primitive_round_trip(spark):
    df = spark.createDataFrame([(1.5, 3), (-0.0, -1), (0.1, 2147483647), (-1e300, -2147483648)],
                               "x double, i int")
    rows = df.select("x", "i", double_to_bytes(F.col("x")).alias("b"),
                     int_to_bytes(F.col("i")).alias("ib")).collect()
    for r in rows:
        assert bytes(r.b) == struct.pack(">d", r.x)
        assert bytes(r.ib) == struct.pack(">i", r.i)
    back = df.select(bytes_to_double(double_to_bytes(F.col("x"))).alias("x2"),
                     bytes_to_int(int_to_bytes(F.col("i"))).alias("i2"), "x", "i").collect()
    for r in back:
        assert struct.pack(">d", r.x2) == struct.pack(">d", r.x) and r.i2 == r.i


def test_schema_guard_blocks_incompatible_candidate():
    import pytest
    from logweave.plans.users import CANDIDATES, can_read, guard_write
    v1 = [("name", "string", avro.MISSING), ("address", "string", avro.MISSING),
          ("user_id", "string", avro.MISSING), ("country", "string", "undefined"),
          ("phone", "string", avro.MISSING)]
    v2 = v1 + [("email", "string", "")]
    versions = {1: {"version": 1, "fields": v1}, 2: {"version": 2, "fields": v2}}
    with pytest.raises(ValueError):
        guard_write("v3_user_id_int", versions)
    guard_write("v3_add_loyalty", versions)
    # a field added without a default: only FORWARD passes; removing one: only BACKWARD
    added = v2 + [("tier", "string", avro.MISSING)]
    assert (can_read(added, v2), can_read(v2, added)) == (False, True)
    assert (can_read(v1, v2), can_read(v2, v1)) == (True, True)
    assert set(CANDIDATES) == {"v3_user_id_int", "v3_add_loyalty"}
