"""Queries without a SQL statement, checked against brute-force pandas/Python answers
computed from the same tables, and streaming forms checked against batch forms."""

import json
import struct
import os

import pandas as pd
import pytest

from compare import normalise, spark_rows
from test_functions import py_murmur2
from logweave.plans import logs, orders, users
from logweave.streaming import jobs


def table(sf, name):
    return pd.read_parquet(os.path.join(sf, f"{name}.parquet"))


def same(spark_df, expected: pd.DataFrame):
    cols = list(spark_df.columns)
    got = normalise(spark_rows(spark_df), cols)
    want = normalise(expected[cols], cols)
    assert len(got) == len(want)
    assert got == want


def py_decode_users(value, ids=(1, 2)):
    """Small independent decoder of framed user values: (status, fields)."""
    if value is None:
        return "deleted", None
    b = bytes(value)
    if len(b) < 5 or b[0] != 0:
        return "bad_magic", None
    sid = int.from_bytes(b[1:5], "big")
    if sid not in ids:
        return "unknown_schema", None
    names = ["name", "address", "user_id", "country", "phone"] + (["email"] if sid == 2 else [])
    pos, out = 5, {}
    for n in names:
        shift = val = 0
        while True:
            if pos >= len(b):
                return "bad_body", None
            c = b[pos]
            pos += 1
            val |= (c & 0x7F) << shift
            shift += 7
            if not c & 0x80:
                break
        ln = (val >> 1) ^ -(val & 1)
        if ln < 0 or pos + ln > len(b):
            return "bad_body", None
        try:
            out[n] = b[pos:pos + ln].decode("utf-8")
        except UnicodeDecodeError:
            return "bad_body", None
        pos += ln
    if pos != len(b):
        return "bad_body", None
    out.setdefault("email", "")
    return "ok", out


def user_rows(sf):
    u = table(sf, "user_changes")
    dec = [py_decode_users(v) for v in u["value"]]
    u["status"] = [d[0] for d in dec]
    u["name"] = [d[1]["name"] if d[1] else None for d in dec]
    return u, dec


def test_table_joins_brute_force(spark, sf):
    u, _ = user_rows(sf)
    u = u[u["status"].isin(["ok", "deleted"]) & u["key"].notna()]
    e = table(sf, "electronic_orders")
    e = e[e["key"].notna()]
    by_key = {k: g.sort_values(["ts", "offset", "partition"]) for k, g in u.groupby("key")}
    names = []
    for r in e.itertuples(index=False):
        g = by_key.get(r.key)
        name = None
        if g is not None:
            before = g[g["ts"] <= r.ts]
            if len(before):
                last = before.iloc[-1]
                name = None if last["status"] == "deleted" else last["name"]
        names.append(name)
    e = e.assign(user_id=e["key"], user_name=names)
    same(orders.table_join(spark, sf), e[e["user_name"].notna()])
    same(orders.table_left_join(spark, sf), e.assign(user_name=e["user_name"].fillna("")))


def test_current_users_brute_force(spark, sf):
    u, dec = user_rows(sf)
    for f in ["address", "user_id", "country", "phone", "email"]:
        u[f] = [d[1][f] if d[1] else None for d in dec]
    u = u[u["status"].isin(["ok", "deleted"]) & u["key"].notna()]
    rows = []
    for k, g in u.groupby("key"):
        if g["partition"].nunique() == 1:
            last = g.sort_values("offset").iloc[-1]
        else:
            last = g.sort_values(["ts", "partition", "offset"]).iloc[-1]
        if last["status"] == "ok":
            rows.append(last)
    want = pd.DataFrame(rows)
    got = users.current_users(spark, sf)
    same(got, want)
    streamed = jobs.current_users_stream(spark, sf)
    same(streamed, want)


def test_avro_decode_brute_force(spark, sf):
    u, dec = user_rows(sf)
    got = {(r.partition, r.offset): r.status for r in users.avro_decode(spark, sf).collect()}
    want = {(p, o): d[0] for p, o, d in zip(u["partition"], u["offset"], dec)}
    assert got == want


def py_widget(value):
    if value is None:
        return True, True, None, None, None
    try:
        obj = json.loads(value)
    except ValueError:
        return False, False, None, None, None
    if not isinstance(obj, dict) or set(obj) - {"id", "colour", "size"}:
        return False, False, None, None, None
    vals = {}
    for f in ("id", "colour"):
        x = obj.get(f)
        if isinstance(x, (dict, list)):
            return False, False, None, None, None
        vals[f] = None if x is None else (x if isinstance(x, str) else json.dumps(x))
    s = obj.get("size")
    if s is None:
        size = 0
    elif isinstance(s, bool):
        return False, False, None, None, None
    elif isinstance(s, int):
        size = s
    elif isinstance(s, str) and s.lstrip("-").isdigit() and s.count("-") <= 1 and not s.endswith("-"):
        size = int(s)
    else:
        return False, False, None, None, None
    if not -2 ** 31 <= size < 2 ** 31:
        return False, False, None, None, None
    return False, True, vals["id"], vals["colour"], size


def test_key_placement_hash_brute_force(spark, sf):
    e = table(sf, "electronic_orders")
    c = e[e["key"].notna()].groupby("key").size().reset_index(name="records")
    c["partition"] = [(py_murmur2(k.encode()) & 0x7FFFFFFF) % 8 for k in c["key"]]
    same(logs.key_placement_hash(spark, sf), c)


def test_running_totals_end_at_totals(spark, sf):
    run = orders.product_price_running(spark, sf).toPandas()
    e = table(sf, "electronic_orders").sort_values(["ts", "partition", "offset"])
    e["running_total"] = e.groupby("electronic_id")["price"].cumsum()
    m = e.merge(run, on=["partition", "offset"], suffixes=("", "_got"))
    assert len(m) == len(e)
    assert (m["running_total"] - m["running_total_got"]).abs().max() < 1e-6
    tot = {r.electronic_id: (r.total_price, r.records) for r in
           jobs.product_totals_stream(spark, sf).collect()}
    want = e.groupby("electronic_id")["price"].agg(["sum", "size"])
    assert set(tot) == set(want.index)
    for k, (t, n) in tot.items():
        assert abs(t - want.loc[k, "sum"]) < 1e-6 and n == want.loc[k, "size"]


def test_bundle_store_and_lookup(spark, sf):
    join = orders.order_bundle_join(spark, sf).toPandas()
    assert len(join) == orders.interval_join_orders(spark, sf).count()
    best = join.sort_values(orders.STORE_ORDER).groupby("user_id").tail(1)
    same(jobs.order_bundle_store(spark, sf), best)
    for user in ["999999001", best["user_id"].iloc[0], "nobody"]:
        same(orders.order_bundle_lookup(spark, sf, user), best[best["user_id"] == user])
    streamed = jobs.order_bundle_stream(spark, sf)
    same(streamed, join)


@pytest.mark.parametrize("batch,stream", [
    (orders.interval_join_orders, jobs.late_join),
    (logs.log_scan, logs.group_resume),
    (orders.table_left_join, jobs.table_join_stream),
    (orders.product_price_totals, jobs.product_totals_stream),
])
def test_stream_equals_batch(spark, sf, batch, stream):
    a = batch(spark, sf)
    b = stream(spark, sf)
    same(b, a.toPandas())


def test_log_stream_delivers_everything(spark, sf):
    same(jobs.log_stream(spark, sf), table(sf, "electronic_orders"))


def test_product_order_labels_brute_force(spark, sf):
    p = table(sf, "product_changes")
    e = table(sf, "electronic_orders")
    by_key = {k: g.sort_values(["ts", "offset", "partition"]) for k, g in p.groupby("key")}
    rows = []
    for r in e.itertuples(index=False):
        g = by_key.get(r.electronic_id)
        if g is None:
            continue
        before = g[g["ts"] <= r.ts]
        if not len(before) or before.iloc[-1]["value"] is None:
            continue
        rows.append((r.partition, r.offset, r.electronic_id,
                     f"Order={r.order_id}, Product={before.iloc[-1]['value']}"))
    want = pd.DataFrame(rows, columns=["partition", "offset", "electronic_id", "label"])
    same(orders.product_order_labels(spark, sf), want)


def py_avro_fields(buf: bytes, types):
    pos, out = 0, []
    for t in types:
        if t == "double":
            out.append(struct.unpack_from("<d", buf, pos)[0])
            pos += 8
            continue
        shift = val = 0
        while True:
            c = buf[pos]
            pos += 1
            val |= (c & 0x7F) << shift
            shift += 7
            if not c & 0x80:
                break
        n = (val >> 1) ^ -(val & 1)
        if t == "string":
            out.append(buf[pos:pos + n].decode("utf-8"))
            pos += n
        else:
            out.append(n)
    assert pos == len(buf)
    return out


def test_avro_encode_round_trip(spark, sf):
    e = table(sf, "electronic_orders").set_index(["partition", "offset"])
    got = users.avro_encode(spark, sf).toPandas()
    assert len(got) == len(e)
    for r in got.itertuples(index=False):
        v = bytes(r.value)
        assert v[:5] == b"\x00\x00\x00\x00\x04"
        src = e.loc[(r.partition, r.offset)]
        fields = py_avro_fields(v[5:], ["string", "string", "string", "double", "long"])
        assert fields == [src.order_id, src.electronic_id, src.user_id, src.price, src.time]


def test_user_avro_publish_reproduces_v2(spark, sf):
    u = table(sf, "user_changes")
    src = {(p, o): bytes(v) for p, o, v in zip(u["partition"], u["offset"], u["value"]) if v is not None}
    got = users.user_avro_publish(spark, sf).toPandas()
    ok = {k for k, v in src.items() if py_decode_users(v)[0] == "ok"}
    assert {(r.partition, r.source_offset) for r in got.itertuples()} == ok
    for r in got.itertuples(index=False):
        s = src[(r.partition, r.source_offset)]
        v = bytes(r.value)
        assert v[:5] == b"\x00\x00\x00\x00\x02"
        if s[4] == 2:
            assert v == s
        else:
            assert v == b"\x00\x00\x00\x00\x02" + s[5:] + b"\x00"  # empty e-mail appended
    for p, g in got.groupby("partition"):
        assert sorted(g["offset"]) == list(range(len(g)))
        assert list(g.sort_values("offset")["source_offset"]) == sorted(g["source_offset"])


def test_partition_growth_brute_force(spark, sf):
    e = table(sf, "electronic_orders")
    c = e[e["key"].notna()].groupby("key").size().reset_index(name="records")
    h = [py_murmur2(k.encode()) & 0x7FFFFFFF for k in c["key"]]
    c["old_partition"] = [x % 8 for x in h]
    c["new_partition"] = [x % 12 for x in h]
    same(logs.partition_growth(spark, sf), c[c["old_partition"] != c["new_partition"]])


def test_primitive_columns_bytes(spark, sf):
    got = logs.primitive_columns(spark, sf).toPandas()
    e = table(sf, "electronic_orders").set_index(["partition", "offset"])
    for r in got.itertuples(index=False):
        src = e.loc[(r.partition, r.offset)]
        assert bytes(r.price_bytes) == struct.pack(">d", src.price)
        assert bytes(r.partition_bytes) == struct.pack(">i", r.partition)
        assert r.price_back == src.price
        if src.key is None:
            assert r.key_bytes is None and r.key_back is None
        else:
            assert bytes(r.key_bytes) == src.key.encode() and r.key_back == src.key


def test_rekey_orders_by_product_brute_force(spark, sf):
    e = table(sf, "electronic_orders")
    want = pd.DataFrame({
        "source_partition": e["partition"], "source_offset": e["offset"], "key": e["electronic_id"],
        "partition": [(py_murmur2(k.encode()) & 0x7FFFFFFF) % 8 for k in e["electronic_id"]],
        "order_id": e["order_id"], "price": e["price"]})
    same(logs.rekey_orders_by_product(spark, sf), want)
