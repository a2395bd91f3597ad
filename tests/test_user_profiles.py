"""User profile jobs against a plain decoder that reads one value at a time."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import duck
from logweave.plans import logs, profiles, users

FIELDS = {1: ["name", "address", "user_id", "country", "phone"],
          2: ["name", "address", "user_id", "country", "phone", "email"]}


def varint(data, at):
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return (value >> 1) ^ -(value & 1), at


def decode(value, fields):
    """The record in a framed value, or None if it isn't exactly one."""
    at, record = 5, {}
    try:
        for name in fields:
            size, at = varint(value, at)
            if size < 0 or at + size > len(value):
                return None
            record[name] = value[at:at + size].decode()
            at += size
    except (IndexError, UnicodeDecodeError):
        return None
    return record if at == len(value) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def ids(base):
    """Registered ids of the two versions of the user schema."""
    s = pd.read_parquet(os.path.join(base, "schema_versions.parquet"))
    return {int(r.schema_id): int(r.version) for r in s.itertuples() if r.subject == "users-value"}


@pytest.fixture(scope="module")
def changes(base, ids):
    """Every change as (row, record), the record None if deleted or undecodable."""
    out = []
    for row in pd.read_parquet(os.path.join(base, "user_changes.parquet")).itertuples():
        value = row.value if isinstance(row.value, bytes) else None
        version = ids.get(int.from_bytes(value[1:5], "big")) if value and len(value) >= 5 and value[0] == 0 else None
        out.append((row, decode(value, FIELDS[version]) if version else None))
    return out


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


@pytest.mark.parametrize("read,fields", [(users.user_read_v1, FIELDS[1]), (users.user_read_v2, FIELDS[2])])
def test_reading_as_a_version(spark, base, changes, read, fields):
    want = [(r.partition, r.offset, *[rec.get(f, "") for f in fields]) for r, rec in changes if rec]
    assert rows(read(spark, base), "partition", "offset", *fields) == sorted(want, key=str)


def test_lookup_of_one_user(spark, base, changes, tmp_path):
    table = str(tmp_path / "users")
    everyone = {r["key"]: r for r in users.current_users(spark, base, table).collect()}
    deleted = next(r.key for r, rec in changes if r.value is None and r.key and r.key not in everyone)
    for key in ["999999002", next(iter(everyone)), deleted]:
        want = [everyone[key]] if key in everyone else []
        assert users.user_lookup(spark, base, key).collect() == want
        assert users.user_lookup(spark, base, key, table).collect() == want


def test_audit_counts_the_records_of_each_version(spark, base, ids, changes):
    got = rows(users.user_schema_audit(spark, base), "candidate", "version", "backward", "forward", "records")
    records = {v: 0 for v in ids.values()}
    for row, _ in changes:
        value = row.value if isinstance(row.value, bytes) else b""
        if len(value) >= 5 and value[0] == 0 and int.from_bytes(value[1:5], "big") in ids:
            records[ids[int.from_bytes(value[1:5], "big")]] += 1
    # a changed type breaks both ways; a new field with a default breaks neither
    assert got == sorted([("v3_add_loyalty", v, True, True, records[v]) for v in (1, 2)] +
                         [("v3_user_id_int", v, False, False, records[v]) for v in (1, 2)], key=str)


def test_conforming_fills_unset_fields_only(spark, base):
    got = {(r.id, r.accepted, r.name, r.email, r.country) for r in users.conform_records(spark, base).collect()}
    source = users.read_table(spark, base, "db_users").select("id", "name", "email").collect()
    want = {(r.id, True, r.name, r.email, "undefined") if None not in (r.name, r.email)
            else (r.id, False, None, None, None) for r in source}
    assert got == want


def test_decoding_reads_the_log_without_a_shuffle(spark, base):
    plan = users.decoded_changes(spark, base).select(F.col("status"))._jdf.queryExecution().toString()
    assert "Exchange" not in plan


def test_profile_rows_decode_each_value_once(spark, base):
    plan = users.user_state_table(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def held_changes(changes):
    """Each user's changes that count, by time: (ts, row, record), the record None for a deletion."""
    of_user = {}
    usable = [(r, rec) for r, rec in changes if r.key is not None and (rec or not isinstance(r.value, bytes))]
    for row, record in sorted(usable, key=lambda c: (c[0].ts, c[0].offset, c[0].partition)):
        of_user.setdefault(row.key, {})[row.ts] = (row, record)
    return {key: [(ts, *found) for ts, found in by_time.items()] for key, by_time in of_user.items()}


def test_versions_of_profiles_last_until_the_next_change(spark, base, changes):
    want = []
    for key, held in held_changes(changes).items():
        for (ts, row, record), after in zip(held, [*(h[0] for h in held[1:]), None]):
            if record:
                want.append((key, ts.timestamp(), after and after.timestamp(), row.partition, row.offset,
                             record.get("email", ""), *(record[f] for f in FIELDS[1])))
    versions = profiles.user_profile_versions(spark, base)
    seconds = versions.withColumns({c: F.unix_micros(c) / 1e6 for c in ("valid_from", "valid_to")})
    assert sorted(map(tuple, seconds.collect()), key=str) == sorted(want, key=str)


def test_sales_count_where_the_user_lived(spark, base, changes):
    held, want = held_changes(changes), {}
    for order in duck(base, logs.ORDERS_WITHOUT_RETRIES_SQL).itertuples():
        before = [record for ts, _, record in held.get(order.user_id, []) if ts.timestamp() <= order.ts.timestamp()]
        country = before[-1]["country"] if before and before[-1] else "undefined"
        n, revenue = want.get((order.ts.date(), country), (0, 0.0))
        want[order.ts.date(), country] = n + 1, revenue + (0.0 if pd.isna(order.price) else order.price)
    got = {(r.day, r.country): (r.orders, r.revenue) for r in profiles.country_sales_daily(spark, base).collect()}
    assert got == {day: (n, pytest.approx(revenue)) for day, (n, revenue) in want.items()}
