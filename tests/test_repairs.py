"""Late records, broken-off batches, changing schemas and extreme values; all rows are made up."""

import math
import os

import pytest
from pyspark.sql import functions as F

from logweave.operators.positions import offset_ranges, outside_ranges
from logweave.operators.scan import running_sum
from logweave.plans.connectors import unwrap_envelopes
from logweave.plans.logs import consume
from logweave.plans.users import decoded_changes, user_read_v1
from logweave.sources import log_writer
from logweave.sources.search_index import bulk_lines, index_documents


def test_running_sums_of_neighbours_stay_apart(spark):
    rows = [("a", 1, 1e17), ("b", 1, 0.5), ("b", 2, 0.25), ("c", 1, math.inf), ("d", 1, 2.0), ("e", 1, math.nan),
            ("f", 1, 3.0)]
    summed = running_sum(spark.createDataFrame(rows, "k string, o int, v double"), ["k"], ["o"], "v", "total")
    got = {(r.k, r.o): r.total for r in summed.collect()}
    assert (got["b", 1], got["b", 2], got["d", 1], got["f", 1]) == (0.5, 0.75, 2.0, 3.0)


def test_ranges_and_late_records_of_a_group(spark, scratch):
    def log(offsets):
        return spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
    ranges = offset_ranges(log([1, 2, 3, 7, 9, 10]))
    assert sorted((r["first"], r["last"]) for r in ranges.collect()) == [(1, 3), (7, 7), (9, 10)]
    assert [r.offset for r in outside_ranges(log(range(12)), ranges).orderBy("offset").collect()] == [0, 4, 5, 6, 8, 11]
    group = os.path.join(scratch, "group")
    consume(spark, log([5, 6, 8]), group, "1")
    later = consume(spark, log([5, 6, 7, 8, 2, 9]), group, "2")
    assert sorted(r.offset for r in later.collect()) == [2, 7, 9]


def test_a_broken_off_batch_stays_hidden(spark, scratch):
    log = os.path.join(scratch, "log")
    rows = spark.createDataFrame([(0, i) for i in range(5)], "partition int, seq int")
    log_writer.append(spark, log, rows, "1", ["seq"], "t")
    rows.withColumn("offset", F.lit(9)).write.partitionBy("partition").parquet(f"{log}/data/batch=2")
    assert log_writer.read_log_folder(spark, log).count() == 5
    receipts = log_writer.append(spark, log, rows.limit(3), "2", ["seq"], "t")
    assert sorted(r.offset for r in receipts.collect()) == [5, 6, 7]
    assert log_writer.read_log_folder(spark, log).count() == 8


def test_envelopes_gain_fields_and_may_be_bare(spark):
    def schema(*fields):
        return '{"schema":{"fields":[%s]},"payload":' % ",".join(
            '{"field":"%s","type":"%s"}' % f for f in fields)
    values = [schema(("id", "int64")) + '{"id":1}}', schema(("id", "int64"), ("name", "string")) +
              '{"id":2,"name":"b"}}', '{"id":3,"extra":"x"}']
    rows = unwrap_envelopes(spark, spark.createDataFrame([(v,) for v in values], "value string"))
    assert sorted((r.id, r.name, r.extra) for r in rows.collect()) == [(1, None, None), (2, "b", None), (3, None, "x")]


def test_index_ranks_by_record_and_writes_one_line_each(spark, scratch):
    def docs(*rows):
        return spark.createDataFrame([("i", *r) for r in rows], "_index string, _id string, _source string, o int")
    lines = bulk_lines(docs(("1", '{"a":\n 1}', 0))).first().value
    assert len(lines.split("\n")) == 2
    index = os.path.join(scratch, "index")
    index_documents(spark, index, docs(("1", '{"v":1}', 1), ("1", '{"v":2}', 2)), 0, ["o"])
    replayed = index_documents(spark, index, docs(("1", '{"v":1}', 1)), 1, ["o"])
    assert [r._source for r in replayed.collect()] == ['{"v":2}']


def test_undecodable_users_are_set_aside(spark, sf, scratch):
    aside = os.path.join(scratch, "aside")
    read = user_read_v1(spark, sf, aside).count()
    decoded = decoded_changes(spark, sf).groupBy("status").count().collect()
    counts = {r.status: r["count"] for r in decoded}
    assert read == counts["ok"]
    bad = spark.read.parquet(aside)
    assert bad.count() == sum(n for s, n in counts.items() if s not in ("ok", "deleted")) > 0
    assert bad.where("value is null").count() == 0


def test_writes_under_an_incompatible_schema_are_refused(spark, sf):
    from logweave.plans.users import CANDIDATES, guard_write, user_versions
    with pytest.raises(ValueError):
        guard_write(CANDIDATES["v3_user_id_int"], user_versions(spark, sf))
