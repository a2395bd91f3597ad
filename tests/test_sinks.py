"""Writers: dense offsets across appends, replayed batches, snapshots, indexes, streaming restarts."""

import os

from logweave.plans import connectors
from logweave.sources import log_writer
from logweave.sources.search_index import index_documents
from logweave.sources.snapshots import current, merge_latest
from logweave.streaming.runner import batch_writer, read_batches, run_available


def test_append_dense_offsets_and_replay(spark, scratch):
    log = os.path.join(scratch, "log")
    b1 = spark.createDataFrame([(p, i, f"k{i}") for p in (0, 1) for i in range(5)],
                               "partition int, seq long, key string")
    b2 = spark.createDataFrame([(0, 10 + i, "x") for i in range(3)], "partition int, seq long, key string")
    log_writer.append(spark, log, b1, "1", ["seq"], "t")
    log_writer.append(spark, log, b2, "2", ["seq"], "t")
    log_writer.append(spark, log, b2, "2", ["seq"], "t")  # replay: nothing new
    rows = log_writer.read_log_folder(spark, log).select("partition", "offset", "seq").collect()
    by_part = {}
    for r in rows:
        by_part.setdefault(r.partition, []).append((r.offset, r.seq))
    assert sorted(by_part[0]) == [(i, s) for i, s in enumerate([0, 1, 2, 3, 4, 10, 11, 12])]
    assert sorted(by_part[1]) == [(i, i) for i in range(5)]
    ends = {r.partition: r.end_offset for r in log_writer.end_offsets(spark, log).collect()}
    assert ends == {0: 8, 1: 5}


def test_snapshot_merge_is_idempotent(spark, scratch):
    table = os.path.join(scratch, "t")
    upd = spark.createDataFrame([("a", 1, False), ("b", 2, False)], "k string, o long, gone boolean")
    merge_latest(spark, table, upd, ["k"], ["o"], 0, deleted="gone")
    upd2 = spark.createDataFrame([("a", 3, True), ("c", 4, False)], "k string, o long, gone boolean")
    merge_latest(spark, table, upd2, ["k"], ["o"], 1, deleted="gone")
    merge_latest(spark, table, upd2, ["k"], ["o"], 1, deleted="gone")
    assert sorted(r.k for r in current(spark, table).collect()) == ["b", "c"]


def test_index_replay_leaves_documents(spark, scratch):
    idx = os.path.join(scratch, "idx")
    docs = spark.createDataFrame([("i", "1", '{"a":1}', 1), ("i", "2", '{"a":2}', 2)],
                                 "_index string, _id string, _source string, o long")
    index_documents(spark, idx, docs, 0, ["o"])
    index_documents(spark, idx, docs, 1, ["o"])
    delete = spark.createDataFrame([("i", "1", None, 3)], "_index string, _id string, _source string, o long")
    out = index_documents(spark, idx, delete, 2, ["o"])
    assert [(r._id, r._source) for r in out.collect()] == [("2", '{"a":2}')]
    bulk = spark.read.text(os.path.join(idx, "bulk", "batch=0")).collect()
    assert len(bulk) == 4


def test_stream_restart_reads_each_file_once(spark, scratch):
    src = os.path.join(scratch, "src")
    schema = "k string, v long"
    spark.createDataFrame([("a", 1), ("b", 2)], schema).write.parquet(os.path.join(src, "f1"))
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_available(stream, ck, batch_writer(out))
    spark.createDataFrame([("c", 3)], schema).write.parquet(os.path.join(src, "f2"))
    run_available(stream, ck, batch_writer(out))  # restart: only the new file
    run_available(stream, ck, batch_writer(out))  # nothing new
    assert sorted(r.k for r in read_batches(spark, out).collect()) == ["a", "b", "c"]


def test_upsert_last_record_wins(spark, scratch):
    table = os.path.join(scratch, "users_copy")
    recs = spark.createDataFrame([(1, "a", "x", 0), (2, "b", None, 1), (1, "a", None, 2)],
                                 "id long, name string, email string, offset long")
    connectors.upsert(spark, table, recs, "id", ["offset"])
    out = connectors.upsert(spark, table, recs, "id", ["offset"])
    assert sorted((r.id, r.email) for r in out.collect()) == [(1, None), (2, None)]


def test_evolving_load_widens(spark, scratch):
    table = os.path.join(scratch, "evolving")
    connectors.evolving_load(spark, table, spark.createDataFrame([(2, "b")], "id long, name string"),
                             "id", ["id"])
    out = connectors.evolving_load(spark, table, spark.createDataFrame(
        [(1, "a", "a@x")], "id long, name string, email string"), "id", ["id"])
    assert sorted(tuple(r) for r in out.select("id", "name", "email").collect()) == [
        (1, "a", "a@x"), (2, "b", None)]


def test_envelope_round_trip(spark):
    rows = spark.createDataFrame([(1, "Zoë", None), (2, None, "b@x")], "id long, name string, email string")
    schema = connectors.connect_schema(rows, "users", ["id"])
    env = connectors.envelope(rows, schema)
    back = connectors.unwrap_envelopes(spark, env)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "Zoë", None), (2, None, "b@x")]


def test_consumer_group_resumes_and_new_group_replays(spark, scratch):
    from logweave.plans.logs import consume
    log = spark.createDataFrame([("t", p, o, f"v{p}{o}") for p in (0, 1) for o in range(5)],
                                "topic string, partition int, offset long, value string")
    group = os.path.join(scratch, "g1")
    first = consume(spark, log, group, "1", max_records_per_partition=2)
    assert sorted((r.partition, r.offset) for r in first.collect()) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    again = consume(spark, log, group, "1", max_records_per_partition=2)  # a re-run of run 1
    assert again.count() == 4
    second = consume(spark, log, group, "2")
    assert sorted((r.partition, r.offset) for r in second.collect()) == [
        (p, o) for p in (0, 1) for o in range(2, 5)]
    assert consume(spark, log, group, "3").count() == 0  # nothing new
    other = consume(spark, log, os.path.join(scratch, "g2"), "1")
    assert other.count() == 10  # a new group starts from the earliest record
