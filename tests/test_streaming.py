"""Restartable streaming: every message lands exactly once across failures and restarts."""

import json

import pytest
from pyspark.sql import functions as F

from eventide.functions.payloads import TOPIC_SCHEMAS, decode_json
from eventide.operators.aggregates import word_count
from eventide.plans import sales, sensors
from eventide.session import scratch_path
from eventide.sources.files import stream_table_file
from eventide.sources.topics import stream_topic
from eventide.streaming import runtime
from eventide.tables import TOPIC_MESSAGES_DDL


def _write_log_files(spark, folder, batches):
    """Sales messages (made up for the test), one Parquet file per list."""
    offset = 0
    for rows in batches:
        data = []
        for r in rows:
            payload = None if r is None else json.dumps(r).encode()
            data.append(("sales_events", 0, offset, None, payload, None))
            offset += 1
        spark.createDataFrame(data, TOPIC_MESSAGES_DDL).coalesce(1).write.mode("append").parquet(folder)


def _sale(i):
    return {"order_id": f"o{i}", "product_id": 100 + i % 3, "quantity": i % 5, "unit_price": 1.5,
            "timestamp": 1778000000 + i}


class Crash(Exception):
    pass


def test_csv_export_survives_failure_between_write_and_commit(spark):
    log = scratch_path(spark, "test-sales-log")
    _write_log_files(spark, log, [[_sale(i) for i in range(5)],
                                  [_sale(i) for i in range(5, 9)] + [None, _sale(5)],
                                  []])
    out, ckpt = scratch_path(spark, "test-sales-out"), scratch_path(spark, "test-sales-ckpt")

    def build():
        msgs = stream_topic(spark, log, "sales_events", files_per_trigger=1)
        return sales.enrich_sales(decode_json(msgs, TOPIC_SCHEMAS["sales_events"]))

    state = {"failed": False}
    write = sales.csv_batch_writer(out)

    def crash_after_write(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1 and not state["failed"]:
            state["failed"] = True
            raise Crash("stop after the write, before the commit")

    q = runtime.start_batches(build(), runtime.fan_out(crash_after_write), ckpt, available_now=True)
    with pytest.raises(Exception):
        runtime.await_done(q)
    for _ in range(2):
        runtime.await_done(runtime.start_batches(build(), runtime.fan_out(write), ckpt,
                                                 available_now=True))
    rows = sales.read_sales_csv(spark, out).collect()
    assert len(rows) == 11
    assert sorted(r.order_id for r in rows if r.order_id) == sorted(
        [f"o{i}" for i in range(9)] + ["o5"])
    assert sum(1 for r in rows if r.order_id is None) == 1


def test_label_counts_survive_restarts(spark, sf0001):
    folder = scratch_path(spark, "test-sensor-files")
    readings = sensors.readings(spark, sf0001)
    readings.repartition(6).write.mode("overwrite").parquet(folder)
    out, ckpt = scratch_path(spark, "test-recovery-out"), scratch_path(spark, "test-recovery-ckpt")
    source = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 2).parquet(folder)
    runtime.init_changelog(spark, out, source.groupBy("gt").count().schema)
    for _ in range(3):
        q = sensors.start_recoverable_counts(spark, source, out, ckpt)
        runtime.await_done(q)
    got = {r.gt: r["count"] for r in runtime.snapshot(runtime.read_changelog(spark, out), ["gt"]).collect()}
    want = {r.gt: r["count"] for r in readings.groupBy("gt").count().collect()}
    assert got == want


def test_snapshot_takes_latest_change_per_key(spark):
    log = spark.createDataFrame(
        [("a", 1, 0), ("b", 5, 0), ("a", 3, 2), (None, 7, 1), (None, 9, 3)],
        "k string, v int, batch_id int")
    got = {r.k: r.v for r in runtime.snapshot(log, ["k"]).collect()}
    assert got == {"a": 3, "b": 5, None: 9}


def test_decode_resumes_without_repeats(spark, sf0001):
    from eventide.plans import furniture
    out, ckpt = scratch_path(spark, "test-furniture-out"), scratch_path(spark, "test-furniture-ckpt")
    first = furniture.furniture_orders_decode(spark, sf0001, out, ckpt).count()
    again = furniture.furniture_orders_decode(spark, sf0001, out, ckpt).count()
    assert first == again == furniture.furniture_orders_batch(spark, sf0001).count()


def test_many_small_files_share_a_micro_batch(spark):
    folder = scratch_path(spark, "test-lines") + "/text_lines.parquet"
    spark.createDataFrame([("a b",), ("a  c",), (None,), ("",), ("b",)], "line string").repartition(5).write.parquet(folder)
    batches = []
    counts = word_count(stream_table_file(spark, folder), "line")
    runtime.await_done(runtime.start_batches(counts, lambda batch, i: batches.append({r.word: r.cnt for r in batch.collect()}),
                                             scratch_path(spark, "test-lines-ckpt"), mode="complete"))
    assert batches == [{"a": 2, "b": 2, "": 2, "c": 1}]


def test_a_changelog_computes_each_batch_once(spark):
    folder = scratch_path(spark, "test-once") + "/rows.parquet"
    spark.range(100).repartition(2).write.parquet(folder)
    read = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda i: read.add(1) or i, "long").asNondeterministic()
    out = scratch_path(spark, "test-once-log")
    runtime.drain_to_changelog(stream_table_file(spark, folder).select(seen("id").alias("id")), out, scratch_path(spark, "test-once-ckpt"), mode="append")
    assert read.value == 100 and runtime.read_changelog(spark, out).count() == 100


def test_distinct_readings_of_many_files_take_one_micro_batch(spark, sf0001):
    data = scratch_path(spark, "test-readings")
    readings = sensors.readings(spark, sf0001)
    readings.repartition(6).write.parquet(f"{data}/sensor_readings.parquet")
    sizes = []
    runtime.await_done(runtime.start_batches(sensors.reading_stream(spark, data), lambda batch, i: sizes.append(batch.count()),
                                             scratch_path(spark, "test-readings-ckpt")))
    assert sizes == [readings.count()]
    assert sorted(r.seq_index for r in sensors.sensor_distinct_readings(spark, data).collect()) \
        == sorted({r.seq_index for r in readings.collect()})
