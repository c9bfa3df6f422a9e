"""Live jobs at short intervals, on the console and in continuous mode; restarts with input left."""

import time

import pytest
from pyspark.sql import functions as F

from eventide.plans import sensors
from eventide.plans.common import log_path
from eventide.plans.live import LIVE_JOBS, start_live, watch_live
from eventide.sources.files import read_csv, read_json, stream_lines
from eventide.sources.topics import stream_topic
from eventide.streaming import runtime


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_every_job_runs_at_an_interval(spark, sf0001, tmp_path, name):
    out = str(tmp_path / "out")
    query = start_live(name, stream_topic(spark, log_path(sf0001)), sf0001, out, str(tmp_path / "ckpt"), every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and spark.read.parquet(out).count() > 0
    finally:
        query.stop()


def waited(condition, seconds=30):
    end = time.monotonic() + seconds
    while not condition() and time.monotonic() < end:
        time.sleep(0.1)
    return condition()


def test_console_prints_every_row(spark, sf0001):
    query = watch_live("slow_responses", stream_topic(spark, log_path(sf0001)), sf0001, every="1 second")
    try:
        query.processAllAvailable()
        assert query.recentProgress[0]["numInputRows"] > 0 and "Console" in query.recentProgress[0]["sink"]["description"]
    finally:
        query.stop()


def test_stateless_job_runs_continuously(spark, sf0001, tmp_path):
    # Messages made up for the test: a slow request from every tick of a clock.
    payload = F.to_json(F.struct(F.lit("192.0.2.1").alias("ip"), F.lit(1500).alias("response_time_ms"), F.lit(1.5).alias("timestamp")))
    messages = spark.readStream.format("rate").option("rowsPerSecond", 20).option("numPartitions", 2).load().select(
        F.lit("web_logs").alias("topic"), F.encode(payload, "UTF-8").alias("payload"))
    query = watch_live("slow_responses", messages, sf0001, continuous="1 second", checkpoint=str(tmp_path))
    try:
        assert waited(lambda: len(list(tmp_path.glob("commits/[0-9]*"))) > 2) and query.exception() is None
    finally:
        query.stop()


def test_counts_go_on_after_a_stop_with_input_left(spark, sf0001, tmp_path):
    readings = sensors.readings(spark, sf0001)
    folder, out, ckpt = (str(tmp_path / name) for name in ("files", "out", "ckpt"))
    readings.repartition(6).write.parquet(folder)
    counts = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).parquet(folder).groupBy("gt").count()
    total = lambda: runtime.snapshot(runtime.read_changelog(spark, out), ["gt"]).agg(F.sum("count")).first()[0]
    runtime.init_changelog(spark, out, counts.schema)
    query = runtime.start_changelog(counts, out, ckpt, mode="complete", every="2 seconds", available_now=False)
    assert waited(lambda: query.lastProgress is not None)
    query.stop()
    assert 0 < total() < readings.count()
    runtime.await_done(runtime.start_changelog(counts, out, ckpt, mode="complete"))
    assert total() == readings.count()


def test_files_of_every_kind(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", 1.5), (2, None, 2.5)], "n int, s string, x double").coalesce(1)
    rows.write.json(str(tmp_path / "json"))
    rows.write.csv(str(tmp_path / "csv"), header=True)
    assert sorted(read_json(spark, str(tmp_path / "json")).select("n", "s", "x").collect()) == sorted(rows.collect())
    assert read_csv(spark, str(tmp_path / "csv")).dtypes == rows.dtypes
    assert read_csv(spark, str(tmp_path / "csv"), "n long, s string, x float").dtypes == [("n", "bigint"), ("s", "string"), ("x", "float")]
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "csv"), "n int, s int, x double", fail_fast=True).collect()
    rows.select(F.lit("one line").alias("value")).write.text(str(tmp_path / "text"))
    query = runtime.start_memory(stream_lines(spark, str(tmp_path / "text")), "lines_read", mode="append")
    query.processAllAvailable()
    query.stop()
    assert [r.line for r in spark.table("lines_read").collect()] == ["one line"] * 2
