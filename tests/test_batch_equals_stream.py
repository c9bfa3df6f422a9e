"""Windowed counts do not depend on how the input is split into micro-batches."""

from eventide.operators.cache import cached
from eventide.plans import sensors
from eventide.session import scratch_path
from eventide.streaming import runtime


def test_sliding_counts_stream_equals_batch(spark, sf0001):
    folder = scratch_path(spark, "test-sliding-files")
    readings = sensors.readings(spark, sf0001)
    readings.repartition(5).write.mode("overwrite").parquet(folder)
    stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 2).parquet(folder)
    counts = sensors.window_counts(stream, "10 minutes", "5 minutes", watermark="30 minutes")
    out, ckpt = scratch_path(spark, "test-sliding-out"), scratch_path(spark, "test-sliding-ckpt")
    runtime.drain_to_changelog(counts, out, ckpt, mode="complete")
    got = runtime.snapshot(runtime.read_changelog(spark, out), ["window_start", "window_end"])
    want = sensors.window_counts(readings, "10 minutes", "5 minutes")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_memory_sink_is_queryable(spark, sf0001):
    stream = sensors.reading_stream(spark, sf0001).groupBy("gt").count()
    q = runtime.start_memory(stream, "test_gt_counts")
    q.processAllAvailable()
    q.stop()
    got = {r.gt: r["count"] for r in spark.sql("SELECT gt, `count` FROM test_gt_counts").collect()}
    with cached(sensors.readings(spark, sf0001)) as rows:
        want = {r.gt: r["count"] for r in rows.groupBy("gt").count().collect()}
        assert rows.count() == sum(want.values())
    assert got == want
