"""Streams over tables stored as one file, as a folder of files and behind a URI."""

import os

import pytest

from eventide.plans import orders, sensors, text
from eventide.sources.topics import stream_topic
from eventide.plans.common import drain_append

TABLES = ["sensor_readings", "text_lines", "topic_messages"]


@pytest.fixture(scope="module")
def layouts(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return {"file": sf0001, "folder": folder, "file uri": f"file://{os.path.abspath(sf0001)}", "folder uri": f"file://{folder}"}


@pytest.mark.parametrize("job", [sensors.sensor_activity_counts, sensors.sensor_distinct_readings,
                                 text.word_count, orders.order_payment_match])
def test_layouts_give_equal_rows(spark, layouts, job):
    rows = {k: sorted(map(str, job(spark, d).collect())) for k, d in layouts.items()}
    assert rows["file"]
    assert all(r == rows["file"] for r in rows.values()), {k: len(r) for k, r in rows.items()}


def test_topic_stream_reads_every_layout(spark, layouts):
    counts = {drain_append(spark, stream_topic(spark, f"{d}/topic_messages.parquet", "payments").select("offset_id"), "count").count()
              for d in layouts.values()}
    assert len(counts) == 1 and counts.pop() > 0
