"""Shared steps of the jobs: topic decoding and running a stream to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.functions.payloads import TOPIC_SCHEMAS, decode_json
from eventide.session import scratch_path
from eventide.sources.topics import read_topic, stream_topic
from eventide.streaming import runtime
from eventide.tables import TOPIC_MESSAGES, table_path


def log_path(data_dir: str) -> str:
    """The stored message log of a data folder."""
    return table_path(data_dir, TOPIC_MESSAGES)


def topic_rows(spark: SparkSession, data_dir: str, topic: str, stream: bool = False,
               keep: list[str] | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Messages of one JSON topic decoded into its typed fields.

    ``keep`` carries envelope columns (such as ``log_time``) in front.
    """
    if stream:
        msgs = stream_topic(spark, log_path(data_dir), topic, files_per_trigger=files_per_trigger)
    else:
        msgs = read_topic(spark, log_path(data_dir), topic)
    return decode_json(msgs, TOPIC_SCHEMAS[topic], keep=keep)


def drain_append(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    """Run an append-mode stream over all available input; return the sink's rows."""
    out, ckpt = scratch_path(spark, f"{name}-out"), scratch_path(spark, f"{name}-ckpt")
    runtime.drain_to_files(stream, out, ckpt)
    return spark.read.schema(stream.schema).parquet(out)


def drain_table(spark: SparkSession, stream: DataFrame, name: str, keys: list[str],
                mode: str = "update") -> DataFrame:
    """Run an aggregating stream into a changelog; return its current table."""
    out, ckpt = scratch_path(spark, f"{name}-log"), scratch_path(spark, f"{name}-ckpt")
    runtime.drain_to_changelog(stream, out, ckpt, mode=mode)
    return runtime.snapshot(runtime.read_changelog(spark, out), keys)
