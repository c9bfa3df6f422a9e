"""The message log as a bounded table or as a stream.

A topic has two transports with one envelope schema
(``topic, partition_id, offset_id, msg_key, payload, log_time``): a Kafka
topic, or a stored log of Parquet files. Filters on ``topic`` and on
partitions reach the Parquet scan as pushed filters, so a job reads only the
row groups of the topics it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.payloads import payload_text
from eventide.sources.files import table_pattern
from eventide.tables import TOPIC_MESSAGES_DDL

ENVELOPE_COLUMNS = ["topic", "partition_id", "offset_id", "msg_key", "payload", "log_time"]

# Log order of the stored messages: broker append time, then partition, then offset.
LOG_ORDER = ["log_time", "partition_id", "offset_id"]


def _topic_filter(topic: str | list[str] | None) -> Column | None:
    if topic is None:
        return None
    if isinstance(topic, str):
        return F.col("topic") == F.lit(topic)
    return F.col("topic").isin(list(topic))


def read_topic(spark: SparkSession, log_path: str, topic: str | list[str] | None = None,
               partitions: list[int] | None = None, start_offset: int | None = None) -> DataFrame:
    """Bounded scan of a stored log, optionally limited to topics, partitions and offsets."""
    df = spark.read.schema(TOPIC_MESSAGES_DDL).parquet(log_path)
    cond = _topic_filter(topic)
    if cond is not None:
        df = df.where(cond)
    if partitions is not None:
        df = df.where(F.col("partition_id").isin([int(p) for p in partitions]))
    if start_offset is not None:
        df = df.where(F.col("offset_id") >= F.lit(int(start_offset)))
    return df.select(*ENVELOPE_COLUMNS)


def _kafka_envelope(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("topic"), F.col("partition").alias("partition_id"),
        F.col("offset").alias("offset_id"), F.col("key").alias("msg_key"),
        F.col("value").alias("payload"), F.col("timestamp").alias("log_time"))


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     partitions: list[int] | None = None,
                     starting_offsets: str = "earliest") -> DataFrame:
    """Bounded scan of a Kafka topic as envelopes; ``partitions`` assigns chosen partitions."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if partitions is not None:
        assign = "{\"%s\": [%s]}" % (topic, ", ".join(str(int(p)) for p in partitions))
        reader = reader.option("assign", assign)
    else:
        reader = reader.option("subscribe", topic)
    return _kafka_envelope(reader.option("startingOffsets", starting_offsets).load())


def stream_topic(spark: SparkSession, log_path: str, topic: str | list[str] | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a stored log as a stream of envelopes.

    ``log_path`` is a folder of log files or a single one, in any store.
    """
    reader = spark.readStream.schema(TOPIC_MESSAGES_DDL).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    df = reader.load(table_pattern(log_path))
    cond = _topic_filter(topic)
    return df.where(cond) if cond is not None else df


def stream_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "latest", fail_on_data_loss: bool = True,
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic as a stream of envelopes."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(bool(fail_on_data_loss)).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return _kafka_envelope(reader.load())


def as_text(df: DataFrame) -> DataFrame:
    """Envelopes with key and value read as UTF-8 text (invalid bytes become U+FFFD)."""
    return df.select("topic", "partition_id", "offset_id",
                     payload_text("msg_key").alias("key"),
                     payload_text("payload").alias("value"), "log_time")
