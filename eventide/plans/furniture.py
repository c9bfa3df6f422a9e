"""Furniture order jobs: decoding with restarts, running average price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.payloads import TOPIC_SCHEMAS, decode_json
from eventide.functions.times import from_epoch_seconds
from eventide.operators.aggregates import average_by
from eventide.plans.common import drain_table, topic_rows
from eventide.session import scratch_path
from eventide.sources.topics import stream_kafka_topic
from eventide.streaming import runtime
from eventide.plans.reference import decoded_topic

TOPIC = "furniture_orders"


def average_price(orders: DataFrame) -> DataFrame:
    """All-time mean price per furniture kind (emit in update mode)."""
    return average_by(orders, ["furniture"], "price", "avg_price")


def furniture_running_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders and keep the latest average of each furniture kind."""
    stream = average_price(topic_rows(spark, data_dir, TOPIC, stream=True))
    return drain_table(spark, stream, "furniture-avg", ["furniture"])


def decoded_orders(orders: DataFrame) -> DataFrame:
    """Orders with an event time from ``ts``."""
    return orders.withColumn("event_time", from_epoch_seconds("ts"))


def furniture_orders_decode(spark: SparkSession, data_dir: str, out: str | None = None,
                            checkpoint: str | None = None, bootstrap_servers: str | None = None,
                            fail_on_data_loss: bool = False) -> DataFrame:
    """Decode the topic from the earliest offset into a file sink, draining what is
    available and stopping. Run again with the same ``out`` and ``checkpoint`` it
    resumes where it stopped: no message is lost or written twice.

    With ``bootstrap_servers`` the topic is read from Kafka instead of the stored
    log; ``fail_on_data_loss=False`` then tolerates offsets that the broker has
    already deleted.
    """
    out = out or scratch_path(spark, "furniture-out")
    checkpoint = checkpoint or scratch_path(spark, "furniture-ckpt")
    if bootstrap_servers:
        msgs = stream_kafka_topic(spark, bootstrap_servers, TOPIC, starting_offsets="earliest",
                                  fail_on_data_loss=fail_on_data_loss)
        rows = decode_json(msgs, TOPIC_SCHEMAS[TOPIC])
    else:
        rows = topic_rows(spark, data_dir, TOPIC, stream=True)
    stream = decoded_orders(rows)
    runtime.drain_to_files(stream, out, checkpoint)
    return spark.read.parquet(out)


def furniture_orders_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same decoding as a bounded read."""
    return decoded_orders(topic_rows(spark, data_dir, TOPIC))



# Reference SQL (DuckDB) of the average price per furniture kind.
FURNITURE_RUNNING_AVG_PRICE_SQL = f"""
SELECT furniture, avg(price) AS avg_price FROM {decoded_topic("furniture_orders")} GROUP BY ALL
"""

# Reference SQL (DuckDB) of the decoded orders.
FURNITURE_ORDERS_DECODE_SQL = f"""
SELECT *, make_timestamp(ts * 1000000) AS event_time FROM {decoded_topic("furniture_orders")}
"""
