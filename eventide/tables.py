"""Names and schemas of the input tables, and a reader for a folder of them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TOPIC_MESSAGES = "topic_messages"
SENSOR_READINGS = "sensor_readings"
RETAIL_ROWS = "retail_rows"
USER_PROFILES = "user_profiles"
BLOCKED_IPS = "blocked_ips"
FRAUD_TRAINING = "fraud_training"
TEXT_LINES = "text_lines"
STREAM_OFFSETS = "stream_offsets"
SALES_LANDING = "sales_landing"

# The stored message log: one row per message of any topic.
TOPIC_MESSAGES_DDL = ("topic string, partition_id int, offset_id bigint, msg_key binary, "
                      "payload binary, log_time timestamp")

SENSOR_READINGS_DDL = ("seq_index bigint, arrival_time bigint, creation_time bigint, "
                       "x double, y double, z double, user_code string, model string, "
                       "device string, gt string")


def table_path(data_dir: str, name: str) -> str:
    """Path of one table file in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder."""
    return spark.read.parquet(table_path(data_dir, name))
