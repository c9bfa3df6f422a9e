"""Batch writers used directly or from a micro-batch handler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.payloads import encode_json


#: What a CSV file needs to return text as it was: white space, quotes and line breaks are kept.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}
#: Stands for null while reading, so that quoted empty text stays apart from it.
CSV_NULL = "\x00null\x00"


def write_csv(df: DataFrame, path: str, batch_id: int | None = None) -> str:
    """Write CSV with a header. With a ``batch_id`` the batch owns ``path/batch_id=N``
    and a retried batch replaces its own files instead of adding copies."""
    target = path if batch_id is None else f"{path}/batch_id={batch_id}"
    mode = "append" if batch_id is None else "overwrite"
    df.write.mode(mode).options(**CSV_OPTIONS).csv(target)
    return target


def read_written_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that :func:`write_csv` wrote below ``path``, unchanged."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS, nullValue=CSV_NULL, multiLine="true",
                                              recursiveFileLookup="true").csv(path))


def load_table(df: DataFrame, database: str, table: str, location: str | None = None) -> str:
    """Create the database if missing, then drop and recreate the table with the rows."""
    spark = df.sparkSession
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").saveAsTable(name)
    return name


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               truncate: bool = False, properties: dict | None = None) -> None:
    """Write rows to a database table. ``truncate`` keeps the table definition
    and only applies to overwrite; with append it is refused, since it would
    have no effect."""
    if truncate and mode != "overwrite":
        raise ValueError("truncate applies only to mode='overwrite'")
    writer = df.write.mode(mode)
    if truncate:
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, properties=dict(properties or {}))


def topic_envelopes(df: DataFrame, topic: str, key: str | None, value_columns: list[str],
                    partitions: int, log_time=None, batch_id: int = 0) -> DataFrame:
    """Rows as keyed UTF-8 JSON messages of a stored log.

    A keyed message goes to the partition of its key's hash, so one key's
    messages keep their order; unkeyed messages are spread at random.
    Offsets rise within a partition in the order of the rows (with gaps) and those of a later
    ``batch_id`` are higher. Every task writes its own rows, whatever the number of partitions; it
    may have up to 16 million, and there may be a million tasks and half a million batches.
    """
    key_bytes = F.encode(F.col(key), "UTF-8") if key else F.lit(None).cast("binary")
    part = F.when(key_bytes.isNull(), F.floor(F.rand(17) * partitions).cast("int")) \
        .otherwise(F.pmod(F.hash(key_bytes), F.lit(partitions)))
    msgs = df.select(key_bytes.alias("msg_key"),
                     F.encode(encode_json(value_columns), "UTF-8").alias("payload"),
                     part.alias("partition_id"))
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    offset = F.when(row < 1 << 24, F.lit(batch_id << 44) + F.spark_partition_id().cast("long") * (1 << 24) + row) \
        .otherwise(F.raise_error(F.lit("a task has more messages than it has offsets")).cast("long"))
    return msgs.select(F.lit(topic).alias("topic"), "partition_id",
                       offset.alias("offset_id"),
                       "msg_key", "payload",
                       (log_time if log_time is not None else F.current_timestamp()).alias("log_time"))


def write_topic(df: DataFrame, log_path: str, topic: str, key: str | None,
                value_columns: list[str], partitions: int = 3, batch_id: int | None = None) -> None:
    """Publish rows to a topic of a stored log (a Parquet folder of envelopes).

    With a ``batch_id`` the batch has its own folder in the log, which a retry replaces.
    """
    msgs = topic_envelopes(df, topic, key, value_columns, partitions, batch_id=batch_id or 0)
    if batch_id is None:
        msgs.write.mode("append").parquet(log_path)
    else:
        msgs.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str, key: str | None,
                value_columns: list[str]) -> None:
    """Publish rows to a Kafka topic as keyed UTF-8 JSON."""
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    (df.select(key_col.alias("key"), encode_json(value_columns).alias("value"))
       .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
       .option("topic", topic).save())


def read_warehouse(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a warehouse table."""
    return spark.table(f"`{database}`.`{table}`")
