"""Sales jobs: the restartable CSV export, revenue per product, republishing as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.payloads import TOPIC_SCHEMAS, decode_json, payload_text
from eventide.functions.times import from_epoch_seconds
from eventide.operators.joins import join_ranges
from eventide.plans.common import log_path, topic_rows
from eventide.session import scratch_path
from eventide.sinks.writers import read_written_csv, write_csv, write_topic
from eventide.sources.topics import read_topic
from eventide.streaming import runtime
from eventide.tables import SALES_LANDING, STREAM_OFFSETS, read_table
from eventide.plans.reference import decoded_topic

TOPIC = "sales_events"
ETL_DDL = ("order_id string, product_id int, quantity int, unit_price double, timestamp bigint, "
           "event_time timestamp, total_price double")
ENRICHED_COLUMNS = ["order_id", "product_id", "quantity", "unit_price", "timestamp", "total_price"]


def enrich_sales(sales: DataFrame) -> DataFrame:
    """Event time and the unrounded line total."""
    return (sales.withColumn("event_time", from_epoch_seconds("timestamp"))
            .withColumn("total_price", F.col("quantity") * F.col("unit_price")))


def csv_batch_writer(path: str, show_rows: int = 20):
    """Micro-batch handler: print the batch and its row count, then write it as
    CSV into the batch's own folder (a retry overwrites it)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        n = batch.count()
        print(f"sales batch {batch_id}: {n} rows")
        batch.show(show_rows, truncate=False)
        write_csv(batch, path, batch_id)
    return write


def start_sales_etl(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                    every: str | None = "30 seconds", available_now: bool = False):
    """Start the export: every 30 seconds by default, or drain what is available."""
    stream = enrich_sales(topic_rows(spark, data_dir, TOPIC, stream=True))
    handler = runtime.fan_out(csv_batch_writer(out))
    return runtime.start_batches(stream, handler, checkpoint, every=every,
                                 available_now=available_now, query_name=None)


def read_sales_csv(spark: SparkSession, out: str) -> DataFrame:
    """All rows landed by the export."""
    return read_written_csv(spark, out, ETL_DDL)


def sales_etl_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the sales topic into per-batch CSV folders and return what landed."""
    out, ckpt = scratch_path(spark, "sales-csv"), scratch_path(spark, "sales-ckpt")
    runtime.await_done(start_sales_etl(spark, data_dir, out, ckpt, available_now=True))
    return read_sales_csv(spark, out)


def sales_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and message count per product."""
    rows = topic_rows(spark, data_dir, TOPIC)
    return rows.groupBy("product_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.count(F.lit(1)).alias("messages"))


def topic_publish_json(spark: SparkSession, data_dir: str, topic: str = "sales_enriched") -> DataFrame:
    """Publish the exported sales rows as keyed JSON to a new topic and read it back."""
    rows = sales_etl_exactly_once(spark, data_dir).select(*ENRICHED_COLUMNS)
    log = scratch_path(spark, "sales-enriched-log")
    write_topic(rows, log, topic, "order_id", ENRICHED_COLUMNS)
    schema = TOPIC_SCHEMAS[TOPIC].replace("timestamp bigint", "timestamp bigint, total_price double")
    msgs = read_topic(spark, log, topic)
    decoded = decode_json(msgs.withColumn("key", payload_text("msg_key")), schema, keep=["key"])
    return decoded.select("key", *ENRICHED_COLUMNS)


def audit_batches(messages: DataFrame, ranges: DataFrame, landed: DataFrame) -> DataFrame:
    """What each batch should have landed against what its folder holds.

    ``ranges`` has the offsets that each batch took from each partition, ``landed`` a row for each row in
    a batch's folder with the place of its message. A row is missing, repeated (beyond the first of its
    message) or stray (of a message that the batch did not take).
    """
    place = ["batch_id", "partition_id", "offset_id"]
    owned = join_ranges(messages.select("partition_id", "offset_id"), ranges.select("batch_id", "partition_id", "first_offset", "last_offset"),
                        ["partition_id"], "offset_id", "first_offset", "last_offset").select(*place, F.lit(1).alias("owned"))
    rows = landed.groupBy(*place).agg(F.count(F.lit(1)).alias("rows"))
    count = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).alias(name)
    mine, n = F.col("owned").isNotNull(), F.coalesce("rows", F.lit(0))
    counts = owned.join(rows, place, "full").groupBy("batch_id").agg(
        count(F.col("owned"), "expected_rows"), count(n, "landed_rows"), count(F.when(mine & (n == 0), 1), "missing_rows"),
        count(F.when(mine & (n > 1), n - 1), "repeated_rows"), count(F.when(~mine, n), "stray_rows"))
    batches = ranges.groupBy("batch_id").agg(F.bool_and("committed").alias("committed"))
    names = [c for c in counts.columns if c != "batch_id"]
    return batches.join(counts, "batch_id", "full").select("batch_id", "committed", *(F.coalesce(c, F.lit(0)).alias(c) for c in names))


def sales_csv_batch_audit(spark: SparkSession, data_dir: str, stream: str = "sales_etl") -> DataFrame:
    """Whether the CSV export landed every message exactly once, batch by batch."""
    ranges = read_table(spark, data_dir, STREAM_OFFSETS).where((F.col("stream_name") == stream) & (F.col("topic") == TOPIC))
    return audit_batches(read_topic(spark, log_path(data_dir), TOPIC), ranges, read_table(spark, data_dir, SALES_LANDING))


# Reference SQL (DuckDB) of the batch audit.
SALES_CSV_BATCH_AUDIT_SQL = """
WITH ranges AS (SELECT * FROM stream_offsets WHERE stream_name = 'sales_etl' AND topic = 'sales_events'),
owned AS (SELECT r.batch_id, m.partition_id, m.offset_id FROM topic_messages AS m JOIN ranges AS r
  ON m.partition_id = r.partition_id AND m.offset_id BETWEEN r.first_offset AND r.last_offset WHERE m.topic = 'sales_events'),
landed AS (SELECT batch_id, partition_id, offset_id, count(*) AS n FROM sales_landing GROUP BY ALL),
ids AS (SELECT batch_id FROM ranges UNION SELECT batch_id FROM sales_landing),
kept AS (SELECT batch_id, count(*) AS expected, count(*) FILTER (WHERE n IS NULL) AS missing, coalesce(sum(n - 1), 0) AS repeated
  FROM owned LEFT JOIN landed USING (batch_id, partition_id, offset_id) GROUP BY ALL),
stray AS (SELECT batch_id, sum(n) AS n FROM landed ANTI JOIN owned USING (batch_id, partition_id, offset_id) GROUP BY ALL)
SELECT batch_id, (SELECT bool_and(committed) FROM ranges AS r WHERE r.batch_id = ids.batch_id) AS committed,
  coalesce(expected, 0) AS expected_rows, (SELECT count(*) FROM sales_landing AS l WHERE l.batch_id = ids.batch_id) AS landed_rows,
  coalesce(missing, 0) AS missing_rows, coalesce(repeated, 0) AS repeated_rows, coalesce(stray.n, 0) AS stray_rows
FROM ids LEFT JOIN kept USING (batch_id) LEFT JOIN stray USING (batch_id)
"""

# Reference SQL (DuckDB) of the exported sales rows.
SALES_ETL_EXACTLY_ONCE_SQL = f"""
SELECT order_id, product_id, quantity, unit_price, "timestamp",
       make_timestamp("timestamp" * 1000000) AS event_time, quantity * unit_price AS total_price
FROM {decoded_topic("sales_events")}
"""

# Reference SQL (DuckDB) of the republished rows as read back.
TOPIC_PUBLISH_JSON_SQL = f"""
SELECT order_id AS "key", order_id, product_id, quantity, unit_price, "timestamp",
       quantity * unit_price AS total_price
FROM {decoded_topic("sales_events")}
"""

# Reference SQL (DuckDB) of the revenue per product.
SALES_REVENUE_BY_PRODUCT_SQL = f"""
SELECT product_id, sum(quantity * unit_price) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(*) AS messages
FROM {decoded_topic("sales_events")}
GROUP BY ALL
"""
