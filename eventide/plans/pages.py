"""Page view jobs: per-minute views with and without late-data handling, unique visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.times import from_epoch_seconds
from eventide.operators.ordered import exclusive_running_max
from eventide.operators.windows import windowed
from eventide.plans.common import topic_rows
from eventide.plans.reference import bucket_start, decoded_topic
from eventide.session import scratch_path
from eventide.sources.topics import LOG_ORDER
from eventide.streaming import runtime
from eventide.streaming.replay import BATCH_BYTES, replay

TOPIC = "page_events"


def timed_views(page_events: DataFrame) -> DataFrame:
    """Page events with an event time; events without one are left out."""
    return page_events.withColumn("event_time", from_epoch_seconds("event_timestamp")) \
        .where(F.col("event_time").isNotNull())


def views_per_window(views: DataFrame, size: str = "1 minute",
                     watermark: str | None = None) -> DataFrame:
    """View count per window and page. With a watermark on a stream, views for
    closed windows are dropped and their state freed (emit in update mode)."""
    return windowed(views, "event_time", size, keys=["page_url"],
                    aggs=[F.count(F.lit(1)).alias("view_count")], watermark=watermark)


def page_views_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per page and minute over every event, late ones included."""
    return views_per_window(timed_views(topic_rows(spark, data_dir, TOPIC)))


def count_on_time(views: DataFrame, before: DataFrame | None, delay_s: int = 60) -> DataFrame:
    """View counts per minute and page after one more micro-batch, without views that came too late.

    In log order, the watermark at a message is the greatest event time of all earlier
    messages minus ``delay_s``; a message is late when the end of its minute is at or
    before that watermark. ``before`` is the result of the batch before, from which the
    greatest event time (``latest``) and the counts of minutes still open go on. A row without
    a minute keeps ``latest`` when no minute is open. ``changed`` tells new counts from those carried on.
    """
    latest = before.agg(F.max("latest")).first()[0] if before is not None else None
    delay = F.expr(f"INTERVAL {delay_s} SECONDS")
    scanned = exclusive_running_max(views, "event_time", LOG_ORDER, "prior_max") \
        .withColumn("prior_max", F.greatest("prior_max", F.lit(latest).cast("timestamp")))
    window_end = F.timestamp_seconds((F.floor(F.unix_seconds("event_time") / 60) + 1) * 60)
    on_time = scanned.where(F.col("prior_max").isNull() | (window_end > F.col("prior_max") - delay))
    counts = views_per_window(on_time).withColumn("changed", F.lit(True))
    if before is not None:
        still_open = before.where(F.col("window_end") > F.col("latest") - delay).withColumn("changed", F.lit(False))
        keys = ["window_start", "window_end", "page_url"]
        counts = counts.unionByName(still_open.drop("latest")).groupBy(*keys).agg(
            F.sum("view_count").alias("view_count"), F.max("changed").alias("changed"))
    now = scanned.agg(F.greatest(F.max("event_time"), F.lit(latest).cast("timestamp")).alias("latest"))
    return counts.unionByName(now, allowMissingColumns=True).withColumn("latest", F.lit(now.first()[0]).cast("timestamp"))


def start_on_time_views(page_events: DataFrame, path: str, checkpoint: str, every: str | None = "10 seconds") -> StreamingQuery:
    """Count a live stream of decoded page events (with their log position) into a changelog, minute by minute."""
    return runtime.start_carrying(timed_views(page_events), count_on_time, path, checkpoint, every=every, available_now=False)


def page_views_late_data(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Views per page and minute, ignoring views that arrive after their window closed
    under a one-minute watermark, message by message in log order.

    The topic is replayed in log order; each micro-batch adds its changed counts to a changelog."""
    out, ckpt = scratch_path(spark, "on-time-views"), scratch_path(spark, "on-time-views-ckpt")
    events = topic_rows(spark, data_dir, TOPIC, keep=LOG_ORDER)
    replay({"views": (events, "log_time")}, lambda streams: start_on_time_views(streams["views"], out, ckpt, every=None), batch_bytes)
    counts = runtime.snapshot(runtime.read_changelog(spark, out), ["window_start", "window_end", "page_url"])
    return counts.where("window_start is not null").select("window_start", "window_end", "page_url", "view_count")


def page_unique_visitors_approx(spark: SparkSession, data_dir: str,
                                sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct visitors per page and hour, by sketches merged across tasks.

    A sketch has ``2 ** sketch_bits`` buckets; 14 keep the typical error under 1%, and
    small groups exact."""
    views = timed_views(topic_rows(spark, data_dir, TOPIC))
    return windowed(views, "event_time", "1 hour", keys=["page_url"], aggs=[
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(sketch_bits))).alias("visitors")])


# Reference SQL (DuckDB) of the views per minute, late ones included.
PAGE_VIEWS_PER_MINUTE_SQL = f"""
SELECT {bucket_start('event_timestamp', 60)} AS window_start,
       {bucket_start('event_timestamp', 60)} + INTERVAL 1 MINUTE AS window_end,
       page_url, count(*) AS view_count
FROM {decoded_topic("page_events")}
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
"""

# Reference SQL (DuckDB) of the views per minute under the per-message watermark.
PAGE_VIEWS_LATE_DATA_SQL = f"""
WITH scanned AS (
  SELECT *, max(event_timestamp) OVER (
      ORDER BY log_time, partition_id, offset_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM {decoded_topic("page_events", ("log_time", "partition_id", "offset_id"))})
SELECT {bucket_start('event_timestamp', 60)} AS window_start,
       {bucket_start('event_timestamp', 60)} + INTERVAL 1 MINUTE AS window_end,
       page_url, count(*) AS view_count
FROM scanned
WHERE event_timestamp IS NOT NULL
  AND (prior_max IS NULL OR (floor(event_timestamp / 60) + 1) * 60 > prior_max - 60)
GROUP BY ALL
"""
