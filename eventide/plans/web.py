"""Web log jobs: slow-response monitor, per-minute status figures, top client addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import from_epoch_fractional, utc_date_of_seconds
from eventide.operators.filters import above
from eventide.operators.topk import top_n_per_group
from eventide.operators.windows import windowed
from eventide.plans.common import drain_append, topic_rows
from eventide.plans.reference import decoded_topic

TOPIC = "web_logs"


def slow_responses(web_logs: DataFrame, threshold_ms: int = 1000) -> DataFrame:
    """Requests slower than the threshold, with their event time to the microsecond."""
    timed = web_logs.withColumn("event_timestamp", from_epoch_fractional("timestamp"))
    return above(timed, "response_time_ms", threshold_ms)


def slow_response_monitor(spark: SparkSession, data_dir: str, threshold_ms: int = 1000) -> DataFrame:
    """Stream the web log topic and land each slow request once (append mode)."""
    stream = slow_responses(topic_rows(spark, data_dir, TOPIC, stream=True), threshold_ms)
    return drain_append(spark, stream, "slow-responses")


def web_status_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, mean response time and slow requests per minute and status code."""
    rows = topic_rows(spark, data_dir, TOPIC).withColumn(
        "event_time", from_epoch_fractional("timestamp")).where(F.col("event_time").isNotNull())
    return windowed(rows, "event_time", "1 minute", keys=["status_code"], aggs=[
        F.count(F.lit(1)).alias("requests"),
        F.avg("response_time_ms").alias("avg_response_ms"),
        F.count_if(F.col("response_time_ms") > 1000).alias("slow_requests")])


def web_top_ips_daily(spark: SparkSession, data_dir: str, n: int = 10,
                      buckets: int = 64) -> DataFrame:
    """The ``n`` addresses with the most requests per UTC day.

    Requests are counted per day and address first (partial aggregation
    before the shuffle). The ranking then runs in two rounds: the best ``n``
    within each of ``buckets`` hash buckets of addresses, then the best ``n``
    of those candidates per day, so no task ever ranks all addresses of a day.
    """
    rows = topic_rows(spark, data_dir, TOPIC).where(
        F.col("ip").isNotNull() & F.col("timestamp").isNotNull())
    counts = rows.groupBy(utc_date_of_seconds("timestamp").alias("day"), "ip") \
        .agg(F.count(F.lit(1)).alias("requests"))
    order = [F.col("requests").desc(), F.col("ip").asc()]
    bucketed = counts.withColumn("_bucket", F.pmod(F.xxhash64("ip"), F.lit(buckets)))
    candidates = top_n_per_group(bucketed, ["day", "_bucket"], order, n, "_r").drop("_bucket", "_r")
    ranked = top_n_per_group(candidates, ["day"], order, n, "rank")
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "ip", "requests")


_WEB_MICROS = f"""(SELECT *, CAST(round("timestamp" * 1000000) AS BIGINT) AS _us
FROM {decoded_topic("web_logs")})"""

# Reference SQL (DuckDB) of the slow requests.
SLOW_RESPONSE_MONITOR_SQL = f"""
SELECT ip, user_agent, path, method, status_code, response_time_ms, "timestamp",
       make_timestamp(_us) AS event_timestamp
FROM {_WEB_MICROS}
WHERE response_time_ms > 1000
"""

# Reference SQL (DuckDB) of the per-minute status figures.
WEB_STATUS_PER_MINUTE_SQL = f"""
SELECT make_timestamp(CAST(floor(_us / 60000000) AS BIGINT) * 60000000) AS window_start,
       make_timestamp(CAST(floor(_us / 60000000) AS BIGINT) * 60000000 + 60000000) AS window_end,
       status_code, count(*) AS requests, avg(response_time_ms) AS avg_response_ms,
       count(*) FILTER (WHERE response_time_ms > 1000) AS slow_requests
FROM {_WEB_MICROS}
WHERE _us IS NOT NULL
GROUP BY ALL
"""

# Reference SQL (DuckDB) of the daily top addresses.
WEB_TOP_IPS_DAILY_SQL = f"""
WITH counts AS (
  SELECT CAST(make_timestamp(CAST(floor("timestamp") AS BIGINT) * 1000000) AS DATE) AS day,
         ip, count(*) AS requests
  FROM {decoded_topic("web_logs")}
  WHERE ip IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, ip ASC) AS r FROM counts)
SELECT day, CAST(r AS INTEGER) AS rank, ip, requests FROM ranked WHERE r <= 10
"""
