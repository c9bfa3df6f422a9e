"""Security log jobs: blocklist alerts, failed-login bursts, the blocklist itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import from_epoch_seconds
from eventide.operators.filters import matching
from eventide.operators.windows import windowed
from eventide.plans.common import drain_append, topic_rows
from eventide.sources.files import clean_entries
from eventide.tables import BLOCKED_IPS, read_table
from eventide.plans.reference import bucket_start, decoded_topic

TOPIC = "security_logs"


def blocklist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocklist lines stripped of surrounding white space; blank lines dropped."""
    return clean_entries(read_table(spark, data_dir, BLOCKED_IPS), "line", "entry")


def blocked(security_logs: DataFrame, entries: DataFrame) -> DataFrame:
    """Messages whose exact source address is a blocklist entry, with an event time."""
    hits = matching(security_logs, "source_ip", entries, "entry")
    return hits.withColumn("timestamp", from_epoch_seconds("event_timestamp"))


def blocklist_security_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the security topic against the (bounded, broadcast) blocklist."""
    stream = blocked(topic_rows(spark, data_dir, TOPIC, stream=True),
                     blocklist_entries(spark, data_dir))
    return drain_append(spark, stream, "blocklist-alerts")


def security_failed_login_bursts(spark: SparkSession, data_dir: str, threshold: int = 5,
                                 size: str = "1 minute") -> DataFrame:
    """Addresses with more than ``threshold`` failed logins in one window."""
    rows = topic_rows(spark, data_dir, TOPIC).where(
        (F.col("event_type") == "login_failed") & F.col("event_timestamp").isNotNull())
    rows = rows.withColumn("event_time", from_epoch_seconds("event_timestamp"))
    counts = windowed(rows, "event_time", size, keys=["source_ip"], aggs=[
        F.count(F.lit(1)).alias("failures"), F.count_distinct("user").alias("users")])
    return counts.where(F.col("failures") > F.lit(threshold))


# Reference SQL (DuckDB) of the cleaned blocklist.
BLOCKLIST_ENTRIES_SQL = r"""
SELECT entry FROM (
  SELECT regexp_replace(line, '^[ \t\r\n\v\f]+|[ \t\r\n\v\f]+$', '', 'g') AS entry
  FROM blocked_ips)
WHERE entry IS NOT NULL AND entry <> ''
"""

# Reference SQL (DuckDB) of the blocklist alerts.
BLOCKLIST_SECURITY_ALERTS_SQL = f"""
SELECT source_ip, event_type, "user", event_timestamp,
       make_timestamp(event_timestamp * 1000000) AS "timestamp"
FROM {decoded_topic("security_logs")}
WHERE source_ip IN (SELECT entry FROM ({BLOCKLIST_ENTRIES_SQL}))
"""

# Reference SQL (DuckDB) of the failed-login bursts.
SECURITY_FAILED_LOGIN_BURSTS_SQL = f"""
SELECT {bucket_start('event_timestamp', 60)} AS window_start,
       {bucket_start('event_timestamp', 60)} + INTERVAL 1 MINUTE AS window_end,
       source_ip, count(*) AS failures, count(DISTINCT "user") AS users
FROM {decoded_topic("security_logs")}
WHERE event_type = 'login_failed' AND event_timestamp IS NOT NULL
GROUP BY ALL
HAVING count(*) > 5
"""
