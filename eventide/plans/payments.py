"""Payment jobs: velocity alerts and daily totals per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import from_epoch_seconds, utc_date_of_seconds
from eventide.operators.windows import velocity_alerts
from eventide.plans.common import drain_table, topic_rows
from eventide.plans.reference import bucket_start, decoded_topic

TOPIC = "payments"


def alerts(payments: DataFrame, size: str = "30 seconds", threshold: int = 5) -> DataFrame:
    """Users with more than ``threshold`` payments in one tumbling window.

    No watermark: a late payment still counts in its window, so the state
    keeps every window (as the alert's definition needs).
    """
    timed = payments.withColumn("event_time", from_epoch_seconds("timestamp"))
    return velocity_alerts(timed, "user_id", "event_time", "transaction_id", size=size,
                           threshold=threshold)


def payment_velocity_alerts(spark: SparkSession, data_dir: str, size: str = "30 seconds",
                            threshold: int = 5) -> DataFrame:
    """Stream the payment topic and keep the final alert row of each window and user."""
    stream = alerts(topic_rows(spark, data_dir, TOPIC, stream=True), size, threshold)
    return drain_table(spark, stream, "payment-alerts", ["window_start", "window_end", "user_id"])


def payment_user_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment count and amount per user and UTC day; payments without a time are left out."""
    rows = topic_rows(spark, data_dir, TOPIC).where(F.col("timestamp").isNotNull())
    return (rows.groupBy("user_id", utc_date_of_seconds("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total_amount")))


# Reference SQL (DuckDB) of the alert rows.
PAYMENT_VELOCITY_ALERTS_SQL = f"""
SELECT {bucket_start('"timestamp"', 30)} AS window_start,
       {bucket_start('"timestamp"', 30)} + INTERVAL 30 SECOND AS window_end,
       user_id, count(transaction_id) AS transaction_count
FROM {decoded_topic("payments")}
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
HAVING count(transaction_id) > 5
"""

# Reference SQL (DuckDB) of the daily totals.
PAYMENT_USER_DAILY_TOTALS_SQL = f"""
SELECT user_id, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day,
       count(*) AS payments, sum(amount) AS total_amount
FROM {decoded_topic("payments")}
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""
