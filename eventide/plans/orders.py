"""Order and payment matching within a time bound, with unmatched rows on either side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import from_epoch_seconds
from eventide.operators.joins import interval_join, latest_before
from eventide.plans.common import topic_rows
from eventide.session import scratch_path
from eventide.sources.topics import LOG_ORDER
from eventide.streaming import runtime
from eventide.streaming.replay import BATCH_BYTES, nullable, replay
from eventide.plans.reference import decoded_topic

ORDER_COLUMNS = ["o_order_id", "user_id", "total_amount", "order_timestamp", "order_time"]
PAYMENT_COLUMNS = ["payment_id", "order_id", "payment_method", "payment_timestamp", "payment_time"]
# Time of the row that closes one side of a finite input: after every time a message can state.
LAST_TIME_S = 253_402_300_800 + 86_400
# Watermarks begin in 1970. Added to all times of the join, this keeps those since the year 1 above it.
SHIFT_S = 62_135_596_800
BOUND = "2 minutes"


def prepare_orders(orders: DataFrame) -> DataFrame:
    """Decoded orders with the order's id renamed and an event time."""
    return orders.select(F.col("order_id").alias("o_order_id"), "user_id", "total_amount",
                         "order_timestamp",
                         from_epoch_seconds("order_timestamp").alias("order_time"))


def prepare_payments(payments: DataFrame) -> DataFrame:
    """Decoded payments with an event time."""
    return payments.select("payment_id", "order_id", "payment_method", "payment_timestamp",
                           from_epoch_seconds("payment_timestamp").alias("payment_time"))


def match(orders: DataFrame, payments: DataFrame, how: str = "inner") -> DataFrame:
    """Pair orders and payments of equal order id with the payment 0 to 2 minutes
    after the order, both ends inclusive; ``how`` adds unmatched rows."""
    shifted = lambda rows, time, name: rows.withColumn(name, F.col(time) + F.make_dt_interval(secs=F.lit(SHIFT_S)))
    joined = interval_join(shifted(orders, "order_time", "_ordered"), shifted(payments, "payment_time", "_paid"),
                           "o_order_id", "order_id", "_ordered", "_paid", within=BOUND, how=how, watermark=BOUND)
    return joined.drop("_ordered", "_paid")


def _closed(rows: DataFrame, id_column: str, time: str, mark: str) -> DataFrame:
    """The rows and one more of the latest possible time; once it is read, all real rows are past their bound."""
    last = rows.sparkSession.range(1).select(F.lit("").alias(id_column), F.timestamp_seconds(F.lit(LAST_TIME_S)).alias(time), F.lit(True).alias(mark))
    return rows.withColumn(mark, F.lit(False)).unionByName(last, allowMissingColumns=True)


def run_match(spark: SparkSession, data_dir: str, how: str, sides: bool = False,
              batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream both topics through the time-bounded join and return every output row.

    Each topic is read once and replayed in the order of its event times, so neither the
    order of the stored files nor the number of micro-batches changes the result. Unmatched
    outer rows are emitted once the watermark passes their bound; a last row on either side
    makes it pass all of them. With ``sides``, the output also tells which sides
    are present (``has_order``, ``has_payment``).
    """
    orders = _closed(prepare_orders(topic_rows(spark, data_dir, "orders")), "o_order_id", "order_time", "last_order")
    payments = _closed(prepare_payments(topic_rows(spark, data_dir, "payments_join")), "order_id", "payment_time", "last_payment")
    out, ckpt = scratch_path(spark, f"match-{how}-out"), scratch_path(spark, f"match-{how}-ckpt")
    # A row with a null id or time can never match and would stay in the join's state for ever.
    o_ok = F.col("o_order_id").isNotNull() & F.col("order_time").isNotNull()
    p_ok = F.col("order_id").isNotNull() & F.col("payment_time").isNotNull()
    taken = replay({"orders": (orders, "order_time"), "payments": (payments, "payment_time")}, lambda streams: runtime.start_files(
        match(streams["orders"].where(o_ok), streams["payments"].where(p_ok), how), out, ckpt, available_now=False), batch_bytes)
    rows = spark.read.schema(nullable(orders.join(payments))).parquet(out)
    if how in ("left", "full"):
        rows = rows.unionByName(taken["orders"].where(~o_ok), allowMissingColumns=True)
    if how in ("right", "full"):
        rows = rows.unionByName(taken["payments"].where(~p_ok), allowMissingColumns=True)
    present = [F.col("last_order").isNotNull().alias("has_order"),
               F.col("last_payment").isNotNull().alias("has_payment")] if sides else []
    return rows.where(~F.coalesce("last_order", F.lit(False)) & ~F.coalesce("last_payment", F.lit(False))) \
        .select(*ORDER_COLUMNS, *PAYMENT_COLUMNS, *present)


def order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order paired with each payment made within two minutes after it."""
    return run_match(spark, data_dir, "inner")


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs plus orders that got no payment within the bound."""
    return run_match(spark, data_dir, "left")


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs plus payments that match no order within the bound."""
    return run_match(spark, data_dir, "right")


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order and payment labelled matched, unpaid or orphan, in one pass."""
    rows = run_match(spark, data_dir, "full", sides=True)
    status = (F.when(F.col("has_order") & F.col("has_payment"), F.lit("matched"))
              .when(F.col("has_order"), F.lit("unpaid"))
              .otherwise(F.lit("orphan")))
    return rows.withColumn("status", status).drop("has_order", "has_payment")


def matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matched pairs computed as a bounded join (for reports over the whole log)."""
    orders = prepare_orders(topic_rows(spark, data_dir, "orders"))
    payments = prepare_payments(topic_rows(spark, data_dir, "payments_join"))
    return match(orders, payments, "inner")


def payment_match_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of matched pairs, mean and largest delay in seconds, per payment method."""
    pairs = matched_pairs(spark, data_dir).withColumn(
        "delay", F.col("payment_timestamp") - F.col("order_timestamp"))
    return pairs.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("matches"), F.avg("delay").alias("avg_delay_s"),
        F.max("delay").alias("max_delay_s"))


def credited_orders(orders: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each order with the product that its user clicked last before it, or in the same second."""
    whole = clicks.where("user_id is not null and product_id is not null and timestamp is not null")
    return latest_before(orders, whole, "user_id", "order_timestamp", "timestamp", LOG_ORDER).select(
        "order_id", "user_id", "total_amount", "order_timestamp", "match.product_id", F.col("match.timestamp").alias("click_timestamp"))


def order_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit every order to the last product that its user clicked before ordering."""
    return credited_orders(topic_rows(spark, data_dir, "orders"), topic_rows(spark, data_dir, "clickstream", keep=LOG_ORDER))


# Reference SQL (DuckDB) of the orders and the clicks before them.
ORDER_CLICK_ATTRIBUTION_SQL = f"""
SELECT o.order_id, o.user_id, o.total_amount, o.order_timestamp, c.product_id, c."timestamp" AS click_timestamp
FROM {decoded_topic("orders")} AS o ASOF LEFT JOIN (
  SELECT * FROM {decoded_topic("clickstream", ("log_time", "partition_id", "offset_id"))}
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, "timestamp" ORDER BY log_time DESC, partition_id DESC, offset_id DESC) = 1) AS c
ON o.user_id = c.user_id AND o.order_timestamp >= c."timestamp"
"""

_ORDERS_SQL = f"""(SELECT order_id AS o_order_id, user_id, total_amount, order_timestamp,
  make_timestamp(order_timestamp * 1000000) AS order_time, 1 AS _o
  FROM {decoded_topic("orders")})"""
_PAYMENTS_SQL = f"""(SELECT payment_id, order_id, payment_method, payment_timestamp,
  make_timestamp(payment_timestamp * 1000000) AS payment_time, 1 AS _p
  FROM {decoded_topic("payments_join")})"""
_MATCH_ON = """o.o_order_id = p.order_id AND p.payment_time >= o.order_time
  AND p.payment_time <= o.order_time + INTERVAL 2 MINUTE"""
_MATCH_COLUMNS = """o.o_order_id, o.user_id, o.total_amount, o.order_timestamp, o.order_time,
  p.payment_id, p.order_id, p.payment_method, p.payment_timestamp, p.payment_time"""

# Reference SQL (DuckDB) of the matched pairs.
ORDER_PAYMENT_MATCH_SQL = f"""
SELECT {_MATCH_COLUMNS} FROM {_ORDERS_SQL} AS o JOIN {_PAYMENTS_SQL} AS p ON {_MATCH_ON}
"""

# Reference SQL (DuckDB) of the pairs plus unpaid orders.
UNPAID_ORDERS_SQL = f"""
SELECT {_MATCH_COLUMNS} FROM {_ORDERS_SQL} AS o LEFT JOIN {_PAYMENTS_SQL} AS p ON {_MATCH_ON}
"""

# Reference SQL (DuckDB) of the pairs plus orphan payments.
ORPHAN_PAYMENTS_SQL = f"""
SELECT {_MATCH_COLUMNS} FROM {_ORDERS_SQL} AS o RIGHT JOIN {_PAYMENTS_SQL} AS p ON {_MATCH_ON}
"""

# Reference SQL (DuckDB) of the labelled reconciliation.
ORDER_PAYMENT_RECONCILIATION_SQL = f"""
SELECT {_MATCH_COLUMNS},
  CASE WHEN o._o IS NOT NULL AND p._p IS NOT NULL THEN 'matched'
       WHEN o._o IS NOT NULL THEN 'unpaid' ELSE 'orphan' END AS status
FROM {_ORDERS_SQL} AS o FULL JOIN {_PAYMENTS_SQL} AS p ON {_MATCH_ON}
"""

# Reference SQL (DuckDB) of the delay per payment method.
PAYMENT_MATCH_LATENCY_SQL = f"""
SELECT payment_method, count(*) AS matches,
       avg(payment_timestamp - order_timestamp) AS avg_delay_s,
       max(payment_timestamp - order_timestamp) AS max_delay_s
FROM ({ORDER_PAYMENT_MATCH_SQL})
GROUP BY ALL
"""
