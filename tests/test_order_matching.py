"""Order matching over many micro-batches; the orders and payments are made up for the test."""

import json
import random

import pytest

from eventide.plans.orders import run_match
from eventide.tables import TOPIC_MESSAGES_DDL

DAY = 86_400
START = 1_777_900_000


def messages():
    """Orders and payments of six days and of far-off years, in random log order."""
    rng = random.Random(2)
    orders = [("o" + str(i), START + rng.randrange(6 * DAY)) for i in range(120)]
    orders += [("late", 7_500_000_000), ("last", 253_402_300_799), ("early", -5_000_000_000), (None, START), ("timeless", None), ("o1", START)]
    payments = [(i, t + rng.choice([0, 5, 120, 121, -1, 4000])) for i, t in orders[:100] if t is not None]
    payments += [("late", 7_500_000_060), ("nobody", 8_000_000_000), ("nobody", START), (None, START), ("timeless", START), ("timeless", None)]
    rows = [("orders", {"order_id": i, "user_id": k, "total_amount": 1.5, "order_timestamp": t}) for k, (i, t) in enumerate(orders)]
    rows += [("payments_join", {"payment_id": f"p{k}", "order_id": i, "payment_method": "card", "payment_timestamp": t})
             for k, (i, t) in enumerate(payments)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("batch_bytes", [1, 1 << 30])
def test_no_row_is_lost_in_any_number_of_batches(spark, tmp_path, batch_bytes):
    rows = messages()
    log = [(topic, 0, k, None, bytearray(json.dumps(value).encode()), None) for k, (topic, value) in enumerate(rows)]
    spark.createDataFrame(log, TOPIC_MESSAGES_DDL).repartition(5).write.parquet(str(tmp_path / "topic_messages.parquet"))
    orders, payments = ([v for t, v in rows if t == topic] for topic in ("orders", "payments_join"))
    pairs = {(o["user_id"], p["payment_id"]) for o in orders for p in payments
             if o["order_id"] is not None and o["order_id"] == p["order_id"] and None not in (o["order_timestamp"], p["payment_timestamp"])
             and 0 <= p["payment_timestamp"] - o["order_timestamp"] <= 120}
    unpaid = {(o["user_id"], None) for o in orders} - {(u, None) for u, _ in pairs}
    orphans = {(None, p["payment_id"]) for p in payments} - {(None, p) for _, p in pairs}
    got = run_match(spark, str(tmp_path), "full", batch_bytes=batch_bytes).select("user_id", "payment_id").collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == pairs | unpaid | orphans
