"""Rules at their edges, on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.payloads import classify_payloads, decode_json
from eventide.functions.times import from_epoch_fractional, from_epoch_seconds
from eventide.operators.aggregates import count_by
from eventide.plans.retail import customer_spend, parse_rows
from eventide.plans.sensors import count_first_seen
from eventide.sinks.writers import read_written_csv, write_csv
from eventide.sources.files import stream_table_file
from eventide.streaming import runtime


def test_json_is_read_strictly(spark):
    texts = ['{"s": 5}', "{'s': 'a'}", '{"s": "a"} rest', '{"s": "a"}, {"s": "b"}', '{"s": "a\nb"}', '{"s": "ok", "n": 1}', '"s"', "", None]
    df = spark.createDataFrame([("t", x.encode() if x is not None else None) for x in texts], "topic string, payload binary")
    assert [r.s for r in decode_json(df, "s string, n int").collect()] == [None] * 5 + ["ok"] + [None] * 3
    status = [r.status for r in classify_payloads(df, {"t": "s string"}).collect()]
    assert status == ["mismatch"] + ["malformed"] * 4 + ["ok", "malformed", "malformed", "null"]


def test_times_out_of_range_are_null(spark):
    df = spark.createDataFrame([(1777900000, 1777900000.25), (1777900000000000, float("nan")), (None, 1e300)], "s long, f double")
    rows = df.select(from_epoch_seconds("s").alias("s"), from_epoch_fractional("f").alias("f")).collect()
    assert rows[0].s is not None and rows[0].f is not None
    assert all(r.s is None and r.f is None for r in rows[1:])


def test_csv_returns_text_unchanged(spark, tmp_path):
    rows = [(i, x) for i, x in enumerate([" a ", "b\nc", "b\r\nc", 'say "x", y', '"', "", None, "\\", "\\\"", ",", "é\t"])]
    write_csv(spark.createDataFrame(rows, "i int, s string"), str(tmp_path / "csv"), 0)
    assert sorted(map(tuple, read_written_csv(spark, str(tmp_path / "csv"), "i int, s string").collect())) == rows


def test_repeat_of_the_first_reading_keeps_its_user(spark):
    second = 1_000_000_000
    rows = [(0, 0, 100 * second, "a"), (1, 1000, 200 * second, "b"), (2, 2000, 100 * second, "a")]
    counts = count_first_seen(spark.createDataFrame(rows, "seq_index long, arrival_time long, creation_time long, user_code string")).where("event_time is null")
    assert {r.user_code: r["count"] for r in counts.collect()} == {"a": 1, "b": 1}


def retail(spark, rows):
    names = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"]
    return parse_rows(spark.createDataFrame([("1", "s", "d", q, "1/2/2026 3:04", p, "c", "x") for q, p in rows], ", ".join(f"{n} string" for n in names)))


def test_prices_add_up_exactly(spark):
    rows = retail(spark, [("1000000", "0.0000004"), ("1", "2."), ("1", ".5"), ("2", "")])
    assert customer_spend(rows).first().total_purchase_amount == 2.9


def test_a_quantity_has_digits_only(spark):
    assert [r.quantity for r in retail(spark, [("5\n", "1"), ("5", "1")]).collect()] == [None, 5]


def test_view_follows_the_stream(spark, tmp_path):
    table = str(tmp_path / "in.parquet")
    spark.createDataFrame([("sit",)], "gt string").write.parquet(table)
    counts = count_by(stream_table_file(spark, table), ["gt"])
    query = runtime.start_published(counts, "labels_now", ["gt"], str(tmp_path / "log"), str(tmp_path / "ckpt"), available_now=False)
    try:
        query.processAllAvailable()
        read = lambda: {r.gt: r["count"] for r in spark.sql("SELECT * FROM labels_now").collect()}
        assert read() == {"sit": 1}
        spark.createDataFrame([("sit",), ("walk",)], "gt string").coalesce(1).write.mode("append").parquet(table)
        query.processAllAvailable()
        assert read() == {"sit": 2, "walk": 1}
    finally:
        query.stop()
