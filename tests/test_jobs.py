"""Jobs without reference SQL: model accuracy, approximate counts, UDFs, Protobuf, plans."""

import json
import re

from pyspark.sql import functions as F

from eventide.operators.aggregates import word_count
from eventide.operators.joins import slices_of, star_join
from eventide.operators.sizes import broadcast_bytes, planned_bytes
from eventide.operators.udfs import text_length_rowwise, text_length_vectorised
from eventide.plans import employees, fraud, pages, star, web
from eventide.plans.common import topic_rows
from eventide.session import scratch_path


def test_fraud_model_fits_training_rows(spark, sf001):
    rows = fraud.fraud_model_train(spark, sf001).collect()
    assert len(rows) > 0
    right = sum(1 for r in rows if r.prediction == float(r.is_fraud))
    assert right / len(rows) >= 0.9
    assert all((r.probability > 0.5) == (r.prediction == 1.0) for r in rows)


def test_fraud_scoring_flags_large_transactions(spark, sf001):
    flagged = fraud.fraud_stream_scoring(spark, sf001).collect()
    assert all(r.amount > 500 for r in flagged)
    live = topic_rows(spark, sf001, "live_transactions")
    complete = live.where(F.col("amount").isNotNull() & F.col("hour_of_day").isNotNull()
                          & F.col("is_foreign_transaction").isNotNull())
    big = complete.where(F.col("amount") >= 1000).count()
    big_flagged = sum(1 for r in flagged if r.amount >= 1000)
    assert big_flagged >= 0.9 * big


def test_unique_visitors_within_bound(spark, sf001):
    approx = {(r.window_start, r.page_url): r.visitors
              for r in pages.page_unique_visitors_approx(spark, sf001).collect()}
    views = pages.timed_views(topic_rows(spark, sf001, "page_events"))
    exact = views.groupBy(F.window("event_time", "1 hour").start.alias("w"), "page_url") \
        .agg(F.count_distinct("user_id").alias("n")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        est = approx[(r.w, r.page_url)]
        assert est == r.n if r.n == 0 else abs(est - r.n) <= 0.05 * r.n


def test_word_count_tokens(spark):
    # Lines made up for the test: repeated, leading and trailing spaces, a tab, an empty line.
    lines = spark.createDataFrame([("a  b ",), ("",), (None,), ("A\tb a",), ("é a",)], "line string")
    got = {r.word: r.cnt for r in word_count(lines, "line").collect()}
    assert got == {"a": 3, "b": 1, "": 3, "A\tb": 1, "é": 1}


def test_udfs_agree_with_builtin_length(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    rows = lines.select(text_length_rowwise("line").alias("r"), text_length_vectorised("line").alias("v"),
                        F.length("line").alias("n")).collect()
    assert all(r.r == r.v == r.n for r in rows)


def test_protobuf_decode_matches_sequential_decoder(spark, sf001):
    from eventide.functions.protobuf import EMPLOYEE_MESSAGE
    from eventide.plans.common import log_path
    from eventide.sources.topics import read_topic
    from tests.sequential_protobuf import decode_one
    rows = [tuple(r) for r in employees.employee_protobuf_decode(spark, sf001).collect()]
    payloads = [r.payload for r in read_topic(spark, log_path(sf001), "employee_proto").collect()]
    names = [n for _, n, _ in EMPLOYEE_MESSAGE]
    want = []
    for p in payloads:
        d = decode_one(None if p is None else bytes(p), EMPLOYEE_MESSAGE)
        want.append(tuple(None if d is None else d[n] for n in names))
    assert sorted(rows, key=repr) == sorted(want, key=repr)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_star_join_does_not_shuffle_facts(spark, sf001):
    plan = _plan(star.star_join_broadcast(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    merge = _plan(star.star_join_merge(spark, sf001))
    assert "SortMergeJoin" in merge


def test_merged_star_join_shuffles_orders_and_not_lines_by_customer(spark, sf001):
    plan = _plan(star.star_join_merge(spark, sf001))
    assert re.search(r"hashpartitioning\(o_custkey.*?FileScan parquet \[(\w+)#", plan, re.S)[1] == "o_orderkey"
    assert "Broadcast" not in plan


def test_merged_star_join_keeps_repeats_and_columns_and_drops_null_keys(spark):
    lines = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, 8), (4, 7), (None, 7), (1, None)], "line_order int, line_part int")
    orders = spark.createDataFrame([(1, 10), (1, 11), (2, None), (3, 10), (4, 99), (None, 10)], "order int, buyer int")
    buyers = spark.createDataFrame([(10, "a"), (10, "b"), (11, None), (None, "c")], "id int, name string")
    parts = spark.createDataFrame([(7, 0.5), (None, 1.0)], "part int, price double")
    joined = star_join(lines, [(orders, "line_order", "order"), (buyers, "buyer", "id"), (parts, "line_part", "part")], "merge")
    assert joined.columns == [*lines.columns, *orders.columns, *buyers.columns, *parts.columns]
    of_order_1 = [(1, 7, 1, 10, 10, "a", 7, 0.5), (1, 7, 1, 10, 10, "b", 7, 0.5), (1, 7, 1, 11, 11, None, 7, 0.5)]
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(of_order_1 * 2, key=repr)


def test_dimension_beyond_the_bound_in_memory_goes_out_in_slices(spark):
    path = scratch_path(spark, "test-dimension") + "/dim"
    spark.range(0, 40000, 2).select("id", F.lit("x" * 100).alias("text")).coalesce(1).write.parquet(path)
    dim, fact = spark.read.parquet(path), spark.range(1000).select((F.col("id") * 3).alias("key")).union(spark.createDataFrame([(None,), (6,)], "key long"))
    assert planned_bytes(dim) < 1 << 20 < broadcast_bytes(dim, 1 << 30)
    want = sorted([*range(0, 3000, 6), 6])
    sliced = star_join(fact, [(dim, "key", "id")], "broadcast", max_broadcast_bytes=1 << 20)
    assert "Exchange" not in _plan(sliced) and all("joined-slices" in f for f in sliced.inputFiles())
    shuffled = star_join(fact, [(dim, "key", "id")], "broadcast", max_broadcast_bytes=1 << 20, max_sliced_bytes=1 << 20)
    assert "SortMergeJoin" in _plan(shuffled)
    for rows in (sliced, shuffled):
        assert sorted((r.key, r.text) for r in rows.collect()) == [(k, "x" * 100) for k in want]


def test_slices_of_even_rows_reach_the_scan_of_the_other_side_as_key_ranges(spark):
    path = scratch_path(spark, "test-lines") + "/lines"
    spark.createDataFrame([(k,) for k in [None, -7, 0, 3, 3, *range(900)]], "key long").write.parquet(path)
    priced = [(None, 1.0), (-7, 2.0), (5, 3.0), (5, 4.0), *((k, 0.5) for k in range(10, 20000, 3))]
    spark.createDataFrame(priced, "id long, price double").write.parquet(f"{path}-priced")
    lines, dim = spark.read.parquet(path), spark.read.parquet(f"{path}-priced")
    slices = slices_of(dim, "id", 4)
    sizes = [s.where("id is not null").count() for s in slices]
    assert sum(sizes) == dim.count() - 1 and max(sizes) < 1.1 * min(sizes)
    assert all(re.search(r"Than(OrEqual)?\(key,", _plan(lines.join(F.broadcast(s), F.col("key") == F.col("id")))) for s in slices)
    sliced = star_join(lines, [(dim, "key", "id")], "broadcast", max_broadcast_bytes=100_000)
    assert all("joined-slices" in f for f in sliced.inputFiles())
    whole = lines.join(dim, F.col("key") == F.col("id"))
    assert sorted(map(tuple, sliced.collect())) == sorted(map(tuple, whole.collect()))
    none = dim.where("id is null")
    assert sum(s.where("id is not null").count() for s in slices_of(none, "id", 3)) == 0


def test_topic_filter_reaches_scan(spark, sf001):
    df = web.web_status_per_minute(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,web_logs)]" in plan


def test_payload_sizes_are_those_of_the_records(spark, sf001):
    from eventide.functions.protobuf import EMPLOYEE_MESSAGE, encode
    rows = topic_rows(spark, sf001, "employee_data").withColumn("proto", encode(EMPLOYEE_MESSAGE)).collect()
    want = {}
    for r in rows:
        n = want.setdefault(r.department, [0, 0, 0])
        record = {c: r[c] for c in employees.FIELDS}
        n[0] += 1
        n[1] += len(json.dumps(record, separators=(",", ":"), ensure_ascii=False).encode())
        n[2] += len(r.proto)
    assert {r.department: [*r][1:] for r in employees.employee_payload_size_report(spark, sf001).collect()} == want
