"""Sessions, attribution, rules and audits at their edges, on small rows made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from eventide.operators.joins import join_ranges, latest_before
from eventide.operators.windows import sessions
from eventide.plans import clicks, fraud, retail, sales


def test_a_pause_of_exactly_the_gap_keeps_the_session(spark):
    rows = [(1, 0, "a"), (1, 1800, "b"), (1, 1800, "b"), (1, 3601, None), (2, 5, None), (None, 5, "x"), (2, None, "x")]
    got = sessions(spark.createDataFrame(rows, "user long, at long, product string"), "user", "at", "product", 1800)
    assert sorted(map(tuple, got.collect())) == [(1, 0, 1800, 3, 2), (1, 3601, 3601, 1, 0), (2, 5, 5, 1, 0)]


def test_last_row_before_equals_a_search_of_all(spark):
    rng = random.Random(4)
    left = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *range(0, 40000, 7)])) for i in range(300)]
    right = [(i, rng.choice([1, 1, 1, 2, None]), rng.choice([None, *range(0, 40000, 13)]), rng.randrange(3)) for i in range(200)]
    got = latest_before(spark.createDataFrame(left, "i int, k int, t int"), spark.createDataFrame(right, "j int, k int, u int, o int"),
                        "k", "t", "u", ["o", "j"]).select("i", "match.j").collect()
    want = {}
    for i, k, t in left:
        fit = [(u, o, j) for j, c, u, o in right if None not in (k, t, u) and c == k and u <= t]
        want[i] = max(fit)[2] if fit else None
    assert len(got) == len(left) and {r.i: r.j for r in got} == want


def test_points_meet_every_range_that_holds_them(spark):
    rng = random.Random(6)
    ranges = [(i, i % 2, a, a + rng.choice([-1, 0, 3, 500])) for i, a in enumerate(rng.choices(range(1000), k=80))]
    points = [(i % 2, rng.randrange(-5, 1500)) for i in range(400)]
    got = join_ranges(spark.createDataFrame(points, "p int, x long"), spark.createDataFrame(ranges, "r int, p int, lo long, hi long"), ["p"], "x", "lo", "hi")
    want = sorted((p, x, r) for p, x in points for r, q, lo, hi in ranges if p == q and lo <= x <= hi)
    assert sorted((r.p, r.x, r.r) for r in got.collect()) == want
    none = spark.createDataFrame([], "r int, p int, lo long, hi long")
    assert join_ranges(spark.createDataFrame(points, "p int, x long"), none, ["p"], "x", "lo", "hi").count() == 0


def test_no_user_gets_what_they_clicked(spark, sf001):
    made = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (2, "c"), (3, "b"), (3, "c"), (None, "d"), (4, None)], "user_id long, product_id string")
    assert sorted(map(tuple, clicks.recommendations(made).collect())) == [(1, 1, "c", 2), (2, 1, "b", 2), (3, 1, "a", 2)]


def test_scores_are_summed_where_the_clicks_of_a_user_are(spark, monkeypatch):
    rng = random.Random(8)
    made = spark.createDataFrame([(rng.randrange(40), f"p{rng.randrange(15)}") for _ in range(150)], "user_id long, product_id string")
    sent = clicks.recommendations(made, task_rows=100)
    assert sent._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    monkeypatch.setattr(clicks, "MAX_BROADCAST_BYTES", 0)
    shuffled = clicks.recommendations(made)
    assert sorted(map(tuple, sent.collect())) == sorted(map(tuple, shuffled.collect()))


def test_product_ids_are_looked_up_by_number_and_equal_scores_keep_the_order_of_the_ids(spark):
    # Made up for the test: ids that sort by code point only, an empty one and repeated clicks.
    ids = ["b", "B", "", "10", "9", "é", "a b", "ab", "Z"]
    made = [(1, "x"), (1, "x"), (2, "x"), *((2, p) for p in ids), (None, "x"), (1, None), (3, "alone")]
    found = clicks.recommendations(spark.createDataFrame(made, "user_id long, product_id string"), n=7)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"HashAggregate\(keys=\[user_id#\d+L, other#\d+L\]", plan)
    assert sorted(map(tuple, found.collect())) == [(1, i, p, 1) for i, p in enumerate(sorted(ids)[:7], 1)]
    assert clicks.recommendations(spark.createDataFrame([], "user_id long, product_id string")).count() == 0


def test_rules_hold_in_both_directions_and_at_the_exact_share(spark, sf001):
    rules = {(r.antecedent, r.consequent): r for r in retail.retail_basket_rules(spark, sf001).collect()}
    assert rules and all((rules[b, a].baskets, rules[b, a].support, rules[b, a].lift) == (r.baskets, r.support, r.lift) for (a, b), r in rules.items())
    rows = [(str(i), p) for i in range(700) for p in (("a", "b") if i < 7 else ("c", "d") if i < 13 else ("e",))] + [("C1", "a"), (None, "a")]
    exact = retail.basket_rules(spark.createDataFrame(rows, "invoice_no string, stock_code string"), 0.01)
    assert sorted((r.antecedent, r.consequent, r.baskets) for r in exact.collect()) == [("a", "b", 7), ("b", "a", 7)]


def test_landed_rows_add_up(spark, sf001):
    rows = sales.sales_csv_batch_audit(spark, sf001).collect()
    assert all(r.landed_rows == r.expected_rows - r.missing_rows + r.repeated_rows + r.stray_rows for r in rows)
    assert all(sum(r[c] for r in rows) > 0 for c in ("missing_rows", "repeated_rows", "stray_rows"))


def test_threshold_counts_add_up(spark, sf001):
    rows = fraud.fraud_threshold_report(spark, sf001).orderBy("threshold_percent").collect()
    labels = dict(fraud.training_rows(spark, sf001).groupBy("is_fraud").agg(F.count("*")).collect())
    assert [r.threshold_percent for r in rows] == list(range(10, 100, 10))
    for r in rows:
        assert (r.true_positives + r.false_negatives, r.false_positives + r.true_negatives) == (labels[1], labels[0])
        assert r.recall == r.true_positives / labels[1]
        assert r.precision == (r.true_positives / (r.true_positives + r.false_positives) if r.true_positives + r.false_positives else None)
    assert all(a.true_positives >= b.true_positives and a.false_positives >= b.false_positives for a, b in zip(rows, rows[1:]))
    assert rows[4].true_positives + rows[4].true_negatives >= 0.9 * sum(labels.values())
