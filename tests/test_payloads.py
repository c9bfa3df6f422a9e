"""Decoding and classification rules on hand-written payloads (made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.payloads import classify_payloads, decode_json, encode_json
from eventide.functions.times import (from_epoch_fractional, from_epoch_nanos, from_epoch_seconds,
                                      utc_date_of_seconds)

SCHEMA = "name string, n int, big bigint, x double, flag boolean"
ROWS = [
    (b'{"name": "a", "n": 1, "big": 5, "x": 2, "flag": true}', "ok"),
    (b'{"name": "b", "n": 1.5, "big": 5, "x": 2.5, "flag": false}', "mismatch"),
    (b'{"name": "c", "n": "7", "big": 5, "x": 1.0, "flag": true}', "mismatch"),
    (b'{"NAME": "d", "n": 2, "big": 5, "x": 1.0, "flag": true}', "mismatch"),
    (b'{"name": "e", "n": 2, "big": 5, "x": 1.0, "flag": true, "extra": [1]}', "ok"),
    (b'{"name": null, "n": 2, "big": 5, "x": 1.0, "flag": true}', "mismatch"),
    (b'{"name": "f", "n": 3000000000, "big": 5, "x": 1.0, "flag": true}', "mismatch"),
    (b'{"name": "g", "n": 2, "big": 5, "x": 1.0, "fl', "malformed"),
    (b'', "malformed"),
    (b'[1, 2]', "malformed"),
    (b'{"name": "h"} {"name": "i"}', "malformed"),
    (b'\xff\xfe{\x00}\x00', "not_utf8"),
    (None, "null"),
]


def test_decode_rules(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(ROWS)], "i int, payload binary")
    got = {r.i: r for r in decode_json(df, SCHEMA, keep=["i"]).collect()}
    assert (got[0].name, got[0].n, got[0].big, got[0].x, got[0].flag) == ("a", 1, 5, 2.0, True)
    assert got[1].n is None and got[1].x == 2.5 and got[1].flag is False
    assert got[2].n is None and got[2].name == "c"
    assert got[3].name is None and got[3].n == 2
    assert got[4].name == "e"
    assert got[6].n is None and got[6].name == "f"
    for i in (7, 8, 9, 11, 12):
        assert all(getattr(got[i], c) is None for c in ("name", "n", "big", "x", "flag")), i


def test_classify_statuses(spark):
    df = spark.createDataFrame([("t", i, p) for i, (p, _) in enumerate(ROWS)],
                               "topic string, offset_id int, payload binary")
    got = {r.offset_id: r.status for r in classify_payloads(df, {"t": SCHEMA}).collect()}
    assert got == {i: s for i, (_, s) in enumerate(ROWS)}


def test_encode_json_writes_nulls(spark):
    df = spark.createDataFrame([("a\"b", None, 1.5)], "s string, n int, x double")
    assert df.select(encode_json(["s", "n", "x"]).alias("j")).first().j == '{"s":"a\\"b","n":null,"x":1.5}'


def test_event_times(spark):
    df = spark.createDataFrame([(1778162062, 1778162062.120805, -1_500, 1778162062_123456_789)],
                               "s bigint, f double, neg bigint, ns bigint")
    r = df.select(F.unix_seconds(from_epoch_seconds("s")).alias("a"),
                  F.unix_micros(from_epoch_fractional("f")).alias("b"),
                  F.unix_micros(from_epoch_nanos("neg")).alias("c"),
                  F.unix_micros(from_epoch_nanos("ns")).alias("d"),
                  utc_date_of_seconds("f").alias("e")).first()
    assert r.a == 1778162062
    assert r.b == 1778162062_120805
    assert r.c == -2 and r.d == 1778162062_123456
    assert r.e == dt.date(2026, 5, 7)
