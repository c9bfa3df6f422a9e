"""Proto3 encoding and decoding of whole columns against a decoder of single messages."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from eventide.functions import protobuf
from tests.sequential_protobuf import decode_one

EMP = protobuf.EMPLOYEE_MESSAGE
COLS = "emp_id string, employee_name string, department string, state string, salary int, " \
       "age int, bonus int, ts bigint, new boolean"


def test_known_bytes(spark):
    df = spark.createDataFrame([("E1", None, "", None, 150, 0, -1, 1, True)], COLS)
    got = bytes(df.select(protobuf.encode(EMP).alias("p")).first().p)
    expected = (b"\x0a\x02E1" + b"\x28\x96\x01" + b"\x38" + b"\xff" * 9 + b"\x01"
                + b"\x40\x01" + b"\x48\x01")
    assert got == expected


def test_all_defaults_is_empty(spark):
    df = spark.createDataFrame([("", None, None, "", 0, None, 0, 0, False)], COLS)
    assert bytes(df.select(protobuf.encode(EMP).alias("p")).first().p) == b""


def test_round_trip(spark):
    rows = [("E9", "Zoë", "sales", "CA", 2**31 - 1, -7, 0, -(2**40), False),
            (None, None, None, None, None, None, None, None, None),
            ("x" * 300, "n", "d", "s", -(2**31), 130, 5, 2**62, True)]
    df = spark.createDataFrame(rows, COLS)
    decode = protobuf.decoder(EMP)
    back = df.select(decode(protobuf.encode(EMP)).alias("m")).select("m.*").collect()
    defaults = {"string": "", "int32": 0, "int64": 0, "bool": False}
    for src, got in zip(rows, back):
        want = tuple(defaults[k] if v is None else v for v, (_, _, k) in zip(src, EMP))
        assert tuple(got) == want


def test_truncated_and_unknown_fields(spark):
    good = b"\x0a\x02E1\x28\x05"
    with_unknown = good + b"\x58\x07" + b"\x62\x01z"
    cases = [good[:-1], good[:3], with_unknown, None, b"\x0a\x02\xff\xfe"]
    got = [decode_one(c, EMP) for c in cases]
    assert got[0] is None and got[1] is None and got[3] is None and got[4] is None
    assert got[2]["emp_id"] == "E1" and got[2]["salary"] == 5
    df = spark.createDataFrame([(c,) for c in cases], "p binary")
    decoded = df.select(protobuf.decoder(EMP)(F.col("p")).alias("m")).select("m.emp_id").collect()
    assert [r.emp_id for r in decoded] == [None, None, "E1", None, None]


def test_damaged_messages_decode_alike():
    rng = random.Random(8)
    parts = [b"\x0a\x02E1", b"\x28\x05", b"\x48\x01", b"\x40" + b"\xff" * 9 + b"\x01", b"\x12\x03\xc3\xa9x", b"\x5d\1\2\3\4", b"\x61" + b"z" * 8, b"\x28\x80\x00"]
    messages = [b"".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(500)]
    messages += [m[:rng.randrange(len(m) + 1)] + bytes(rng.choices(range(256), k=rng.randrange(3))) for m in messages] + [None, b""]
    assert protobuf.decode_all(pa.array(messages, pa.binary()), EMP).to_pylist() == [decode_one(m, EMP) for m in messages]
