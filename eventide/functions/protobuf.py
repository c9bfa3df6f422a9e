"""Proto3 encoding and decoding of flat messages.

A message is described by ``(field_number, name, kind)`` triples, kinds being
``string``, ``int32``, ``int64`` and ``bool``. Encoding is one built-in Spark
expression (hex digits of each field, joined and unhexed), so it runs inside
the JVM. Decoding reads the fields of all messages of an Arrow batch side by side.

Proto3 writes a field only when it is set and not its default (empty string,
0, false); a message of defaults is zero bytes. Decoding turns an absent field
into its default; bytes that are not a complete valid encoding give null.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType)

# Functions of this module run in Python workers; ship them by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The employee record: field numbers 1 to 9 and their proto3 kinds.
EMPLOYEE_MESSAGE = [
    (1, "emp_id", "string"),
    (2, "employee_name", "string"),
    (3, "department", "string"),
    (4, "state", "string"),
    (5, "salary", "int32"),
    (6, "age", "int32"),
    (7, "bonus", "int32"),
    (8, "ts", "int64"),
    (9, "new", "bool"),
]

_SPARK_TYPES = {"string": StringType(), "int32": IntegerType(), "int64": LongType(),
                "bool": BooleanType()}
_WIRE_TYPES = {"string": 2, "int32": 0, "int64": 0, "bool": 0}


def message_schema(message) -> StructType:
    """Spark schema of a message description."""
    return StructType([StructField(name, _SPARK_TYPES[kind]) for _, name, kind in message])


def _hex_byte(value: Column) -> Column:
    return F.lpad(F.hex(value), 2, "0")


def varint_hex(value: Column) -> Column:
    """Hex digits of the base-128 varint of a 64-bit integer (negative: ten bytes)."""
    v = value.cast("bigint")
    n = F.when(v < 0, F.lit(10))
    for k in range(1, 9):
        n = n.when(v < F.lit(1 << (7 * k)), F.lit(k))
    n = n.otherwise(F.lit(9))
    groups = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: _hex_byte(
            F.call_function("shiftrightunsigned", v, i * 7).bitwiseAND(F.lit(127))
            .bitwiseOR(F.when(i < n - 1, F.lit(128)).otherwise(F.lit(0)))))
    return F.array_join(groups, "")


def _field_hex(number: int, kind: str, value: Column) -> Column:
    key = (number << 3) | _WIRE_TYPES[kind]
    tag = F.lit(format(key, "02X")) if key < 128 else varint_hex(F.lit(key))
    if kind == "string":
        payload = F.concat(tag, varint_hex(F.octet_length(value)), F.hex(F.encode(value, "UTF-8")))
        present = value.isNotNull() & (F.octet_length(value) > 0)
    elif kind == "bool":
        payload = F.concat(tag, F.lit("01"))
        present = F.coalesce(value, F.lit(False))
    else:
        payload = F.concat(tag, varint_hex(value))
        present = value.isNotNull() & (value != 0)
    return F.when(present, payload).otherwise(F.lit(""))


def encode(message, columns: dict[str, Column] | None = None) -> Column:
    """Proto3 bytes of the message's fields, taken from columns of the same names."""
    cols = columns or {}
    parts = [_field_hex(num, kind, cols.get(name, F.col(name))) for num, name, kind in message]
    return F.unhex(F.concat(*parts))


def _read_varints(data: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The varint at each place, the place after it, and whether it was whole."""
    value, shift = np.zeros(len(at), np.uint64), np.uint64(0)
    going, whole = np.ones(len(at), bool), np.zeros(len(at), bool)
    for _ in range(10):
        going &= at < end
        if not going.any():
            break
        byte = np.where(going, data[np.minimum(at, len(data) - 1)], 0)
        value |= (byte & 0x7F).astype(np.uint64) << shift
        at = at + going
        whole |= going & (byte < 0x80)
        going &= byte >= 0x80
        shift += np.uint64(7)
    return value, at, whole


def _slices(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    held = data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(held)])


def _as_text(values: pa.Array, ok: np.ndarray) -> pa.Array:
    """The values as text; those that are not UTF-8 become null and clear their row in ``ok``."""
    try:
        return values.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        texts = []
        for i, value in enumerate(values.to_pylist()):
            try:
                texts.append(value.decode())
            except UnicodeDecodeError:
                texts.append(None)
                ok[i] = False
        return pa.array(texts, pa.string())


def decode_all(payloads: pa.Array, message) -> pa.StructArray:
    """Decode a column of messages together, one field of every message at a time; null for null or invalid bytes.

    Of a field that a message repeats, the last value counts.
    """
    ok = payloads.is_valid().to_numpy(zero_copy_only=False).copy()
    payloads = pa.concat_arrays([payloads.cast(pa.large_binary()).fill_null(b"")])
    bounds = np.frombuffer(payloads.buffers()[1], np.int64)[payloads.offset:payloads.offset + len(payloads) + 1]
    data = np.frombuffer(payloads.buffers()[2] or b"\0", np.uint8)
    data = data if len(data) else np.zeros(1, np.uint8)
    at, end = bounds[:-1].copy(), bounds[1:]
    raw = {number: np.zeros(len(at), np.uint64) for number, _, _ in message}
    start = {number: np.zeros(len(at), np.int64) for number, _, kind in message if kind == "string"}
    while len(rows := np.flatnonzero(ok & (at < end))):
        key, place, whole = _read_varints(data, at[rows], end[rows])
        number, wire = key >> np.uint64(3), key & np.uint64(7)
        value, after, complete = _read_varints(data, place, end[rows])
        fixed = np.select([wire == 1, wire == 5], [8, 4], 0)
        sized = wire == 2
        fits = value <= (end[rows] - np.minimum(after, end[rows])).astype(np.uint64)
        length = np.where(sized & fits, value, 0).astype(np.int64)
        at[rows] = np.where(fixed > 0, place + fixed, after + length)
        ok[rows] = whole & (number > 0) & np.isin(wire, [0, 1, 2, 5]) & np.where(fixed > 0, True, complete) & (fits | ~sized) & (at[rows] <= end[rows])
        for known, _, kind in message:
            mine = (number == known) & (wire == _WIRE_TYPES[kind]) & ok[rows]
            raw[known][rows[mine]] = value[mine]
            if kind == "string":
                start[known][rows[mine]] = after[mine]
    columns = []
    for known, _, kind in message:
        if kind == "string":
            columns.append(_as_text(_slices(data, start[known], np.where(ok, raw[known], 0).astype(np.int64)), ok))
        elif kind == "bool":
            columns.append(pa.array(raw[known] != 0))
        else:
            columns.append(pa.array(raw[known].astype(np.uint32).view(np.int32) if kind == "int32" else raw[known].view(np.int64)))
    return pa.StructArray.from_arrays(columns, [name for _, name, _ in message], mask=pa.array(~ok))


def decoder(message):
    """A column function over Arrow batches: proto3 bytes to a struct of the message's fields."""
    def decode_batch(payloads: pa.Array) -> pa.Array:
        return decode_all(payloads, message)

    return F.arrow_udf(decode_batch, message_schema(message))
