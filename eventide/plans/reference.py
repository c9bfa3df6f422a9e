"""DuckDB renderings of the decoding rules, used to build reference SQL for tests.

The reference SQL of a job states what the job returns, independently of how
the job computes it. Tables are read as views named after the tables.
"""

from __future__ import annotations

from eventide.functions.payloads import TOPIC_SCHEMAS

_INT_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT')"


def _field_sql(name: str, spark_type: str) -> str:
    path = f"'$.\"{name}\"'"
    kind = f"json_type(_j, {path})"
    raw = f"json_extract_string(_j, {path})"
    if spark_type == "string":
        expr = f"CASE WHEN {kind} = 'VARCHAR' THEN {raw} END"
    elif spark_type in ("int", "bigint"):
        sql_type = "INTEGER" if spark_type == "int" else "BIGINT"
        expr = f"CASE WHEN {kind} IN {_INT_TYPES} THEN TRY_CAST({raw} AS {sql_type}) END"
    elif spark_type == "double":
        expr = (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
                f"THEN CAST({raw} AS DOUBLE) END")
    elif spark_type == "boolean":
        expr = f"CASE WHEN {kind} = 'BOOLEAN' THEN CAST({raw} AS BOOLEAN) END"
    else:
        raise ValueError(spark_type)
    return f"{expr} AS \"{name}\""


def decoded_topic(topic: str, keep: tuple[str, ...] = ()) -> str:
    """A subquery of one topic's messages with the JSON fields decoded."""
    pairs = [part.strip().split(" ") for part in TOPIC_SCHEMAS[topic].split(",")]
    fields = ", ".join(_field_sql(name, kind) for name, kind in pairs)
    carried = "".join(f"{c}, " for c in keep)
    return (
        f"(SELECT {carried}{fields} FROM ("
        f"SELECT *, CASE WHEN json_valid(_t) AND json_type(_t) = 'OBJECT' THEN _t::JSON END AS _j "
        f"FROM (SELECT *, try(decode(payload)) AS _t FROM topic_messages "
        f"WHERE topic = '{topic}')))")


def epoch_ts(seconds_sql: str) -> str:
    """UTC instant of epoch seconds."""
    return f"make_timestamp(CAST({seconds_sql} AS BIGINT) * 1000000)"


def bucket_start(seconds_sql: str, size_s: int) -> str:
    """Start of the epoch-aligned window of ``size_s`` seconds holding a time in seconds."""
    return f"make_timestamp(CAST(floor(({seconds_sql}) / {size_s}) * {size_s} AS BIGINT) * 1000000)"
