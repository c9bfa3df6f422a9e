"""Sizes of tables, and what follows from them. Only :func:`broadcast_bytes` runs a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

#: Tables that do not come from files have no known size; Spark then states one of exabytes.
UNKNOWN = 1 << 60
#: Memory that a row of a broadcast table takes besides its columns: its place in the hash table, its lengths and null bits.
ROW_BYTES = 56


def planned_bytes(df: DataFrame) -> int:
    """The optimiser's estimate of the size of ``df``; for a scan, from its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_bytes(df: DataFrame, limit: int) -> int:
    """Memory that ``df`` takes once it is sent to every task.

    Files can be many times smaller, so the rows and the lengths of their texts are counted,
    unless the files alone are beyond ``limit``.
    """
    planned = planned_bytes(df)
    if planned > limit:
        return planned
    texts = [F.coalesce(F.octet_length(F.col(f.name).cast("string")), F.lit(0)).cast("long")
             for f in df.schema.fields if not isinstance(f.dataType, NumericType)]
    rows, text_bytes = df.agg(F.count(F.lit(1)), F.sum(sum(texts, F.lit(0).cast("long")))).first()
    return rows * (ROW_BYTES + 8 * len(df.columns)) + (text_bytes or 0)


def task_count(df: DataFrame, task_bytes: int = 64 << 20) -> int:
    """Shuffle tasks for ``df``: as the session says, and more where the data ask for it."""
    size = planned_bytes(df)
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // task_bytes if size < UNKNOWN else 1)
