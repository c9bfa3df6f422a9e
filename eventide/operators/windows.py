"""Event-time windows: tumbling and sliding counts and aggregates, alerts, deduplication.

Windows are half-open ``[start, end)`` and aligned to the epoch; empty windows
give no row. Results carry ``window_start`` and ``window_end`` as columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.columns import flatten_window


def windowed(df: DataFrame, time: str, size: str, slide: str | None = None,
             keys: list[str] | None = None, aggs: list[Column] | None = None,
             watermark: str | None = None) -> DataFrame:
    """Aggregate per time window (and keys). Default aggregate: ``count``.

    Rows with a null time belong to no window. With ``watermark``, a stream
    drops rows whose window has closed and frees the state of closed windows.
    """
    if watermark and df.isStreaming:
        df = df.withWatermark(time, watermark)
    win = F.window(F.col(time), size, slide) if slide else F.window(F.col(time), size)
    grouped = df.groupBy(win.alias("window"), *(keys or []))
    out = grouped.agg(*(aggs or [F.count(F.lit(1)).alias("count")]))
    return flatten_window(out)


def velocity_alerts(df: DataFrame, key: str, time: str, id_column: str,
                    size: str = "30 seconds", threshold: int = 5,
                    watermark: str | None = None,
                    name: str = "transaction_count") -> DataFrame:
    """Keys with more than ``threshold`` non-null ids within one tumbling window."""
    counts = windowed(df, time, size, keys=[key], aggs=[F.count(F.col(id_column)).alias(name)],
                      watermark=watermark)
    return counts.where(F.col(name) > F.lit(threshold))



def latest_windows(df: DataFrame, n: int = 5, order: str = "window_start") -> DataFrame:
    """The ``n`` rows with the latest windows, newest first."""
    return df.orderBy(F.col(order).desc()).limit(n)


def sessions(df: DataFrame, key: str, time: str, value: str, gap: int) -> DataFrame:
    """Runs of a key's rows with at most ``gap`` between neighbours, times being whole numbers.

    Returns the key, ``first``, ``last``, ``rows`` and ``values``, the number of distinct non-null values.
    Rows are first counted per key and time, so that a busy key is one row for each unit of time at most.
    """
    moments = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time).agg(
        F.count(F.lit(1)).alias("_rows"), F.collect_set(value).alias("_values"))
    in_turn = Window.partitionBy(key).orderBy(time)
    since = F.col(time) - F.lag(time).over(in_turn)
    begun = moments.withColumn("_begins", F.when(since.isNull() | (since > gap), F.col(time))) \
        .withColumn("first", F.last("_begins", ignorenulls=True).over(in_turn))
    each = begun.select(key, time, "first", "_rows", F.posexplode_outer("_values").alias("_place", "_value"))
    once = F.when(F.coalesce("_place", F.lit(0)) == 0, F.col("_rows"))
    return each.groupBy(key, "first").agg(F.max(time).alias("last"), F.sum(once).alias("rows"), F.count_distinct("_value").alias("values"))
