"""Joins: star joins with a chosen strategy, enrichment, time-bounded joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, IntegralType, NumericType

from eventide.functions.times import deadline
from eventide.operators.sizes import broadcast_bytes
from eventide.session import scratch_path

#: Largest table sent to every task at once, by the memory that it takes there.
MAX_BROADCAST_BYTES = 128 << 20
#: Largest dimensions of a star join, all together, that are sent slice by slice rather than shuffled.
MAX_SLICED_BYTES = 2 << 30
#: Copies of a larger table, over which the rows of each key are dealt out.
SPREAD = 8


def join_table(rows: DataFrame, table: DataFrame, on: str, how: str = "inner",
               max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join rows (of a table or a stream) to a bounded table by a column of equal name.

    A table that is small in memory goes to every task. A larger one is shuffled in ``SPREAD``
    copies, each of which meets its part of a key's rows, so that a busy key is no single task's work.
    """
    if broadcast_bytes(table, max_broadcast_bytes) <= max_broadcast_bytes:
        return rows.join(F.broadcast(table), on, how)
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int")
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("_part", part).join(copies, [on, "_part"], how).drop("_part")


def slices_of(table: DataFrame, key: str, slices: int) -> list[DataFrame]:
    """Cut a table into slices that take about the same memory, each with all rows of its keys.

    Where all rows are of the same width and keys are whole numbers, a slice is a range of keys. A join
    hands that range to the scan of its other side, which drops other rows early and skips
    files and row groups without such keys. Other tables are cut by a hash of the key.
    """
    even = all(isinstance(f.dataType, (NumericType, DatetimeType)) for f in table.schema.fields)
    if not even or not isinstance(table.schema[key].dataType, IntegralType):
        return [table.where(F.pmod(F.xxhash64(key), F.lit(slices)) == i) for i in range(slices)]
    cuts = sorted({*(table.agg(F.percentile_approx(key, [i / slices for i in range(1, slices)], 100 * slices)).first()[0] or [])})
    above = [F.lit(True), *(F.col(key) > cut for cut in cuts)]
    up_to = [*(F.col(key) <= cut for cut in cuts), F.lit(True)]
    return [table.where(low & high) for low, high in zip(above, up_to)]


def join_in_slices(rows: DataFrame, table: DataFrame, key: str, table_key: str, slices: int) -> DataFrame:
    """Inner join that sends ``table`` to every task one slice after the other, and leaves ``rows`` unshuffled.

    Only one slice is in memory at a time. The rows are read once for each slice, and those that
    found a partner are written to the shared scratch folder.
    """
    out = scratch_path(rows.sparkSession, "joined-slices")
    for part in slices_of(table, table_key, slices):
        rows.join(F.broadcast(part), F.col(key) == F.col(table_key)).write.mode("append").parquet(out)
    return rows.sparkSession.read.parquet(out)


def with_attached(fact: DataFrame, dims: list[tuple[DataFrame, str, str]]) -> list[tuple[DataFrame, str, str]]:
    """Dimensions of a star join, each sort-merged with those right after it whose keys it brings in.

    For such a key the dimension that has it is shuffled, and not the fact.
    """
    out: list[tuple[DataFrame, str, str]] = []
    for dim, fact_key, dim_key in dims:
        if out and fact_key not in fact.columns and fact_key in out[-1][0].columns:
            home, home_fact_key, home_key = out[-1]
            out[-1] = (home.join(dim.hint("merge"), F.col(fact_key) == F.col(dim_key)), home_fact_key, home_key)
        else:
            out.append((dim, fact_key, dim_key))
    return out


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str, str]], strategy: str = "merge",
              max_broadcast_bytes: int = MAX_BROADCAST_BYTES, max_sliced_bytes: int = MAX_SLICED_BYTES) -> DataFrame:
    """Inner-join a fact table to dimensions in order.

    ``dims`` holds ``(dimension, fact_key, dim_key)``; ``fact_key`` may be a
    column brought in by an earlier dimension. ``strategy`` is ``"merge"``
    (shuffle both sides and sort-merge, see :func:`with_attached`) or ``"broadcast"`` (send each
    dimension to every task, leaving the fact unshuffled). A dimension
    beyond ``max_broadcast_bytes`` of memory is sent in slices. Only when all
    dimensions together exceed ``max_sliced_bytes`` are the large ones shuffled,
    since they pass through the driver and the fact is read again for each slice.
    """
    if strategy == "merge":
        dims = with_attached(fact, dims)
    sizes = [broadcast_bytes(dim, max_sliced_bytes) if strategy == "broadcast" else 0 for dim, _, _ in dims]
    out = fact
    for (dim, fact_key, dim_key), size in zip(dims, sizes):
        if strategy == "broadcast" and max_broadcast_bytes < size and sum(sizes) <= max_sliced_bytes:
            out = join_in_slices(out, dim, fact_key, dim_key, -(-size // max_broadcast_bytes))
            continue
        if strategy == "broadcast":
            side = F.broadcast(dim) if size <= max_broadcast_bytes else dim.hint("merge")
        elif strategy == "merge":
            side = dim.hint("merge")
        else:
            side = dim
        out = out.join(side, F.col(fact_key) == F.col(dim_key), "inner")
    return out


def enrich(events: DataFrame, table: DataFrame, on: str, how: str = "inner",
           max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Add attributes of a bounded table to events (a stream or a table).

    Events without a partner drop out of an inner join.
    """
    return join_table(events, table, on, how, max_broadcast_bytes)


def interval_condition(left_key: Column, right_key: Column, left_time: Column,
                       right_time: Column, within: str) -> Column:
    """Equal keys and ``left_time <= right_time <= left_time + within``."""
    return ((left_key == right_key) & (right_time >= left_time)
            & (right_time <= deadline(left_time, within)))


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str, within: str = "2 minutes",
                  how: str = "inner", watermark: str | None = "2 minutes") -> DataFrame:
    """Join rows of equal key whose right time falls within a bound after the left time.

    On streams, both sides carry a watermark so the state of old rows is
    dropped; outer rows without partners are emitted once the watermark has
    passed their bound.
    """
    if watermark and left.isStreaming:
        left = left.withWatermark(left_time, watermark)
    if watermark and right.isStreaming:
        right = right.withWatermark(right_time, watermark)
    cond = interval_condition(left[left_key], right[right_key], left[left_time],
                              right[right_time], within)
    return left.join(right, cond, how)


def stream_join(left: DataFrame, right: DataFrame, on: str | list[str],
                how: str = "inner") -> DataFrame:
    """Equi-join with no time bound: every matching pair is returned."""
    return left.join(right, on=on, how=how)


def latest_before(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  order: list[str], slice_width: int = 3600) -> DataFrame:
    """Add ``match`` to each left row: the last right row of equal key whose time is not after the left row's.

    Times are numbers; of right rows with equal times, the last in ``order`` counts. ``match`` is
    a struct of the right row's columns, null when there is none. Every left row comes back once.

    A key's rows are cut into slices of ``slice_width``, so that a busy key spreads over many tasks. A
    slice looks into its own right rows first and else takes the last one of the slices before it;
    for that, each slice passes on one row.
    """
    row = F.struct(*right.columns)
    here = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    rows = left.where(here).select(F.col(key).alias("_key"), F.col(left_time).alias("_time"), F.lit(1).alias("_kind"), F.struct(*left.columns).alias("_left"))
    rows = rows.unionByName(right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).alias("_time"), F.lit(0).alias("_kind"), row.alias("_right"), F.struct(*order).alias("_order")),
        allowMissingColumns=True).withColumn("_slice", F.floor(F.col("_time") / slice_width))
    in_slice = Window.partitionBy("_key", "_slice").orderBy("_time", "_kind", "_order")
    slices = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max_by("_right", F.when(F.col("_kind") == 0, F.struct("_time", "_order")))
    passed_on = rows.groupBy("_key", "_slice").agg(last.alias("_last")).select(
        "_key", "_slice", F.last("_last", ignorenulls=True).over(slices).alias("_earlier"))
    found = rows.withColumn("_own", F.last("_right", ignorenulls=True).over(in_slice)).where("_kind = 1") \
        .join(passed_on, ["_key", "_slice"]).select("_left.*", F.coalesce("_own", "_earlier").alias("match"))
    return found.unionByName(left.where(~here), allowMissingColumns=True)


def join_ranges(points: DataFrame, ranges: DataFrame, keys: list[str], point: str, first: str, last: str) -> DataFrame:
    """Each point with every range of equal keys that holds it, both ends included.

    The number line is cut into pieces as wide as a range is on average. A range is copied to the
    pieces that it touches, so points and ranges meet by equality of piece and keys.
    """
    width = ranges.agg(F.ceil(F.avg(F.col(last) - F.col(first) + 1))).first()[0]
    piece = lambda c: F.floor(F.col(c) / F.lit(max(1, int(width or 1))))
    ranges = ranges.where(F.col(first) <= F.col(last)).withColumn("_piece", F.explode(F.sequence(piece(first), piece(last))))
    return points.withColumn("_piece", piece(point)).join(ranges, [*keys, "_piece"]) \
        .where(F.col(point).between(F.col(first), F.col(last))).drop("_piece")
