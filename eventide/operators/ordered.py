"""Rules that depend on everything seen before a row in a total order.

A per-row watermark ("the greatest event time among earlier rows, minus a
delay") is an exclusive running maximum over a global order. It is computed
as a distributed prefix scan rather than a single-partition window:

1. the rows are range-partitioned on the order into ``slices`` contiguous,
   balanced slices (equal order keys share a slice), and the sliced rows are
   written once with a reliable ``checkpoint()`` into the session's
   checkpoint folder, so every later step sees the same slice of each row
   (a re-evaluated partition id could differ once adaptive execution
   re-plans a branch) and a lost executor recomputes nothing before it;
2. each slice's maximum is taken (one row per slice), and the maximum of all
   *earlier* slices is carried to every slice through a broadcast of that
   small table, whose size is the number of slices;
3. inside a slice, a window over the slice gives the maximum of the earlier
   rows of the same slice.

No step holds more than one slice in a task, so a hot key or a hot hour of
the log is spread like any other range of the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.sizes import task_count
from eventide.session import checkpoint_root


def exclusive_running_max(df: DataFrame, value: str, order: list[str], out: str = "prior_max",
                          slices: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` over all rows strictly before each row in ``order``.

    Null when no earlier row has a value. Rows equal in every order column
    are ordered arbitrarily among themselves.
    """
    n = slices or task_count(df)
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order]) \
        .withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    per_slice = ranged.groupBy("_slice").agg(F.max(value).alias("_slice_max"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select("_slice", F.max("_slice_max").over(before).alias("_carry"))
    inside = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_local", F.max(value).over(inside))
    joined = scanned.join(F.broadcast(carried), "_slice", "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_slice", "_local", "_carry")
