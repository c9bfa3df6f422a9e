"""Helpers that the text operators share: written intermediate tables and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import scratch_path

#: Rows that Spark hands to a Python worker at a time. Both sides hold several copies of them.
HANDED_OVER = "3m"


def map_groups(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` by workers that give back the memory they no longer use while they wait for the next task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def map_texts(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` for rows with long texts, which travel in batches of few bytes instead of many rows.

    The limit is a setting of the session and stays in force there.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", HANDED_OVER)
    return map_groups(df, function, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read from there.

    Work done so far survives lost executors, and later steps plan with real sizes.
    """
    path = f"{scratch_path(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of sorted rows, many small groups at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        key = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys], 1)
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
        if last is not None and (key[0] != last).any():
            yield pa.Table.from_batches(held)
            held = []
        if len(cuts):
            yield pa.Table.from_batches([*held, batch.slice(0, cuts[-1])])
            held = []
            batch = batch.slice(cuts[-1])
        held.append(batch)
        last = key[-1]
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each group of sorted rows begins, and the number of rows."""
    key = np.stack([table[k].to_numpy() for k in keys], 1)
    return np.concatenate([[0], np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1, [len(key)]])


def forest(ids: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that connect what ``linked(i, others)`` connects: each member to the first of its component."""
    edges, left = [], np.arange(len(ids))
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            hit = linked(queue.pop(), left)
            queue.extend(left[hit])
            edges.extend((int(ids[x]), int(ids[root])) for x in left[hit])
            left = left[~hit]
    return edges


def components(edges: DataFrame) -> DataFrame:
    """Connected components of a graph: each linked ``id`` with the smallest id it reaches.

    ``edges`` has two integer columns ``a`` and ``b``. Alternates the large-star and
    small-star steps, each a grouped minimum and a join, until nothing changes; the
    rounds grow with the logarithm of the longest path.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        stars = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = stars.groupBy("a").agg(F.min("b").alias("low"))
        stars = stars.join(low, "a")
        edges = stored(stars.select("a", "low").union(stars.select("b", "low")).toDF("a", "b")
                       .where("a != b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = now
