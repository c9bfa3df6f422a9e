"""Reusing a result across several actions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist a DataFrame for the actions inside the block, then release it.

    Partitions that do not fit in memory spill to local disk with the default
    level; a lost executor's partitions are recomputed from the lineage.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
