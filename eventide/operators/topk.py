"""Limits and top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def head(df: DataFrame, n: int = 5, order_by: list | None = None) -> DataFrame:
    """First ``n`` rows of a total order (a top-k: each task keeps only its best ``n``)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def tail(df: DataFrame, order_by: list, n: int = 5) -> DataFrame:
    """Last ``n`` rows of an order, newest first, as a DataFrame."""
    return df.orderBy(*[F.col(c).desc() if isinstance(c, str) else c for c in order_by]).limit(n)


def top_n_per_group(df: DataFrame, group: list[str], order: list, n: int,
                    rank_name: str = "rank") -> DataFrame:
    """The ``n`` best rows of each group, numbered from 1 in ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)
