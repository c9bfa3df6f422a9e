"""Grouped aggregates. Spark splits each into a partial step before the shuffle
and a final step after it, so a hot key costs one row per task at the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str] | None = None, name: str = "count") -> DataFrame:
    """Row count per key (null is a group); with no keys, one row with the total."""
    if not keys:
        return df.agg(F.count(F.lit(1)).alias(name))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))



def average_by(df: DataFrame, keys: list[str], value: str, name: str = "avg") -> DataFrame:
    """Mean of the non-null values per key; null when a key has none."""
    return df.groupBy(*keys).agg(F.avg(F.col(value)).alias(name))



def latest_by_key(df: DataFrame, keys: list[str], columns: list[str], order: list[str],
                  ignore_nulls: bool = True) -> DataFrame:
    """Per key, each column's value from the latest row in ``order``.

    With ``ignore_nulls`` a column takes its latest *non-null* value, so one
    output row may combine several input rows; a column never set is null.
    """
    position = F.struct(*[F.col(c) for c in order])
    aggs = []
    for c in columns:
        ordering = F.when(F.col(c).isNotNull(), position) if ignore_nulls else position
        aggs.append(F.max_by(F.col(c), ordering).alias(c))
    return df.groupBy(*keys).agg(*aggs)


def split_tokens(column: str, sep: str = " ") -> Column:
    """Split text at every occurrence of a literal separator; empty tokens are kept."""
    import re
    return F.split(F.col(column), re.escape(sep), -1)


def word_count(df: DataFrame, column: str, sep: str = " ") -> DataFrame:
    """Occurrences of each token, case-sensitive; the empty token counts too."""
    words = df.where(F.col(column).isNotNull()).select(
        F.explode(split_tokens(column, sep)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def pair_counts(members: DataFrame, group: str, item: str) -> DataFrame:
    """How many groups hold both items of a pair: ``a`` < ``b`` and ``together``; for distinct rows of group and item.

    Pairs are counted in the task that joins them, before any of them is shuffled. A group with very
    many items is split by adaptive execution.
    """
    one, other = (members.select(group, F.col(item).alias(name)) for name in ("a", "b"))
    return one.join(other, group).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
