"""Row filters and predicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.joins import MAX_BROADCAST_BYTES, join_table


def above(df: DataFrame, column: str, threshold: float = 1000) -> DataFrame:
    """Rows whose value is strictly greater than the threshold; nulls drop out."""
    return df.where(F.col(column) > F.lit(threshold))


def matching(df: DataFrame, column: str, values: list | DataFrame,
             value_column: str = "entry", max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Rows whose value exactly equals an entry of a list (or of a one-column table). Null never matches."""
    if not isinstance(values, DataFrame):
        return df.where(F.col(column).isin(list(values)))
    entries = values.select(F.col(value_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return join_table(df, entries, column, "left_semi", max_broadcast_bytes).select(df.columns)


def flag_like(df: DataFrame, column: str, pattern: str = "%stairs%",
              flag: str = "flag") -> DataFrame:
    """Add a case-sensitive LIKE flag and keep the rows where it holds."""
    return df.withColumn(flag, F.col(column).like(pattern)).where(F.col(flag))


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop SQL nulls only; a value spelled 'null' stays."""
    return df.where(F.col(column).isNotNull())


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs, line breaks, vertical tabs and form feeds."""
    return F.regexp_replace(c, r"^[ \t\r\n\u000B\f]+|[ \t\r\n\u000B\f]+$", "")
