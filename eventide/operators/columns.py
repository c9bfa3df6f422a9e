"""Projection helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F




def flatten_window(df: DataFrame, column: str = "window") -> DataFrame:
    """Replace a ``window`` struct by ``window_start`` and ``window_end`` in front."""
    others = [F.col(c) for c in df.columns if c != column]
    return df.select(F.col(column).getField("start").alias("window_start"),
                     F.col(column).getField("end").alias("window_end"), *others)
