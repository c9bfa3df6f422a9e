"""User-defined functions: one row at a time, and vectorised over Arrow batches.

Built-in expressions are always preferred; these exist for logic that has no
built-in form. Both return null for null input.
"""

from __future__ import annotations

from collections.abc import Callable

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

# Functions of this module run in Python workers; ship them by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scalar_udf(fn: Callable, return_type: DataType):
    """A row-at-a-time Python function as a column function; null in gives null out."""
    def guarded(value):
        return None if value is None else fn(value)
    return F.udf(guarded, return_type)


def vector_udf(fn: Callable[[pd.Series], pd.Series], return_type: DataType):
    """A Series-to-Series function applied to whole Arrow batches."""
    return F.pandas_udf(fn, return_type)


def _text_length(values: pd.Series) -> pd.Series:
    return values.str.len().astype("Int32")


# Length of a text in Unicode code points, as the two kinds of UDF.
text_length_rowwise = scalar_udf(len, IntegerType())
text_length_vectorised = vector_udf(_text_length, IntegerType())
