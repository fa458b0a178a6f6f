"""One notion of a missing value.

A cell is missing when it is null or, in a floating column, NaN.  Spark keeps
the two apart, so operators either test both (:func:`is_missing`) or turn NaN
into null once at entry (:func:`nan_to_null_column`).  Infinities are values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True when the cell is null, or NaN in a floating column."""
    c = F.col(name)
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null_column(name: str, dtype: T.DataType) -> Column:
    """The column with NaN replaced by null; other values unchanged."""
    c = F.col(name)
    if is_floating(dtype):
        return F.when(~F.isnan(c), c)
    return c
