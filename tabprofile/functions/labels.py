"""Type labels reported for columns.

Profiles name a column's type the way a pandas frame would, since that is what
users of the profile service read: integers are ``int64`` (``float64`` once a
value is missing), floating and decimal columns ``float64``, booleans ``bool``
(``object`` once a value is missing), dates and timestamps ``datetime64[ns]``
and everything else ``object``.  Only integer, floating and decimal columns get
numeric statistics; booleans do not.
"""

from __future__ import annotations

from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
DATETIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def is_numeric_type(dtype: T.DataType) -> bool:
    """Integer, floating and decimal types; booleans are not numeric."""
    return isinstance(dtype, T.NumericType)


def dtype_label(dtype: T.DataType, has_missing: bool) -> str:
    if isinstance(dtype, INTEGRAL_TYPES):
        return "float64" if has_missing else "int64"
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "float64"
    if isinstance(dtype, T.BooleanType):
        return "object" if has_missing else "bool"
    if isinstance(dtype, DATETIME_TYPES):
        return "datetime64[ns]"
    return "object"
