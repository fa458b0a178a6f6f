"""First rows of a table as JSON records.

Tables have no inherent order, so the caller names the ordering columns.
``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: every task keeps
its own top ``n`` rows and only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREVIEW_ROWS = 5


def json_safe(f: T.StructField) -> Column:
    """Missing and infinite floats become JSON null; everything else as is."""
    c = F.col(f.name)
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c).alias(f.name)
    return c.alias(f.name)


def record_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The row as a JSON object, keys in column order, nulls kept."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    return F.to_json(F.struct(*[json_safe(f) for f in fields]), {"ignoreNullFields": "false"})


def preview(df: DataFrame, order_by: list[str | Column], n: int = PREVIEW_ROWS) -> DataFrame:
    """``position`` 1..n and ``record`` JSON for the first ``n`` rows in ``order_by`` order."""
    top = df.orderBy(*order_by).limit(n)
    ordered = Window.orderBy(*order_by)
    return top.select(
        F.row_number().over(ordered).cast("int").alias("position"),
        record_json(df).alias("record"),
    )
