"""Evaluate expressions once per row before lambdas read them.

Catalyst merges adjacent projections.  When a column computed in one
projection is read inside a higher-order function's lambda in the next, the
merge copies the whole expression into the lambda, which then re-evaluates it
for every array element.  A one-element ``inline`` between the two is a
``Generate`` node that projections are not merged across, so the values are
computed once per row and lambdas read them as plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def staged(df: DataFrame, *cols: Column | str) -> DataFrame:
    """``df.select(*cols)`` with every value computed once per row.

    Columns given by name are passed on as they are, so Spark still knows how
    they are partitioned; they come first in the result.
    """
    kept = [c for c in cols if isinstance(c, str) and "." not in c]
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols if not (isinstance(c, str) and c in kept)]
    return df.select(*kept, F.inline(F.array(F.struct(*exprs)))) if exprs else df.select(*kept)
