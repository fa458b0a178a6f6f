"""Rounding and percentage expressions.

Reported shares and statistics are rounded to two decimals the way Python's
``round(x, 2)`` does it: from the exact binary value of the double, with ties
going to the even digit.  Spark's ``round`` and ``bround`` round the shortest
decimal text instead and disagree on values such as 2.675 (true value just
below the tie) or 0.125 (an exact tie).  ``format_number`` with a decimal
pattern formats through ``java.text.DecimalFormat``, which rounds the exact
binary value half-even, so casting its text back to double reproduces Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: Column | str) -> Column:
    """Round a double to two places, half-even on its exact binary value.

    NaN and infinities pass through unchanged; ``-0.0`` becomes ``0.0``.
    """
    x = _col(c).cast("double")
    text = F.call_function("format_number", x, F.lit("0.00"))
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(finite, text.cast("double") + F.lit(0.0)).otherwise(x)


def share(count: Column | str, total: Column | str) -> Column:
    """``round2(count / total * 100)``, or 0.0 when the total is zero."""
    n = _col(count).cast("double")
    d = _col(total).cast("double")
    return F.when(d > 0, round2(n / d * F.lit(100.0))).otherwise(F.lit(0.0))


def share_text(c: Column | str) -> Column:
    """Print a rounded share in its shortest form with at least one decimal.

    Shares lie in [0, 100] with two decimals, where Java's shortest
    round-trip text ("20.0", "33.33") matches Python's ``str(float)``.
    """
    return _col(c).cast("double").cast("string")
