"""Exact quantiles by distributed rank selection.

Spark's exact ``percentile`` keeps every distinct value of a column in one
task's memory, which does not survive a column of billions of values.  Here the
value at a given rank is found by narrowing an interval instead:

1. A summary pass gives each column's count, finite range and infinity counts.
2. Each round scans the values once.  For every open interval it counts the
   values below it exactly and builds a histogram of the values inside it
   (equal-width bins on a log scale, so wide-ranged data splits evenly).  The
   histogram has at most ``bins`` rows per interval and is aggregated map-side,
   so the shuffle is tiny and a hot value collapses to one row per task.
3. A running sum over the few histogram rows locates the bin holding the rank;
   that bin becomes the next interval.
4. Once an interval holds few enough values, the last round groups the values
   themselves and reads the exact value at the rank.

Only per-interval picks (a handful of rows per column) reach the driver.  The
answer is exact: counts are exact in every round, and binning is monotone, so
the bin holding a rank also holds the value at that rank.

Weighted input (``weight`` column) stands for that many copies of a value,
which lets grouped or incremental state be profiled without expanding it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INF = float("inf")
NAN = float("nan")

# Largest number of values an interval may hold before it is read value by value.
EXACT_LIMIT = 20_000
# Histogram resolution of one narrowing round.
BINS = 4096


@dataclass(frozen=True)
class Bounds:
    """Per-column facts the selection starts from."""

    n: int
    neg_inf: int
    pos_inf: int
    finite_min: float | None
    finite_max: float | None


def _log_scale(v: Column) -> Column:
    return F.signum(v) * F.log1p(F.abs(v))


def _bucket(mode: Column, v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin index of ``v`` in ``[lo, hi]`` (as double), or ``v`` itself in exact mode."""
    t_lo, t_hi, t_v = _log_scale(lo), _log_scale(hi), _log_scale(v)
    log_x = F.when(t_hi > t_lo, (t_v - t_lo) / (t_hi - t_lo) * F.lit(float(bins))).otherwise(
        F.lit(0.0)
    )
    # Halving keeps the differences finite across the whole double range.
    half_span = hi / 2 - lo / 2
    lin_x = F.when(half_span > 0, (v / 2 - lo / 2) / half_span * F.lit(float(bins))).otherwise(
        F.lit(0.0)
    )
    x = F.when(mode == "log", log_x).otherwise(lin_x)
    idx = F.floor(F.least(F.greatest(x, F.lit(0.0)), F.lit(float(bins - 1)))).cast("double")
    return F.when(mode == "exact", v).otherwise(idx)


def order_statistics(
    values: DataFrame,
    ranks: dict[str, list[int]],
    bounds: dict[str, Bounds],
    weight: str | None = None,
    exact_limit: int = EXACT_LIMIT,
    bins: int = BINS,
) -> dict[tuple[str, int], float]:
    """Value at each zero-based rank of the sorted values of each column.

    ``values`` has columns ``name`` and ``value`` (double, no null or NaN) and
    optionally a long ``weight``.  Returns ``{(name, rank): value}``.
    """
    spark = values.sparkSession
    resolved: dict[tuple[str, int], float] = {}
    pending: list[tuple[str, int, float, float, str]] = []
    for name, rs in ranks.items():
        b = bounds[name]
        finite = b.n - b.neg_inf - b.pos_inf
        for r in sorted(set(rs)):
            if r < b.neg_inf:
                resolved[(name, r)] = -INF
            elif r >= b.n - b.pos_inf:
                resolved[(name, r)] = INF
            else:
                mode = "exact" if finite <= exact_limit else "log"
                pending.append((name, r, float(b.finite_min), float(b.finite_max), mode))

    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    base = values.select("name", "value", w.alias("_w"))
    while pending:
        intervals = sorted({(n, lo, hi, m) for n, _, lo, hi, m in pending})
        iid = {iv: i for i, iv in enumerate(intervals)}
        iv_df = spark.createDataFrame(
            [(i, n, lo, hi, m) for (n, lo, hi, m), i in iid.items()],
            "iid int, name string, lo double, hi double, mode string",
        )
        tg_df = spark.createDataFrame(
            [(iid[(n, lo, hi, m)], r) for n, r, lo, hi, m in pending],
            "iid int, rank bigint",
        )
        j = base.join(F.broadcast(iv_df), "name")
        v, lo, hi = F.col("value"), F.col("lo"), F.col("hi")
        below = v < lo
        inside = (v >= lo) & (v <= hi)
        hist = (
            j.where(below | inside)
            .groupBy(
                "iid",
                F.when(inside, _bucket(F.col("mode"), v, lo, hi, bins)).alias("bucket"),
            )
            .agg(
                F.sum("_w").alias("cnt"),
                F.count("*").alias("held"),
                F.min("value").alias("vmin"),
                F.max("value").alias("vmax"),
            )
        )
        run = Window.partitionBy("iid").orderBy(F.col("bucket").asc_nulls_first()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        picks = (
            hist.withColumn("cum_end", F.sum("cnt").over(run))
            .where(F.col("bucket").isNotNull())
            .join(F.broadcast(tg_df), "iid")
            .where((F.col("cum_end") - F.col("cnt") <= F.col("rank")) & (F.col("rank") < F.col("cum_end")))
            .select("iid", "rank", "held", "vmin", "vmax")
            .collect()
        )
        by_target = {(p["iid"], p["rank"]): p for p in picks}
        nxt = []
        for name, r, lo_v, hi_v, mode in pending:
            p = by_target.get((iid[(name, lo_v, hi_v, mode)], r))
            if p is None:
                raise RuntimeError(f"rank {r} of column {name!r} not located")
            if mode == "exact" or p["vmin"] == p["vmax"]:
                resolved[(name, r)] = p["vmin"]
            elif p["held"] <= exact_limit:  # rows, however much each of them weighs
                nxt.append((name, r, p["vmin"], p["vmax"], "exact"))
            elif (p["vmin"], p["vmax"]) != (lo_v, hi_v):
                nxt.append((name, r, p["vmin"], p["vmax"], "log"))
            else:
                # No progress on this scale: split linearly, then value by value.
                nxt.append((name, r, lo_v, hi_v, "linear" if mode == "log" else "exact"))
        pending = nxt
    return resolved


QUANTILE_PROBS = (0.25, 0.5, 0.75)


def interpolation_ranks(n: int, p: float) -> tuple[int, int, float]:
    """Ranks ``floor(h)``, ``ceil(h)`` and fraction ``t`` for ``h = (n - 1) * p``."""
    h = (n - 1) * p
    lo = math.floor(h)
    return lo, math.ceil(h), h - lo


def lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation in the form that is exact at both ends.

    ``a + (b - a) * t`` below ``t = 0.5`` and ``b - (b - a) * (1 - t)`` from
    there up, so the result rounds the same way as NumPy's quantiles.
    """
    d = b - a
    return F.when(t < 0.5, a + d * t).otherwise(b - d * (F.lit(1.0) - t))


def bounds_from_summary(rows) -> dict[str, Bounds]:
    return {
        r["name"]: Bounds(r["n"], r["neg_inf"], r["pos_inf"], r["finite_min"], r["finite_max"])
        for r in rows
    }


QUANTILE_INPUT_SCHEMA = (
    "name string, n bigint, q1_a double, q1_b double, q1_t double, "
    "q2_a double, q2_b double, q2_t double, q3_a double, q3_b double, q3_t double"
)


def quantile_inputs(values: DataFrame, bounds: dict[str, Bounds], names: list[str], weight=None) -> DataFrame:
    """Per column the neighbours ``a``, ``b`` and fraction ``t`` of each quartile.

    Columns without values get nulls.  The result is a small DataFrame with one
    row per column, from which quantiles are computed by Spark expressions.
    """
    ranks: dict[str, list[int]] = {}
    for name in names:
        n = bounds[name].n
        if n > 0:
            ranks[name] = [r for p in QUANTILE_PROBS for r in interpolation_ranks(n, p)[:2]]
    picked = order_statistics(values, ranks, bounds, weight=weight) if ranks else {}
    rows = []
    for name in names:
        n = bounds[name].n
        row = [name, n]
        for p in QUANTILE_PROBS:
            if n > 0:
                lo, hi, t = interpolation_ranks(n, p)
                row += [picked[(name, lo)], picked[(name, hi)], t]
            else:
                row += [None, None, None]
        rows.append(tuple(row))
    return values.sparkSession.createDataFrame(rows, QUANTILE_INPUT_SCHEMA)


def quartile_columns(q: DataFrame) -> DataFrame:
    """Unrounded ``first_quartile``, ``median`` and ``third_quartile`` per column.

    Quartiles interpolate between their neighbours; the median of an even
    count is the midpoint ``(a + b) / 2`` of the two middle values.
    """
    return q.select(
        "name",
        "n",
        lerp(F.col("q1_a"), F.col("q1_b"), F.col("q1_t")).alias("first_quartile"),
        F.when(F.col("q2_a") == F.col("q2_b"), F.col("q2_a"))
        .otherwise((F.col("q2_a") + F.col("q2_b")) / 2)
        .alias("median"),
        lerp(F.col("q3_a"), F.col("q3_b"), F.col("q3_t")).alias("third_quartile"),
    )


def tukey_fences(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """``lower_bound = q1 - k * IQR`` and ``upper_bound = q3 + k * IQR``, unrounded."""
    q1, q3 = F.col("first_quartile"), F.col("third_quartile")
    iqr = q3 - q1
    return quartiles.select(
        "name", (q1 - F.lit(k) * iqr).alias("lower_bound"), (q3 + F.lit(k) * iqr).alias("upper_bound")
    )


def is_outlier(v: Column, lower: Column, upper: Column) -> Column:
    """Strictly outside the fences; a NaN fence (from infinite quartiles) flags nothing."""
    return (~F.isnan(lower) & (v < lower)) | (~F.isnan(upper) & (v > upper))
