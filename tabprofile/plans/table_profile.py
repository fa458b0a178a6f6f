"""Profile of one table of any size.

``TableProfiler`` computes, for a DataFrame, everything a profile reports:
shape, per-column types, missing and distinct values, exact numeric statistics
with interquartile outliers, duplicate rows, a preview and the quality report.

Plan, in which only the distinct counts scan more often for a wider table:

1. one aggregation gives the row count, every column's missing count and every
   numeric column's count, range, mean, spread and infinity counts (collected:
   a handful of numbers per column);
2. distinct counts, each of which reads its own column only;
3. rank selection for the exact quartiles (see ``operators.quantiles``);
4. one aggregation counting values outside the broadcast per-column fences;
5. one grouping of whole rows for duplicates (the only full shuffle).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprofile.functions.labels import dtype_label, is_numeric_type
from tabprofile.functions.missing import is_missing
from tabprofile.functions.rounding import round2, share
from tabprofile.operators import columns as colops
from tabprofile.operators import duplicates as dupops
from tabprofile.operators import numeric as numops
from tabprofile.operators import quality as qops
from tabprofile.operators import quantiles as qtl
from tabprofile.operators.preview import PREVIEW_ROWS, record_json
from tabprofile.operators.preview import preview as preview_op

COLUMN_PROFILE_SCHEMA = (
    "position int, name string, data_type string, missing_count bigint, "
    "missing_percentage double, unique_count bigint, minimum double, maximum double, "
    "mean double, median double, standard_deviation double, first_quartile double, "
    "third_quartile double, outlier_count bigint, outlier_percentage double"
)


class TableProfiler:
    """Lazily computed profile pieces of one DataFrame; summaries are shared."""

    def __init__(self, df: DataFrame, weight: str | None = None):
        """Profile ``df``; with ``weight``, each row stands for that many copies.

        Weighted input is how grouped rows (distinct rows with their counts,
        e.g. the state of an incremental profile) are profiled exactly
        without expanding them.
        """
        self.weight = weight
        self.w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
        self.data = df.drop(weight) if weight else df
        self.df = df
        self.spark = df.sparkSession
        self.fields = self.data.schema.fields
        self.numeric_names = [f.name for f in numops.numeric_fields(self.data)]

    # -- step 1: one pass of per-column counts and moments -------------------
    @cached_property
    def summary(self):
        per_col = F.array(
            *[
                F.struct(
                    F.lit(pos).alias("position"),
                    F.lit(f.name).alias("name"),
                    F.coalesce(F.sum(F.when(is_missing(f.name, f.dataType), self.w)), F.lit(0))
                    .cast("bigint").alias("missing_count"),
                )
                for pos, f in enumerate(self.fields)
            ]
        )
        numeric = [numops.summary_struct(f, self.w if self.weight else None) for f in numops.numeric_fields(self.data)]
        row = self.df.agg(
            F.coalesce(F.sum(self.w), F.lit(0)).cast("bigint").alias("rows"),
            per_col.alias("columns"),
            F.array(*numeric).alias("numeric") if numeric else F.lit(None).alias("numeric"),
        ).collect()[0]
        numeric_rows = {r["name"]: r.asDict() for r in (row["numeric"] or [])}
        if self.weight and numeric_rows:
            self._weighted_spread(numeric_rows)
        return {"rows": row["rows"], "columns": [c.asDict() for c in row["columns"]], "numeric": numeric_rows}

    def _weighted_spread(self, numeric_rows: dict) -> None:
        """Population spread of weighted values, in a second pass around the mean."""
        parts = []
        for f in numops.numeric_fields(self.data):
            mean = numeric_rows[f.name]["mean"]
            x = numops.as_double(f)
            if mean is None or mean != mean or abs(mean) == float("inf"):
                parts.append(F.lit(None).cast("double").alias(f.name))
                continue
            d = x - F.lit(mean)
            parts.append(F.sum(F.when(x.isNotNull(), self.w * d * d)).alias(f.name))
        sums = self.df.agg(*parts).collect()[0]
        for f in numops.numeric_fields(self.data):
            r = numeric_rows[f.name]
            if r["n"] and r["neg_inf"] + r["pos_inf"] > 0:
                r["standard_deviation"] = float("nan")
            elif r["n"] and sums[f.name] is not None:
                r["standard_deviation"] = (sums[f.name] / r["n"]) ** 0.5
            elif r["n"] and r["mean"] != r["mean"]:
                r["standard_deviation"] = float("nan")

    @cached_property
    def numeric_values(self) -> DataFrame:
        return numops.numeric_values(self.data, self.weight and self.df)

    # -- step 3: exact quartiles ---------------------------------------------
    @cached_property
    def quartiles(self) -> DataFrame:
        """Per numeric column: ``n`` and unrounded quartiles and median."""
        bounds = qtl.bounds_from_summary(self.summary["numeric"].values())
        qin = qtl.quantile_inputs(
            self.numeric_values, bounds, self.numeric_names, weight="weight" if self.weight else None
        )
        return qtl.quartile_columns(qin)

    def iqr_fences(self) -> DataFrame:
        return qtl.tukey_fences(self.quartiles)

    # -- step 4: outliers against broadcast fences ---------------------------
    def outlier_values(self) -> DataFrame:
        fences = F.broadcast(self.iqr_fences())
        return (
            self.numeric_values.join(fences, "name")
            .where(qtl.is_outlier(F.col("value"), F.col("lower_bound"), F.col("upper_bound")))
            .select("name", "value")
        )


    def outlier_counts(self) -> DataFrame:
        """Per numeric column: raw ``outlier_count`` and ``n`` (null without values)."""
        fences = F.broadcast(self.iqr_fences())
        counted = (
            self.numeric_values.join(fences, "name")
            .groupBy("name")
            .agg(
                F.sum(
                    F.when(qtl.is_outlier(F.col("value"), F.col("lower_bound"), F.col("upper_bound")), self._value_weight)
                ).alias("oc")
            )
        )
        q = self.quartiles.select("name", "n")
        return q.join(counted, "name", "left").select(
            "name",
            "n",
            F.when(F.col("n") > 0, F.coalesce("oc", F.lit(0))).cast("bigint").alias("outlier_count"),
        )

    @property
    def _value_weight(self):
        return F.col("weight") if self.weight else F.lit(1)

    def outlier_summary(self) -> DataFrame:
        oc = self.outlier_counts()
        return oc.select(
            "name",
            "outlier_count",
            F.when(F.col("n") > 0, round2(F.col("outlier_count") / F.col("n") * F.lit(100.0))).alias(
                "outlier_percentage"
            ),
        )

    # -- per-column reports ---------------------------------------------------
    def _column_rows(self) -> DataFrame:
        rows = self.summary["rows"]
        data = []
        for pos, f in enumerate(self.fields):
            mc = self.summary["columns"][pos]["missing_count"]
            data.append((pos, f.name, dtype_label(f.dataType, mc > 0), is_numeric_type(f.dataType), mc, rows))
        return self.spark.createDataFrame(
            data, "position int, name string, data_type string, is_numeric boolean, missing_count bigint, rows bigint"
        )

    def column_types(self) -> DataFrame:
        return self._column_rows().select("position", "name", "data_type", "is_numeric")

    def missing_counts(self) -> DataFrame:
        return self._column_rows().select(
            "position", "name", "missing_count", share("missing_count", "rows").alias("missing_percentage")
        )

    def numeric_summary(self) -> DataFrame:
        data = list(self.summary["numeric"].values())
        return self.spark.createDataFrame(
            [tuple(r[k] for k in ("name", "n", "minimum", "maximum", "mean", "standard_deviation",
                                   "finite_min", "finite_max", "neg_inf", "pos_inf")) for r in data],
            numops.NUMERIC_SUMMARY_SCHEMA,
        )

    def column_profile(self) -> DataFrame:
        """One row per column with type, counts and (numeric columns) statistics."""
        base = self._column_rows()
        uniq = colops.unique_counts(self.data).select("name", "unique_count")
        num = self.numeric_summary().select("name", "minimum", "maximum", "mean", "standard_deviation")
        qs = self.quartiles.select("name", "median", "first_quartile", "third_quartile")
        oc = self.outlier_counts()
        has_values = F.col("n") > 0
        joined = (
            base.join(uniq, "name", "left")
            .join(num, "name", "left")
            .join(qs, "name", "left")
            .join(oc, "name", "left")
        )

        def stat(c):
            return F.when(has_values & F.col("is_numeric"), c)

        return joined.select(
            "position",
            "name",
            "data_type",
            "missing_count",
            share("missing_count", "rows").alias("missing_percentage"),
            F.coalesce("unique_count", F.lit(0)).cast("bigint").alias("unique_count"),
            stat(F.col("minimum")).alias("minimum"),
            stat(F.col("maximum")).alias("maximum"),
            stat(round2("mean")).alias("mean"),
            stat(round2("median")).alias("median"),
            stat(round2("standard_deviation")).alias("standard_deviation"),
            stat(round2("first_quartile")).alias("first_quartile"),
            stat(round2("third_quartile")).alias("third_quartile"),
            stat(F.col("outlier_count")).alias("outlier_count"),
            stat(round2(F.col("outlier_count") / F.col("n") * F.lit(100.0))).alias("outlier_percentage"),
        ).orderBy("position")

    # -- whole-table quality ----------------------------------------------------
    @cached_property
    def counts(self) -> DataFrame:
        if self.weight:
            return dupops.counts_from_groups(self.df, self.weight)
        return dupops.table_counts(self.df)

    def quality_report(self) -> DataFrame:
        return qops.quality_report(self.counts)

    def preview(self, order_by, n: int = PREVIEW_ROWS) -> DataFrame:
        return self.df.orderBy(*order_by).limit(n).select(record_json(self.df).alias("record"))

    def profile(self, order_by) -> DataFrame:
        """The full nested profile as one row.

        ``row_count, column_count, duplicate_row_count, columns`` (array of
        column structs with nested ``numeric_statistics``), ``preview`` (JSON
        records in ``order_by`` order) and ``quality``.
        """
        cp = self.column_profile()
        stats = F.struct(
            *[F.col(c) for c in ("minimum", "maximum", "mean", "median", "standard_deviation",
                                 "first_quartile", "third_quartile", "outlier_count", "outlier_percentage")]
        )
        cols = cp.agg(
            F.transform(
                F.array_sort(
                    F.collect_list(
                        F.struct(
                            "position", "name", "data_type", "missing_count", "missing_percentage",
                            "unique_count",
                            F.when(F.col("minimum").isNotNull(), stats).alias("numeric_statistics"),
                        )
                    )
                ),
                lambda s: s.dropFields("position"),
            ).alias("columns")
        )
        prev = preview_op(self.df, order_by).agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("position", "record"))), lambda s: s["record"]
            ).alias("preview")
        )
        qual = qops.quality_columns(self.counts).select(
            F.col("rows").alias("row_count"),
            F.col("columns").cast("bigint").alias("column_count"),
            F.col("duplicate_row_count"),
            F.struct("score", "missing_cell_count", "completeness_percentage",
                     "duplicate_percentage", "issues").alias("quality"),
        )
        # Each side is a single aggregate row; a constant key pairs them.
        one = F.lit(1).alias("_one")
        return (
            qual.select("*", one)
            .join(cols.select("*", one), "_one")
            .join(prev.select("*", one), "_one")
            .select(
                "row_count", "column_count", "duplicate_row_count", "columns", "preview", "quality"
            )
        )
