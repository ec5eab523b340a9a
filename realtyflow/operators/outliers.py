"""Outlier trims by distance from the mean in standard deviations.

A sigma filter keeps rows with ``mean - k * s < x < mean + k * s`` (both bounds
strict), where ``mean`` and ``s`` are computed over the column's non-null,
non-NaN values.  ``ddof=1`` uses the sample deviation, ``ddof=0`` the
population deviation.  A column whose values are all equal, or that has too
few values for a deviation, keeps no row.

The statistics are one aggregate with partial aggregation on every
partition; its single row of bounds enters the plan as literals, so the
filter stays a narrow, code-generated predicate (pushed into the scan where
the column is stored) and chained trims do not nest subqueries.  No table row
reaches the driver and nothing is cross-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realtyflow.functions.numbers import finite_or_null


def _value(column: str) -> Column:
    return finite_or_null(F.col(column).cast("double"))


def sigma_stats(df: DataFrame, column: str, k: float = 3.0, ddof: int = 1) -> DataFrame:
    """One row: ``values, mean, stddev, lower, upper, usable`` of ``column``."""
    if ddof not in (0, 1):
        raise ValueError("ddof must be 0 (population) or 1 (sample)")
    v = _value(column)
    std = F.stddev_samp(v) if ddof == 1 else F.stddev_pop(v)
    stats = df.agg(
        F.count(v).alias("values"),
        F.avg(v).alias("mean"),
        std.alias("stddev"),
        F.min(v).alias("lo"),
        F.max(v).alias("hi"),
    )
    return stats.select(
        "values",
        "mean",
        "stddev",
        (F.col("mean") - F.lit(k) * F.col("stddev")).alias("lower"),
        (F.col("mean") + F.lit(k) * F.col("stddev")).alias("upper"),
        # Two distinct values at least: otherwise the deviation is zero (or
        # undefined) and the strict bounds admit nothing.
        F.coalesce(F.col("lo") < F.col("hi"), F.lit(False)).alias("usable"),
    )


def sigma_bounds(df: DataFrame, column: str, k: float = 3.0, ddof: int = 1) -> dict:
    """``sigma_stats`` computed now: one small row as a dict."""
    return sigma_stats(df, column, k, ddof).first().asDict()


def sigma_condition(df: DataFrame, column: str, k: float = 3.0, ddof: int = 1, side: str = "both",
                    bounds: dict | None = None) -> Column:
    """The keep-predicate of a sigma filter over ``df``, with literal bounds."""
    if side not in ("both", "upper", "lower"):
        raise ValueError("side must be 'both', 'upper' or 'lower'")
    if bounds is None:
        bounds = sigma_bounds(df, column, k, ddof)
    if not bounds["usable"]:
        return F.lit(False)
    # Null fails every comparison and NaN (greater than any number in Spark)
    # fails the upper bound, so the value is referenced as few times as possible.
    v = F.col(column).cast("double")
    if side == "both":
        keep = (v > F.lit(bounds["lower"])) & (v < F.lit(bounds["upper"]))
    elif side == "upper":
        keep = v < F.lit(bounds["upper"])
    else:
        keep = (v > F.lit(bounds["lower"])) & ~F.isnan(v)
    return F.coalesce(keep, F.lit(False))


def sigma_filter(df: DataFrame, column: str, k: float = 3.0, ddof: int = 1, side: str = "both") -> DataFrame:
    """Keep rows within ``k`` standard deviations of the mean of ``column``."""
    return df.filter(sigma_condition(df, column, k, ddof, side))


def trim_outliers(df: DataFrame, cols: list[str], k: float = 3.0, ddof: int = 1) -> DataFrame:
    """Apply a two-sided sigma filter once per column, in order.

    Each column's statistics come from the rows that survived the previous
    columns, so the order matters.
    """
    for column in cols:
        df = sigma_filter(df, column, k, ddof)
    return df


def trim_report(df: DataFrame, cols: list[str], k: float = 3.0, ddof: int = 1) -> DataFrame:
    """Per trimming stage: input rows, values used, statistics, bounds and rows kept.

    Each stage is one aggregate over its input: the row count and the count of
    rows passing the stage's predicate, next to the stage's statistics.
    """
    stages = []
    current = df
    for number, column in enumerate(cols, start=1):
        bounds = sigma_bounds(current, column, k, ddof)
        keep = sigma_condition(current, column, k, ddof, bounds=bounds)
        stage = current.agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(keep).alias("rows_out"),
        ).select(
            F.lit(number).alias("stage"),
            F.lit(column).alias("column"),
            "rows_in",
            F.lit(bounds["values"]).cast("long").alias("values"),
            F.lit(bounds["mean"]).cast("double").alias("mean"),
            F.lit(bounds["stddev"]).cast("double").alias("stddev"),
            F.lit(bounds["lower"]).cast("double").alias("lower"),
            F.lit(bounds["upper"]).cast("double").alias("upper"),
            "rows_out",
        )
        stages.append(stage)
        current = current.filter(keep)
    out = stages[0]
    for stage in stages[1:]:
        out = out.unionByName(stage)
    return out
