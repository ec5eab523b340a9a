"""Equal-width bins.

``n`` bins of width ``(max - min) / n`` over the non-null values of a column,
right-closed, with the minimum itself in bin 0 (the convention of
``pandas.cut``).  When every value is equal the bins have no width and every
value lands in the middle bin ``n // 2``.  Null stays null.

The minimum and maximum are one small aggregate whose row enters the plan as
literals; the bin is column arithmetic shared with the grid
(``realtyflow.functions.intervals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.functions.intervals import with_interval_index
from realtyflow.functions.numbers import finite_or_null

#: Number of bins of the band reports.
BAND_COUNT = 15


def equal_width_bins(df: DataFrame, column: str, bins: int = BAND_COUNT, out: str | None = None) -> DataFrame:
    """Add the zero-based equal-width bin of ``column`` as ``out`` (default ``<column>_bin``)."""
    out = out or f"{column}_bin"
    value = finite_or_null(F.col(column).cast("double"))
    limits = df.agg(F.min(value).alias("a"), F.max(value).alias("b")).first()
    a, b = F.lit(limits["a"]).cast("double"), F.lit(limits["b"]).cast("double")
    staged = df.withColumn(f"_{out}_v", value)
    v = F.col(f"_{out}_v")
    binned = with_interval_index(staged, v, a, b, bins, f"_{out}_i", include_lo=True)
    bin_col = F.when(v.isNull(), F.lit(None).cast("int")).when(a == b, F.lit(bins // 2)).otherwise(
        F.col(f"_{out}_i")
    )
    return binned.withColumn(out, bin_col).drop(f"_{out}_v", f"_{out}_i")
