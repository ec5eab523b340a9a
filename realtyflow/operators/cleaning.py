"""Row filters of the silver layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def present(df: DataFrame, column: str) -> Column:
    """True when ``column`` holds a value: not null and, for floating columns, not NaN."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, _FLOATING):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def all_present(df: DataFrame, cols: list[str] | None = None) -> Column:
    """True when every column in ``cols`` (default: all) holds a value."""
    cols = cols or df.columns
    return reduce(lambda a, b: a & b, [present(df, c) for c in cols])


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``cols`` (default: every column)."""
    return df.filter(all_present(df, cols))


def located(df: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Rows that have both coordinates; other missing values do not matter."""
    return df.filter(F.col(lon).isNotNull() & F.col(lat).isNotNull())


def range_filter(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Rows with ``lo < column < hi``; both bounds excluded, null and NaN dropped."""
    c = F.col(column)
    return df.filter(present(df, column) & (c > F.lit(lo)) & (c < F.lit(hi)))
