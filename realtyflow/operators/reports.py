"""Grouped reports, map layers and ordered previews of the gold layer.

All reports aggregate with partial (map-side) aggregation before the shuffle,
so a key that holds a large share of the rows costs one row per partition,
not one task full of rows.  Sorted reports sort only the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realtyflow.columns import CELL_ID, CELL_LAT, CELL_LON
from realtyflow.operators.binning import BAND_COUNT, equal_width_bins


def mean_by(df: DataFrame, key: str, value: str, alias: str | None = None, descending: bool = False,
            order_by: str | None = None) -> DataFrame:
    """Mean of ``value`` per ``key``, sorted by ``order_by`` (default ``key``).

    Ascending sorts put the null group first, descending sorts last.
    """
    alias = alias or f"mean_{value}"
    out = df.groupBy(key).agg(F.avg(value).alias(alias))
    order = F.col(order_by or key)
    return out.orderBy(order.desc() if descending else order.asc())


def frequency(df: DataFrame, key: str, descending: bool = True) -> DataFrame:
    """``(key, count)`` sorted by the key value (not by the count)."""
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.col(key).desc() if descending else F.col(key).asc())


def band_means(df: DataFrame, by: str, value: str = "price", bins: int = BAND_COUNT) -> DataFrame:
    """Mean ``by`` and mean ``value`` per non-empty equal-width bin of ``by``.

    The bin index is dropped; rows are sorted by the mean value, highest first.
    """
    binned = equal_width_bins(df, by, bins, "_bin").filter(F.col("_bin").isNotNull())
    out = binned.groupBy("_bin").agg(F.avg(by).alias(by), F.avg(value).alias(value))
    return out.orderBy(F.col(value).desc()).drop("_bin")


def band_summary(df: DataFrame, column: str = "price", other: str = "Rooms", bins: int = BAND_COUNT) -> DataFrame:
    """Per non-empty equal-width band of ``column``: rows and means of both columns."""
    binned = equal_width_bins(df, column, bins, "band").filter(F.col("band").isNotNull())
    return binned.groupBy("band").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(column).alias(f"mean_{column.lower()}"),
        F.avg(other).alias(f"mean_{other.lower()}"),
    )


def size_totals(df: DataFrame, sizes: list[str], value: str = "price") -> DataFrame:
    """Rows, non-null values and their total per combination of ``sizes``, from which several reports follow."""
    return df.groupBy(*sizes).agg(
        F.count(F.lit(1)).alias("listings"), F.count(value).alias("valued"), F.sum(value).alias("total")
    )


def mean_of_totals(totals: DataFrame, key: str, alias: str = "mean_price") -> DataFrame:
    """As ``mean_by``, from ``size_totals``."""
    mean = F.try_divide(F.sum("total"), F.sum("valued"))
    return totals.groupBy(key).agg(mean.alias(alias)).orderBy(F.col(key).asc())


def frequency_of_totals(totals: DataFrame, key: str) -> DataFrame:
    """As ``frequency``, from ``size_totals``."""
    return totals.groupBy(key).agg(F.sum("listings").alias("count")).orderBy(F.col(key).desc())


def band_means_of_totals(totals: DataFrame, by: str, value: str = "price", bins: int = BAND_COUNT) -> DataFrame:
    """As ``band_means``, from ``size_totals``."""
    binned = equal_width_bins(totals, by, bins, "_bin").filter(F.col("_bin").isNotNull())
    out = binned.groupBy("_bin").agg(
        (F.sum(F.col(by) * F.col("listings")) / F.sum("listings")).alias(by),
        F.try_divide(F.sum("total"), F.sum("valued")).alias(value),
    )
    return out.orderBy(F.col(value).desc()).drop("_bin")


def cell_stats(df: DataFrame, value: str = "price", lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Per grid cell holding rows: count, mean, max and min of ``value``, mean position, centre."""
    placed = df.filter(F.col(CELL_ID).isNotNull())
    return placed.groupBy(CELL_ID, CELL_LAT, CELL_LON).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(value).alias(f"mean_{value}"),
        F.max(value).alias(f"max_{value}"),
        F.min(value).alias(f"min_{value}"),
        F.avg(lon).alias(lon),
        F.avg(lat).alias(lat),
    ).select(CELL_ID, "listings", f"mean_{value}", f"max_{value}", f"min_{value}", lon, lat, CELL_LAT, CELL_LON)


def cell_price(stats: DataFrame, kind: str, value: str = "price") -> DataFrame:
    """One statistic of ``cell_stats`` as ``(district_number, price, position, centre)``."""
    if kind not in ("mean", "max", "min"):
        raise ValueError("kind must be 'mean', 'max' or 'min'")
    return stats.select(
        CELL_ID, F.col(f"{kind}_{value}").alias(value), "longitude", "latitude", CELL_LAT, CELL_LON
    )


def map_layer(df: DataFrame, x: str, y: str, size: Column, colour: Column, layer: str | None = None,
              keep: list[str] | None = None) -> DataFrame:
    """Rows of a scatter map: ``x, y``, marker ``size`` and ``colour`` value."""
    head = [F.lit(layer).alias("layer")] if layer is not None else []
    return df.select(
        *head,
        *(keep or []),
        F.col(x).cast("double").alias("x"),
        F.col(y).cast("double").alias("y"),
        size.cast("double").alias("size"),
        colour.cast("double").alias("colour"),
    )


def ranked_rows(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based ``rank``.

    ``limit`` after ``orderBy`` plans a per-partition top-n and a merge of at
    most ``n`` rows per partition; the rank is numbered over those ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)
