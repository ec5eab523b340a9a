"""The silver and clean tables every report builds on.

* silver listings: both agencies' stock rows with the decimal-comma price
  repaired to a number; duplicates and nulls stay.
* silver areas: area statistics without incomplete rows; duplicates stay.
* clean listings: silver listings trimmed on price, then on rooms, each by
  three sample standard deviations around the mean of the surviving rows.
* the grid: 841 cells over the padded extent of the silver areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from realtyflow.columns import AREA_COLUMNS, LISTING_COLUMNS
from realtyflow.functions.numbers import decimal_comma_number
from realtyflow.operators.cleaning import drop_incomplete
from realtyflow.operators.grid import grid_extent, place_inside, place_on_grid
from realtyflow.operators.outliers import trim_outliers
from realtyflow.sources.tables import landing_table
from realtyflow.streaming.stock_stream import current_stock, listing_states

#: Trimming order of the clean listings: price first, then rooms.
TRIM_COLUMNS = ["price", "Rooms"]
#: Standard deviations kept on each side of the mean.
TRIM_SIGMAS = 3.0

AGENCIES = {"agency_a": "agency_a", "agency_b": "agency_b"}


def listing_feed(spark: SparkSession, root: str) -> DataFrame:
    return landing_table(spark, root, "listing_feed")


def area_stats(spark: SparkSession, root: str) -> DataFrame:
    return landing_table(spark, root, "area_stats")


def coverage_points(spark: SparkSession, root: str) -> DataFrame:
    return landing_table(spark, root, "coverage_points")


def to_silver_listings(feed: DataFrame, dtype: str = "double") -> DataFrame:
    """The five listing columns with the price text parsed to ``dtype``."""
    return feed.select(
        "longitude", "latitude", "Rooms", "Bedrooms", decimal_comma_number("price", dtype).alias("price")
    )


def to_silver_areas(areas: DataFrame) -> DataFrame:
    """The eight area columns of the complete rows."""
    return drop_incomplete(areas.select(*AREA_COLUMNS))


def to_clean_listings(silver: DataFrame) -> DataFrame:
    """Silver listings after the price trim and then the rooms trim."""
    return trim_outliers(silver.select(*LISTING_COLUMNS), TRIM_COLUMNS, TRIM_SIGMAS)


def silver_listings_of(spark: SparkSession, root: str, dtype: str = "double") -> DataFrame:
    return to_silver_listings(listing_feed(spark, root), dtype)


def silver_areas_of(spark: SparkSession, root: str) -> DataFrame:
    return to_silver_areas(area_stats(spark, root))


def clean_listings_of(spark: SparkSession, root: str) -> DataFrame:
    return to_clean_listings(silver_listings_of(spark, root))


def area_extent_of(spark: SparkSession, root: str) -> DataFrame:
    """The grid extent, always taken from the silver areas."""
    return grid_extent(silver_areas_of(spark, root))


def priced_stock_of(spark: SparkSession, root: str) -> DataFrame:
    """The newest state of every listing that has all its values and a price above 0."""
    return drop_incomplete(current_stock(listing_states(listing_feed(spark, root)))).filter("price > 0")


def listings_on_grid_of(spark: SparkSession, root: str) -> DataFrame:
    """Clean listings inside the grid, with cell id and centre."""
    return place_inside(clean_listings_of(spark, root), area_extent_of(spark, root))


def placed_listings(clean: DataFrame, extent: DataFrame) -> DataFrame:
    """Clean listings with cell id and cell centre (null outside the grid)."""
    return place_on_grid(clean, extent)


def placed_areas(areas: DataFrame, extent: DataFrame) -> DataFrame:
    """Silver areas inside the grid, with cell id and centre."""
    return place_inside(areas, extent)
