"""Queries over the landing tables and the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.columns import AREA_COLUMNS, AREA_MEASURES, COORDINATES, LISTING_COLUMNS
from realtyflow.functions.numbers import decimal_comma_number
from realtyflow.operators import quality, stats
from realtyflow.operators.cleaning import drop_incomplete, located, present, range_filter
from realtyflow.operators.reports import ranked_rows
from realtyflow.plans.layers import (
    AGENCIES,
    area_stats,
    coverage_points,
    listing_feed,
    silver_areas_of,
    silver_listings_of,
)

#: Bounds of the price range report (exclusive).
PRICE_RANGE = (50000.0, 2000000.0)
#: Rows of the price-ordered previews.
PREVIEW_ROWS = 20


def _price_text(spark: SparkSession, root: str, dtype: str) -> DataFrame:
    return listing_feed(spark, root).select(
        F.col("price").alias("price_text"), decimal_comma_number("price", dtype).alias("price")
    )


def decimal_comma_double(spark: SparkSession, root: str) -> DataFrame:
    """Every exported price text next to its repaired 64-bit value."""
    return _price_text(spark, root, "double")


def decimal_comma_float(spark: SparkSession, root: str) -> DataFrame:
    """Every exported price text next to its repaired 32-bit value."""
    return _price_text(spark, root, "float")


def silver_listings(spark: SparkSession, root: str) -> DataFrame:
    """Both agencies' listings with a numeric price; nothing dropped."""
    return silver_listings_of(spark, root)


def silver_listings_float(spark: SparkSession, root: str) -> DataFrame:
    """Silver listings with a 32-bit float price."""
    return silver_listings_of(spark, root, "float")


def silver_areas(spark: SparkSession, root: str) -> DataFrame:
    """Area statistics without incomplete rows."""
    return silver_areas_of(spark, root)


def complete_listings(spark: SparkSession, root: str) -> DataFrame:
    """Silver listings with no null or NaN in any column."""
    return drop_incomplete(silver_listings_of(spark, root))


def located_listings(spark: SparkSession, root: str) -> DataFrame:
    """Silver listings that have both coordinates."""
    return located(silver_listings_of(spark, root))


def price_range_filter(spark: SparkSession, root: str) -> DataFrame:
    """Silver listings with a price strictly inside ``PRICE_RANGE``."""
    lo, hi = PRICE_RANGE
    return range_filter(silver_listings_of(spark, root), "price", lo, hi)


def price_repair_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per agency: price texts present, repaired and lost, and the mean repaired price."""
    return quality.price_repair_audit(listing_feed(spark, root))


def quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Total, distinct and complete rows of every landing feed and of the unions."""
    stocks = quality.audit(
        listing_feed(spark, root), LISTING_COLUMNS, "stocks_union", "agency",
        {f"stocks_{name}": value for name, value in AGENCIES.items()},
    )
    areas = quality.audit(area_stats(spark, root), AREA_COLUMNS, "areas")
    coverage = quality.audit(
        coverage_points(spark, root), COORDINATES, "coverage_union", "agency",
        {f"coverage_{name}": value for name, value in AGENCIES.items()},
    )
    return stocks.unionByName(areas).unionByName(coverage)


def _priced(spark: SparkSession, root: str) -> DataFrame:
    silver = silver_listings_of(spark, root)
    return silver.filter(present(silver, "price"))


def _tie_break():
    return [F.col(c).asc_nulls_first() for c in ("longitude", "latitude", "Rooms", "Bedrooms")]


def top_priced_listings(spark: SparkSession, root: str) -> DataFrame:
    """The highest-priced silver listings with their rank."""
    return ranked_rows(_priced(spark, root), [F.col("price").desc()] + _tie_break(), PREVIEW_ROWS)


def bottom_priced_listings(spark: SparkSession, root: str) -> DataFrame:
    """The lowest-priced silver listings with their rank."""
    return ranked_rows(_priced(spark, root), [F.col("price").asc()] + _tie_break(), PREVIEW_ROWS)


#: Maximum price of a registered listings view, NaN left out.
MAX_PRICE_SQL = """
SELECT '{view}' AS view, CAST(max(price) FILTER (WHERE NOT isnan(price)) AS DOUBLE) AS max_price
FROM {view}
"""


def max_price_sql(spark: SparkSession, root: str) -> DataFrame:
    """SQL maximum price over the double and float silver listings, as named views."""
    silver_listings_of(spark, root).createOrReplaceTempView("listings")
    silver_listings_of(spark, root, "float").createOrReplaceTempView("listings_float")
    return spark.sql(MAX_PRICE_SQL.format(view="listings")).unionByName(
        spark.sql(MAX_PRICE_SQL.format(view="listings_float"))
    )


def moments(spark: SparkSession, root: str) -> DataFrame:
    """Count, sum, mean and both deviations of price and rooms."""
    return stats.moments(silver_listings_of(spark, root), ["price", "Rooms"])


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Numeric profile of every column of silver listings and silver areas."""
    listings = stats.profile(silver_listings_of(spark, root), LISTING_COLUMNS, "listings")
    areas = stats.profile(silver_areas_of(spark, root), AREA_MEASURES, "areas")
    return listings.unionByName(areas)


def bounding_box(spark: SparkSession, root: str) -> DataFrame:
    """Whole-degree extent of the silver areas and of the located silver listings."""
    areas = stats.bounding_box(silver_areas_of(spark, root)).select(F.lit("areas").alias("source"), "*")
    listings = stats.bounding_box(located(silver_listings_of(spark, root))).select(
        F.lit("listings").alias("source"), "*"
    )
    return areas.unionByName(listings)


def box_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of price and rooms from a mergeable sketch."""
    silver = silver_listings_of(spark, root)
    return stats.approx_quartiles(silver, "price").select(F.lit("price").alias("column"), "*").unionByName(
        stats.approx_quartiles(silver, "Rooms").select(F.lit("Rooms").alias("column"), "*")
    )


def coordinate_join(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw area rows whose exact position some agency covers."""
    areas = area_stats(spark, root).select(*AREA_COLUMNS)
    return quality.match_coordinates(areas, coverage_points(spark, root), COORDINATES)


def key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Area rows a coverage filter keeps and loses, per agency and for both."""
    scopes = {name: F.col("agency") == F.lit(value) for name, value in AGENCIES.items()}
    scopes["any"] = F.lit(True)
    return quality.key_coverage(area_stats(spark, root), coverage_points(spark, root), scopes)


def coverage_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Row, union and overlap counts of the two agencies' coverage feeds."""
    points = coverage_points(spark, root)
    first = list(AGENCIES.values())[0]
    second = list(AGENCIES.values())[1]
    points = points.filter(F.col("agency").isin(first, second))
    return quality.reconcile(points, F.col("agency") == F.lit(first), COORDINATES)


def distinct_coverage_points(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct covered position of both agencies once."""
    return coverage_points(spark, root).select(*COORDINATES).distinct()
