"""Queries that follow listings from export to export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.functions.numbers import decimal_comma_number
from realtyflow.operators import cell_market, history, linkage, market, monthly_report
from realtyflow.operators import export_breaks as breaks
from realtyflow.operators.price_index import repeat_price_index
from realtyflow.plans.layers import area_extent_of, listing_feed, priced_stock_of
from realtyflow.session import run_folder
from realtyflow.sources.tables import stored
from realtyflow.streaming.stock_stream import listing_states

#: Positions that stand for an unknown one.
PLACEHOLDERS = [(-121.47, 37.83), (0.0, 0.0)]


def _exports(spark: SparkSession, root: str) -> DataFrame:
    """Every exported row with its price as a number."""
    return listing_feed(spark, root).withColumn("price", decimal_comma_number("price"))


def weekly_market_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly market movement per agency: supply, turnover, price changes and the median price."""
    return market.weekly_movement(_exports(spark, root).select("agency", "listing_id", "exported_at", "price"))


def refresh_report(exports: DataFrame, folder: str) -> DataFrame:
    """Run the monthly refresh for every month in which ``exports`` landed, and say what each run took in and changed."""
    month = monthly_report.month_of(F.col("landed_at")).alias("month")
    taken = exports.groupBy(month).agg(F.countDistinct("source_file").alias("files"), F.count("*").alias("rows"))
    # One row for each calendar month, read again for the result.
    taken = stored(taken, "months-taken")
    months = sorted(r.month for r in taken.select("month").collect())
    for previous, current in zip([None, *months], months):
        begin = dt.datetime(current.year, current.month, 1, tzinfo=dt.timezone.utc)
        end = (begin + dt.timedelta(days=31)).replace(day=1)
        landed = exports.filter((F.col("landed_at") >= F.lit(begin)) & (F.col("landed_at") < F.lit(end)))
        monthly_report.refresh_month(landed, folder, current, previous)
    if not months:
        return taken.withColumns({"added": F.lit(0).cast("long"), "changed": F.lit(0).cast("long")})
    versions = exports.sparkSession.read.parquet(f"{folder}/report")
    return taken.join(monthly_report.report_changes(versions), "month")


def monthly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Keep the weekly market report up to date month by month, past weeks included when exports land late."""
    return refresh_report(_exports(spark, root), run_folder(spark, "monthly-report"))


def homes_at_both_agencies(spark: SparkSession, root: str) -> DataFrame:
    """Listings of the two agencies that are the same home."""
    stock = priced_stock_of(spark, root)
    for longitude, latitude in PLACEHOLDERS:
        stock = stock.filter(~((F.col("longitude") == longitude) & (F.col("latitude") == latitude)))
    stock = stock.filter(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90))
    return linkage.same_homes(stock.filter("agency = 'agency_a'"), stock.filter("agency = 'agency_b'"))


def time_on_market(spark: SparkSession, root: str) -> DataFrame:
    """Share of homes that stay on sale longer than so many weeks, per agency."""
    return history.time_on_market(listing_feed(spark, root))


def listing_history(spark: SparkSession, root: str) -> DataFrame:
    """From when until when each listing had which position, size and price."""
    return history.listing_periods(listing_states(listing_feed(spark, root)))


def price_index(spark: SparkSession, root: str) -> DataFrame:
    """Weekly price index from the price changes of the same homes."""
    return repeat_price_index(_exports(spark, root))


def export_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which an agency's exports break with their usual level."""
    return breaks.export_breaks(market.weekly_supply(listing_feed(spark, root)))


def _homes_by_cell(spark: SparkSession, root: str) -> DataFrame:
    return cell_market.homes_by_cell(_exports(spark, root), area_extent_of(spark, root))


def market_by_cell(spark: SparkSession, root: str) -> DataFrame:
    """Weekly supply and median price per grid cell, next to the week before."""
    weeks = listing_feed(spark, root).select(market.monday_of(F.col("exported_at")).alias("week")).distinct()
    return cell_market.weekly_cells(stored(_homes_by_cell(spark, root), "homes-by-cell"), weeks)


def price_quantile_store(spark: SparkSession, root: str) -> DataFrame:
    """Price quantiles per cell and month and over all of them, from stored weekly summaries."""
    return cell_market.quantiles_of(stored(cell_market.price_summaries(_homes_by_cell(spark, root)), "price-summaries"))
