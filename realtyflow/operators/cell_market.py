"""Supply and prices of grid cells over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.columns import CELL_ID
from realtyflow.functions.numbers import finite_or_null
from realtyflow.operators.grid import place_inside
from realtyflow.operators.market import monday_of
from realtyflow.operators.stats import percentiles, rank_values
from realtyflow.sources.tables import stored

#: Size of a price summary; ranks are off by about a third of a percent.
SKETCH_SIZE = 800

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def homes_by_cell(exports: DataFrame, extent: DataFrame) -> DataFrame:
    """Every home once for each cell and week it was exported in, with its lowest price there.

    ``exports`` has ``agency, listing_id, exported_at``, a position and a numeric ``price``.
    """
    placed = place_inside(exports, extent).withColumn("week", monday_of(F.col("exported_at")))
    return placed.groupBy(CELL_ID, "week", "agency", "listing_id").agg(F.min(finite_or_null("price")).alias("price"))


def weekly_cells(homes: DataFrame, weeks: DataFrame) -> DataFrame:
    """Homes on sale and their median price per cell and week, next to the calendar week before.

    ``homes`` are those of ``homes_by_cell``, ``weeks`` the weeks to report on.
    A cell has a row if it had a home on sale in that week or the one before.
    """
    keys = [CELL_ID, "week"]
    supply = homes.groupBy(*keys).agg(F.count(F.lit(1)).alias("on_sale"))
    prices = homes.filter("price is not null").groupBy(*keys, F.col("price").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    medians = percentiles(rank_values(prices, keys), keys, {"median_price": 0.5}).drop("n")
    now = stored(supply.join(medians, keys, "left"), "cell-weeks")
    before = now.select(
        CELL_ID, F.date_add("week", 7).alias("week"), F.col("on_sale").alias("on_sale_before"), F.col("median_price").alias("median_before")
    )
    report = now.join(before, keys, "full").join(weeks, "week", "left_semi").fillna(0, ["on_sale", "on_sale_before"])
    return report.select(*keys, "on_sale", "median_price", "on_sale_before", "median_before")


def price_summaries(homes: DataFrame) -> DataFrame:
    """One mergeable summary of the home prices for each cell and week, a few kilobytes each."""
    summary = F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("summary")
    return homes.filter("price is not null").groupBy(CELL_ID, "week").agg(F.count(F.lit(1)).alias("prices"), summary)


def quantiles_of(summaries: DataFrame) -> DataFrame:
    """Price quantiles per cell and month, per cell, per month and over all, from the summaries alone.

    The cell and the month are null where a row covers all of them.
    """
    months = summaries.withColumn("month", F.trunc("week", "month"))
    merged = months.cube(CELL_ID, "month").agg(F.sum("prices").alias("prices"), F.kll_merge_agg_double("summary").alias("summary"))
    found = {n: F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(n) for n, q in QUANTILES.items()}
    return merged.filter("prices > 0").select(CELL_ID, "month", "prices", *found.values())
