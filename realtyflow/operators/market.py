"""Market movement from repeated exports of the same listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realtyflow.functions.numbers import finite_or_null
from realtyflow.operators.stats import percentiles, rank_values
from realtyflow.sources.tables import stored


def monday_of(time: Column) -> Column:
    """The Monday, in UTC whatever the session's time zone, of a timestamp's week."""
    day = F.floor(F.unix_seconds(time) / 86400)
    # Day 0, 1 January 1970, was a Thursday.
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))


def weekly_supply(exports: DataFrame) -> DataFrame:
    """``agency, week, on_sale``: how many listings each agency exported in a week."""
    weekly = exports.select("agency", "listing_id", monday_of(F.col("exported_at")).alias("week")).distinct()
    return weekly.groupBy("agency", "week").agg(F.count(F.lit(1)).alias("on_sale"))


def weekly_movement(exports: DataFrame, since: Column | None = None) -> DataFrame:
    """Per agency and week: homes on sale, new and gone, price changes and the median price.

    ``exports`` has ``agency, listing_id, exported_at`` and a numeric ``price``.
    A listing counts once a week, with its lowest price there.  ``gone`` counts
    listings of the calendar week before that are missing; ``cheaper`` and
    ``dearer`` compare with the latest earlier week that has a price.  With
    ``since``, a Monday, earlier weeks are only compared with and not reported.
    """
    weekly = exports.groupBy("agency", "listing_id", monday_of(F.col("exported_at")).alias("week")).agg(
        F.min(finite_or_null("price")).alias("price")
    )
    # A listing has one row a week, so these windows stay small.
    history = Window.partitionBy("agency", "listing_id").orderBy("week")
    earlier = F.last("price", ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1))
    moves = weekly.withColumns({"last_week": F.lag("week").over(history), "last_price": earlier}).drop("listing_id")
    if since is not None:
        # The week before tells how many listings are gone.
        moves = moves.filter(F.col("week") >= F.date_sub(since, 7))
    # Both the counts and the medians read these rows.
    moves = stored(moves, "weekly-moves")
    counts = moves.groupBy("agency", "week").agg(
        F.count(F.lit(1)).alias("on_sale"),
        F.count_if(F.col("last_week").isNull()).alias("new"),
        F.count_if(F.datediff("week", "last_week") == 7).alias("stayed"),
        F.count_if(F.col("price") < F.col("last_price")).alias("cheaper"),
        F.count_if(F.col("price") > F.col("last_price")).alias("dearer"),
    )
    weeks = Window.partitionBy("agency").orderBy("week")
    follows = F.datediff("week", F.lag("week").over(weeks)) == 7
    gone = F.when(follows, F.lag("on_sale").over(weeks) - F.col("stayed")).otherwise(0)

    keys = ["agency", "week"]
    reported = F.lit(True) if since is None else F.col("week") >= since
    prices = moves.filter(reported & F.col("price").isNotNull()).groupBy(*keys, F.col("price").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    medians = percentiles(rank_values(prices, keys), keys, {"median_price": 0.5}).drop("n")
    report = counts.withColumn("gone", gone).filter(reported).join(medians, keys, "left")
    return report.select(*keys, "on_sale", "new", "gone", "cheaper", "dearer", "median_price")
