"""The weekly market report, kept up to date month by month.

A folder holds two tables, both with one part for each month of landing:
``prices``, what each listing cost in the weeks that landed then, and
``report``, the whole report as it stood after that month.  A run replaces only
its own month's parts, so it can be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from realtyflow.functions.numbers import finite_or_null
from realtyflow.operators.market import monday_of, weekly_movement

LISTING = ["agency", "listing_id"]


def month_of(time: Column) -> Column:
    """First day of a timestamp's month, in UTC whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")), "month")


def weekly_prices(exports: DataFrame) -> DataFrame:
    """Each listing's lowest price a week: ``agency, listing_id, exported_at`` (the week's first moment) and ``price``."""
    monday = F.timestamp_seconds(F.unix_date(monday_of(F.col("exported_at"))).cast("long") * 86400)
    return exports.groupBy(*LISTING, monday.alias("exported_at")).agg(F.min(finite_or_null("price")).alias("price"))


def refresh_month(landed: DataFrame, folder: str, month: dt.date, previous: dt.date | None) -> None:
    """Bring the report in ``folder`` up to date with the exports that landed in ``month``.

    ``landed`` has those rows alone: ``agency, listing_id, exported_at`` and a
    numeric ``price``.  ``previous`` is the month run before, if any.  Weeks
    before the earliest one that landed keep their rows; from there on the
    report is made anew, compared with what each listing cost before.
    """
    spark = landed.sparkSession
    # The earliest week is noted while the prices are written.
    written = Observation()
    new_prices = weekly_prices(landed).observe(written, F.unix_micros(F.min("exported_at")).alias("first"))
    new_prices.write.mode("overwrite").parquet(f"{folder}/prices/month={month}")
    first = written.get["first"]
    if first is None:
        raise ValueError(f"no exports landed in {month}")
    since = F.timestamp_micros(F.lit(first))
    prices = spark.read.parquet(f"{folder}/prices").filter(F.col("month") <= F.lit(month)).drop("month")
    # A listing has few rows here.  Dealt out by listing, they need no other shuffle to be followed from week to week.
    report = weekly_movement(prices.repartition(*LISTING), monday_of(since))
    if previous:
        earlier = spark.read.parquet(f"{folder}/report/month={previous}")
        report = report.unionByName(earlier.filter(F.col("week") < monday_of(since)))
    report.write.mode("overwrite").parquet(f"{folder}/report/month={month}")


def report_changes(versions: DataFrame) -> DataFrame:
    """How many rows each month added to the report and changed in it: ``month, added, changed``.

    ``versions`` is the table ``report``: the whole report after each month.
    """
    figures = F.struct(*(c for c in versions.columns if c not in ("agency", "week", "month")))
    # A week has one row for each month of landing since.
    history = Window.partitionBy("agency", "week").orderBy("month")
    rows = versions.select(
        "month",
        F.lag("month").over(history).isNull().alias("is_new"),
        figures.eqNullSafe(F.lag(figures).over(history)).alias("is_same"),
    )
    return rows.groupBy("month").agg(
        F.count_if("is_new").alias("added"), F.count_if(~F.col("is_new") & ~F.col("is_same")).alias("changed")
    )
