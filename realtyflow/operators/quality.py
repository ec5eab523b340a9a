"""Data-quality audits of the landing feeds.

Each audit is one aggregation plan.  Whole-row duplicates are found by
grouping on all data columns (Spark treats null as equal to null and NaN as
equal to NaN when grouping), with partial aggregation collapsing repeated
rows before they are shuffled.  Coordinate matching first reduces both sides
to one row per location, so the join between them cannot fan out or skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realtyflow.operators.cleaning import all_present, present
from realtyflow.functions.numbers import decimal_comma_number


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def audit(df: DataFrame, cols: list[str], union_name: str = "all", label: str | None = None,
          sources: dict[str, str] | None = None) -> DataFrame:
    """``(source, total_rows, distinct_rows, complete_rows)`` of ``df`` over ``cols``.

    With a ``label`` column and ``sources`` (output name -> label value), one
    row is produced per source plus one for all rows together (``union_name``),
    all from a single grouping of the rows.  Complete rows have no null and no
    NaN; distinct rows compare whole, null equal to null and NaN to NaN.
    """
    sources = sources or {}
    complete = all_present(df, cols)
    groups = df.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(label) == F.lit(value)).alias(f"_n{i}") for i, value in enumerate(sources.values())],
    ).withColumn("_complete", complete)
    aggs = [F.sum("_n").alias("total"), F.count(F.lit(1)).alias("distinct"),
            F.sum(F.when(F.col("_complete"), F.col("_n")).otherwise(0)).alias("complete")]
    for i in range(len(sources)):
        aggs += [
            F.sum(f"_n{i}").alias(f"total{i}"),
            F.count_if(F.col(f"_n{i}") > 0).alias(f"distinct{i}"),
            F.sum(F.when(F.col("_complete"), F.col(f"_n{i}")).otherwise(0)).alias(f"complete{i}"),
        ]
    one = groups.agg(*aggs)

    def row(name: str, suffix: str) -> Column:
        return F.struct(
            F.lit(name).alias("source"),
            F.coalesce(F.col(f"total{suffix}"), F.lit(0)).cast("long").alias("total_rows"),
            F.coalesce(F.col(f"distinct{suffix}"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.coalesce(F.col(f"complete{suffix}"), F.lit(0)).cast("long").alias("complete_rows"),
        )

    structs = [row(name, str(i)) for i, name in enumerate(sources)] + [row(union_name, "")]
    return one.select(F.inline(F.array(*structs)))


def _locations(points: DataFrame, lon: str, lat: str) -> DataFrame:
    """Rows whose position can match: both coordinates present and not NaN."""
    return points.filter(present(points, lon) & present(points, lat))


def match_coordinates(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct rows of ``left`` whose ``keys`` exactly equal those of some ``right`` row.

    Null and NaN never match.  Both sides are deduplicated before the semi
    join, so repeated rows and repeated points cost nothing extra.
    """
    lookup = reduce(lambda d, k: d.filter(present(d, k)), keys, right.select(*keys)).distinct()
    rows = reduce(lambda d, k: d.filter(present(d, k)), keys, left).distinct()
    return rows.join(lookup, keys, "left_semi")


def key_coverage(rows: DataFrame, points: DataFrame, scopes: dict[str, Column],
                 lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Per scope: ``areas`` (all rows), ``covered`` and ``uncovered`` rows.

    ``scopes`` maps a scope name to a predicate over ``points``.  A row is
    covered when some point of the scope has exactly its position.  Rows are
    counted per location and points reduced to one flag set per location
    first, so the join pairs distinct locations only.
    """
    names = list(scopes)
    flags = _locations(points, lon, lat).groupBy(lon, lat).agg(
        *[F.max(cond.cast("int")).alias(f"_s{i}") for i, cond in enumerate(scopes.values())]
    )
    per_location = rows.groupBy(lon, lat).agg(F.count(F.lit(1)).alias("_n"))
    joined = per_location.join(flags, [lon, lat], "left")
    one = joined.agg(
        F.sum("_n").alias("areas"),
        *[F.sum(F.when(F.col(f"_s{i}") == 1, F.col("_n")).otherwise(0)).alias(f"covered{i}")
          for i in range(len(names))],
    )
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("scope"),
                        F.coalesce(F.col("areas"), F.lit(0)).cast("long").alias("areas"),
                        F.coalesce(F.col(f"covered{i}"), F.lit(0)).cast("long").alias("covered"),
                        (F.coalesce(F.col("areas"), F.lit(0)) - F.coalesce(F.col(f"covered{i}"), F.lit(0)))
                        .cast("long")
                        .alias("uncovered"),
                    )
                    for i, name in enumerate(names)
                ]
            )
        )
    )


def reconcile(points: DataFrame, side: Column, cols: list[str]) -> DataFrame:
    """Overlap of two feeds stacked in ``points``; ``side`` is true for the first feed.

    One row: ``rows_a, rows_b, union_rows, union_distinct, only_a, only_b,
    shared``; rows are compared whole over ``cols`` (null equal to null).
    """
    per_point = points.groupBy(*cols).agg(
        F.count_if(side).alias("_a"), F.count_if(~side).alias("_b")
    )
    return per_point.agg(
        F.sum("_a").cast("long").alias("rows_a"),
        F.sum("_b").cast("long").alias("rows_b"),
        (F.sum("_a") + F.sum("_b")).cast("long").alias("union_rows"),
        F.count(F.lit(1)).alias("union_distinct"),
        F.count_if((F.col("_a") > 0) & (F.col("_b") == 0)).alias("only_a"),
        F.count_if((F.col("_a") == 0) & (F.col("_b") > 0)).alias("only_b"),
        F.count_if((F.col("_a") > 0) & (F.col("_b") > 0)).alias("shared"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
               ("rows_a", "rows_b", "union_rows", "union_distinct", "only_a", "only_b", "shared")])


def price_repair_audit(feed: DataFrame, by: str = "agency", text: str = "price") -> DataFrame:
    """Per ``by``: rows, price texts present, parsed, failed, distinct texts, mean parsed price."""
    price = decimal_comma_number(text)
    parsed = price.isNotNull() & ~F.isnan(price)
    present_text = F.col(text).isNotNull()
    return feed.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(present_text).alias("text_present"),
        F.count_if(parsed).alias("parsed"),
        F.count_if(present_text & ~F.coalesce(parsed, F.lit(False))).alias("failed"),
        F.count_distinct(F.col(text)).alias("text_distinct"),
        F.avg(F.when(parsed, price)).alias("mean_price"),
    )
