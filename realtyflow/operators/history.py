"""What repeated exports tell of each listing: how long it stayed, and how it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from realtyflow.columns import LISTING_COLUMNS
from realtyflow.operators.market import monday_of
from realtyflow.streaming.stock_stream import KEYS, states_by_export


def time_on_market(exports: DataFrame) -> DataFrame:
    """Share of each agency's homes that stay on sale longer than so many weeks, by the Kaplan-Meier estimate.

    ``exports`` has ``agency, listing_id, exported_at``.  A listing's ``weeks``
    run from its first to its last export.  Those exported in the agency's last
    week are still on sale: they count as staying at least so long, not as gone.
    Columns: ``agency, weeks, at_risk, gone, still_on_sale, remaining``.
    """
    week = monday_of(F.col("exported_at"))
    spans = exports.groupBy(*KEYS).agg(F.min(week).alias("first"), F.max(week).alias("last"))
    ends = exports.groupBy("agency").agg(F.max(week).alias("end"))
    open_ = F.col("last") == F.col("end")
    weeks = (F.datediff("last", "first") / 7 + 1).cast("int")
    counts = spans.join(ends, "agency").groupBy("agency", weeks.alias("weeks")).agg(
        F.count_if(~open_).alias("gone"), F.count_if(open_).alias("still_on_sale")
    )
    # One row for each duration, so these windows stay small.
    longer = Window.partitionBy("agency").orderBy(F.desc("weeks"))
    counts = counts.withColumn("at_risk", F.sum(F.col("gone") + F.col("still_on_sale")).over(longer))
    shorter = Window.partitionBy("agency").orderBy("weeks")
    remaining = F.product(1 - F.col("gone") / F.col("at_risk")).over(shorter)
    return counts.select("agency", "weeks", "at_risk", "gone", "still_on_sale", remaining.alias("remaining"))


def listing_periods(states: DataFrame) -> DataFrame:
    """One row for each stretch of exports in which a listing stayed the same.

    ``states`` are those of ``listing_states``.  Columns: the listing,
    ``valid_from``, ``valid_to`` (null for the last), the number of ``exports``
    and the listing's values.  A state that returns starts a period of its own.
    """
    values = F.struct(*(F.col(f"newest.{c}.value").alias(c) for c in LISTING_COLUMNS))
    # A listing has few exports, so these windows stay small.
    order = Window.partitionBy(*KEYS).orderBy("exported_at")
    exports = states_by_export(states).select(*KEYS, "exported_at", values.alias("state"))
    exports = exports.withColumns({
        "before": F.lag("state").over(order),
        "place": F.row_number().over(order).cast("long"),
        "count": F.count(F.lit(1)).over(Window.partitionBy(*KEYS)),
    })
    changed = exports.filter(~F.col("before").eqNullSafe(F.col("state")))
    return changed.select(
        *KEYS,
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(order).alias("valid_to"),
        (F.coalesce(F.lead("place").over(order), F.col("count") + 1) - F.col("place")).alias("exports"),
        "state.*",
    )
