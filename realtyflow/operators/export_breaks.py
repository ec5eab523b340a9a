"""Gaps, drops and jumps in the agencies' weekly exports."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Departure from the usual level that is ignored, and the sum of departures that raises an alarm.
SLACK, LIMIT = 0.1, 0.5


def _follow(weeks: pd.DataFrame) -> pd.DataFrame:
    """Add ``level`` and ``alarm`` to one agency's weeks by two running sums of departures from the level."""
    levels, alarms, earlier, up, down = [], [], None, 0.0, 0.0
    weeks = weeks.sort_values("week")
    for on_sale in weeks["on_sale"]:
        level = alarm = None
        if earlier:
            level = sum(earlier) / len(earlier)
            up = max(0.0, up + on_sale / level - 1 - SLACK)
            down = max(0.0, down + 1 - SLACK - on_sale / level)
            alarm = "up" if round(up, 6) > LIMIT else "down" if round(down, 6) > LIMIT else None
        elif earlier is None and on_sale:
            earlier, up, down = [], 0.0, 0.0
        if alarm:
            earlier = None
        elif earlier is not None:
            earlier.append(on_sale)
        levels.append(level)
        alarms.append(alarm)
    return weeks.assign(level=levels, alarm=alarms)


def export_breaks(report: DataFrame) -> DataFrame:
    """``agency, week, on_sale, level, alarm`` for every calendar week from an agency's first to its last export.

    ``report`` has ``agency, week, on_sale`` for weeks with exports.  ``level``
    is the mean of the earlier weeks since the last alarm.  An alarm, ``up`` or
    ``down``, is raised once departures from it add up, and the level is then learned anew.
    """
    spans = report.groupBy("agency").agg(F.min("week").alias("first"), F.max("week").alias("last"))
    every = spans.select("agency", F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week"))
    weeks = every.join(report.select("agency", "week", "on_sale"), ["agency", "week"], "left").fillna(0, ["on_sale"])
    # An agency has one row a week.
    return weeks.groupBy("agency").applyInPandas(_follow, "agency string, week date, on_sale long, level double, alarm string")
