"""Price index from repeated prices of the same homes."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from realtyflow.functions.numbers import finite_or_null
from realtyflow.operators.market import monday_of
from realtyflow.streaming.stock_stream import KEYS


def repeat_price_index(exports: DataFrame) -> DataFrame:
    """``week, changes, price_index``: a weekly index, 100 in the first week, that a changing mix of homes doesn't move.

    ``exports`` has ``agency, listing_id, exported_at`` and a numeric
    ``price``.  Each two successive weeks in which a home has a price give one
    change; the index is what fits all changes best, by least squares in the
    logarithm.  Weeks that no chain of changes links to the first one get null.

    The changes are summed for each pair of weeks.  What is left to solve has a
    row per week and at most the square of their number of pairs, however many homes there are.
    """
    price = finite_or_null("price")
    price = F.when((price > 0) & (price < math.inf), price)
    weekly = exports.groupBy(*KEYS, monday_of(F.col("exported_at")).alias("week")).agg(F.min(price).alias("price")).filter("price is not null")
    # A listing has one row a week, so these windows stay small.
    order = Window.partitionBy(*KEYS).orderBy("week")
    steps = weekly.select("week", F.lag("week").over(order).alias("before"), (F.log("price") - F.log(F.lag("price").over(order))).alias("change"))
    pairs = steps.groupBy("week", "before").agg(F.count("change").alias("n"), F.sum("change").alias("change")).collect()
    weeks = sorted({p.week for p in pairs})
    at = {week: i for i, week in enumerate(weeks)}
    links = [(at[p.before], at[p.week], p.n, p.change) for p in pairs if p.before is not None]
    index = _fit(len(weeks), sorted(links))
    changes = [sum(n for _, later, n, _ in links if later == i) for i in range(len(weeks))]
    schema = "week date, changes long, price_index double"
    return exports.sparkSession.createDataFrame(list(zip(weeks, changes, index)), schema)


def _fit(count: int, links: list[tuple[int, int, int, float]]) -> list[float | None]:
    reached, grown = {0}, True
    while grown:
        near = {i for a, b, *_ in links if a in reached or b in reached for i in (a, b)}
        grown = not near <= reached
        reached |= near
    if not count:
        return []
    square, right = np.zeros((count, count)), np.zeros(count)
    for a, b, n, change in links:
        square[[a, b], [a, b]] += n
        square[[a, b], [b, a]] -= n
        right[a] -= change
        right[b] += change
    free = sorted(reached - {0})
    values = dict(zip(free, np.linalg.solve(square[np.ix_(free, free)], right[free]).tolist())) | {0: 0.0}
    return [100 * math.exp(values[i]) if i in values else None for i in range(count)]
