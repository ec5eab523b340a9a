"""Clusters of high and low prices on the grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.columns import CELL_ID, CELL_LAT, CELL_LON
from realtyflow.operators.grid import GRID_EDGES


def hot_spots(cells: DataFrame, value: str = "mean_price", edges: int = GRID_EDGES) -> DataFrame:
    """Getis-Ord score of every grid cell: how far its neighbourhood's mean ``value`` is from chance.

    The neighbourhood is the cell and those around it that are in ``cells``.
    Columns: the cell, ``value``, ``cells`` in the neighbourhood and ``score``, which is
    null if the neighbourhood holds all cells or all values are equal.
    """
    side, index = edges - 1, F.col(CELL_ID) - 1
    row, column = F.floor(index / side), index % side
    own = cells.select(CELL_ID, CELL_LAT, CELL_LON, value)
    shifts = F.array(*(F.struct(F.lit(i).alias("up"), F.lit(j).alias("right")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    # A grid has a few hundred cells, so their copies to all neighbours are few too.
    sent = own.select(row.alias("row"), column.alias("column"), F.col(value).alias("near"), F.explode(shifts).alias("by"))
    sent = sent.filter((F.col("column") + F.col("by.right")).between(0, side - 1))
    sent = sent.select(((F.col("row") + F.col("by.up")) * side + F.col("column") + F.col("by.right") + 1).alias(CELL_ID), "near")
    sums = sent.groupBy(CELL_ID).agg(F.count(F.lit(1)).cast("int").alias("cells"), F.sum("near").alias("total"))
    n, mean, spread, differ = cells.agg(F.count(F.lit(1)), F.avg(value), F.stddev_pop(value), F.max(value) > F.min(value)).first()
    if not differ:
        return own.join(sums, CELL_ID).select(*own.columns, "cells", F.lit(None).cast("double").alias("score"))
    k = F.col("cells")
    expected = spread * F.sqrt(k * (n - k) / (n - 1))
    score = F.when(k < n, (F.col("total") - k * mean) / expected)
    return own.join(sums, CELL_ID).select(*own.columns, "cells", score.alias("score"))
