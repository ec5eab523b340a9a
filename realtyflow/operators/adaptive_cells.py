"""Map cells that are small where many homes are on sale and large where few are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.operators.grid import extent_value
from realtyflow.sources.tables import stored

_BOUNDS = ["lon_low", "lon_high", "lat_low", "lat_high"]


def adaptive_cells(listings: DataFrame, extent: DataFrame | dict, most: int = 1000) -> DataFrame:
    """``level``, bounds, ``listings`` and ``mean_price`` of the cells that hold any listing.

    The first cell spans the extent.  A cell with more than ``most`` listings,
    not all in one position, is split in the middle of both axes, and so on.
    Lower bounds are exclusive, upper ones inclusive; listings outside the extent are left out.

    Each step looks only at the positions in cells that still have to be split.
    """
    e = extent_value(extent)
    bounds = {f"{axis}_{end}": F.lit(e[f"{axis}_{short}"]).cast("double") for axis in ("lon", "lat") for end, short in (("low", "lo"), ("high", "hi"))}
    spots = listings.groupBy("longitude", "latitude").agg(
        F.count(F.lit(1)).alias("n"), F.count("price").alias("priced"), F.sum("price").alias("total")
    )
    inside = (F.col("longitude") > bounds["lon_low"]) & (F.col("longitude") <= bounds["lon_high"])
    inside &= (F.col("latitude") > bounds["lat_low"]) & (F.col("latitude") <= bounds["lat_high"])
    spots, level, closed = spots.filter(inside).withColumns(bounds), 0, []
    while True:
        spots = stored(spots, "positions")
        cells = spots.groupBy(*_BOUNDS).agg(
            F.sum("n").alias("listings"), F.try_divide(F.sum("total"), F.sum("priced")).alias("mean_price"), F.count(F.lit(1)).alias("positions")
        )
        cells = stored(cells, "cells")
        full = (F.col("listings") > most) & (F.col("positions") > 1)
        closed.append(cells.filter(~full).select(F.lit(level).alias("level"), *_BOUNDS, "listings", "mean_price"))
        crowded = cells.filter(full).select(*_BOUNDS)
        if crowded.isEmpty():
            return reduce(DataFrame.union, closed)
        spots, level = _halved(_halved(spots.join(crowded, _BOUNDS), "lon", "longitude"), "lat", "latitude"), level + 1


def _halved(spots: DataFrame, axis: str, position: str) -> DataFrame:
    """Narrow the cell of each position to the half that holds it."""
    low, high = F.col(f"{axis}_low"), F.col(f"{axis}_high")
    middle = (low + high) / 2
    above = F.col(position) > middle
    return spots.withColumns({f"{axis}_low": F.when(above, middle).otherwise(low), f"{axis}_high": F.when(above, high).otherwise(middle)})
