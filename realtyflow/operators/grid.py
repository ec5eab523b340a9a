"""Latitude/longitude grid: extent, intervals, cells and cell placement.

The grid is built over a padded, whole-degree extent of one chosen table
(the silver areas): latitude runs from ``floor(min)`` to ``ceil(max) + 1`` and
longitude from ``floor(min) - 1`` to ``ceil(max)``.  Each axis has 30 evenly
spaced edges, hence 29 right-closed intervals, and the grid has 29 x 29 = 841
cells numbered ``i_lat * 29 + i_lon + 1`` (latitude-major, 1-based).  A point
belongs to the cell with ``lat_low < lat <= lat_high`` and
``lon_low < lon <= lon_high``; a point on the lowest edge of an axis is in no
cell.

Placement is a range join in meaning but needs no join at all: the extent is
one small aggregate row whose values enter the plan as literals, and each
point's cell and centre are
computed by column arithmetic (``realtyflow.functions.intervals``) with the
same edge expressions that build the grid table, so both agree bit for bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realtyflow.columns import CELL_ID, CELL_LAT, CELL_LON
from realtyflow.functions.intervals import edge, with_interval_index
from realtyflow.functions.numbers import finite_or_null

#: Evenly spaced edges per axis; the grid has ``(GRID_EDGES - 1) ** 2`` cells.
GRID_EDGES = 30


def grid_extent(df: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """One row ``lat_lo, lat_hi, lon_lo, lon_hi``: the padded whole-degree extent."""
    x, y = finite_or_null(F.col(lon)), finite_or_null(F.col(lat))
    return df.agg(
        F.floor(F.min(y)).cast("double").alias("lat_lo"),
        (F.ceil(F.max(y)) + 1).cast("double").alias("lat_hi"),
        (F.floor(F.min(x)) - 1).cast("double").alias("lon_lo"),
        F.ceil(F.max(x)).cast("double").alias("lon_hi"),
    )


def extent_value(extent: DataFrame | dict) -> dict:
    """The one-row extent, computed now, as a dict of floats; such a dict is returned as it is."""
    return extent if isinstance(extent, dict) else extent.first().asDict()


def _axis(e: dict, axis: str) -> tuple[Column, Column]:
    return F.lit(e[f"{axis}_lo"]).cast("double"), F.lit(e[f"{axis}_hi"]).cast("double")


def axis_intervals(extent: DataFrame, edges: int = GRID_EDGES) -> DataFrame:
    """``(axis, idx, low, high, centre)``: the intervals of both axes, ``2 * (edges - 1)`` rows."""
    n = edges - 1
    out = None
    for axis in ("lat", "lon"):
        lo, hi = F.col(f"{axis}_lo"), F.col(f"{axis}_hi")
        rows = extent.select(lo.alias("lo"), hi.alias("hi"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("idx"))
        low = edge(F.col("idx"), F.col("lo"), F.col("hi"), n)
        high = edge(F.col("idx") + 1, F.col("lo"), F.col("hi"), n)
        rows = rows.select(
            F.lit(axis).alias("axis"),
            F.col("idx").cast("int").alias("idx"),
            low.alias("low"),
            high.alias("high"),
            ((low + high) / 2).alias("centre"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def build_grid(extent: DataFrame, edges: int = GRID_EDGES) -> DataFrame:
    """The grid: ``district_number, lat_low, lat_high, lon_low, lon_high`` and the centre."""
    n = edges - 1
    cells = extent.select("*", F.explode(F.sequence(F.lit(0), F.lit(n * n - 1))).alias("k"))
    i_lat, i_lon = (F.col("k") / n).cast("int"), F.col("k") % n
    lat_lo, lat_hi, lon_lo, lon_hi = F.col("lat_lo"), F.col("lat_hi"), F.col("lon_lo"), F.col("lon_hi")
    lat_low, lat_high = edge(i_lat, lat_lo, lat_hi, n), edge(i_lat + 1, lat_lo, lat_hi, n)
    lon_low, lon_high = edge(i_lon, lon_lo, lon_hi, n), edge(i_lon + 1, lon_lo, lon_hi, n)
    return cells.select(
        (F.col("k") + 1).cast("int").alias(CELL_ID),
        lat_low.alias("lat_low"),
        lat_high.alias("lat_high"),
        lon_low.alias("lon_low"),
        lon_high.alias("lon_high"),
        ((lat_low + lat_high) / 2).alias(CELL_LAT),
        ((lon_low + lon_high) / 2).alias(CELL_LON),
    )


def place_on_grid(
    df: DataFrame,
    extent: DataFrame | dict,
    lon: str = "longitude",
    lat: str = "latitude",
    edges: int = GRID_EDGES,
    centre: bool = True,
) -> DataFrame:
    """Add ``district_number`` (null outside the grid) and, with ``centre``, the cell centre.

    The centre columns ``district_plt_lat`` and ``district_plt_lon`` are null
    exactly when the cell id is null.
    """
    n = edges - 1
    e = extent_value(extent)
    lat_lo, lat_hi = _axis(e, "lat")
    lon_lo, lon_hi = _axis(e, "lon")
    placed = with_interval_index(df, F.col(lat), lat_lo, lat_hi, n, "_i_lat")
    placed = with_interval_index(placed, F.col(lon), lon_lo, lon_hi, n, "_i_lon")
    cols = {CELL_ID: (F.col("_i_lat") * n + F.col("_i_lon") + 1).cast("int")}
    if centre:
        il, jl = F.col("_i_lat"), F.col("_i_lon")
        both = il.isNotNull() & jl.isNotNull()
        cols[CELL_LAT] = F.when(both, (edge(il, lat_lo, lat_hi, n) + edge(il + 1, lat_lo, lat_hi, n)) / 2)
        cols[CELL_LON] = F.when(both, (edge(jl, lon_lo, lon_hi, n) + edge(jl + 1, lon_lo, lon_hi, n)) / 2)
    return placed.withColumns(cols).drop("_i_lat", "_i_lon")


def place_inside(df: DataFrame, extent: DataFrame | dict, lon: str = "longitude", lat: str = "latitude",
                 edges: int = GRID_EDGES) -> DataFrame:
    """The rows that lie in a cell, with its id and centre.

    Rows outside are filtered by their coordinates, and the id is never null.
    Spark then has no null check on the id to push below the placement, which
    would repeat its arithmetic in every filter.
    """
    e = extent_value(extent)
    for column, axis in ((lon, "lon"), (lat, "lat")):
        low, high = _axis(e, axis)
        df = df.filter((F.col(column) > low) & (F.col(column) <= high))
    placed = place_on_grid(df, e, lon, lat, edges)
    return placed.withColumn(CELL_ID, F.coalesce(CELL_ID, F.lit(0)))


def assign_cell(df: DataFrame, extent: DataFrame, lon: str = "longitude", lat: str = "latitude",
                edges: int = GRID_EDGES) -> DataFrame:
    """Add only ``district_number``: the cell holding the point, or null."""
    return place_on_grid(df, extent, lon, lat, edges, centre=False)


def grid_misses(df: DataFrame, source: str, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """One row: ``rows, placed, no_position, outside`` of a table placed on the grid."""
    no_position = F.col(lon).isNull() | F.col(lat).isNull()
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(CELL_ID).isNotNull()).alias("placed"),
        F.count_if(no_position).alias("no_position"),
        F.count_if(F.col(CELL_ID).isNull() & ~no_position).alias("outside"),
    ).select(F.lit(source).alias("source"), "rows", "placed", "no_position", "outside")
