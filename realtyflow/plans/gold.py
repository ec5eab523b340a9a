"""Queries of the gold layer: outlier trims, price and supply reports, the grid."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.columns import CELL_ID, CELL_LAT, CELL_LON
from realtyflow.operators import colocation, grid, reports, stats
from realtyflow.operators.binning import equal_width_bins as add_bin
from realtyflow.operators.cleaning import drop_incomplete, located
from realtyflow.operators.outliers import sigma_filter, trim_report
from realtyflow.plans.layers import (
    TRIM_COLUMNS,
    TRIM_SIGMAS,
    area_extent_of,
    clean_listings_of,
    placed_areas,
    placed_listings,
    silver_areas_of,
    silver_listings_of,
)

# Marker sizes of the map layers: the value divided by a per-layer scale.
LISTING_SIZE_DIVISOR = 10000.0
CELL_MEAN_SIZE_DIVISOR = 200.0
CELL_EXTREME_SIZE_DIVISOR = 1000.0


# --- outlier trims -----------------------------------------------------------

def sigma_filter_price(spark: SparkSession, root: str) -> DataFrame:
    """Silver listings within three sample deviations of the mean price."""
    return sigma_filter(silver_listings_of(spark, root), "price", TRIM_SIGMAS, ddof=1)


def sigma_filter_population(spark: SparkSession, root: str) -> DataFrame:
    """Silver listings within three population deviations of the mean price."""
    return sigma_filter(silver_listings_of(spark, root), "price", TRIM_SIGMAS, ddof=0)


def sigma_filter_upper_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Silver listings below the mean room count plus three sample deviations."""
    return sigma_filter(silver_listings_of(spark, root), "Rooms", TRIM_SIGMAS, ddof=1, side="upper")


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Silver listings trimmed on price, then on rooms."""
    return clean_listings_of(spark, root)


def outlier_trim_report(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and row counts of both trimming stages."""
    return trim_report(silver_listings_of(spark, root), TRIM_COLUMNS, TRIM_SIGMAS)


#: Groups of the box-plot figures: before and after trimming.
BOX_GROUPS = ["stage", "column"]


def _box_values(spark: SparkSession, root: str) -> DataFrame:
    """Ranked values of price and rooms before and after trimming."""
    stages = {"before": silver_listings_of(spark, root), "after": clean_listings_of(spark, root)}
    before, after = (
        stats.value_counts(table, TRIM_COLUMNS).select(F.lit(stage).alias("stage"), "*") for stage, table in stages.items()
    )
    return stats.rank_values(before.union(after), BOX_GROUPS)


def _every_box(spark: SparkSession, found: DataFrame, **other: tuple) -> DataFrame:
    """``found`` with a row for every stage and column, also for those without values; their counts are 0."""
    values = {"stage": ("before", "after"), "column": tuple(TRIM_COLUMNS), **other}
    rows = spark.createDataFrame(list(product(*values.values())), ", ".join(f"`{name}` string" for name in values))
    return rows.join(found, list(values), "left")


def box_summary(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures of price and rooms before and after trimming."""
    boxes = stats.box_summary(_box_values(spark, root), BOX_GROUPS)
    return _every_box(spark, boxes).fillna(0, ["n", "beyond"])


def box_figure_ranks(spark: SparkSession, root: str) -> DataFrame:
    """How many prices and room counts lie below, at and above each box-plot figure, to check the figures by counting."""
    values = _box_values(spark, root)
    ranks = stats.figure_ranks(values, stats.box_summary(values, BOX_GROUPS), BOX_GROUPS)
    return _every_box(spark, ranks, figure=stats.BOX_FIGURES).fillna(0, ["below", "equal", "above"])


# --- price and supply reports ------------------------------------------------

def price_by_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Mean clean price per number of rooms, rooms ascending."""
    return reports.mean_by(clean_listings_of(spark, root), "Rooms", "price", "mean_price")


def price_by_bedrooms(spark: SparkSession, root: str) -> DataFrame:
    """Mean clean price per number of bedrooms, bedrooms ascending, null first."""
    return reports.mean_by(clean_listings_of(spark, root), "Bedrooms", "price", "mean_price")


def supply_by_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Clean listings per number of rooms, rooms descending."""
    return reports.frequency(clean_listings_of(spark, root), "Rooms")


def supply_by_bedrooms(spark: SparkSession, root: str) -> DataFrame:
    """Clean listings per number of bedrooms, bedrooms descending, null last."""
    return reports.frequency(clean_listings_of(spark, root), "Bedrooms")


def equal_width_bins(spark: SparkSession, root: str) -> DataFrame:
    """Clean listings with the equal-width bin of their rooms and bedrooms."""
    clean = clean_listings_of(spark, root)
    return add_bin(add_bin(clean, "Rooms", out="room_bin"), "Bedrooms", out="bedroom_bin")


def room_band_prices(spark: SparkSession, root: str) -> DataFrame:
    """Mean rooms and price per room band, highest price first."""
    return reports.band_means(clean_listings_of(spark, root), "Rooms")


def bedroom_band_prices(spark: SparkSession, root: str) -> DataFrame:
    """Mean bedrooms and price per bedroom band, highest price first."""
    return reports.band_means(clean_listings_of(spark, root), "Bedrooms")


def price_band_means(spark: SparkSession, root: str) -> DataFrame:
    """Listings, mean price and mean rooms per equal-width price band."""
    return reports.band_summary(clean_listings_of(spark, root), "price", "Rooms")


def value_by_proximity(spark: SparkSession, root: str) -> DataFrame:
    """Plain mean of area median house values per ocean proximity, highest first."""
    return reports.mean_by(
        silver_areas_of(spark, root), "ocean_proximity", "median_house_value", "median_house_value",
        descending=True, order_by="median_house_value",
    )


# --- map layers --------------------------------------------------------------

def listing_price_map(spark: SparkSession, root: str) -> DataFrame:
    """Clean listings as map points sized and coloured by price."""
    return reports.map_layer(
        clean_listings_of(spark, root), "longitude", "latitude",
        F.col("price") / LISTING_SIZE_DIVISOR, F.col("price"),
    )


#: Area map layers: name -> (size column, size divisor, colour column).
AREA_LAYERS = {
    "population": ("population", 100.0, "median_house_value"),
    "rooms": ("total_rooms", 100.0, "total_rooms"),
    "bedrooms": ("total_bedrooms", 50.0, "total_bedrooms"),
    "income": ("median_income", 1.0, "median_income"),
}


def area_map_layers(spark: SparkSession, root: str) -> DataFrame:
    """Silver areas as four map layers, from one scan of the table."""
    areas = silver_areas_of(spark, root)
    layers = F.array(
        *[
            F.struct(
                F.lit(name).alias("layer"),
                F.col("longitude").alias("x"),
                F.col("latitude").alias("y"),
                (F.col(size) / F.lit(divisor)).alias("size"),
                F.col(colour).alias("colour"),
            )
            for name, (size, divisor, colour) in AREA_LAYERS.items()
        ]
    )
    return areas.select(F.inline(layers))


def cell_price_maps(spark: SparkSession, root: str) -> DataFrame:
    """Mean, maximum and minimum cell prices as map layers at the cell centres."""
    cells = _cell_stats(spark, root)
    layers = F.array(
        *[
            F.struct(
                F.lit(kind).alias("layer"),
                F.col(CELL_ID).alias(CELL_ID),
                F.col(CELL_LON).alias("x"),
                F.col(CELL_LAT).alias("y"),
                (F.col(f"{kind}_price") / F.lit(divisor)).alias("size"),
                F.col(f"{kind}_price").alias("colour"),
            )
            for kind, divisor in (
                ("mean", CELL_MEAN_SIZE_DIVISOR),
                ("max", CELL_EXTREME_SIZE_DIVISOR),
                ("min", CELL_EXTREME_SIZE_DIVISOR),
            )
        ]
    )
    return cells.select(F.inline(layers))


# --- grid --------------------------------------------------------------------

def axis_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The 29 intervals of each padded axis of the area extent."""
    return grid.axis_intervals(area_extent_of(spark, root))


def grid_build(spark: SparkSession, root: str) -> DataFrame:
    """The 841 grid cells over the area extent."""
    return grid.build_grid(area_extent_of(spark, root))


def grid_centres(spark: SparkSession, root: str) -> DataFrame:
    """Clean listings with their cell id and cell centre."""
    return placed_listings(clean_listings_of(spark, root), area_extent_of(spark, root))


def grid_assign(spark: SparkSession, root: str) -> DataFrame:
    """Clean listings with the id of the cell holding them, or null."""
    return grid.assign_cell(clean_listings_of(spark, root), area_extent_of(spark, root))


def grid_assign_listing_extent(spark: SparkSession, root: str) -> DataFrame:
    """Clean listings placed on a grid built over their own extent."""
    clean = clean_listings_of(spark, root)
    return grid.assign_cell(clean, grid.grid_extent(located(clean)))


def area_cells(spark: SparkSession, root: str) -> DataFrame:
    """Silver areas inside the grid with their cell id and centre."""
    areas = silver_areas_of(spark, root)
    return placed_areas(areas, grid.grid_extent(areas))


def grid_misses(spark: SparkSession, root: str) -> DataFrame:
    """Rows of clean listings and silver areas placed, without position, or outside."""
    extent = area_extent_of(spark, root)
    listings = grid.assign_cell(clean_listings_of(spark, root), extent)
    areas = grid.assign_cell(silver_areas_of(spark, root), extent)
    return grid.grid_misses(listings, "listings").unionByName(grid.grid_misses(areas, "areas"))


def _cell_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.cell_stats(grid.place_inside(clean_listings_of(spark, root), area_extent_of(spark, root)))


def cell_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per cell: listings, mean, max and min price, mean position and centre."""
    return _cell_stats(spark, root)


def cell_mean_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean clean price per cell with mean position and centre."""
    return reports.cell_price(_cell_stats(spark, root), "mean")


def cell_max_price(spark: SparkSession, root: str) -> DataFrame:
    """Highest clean price per cell with mean position and centre."""
    return reports.cell_price(_cell_stats(spark, root), "max")


def cell_min_price(spark: SparkSession, root: str) -> DataFrame:
    """Lowest clean price per cell with mean position and centre."""
    return reports.cell_price(_cell_stats(spark, root), "min")


def _cell_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Complete areas and complete clean listings that lie in a grid cell."""
    areas = silver_areas_of(spark, root)
    extent = grid.extent_value(grid.grid_extent(areas))
    return grid.place_inside(areas, extent), grid.place_inside(drop_incomplete(clean_listings_of(spark, root)), extent)


def grid_colocation_join(spark: SparkSession, root: str) -> DataFrame:
    """Every complete pair of a silver area and a clean listing in the same cell."""
    return colocation.join_on_cell(*_cell_sides(spark, root))


def colocation_cells(spark: SparkSession, root: str) -> DataFrame:
    """Areas, listings, pairs and mean price per cell and ocean proximity."""
    return colocation.colocation_cells(*_cell_sides(spark, root))


def colocated_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean clean price per ocean proximity over the area and listing pairs of each cell."""
    return colocation.colocated_mean(colocation_cells(spark, root))
