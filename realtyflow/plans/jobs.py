"""The bronze -> silver -> gold jobs.

``bronze_to_silver`` loads the agency stock, coverage and area feeds by name,
audits them (row, distinct and complete counts per feed; area coverage by
the agencies' coordinates), repairs each stock feed's price before the union,
and writes the silver listings and silver areas as CSV folders.

``silver_to_gold`` trims the silver listings (price, then rooms), writes the
clean listings and re-reads them, so every report starts from the written
table instead of recomputing the trims; it then places rows on the grid built
from the silver areas and writes the twelve report folders.

``run_pipeline`` runs both, gating gold on silver success, and reads gold's
input back from the silver folders.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.columns import (
    AREA_COLUMNS,
    COORDINATES,
    LISTING_COLUMNS,
    SILVER_AREAS_SCHEMA,
    SILVER_LISTINGS_FLOAT_SCHEMA,
    SILVER_LISTINGS_SCHEMA,
)
from realtyflow.operators import grid, reports
from realtyflow.plans.layers import (
    AGENCIES,
    area_stats,
    coverage_points,
    listing_feed,
    to_clean_listings,
    to_silver_areas,
    to_silver_listings,
)
from realtyflow.session import run_folder
from realtyflow.sources.csv_io import read_csv, readback_counts, write_csv
from realtyflow.sources.tables import stored

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverVariant:
    """How a silver run stores its tables."""

    price_type: str = "double"
    sep: str = ","
    listings_name: str = "listings"
    areas_name: str = "areas"


DEFAULT_SILVER = SilverVariant()
#: The float variant: 32-bit prices, semicolon files, ``*_raw`` folder names.
FLOAT_SILVER = SilverVariant("float", ";", "listings_raw", "areas_raw")


class PipelineError(RuntimeError):
    """A stage failed; later stages were not run."""


def landing_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five landing feeds by name."""
    listings, points = listing_feed(spark, root), coverage_points(spark, root)
    feeds = {}
    for name, value in AGENCIES.items():
        feeds[f"stocks_{name}"] = listings.filter(F.col("agency") == F.lit(value)).select(*LISTING_COLUMNS)
        feeds[f"coverage_{name}"] = points.filter(F.col("agency") == F.lit(value)).select(*COORDINATES)
    feeds["area_stats"] = area_stats(spark, root).select(*AREA_COLUMNS)
    return feeds


def bronze_audit(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The bronze audit: per-feed quality counts and area coverage by agency."""
    from realtyflow.plans.silver import key_coverage, quality_audit

    return quality_audit(spark, root), key_coverage(spark, root)


def bronze_to_silver(spark: SparkSession, root: str, silver_root: str,
                     variant: SilverVariant = DEFAULT_SILVER) -> DataFrame:
    """Write silver listings and areas under ``silver_root``; return ``(table, rows, columns)``."""
    feeds = landing_feeds(spark, root)
    counts, coverage = bronze_audit(spark, root)
    for row in counts.collect() + coverage.collect():  # a handful of summary rows
        log.info("bronze audit: %s", row.asDict())
    stocks = [to_silver_listings(feeds[f"stocks_{name}"], variant.price_type) for name in AGENCIES]
    listings = stocks[0]
    for other in stocks[1:]:
        listings = listings.union(other)
    areas = to_silver_areas(feeds["area_stats"])
    paths = {variant.listings_name: f"{silver_root}/{variant.listings_name}",
             variant.areas_name: f"{silver_root}/{variant.areas_name}"}
    write_csv(listings, paths[variant.listings_name], sep=variant.sep)
    write_csv(areas, paths[variant.areas_name], sep=variant.sep)
    return readback_counts(spark, paths, sep=variant.sep, schemas={
        variant.listings_name: SILVER_LISTINGS_FLOAT_SCHEMA if variant.price_type == "float"
        else SILVER_LISTINGS_SCHEMA,
        variant.areas_name: SILVER_AREAS_SCHEMA,
    })


#: Gold folders in the order they are written.
GOLD_TABLES = (
    "stocks_clean_initial_df",
    "mean_price_per_rooms",
    "mean_price_per_bedrooms",
    "address",
    "mean_price_per_district",
    "max_price_per_district",
    "min_price_per_district",
    "most_house_per_rooms",
    "most_house_per_bedrooms",
    "rooms_per_price_range",
    "bedrooms_per_price_range",
    "median_house_value_per_location",
)


def silver_to_gold(spark: SparkSession, listings: DataFrame, areas: DataFrame, gold_root: str) -> DataFrame:
    """Write the twelve gold folders under ``gold_root``; return ``(table, rows)``."""
    paths = {name: f"{gold_root}/{name}" for name in GOLD_TABLES}
    write_csv(to_clean_listings(listings), paths["stocks_clean_initial_df"])
    # Every report starts from the written clean table: the trims run once and
    # the lineage of the reports is cut at the written folder.
    clean = read_csv(spark, paths["stocks_clean_initial_df"], schema=SILVER_LISTINGS_SCHEMA)
    # Two small tables, each aggregated once, feed all reports on listings.
    sizes = stored(reports.size_totals(clean, ["Rooms", "Bedrooms"]), "size-totals")
    cells = stored(reports.cell_stats(grid.place_inside(clean, grid.grid_extent(areas))), "cell-stats")
    outputs = {
        "mean_price_per_rooms": reports.mean_of_totals(sizes, "Rooms"),
        "mean_price_per_bedrooms": reports.mean_of_totals(sizes, "Bedrooms"),
        "mean_price_per_district": reports.cell_price(cells, "mean"),
        "max_price_per_district": reports.cell_price(cells, "max"),
        "min_price_per_district": reports.cell_price(cells, "min"),
        "most_house_per_rooms": reports.frequency_of_totals(sizes, "Rooms"),
        "most_house_per_bedrooms": reports.frequency_of_totals(sizes, "Bedrooms"),
        "rooms_per_price_range": reports.band_means_of_totals(sizes, "Rooms"),
        "bedrooms_per_price_range": reports.band_means_of_totals(sizes, "Bedrooms"),
        "median_house_value_per_location": reports.mean_by(
            areas, "ocean_proximity", "median_house_value", "median_house_value",
            descending=True, order_by="median_house_value",
        ),
    }
    for name, df in outputs.items():
        write_csv(df, paths[name])
    write_csv(outputs["mean_price_per_bedrooms"], paths["address"], single_file=True,
              order_by=[F.col("Bedrooms").asc_nulls_first()])
    schemas = {name: df.schema for name, df in outputs.items()}
    schemas["address"] = schemas["mean_price_per_bedrooms"]
    # The size totals already counted the clean listings as read back; the reports are small.
    clean_rows = sizes.agg(F.coalesce(F.sum("listings"), F.lit(0)).alias("rows"))
    counted = readback_counts(spark, {name: paths[name] for name in schemas}, schemas=schemas)
    return clean_rows.select(F.lit("stocks_clean_initial_df").alias("table"), "rows").unionByName(
        counted.select("table", "rows")
    )


def run_pipeline(spark: SparkSession, root: str, out_root: str,
                 variant: SilverVariant = DEFAULT_SILVER) -> DataFrame:
    """Bronze -> silver, then silver -> gold only if silver succeeded.

    Returns ``(layer, table, rows)`` for every written folder.  Gold reads the
    silver tables back from their folders with declared schemas.
    """
    silver_root, gold_root = f"{out_root}/silver", f"{out_root}/gold"
    try:
        silver = bronze_to_silver(spark, root, silver_root, variant)
        silver_rows = silver.collect()  # one row per written table
    except Exception as exc:
        raise PipelineError(f"bronze to silver failed; gold was not run: {exc}") from exc
    listings_schema = SILVER_LISTINGS_FLOAT_SCHEMA if variant.price_type == "float" else SILVER_LISTINGS_SCHEMA
    listings = read_csv(spark, f"{silver_root}/{variant.listings_name}", sep=variant.sep, schema=listings_schema)
    areas = read_csv(spark, f"{silver_root}/{variant.areas_name}", sep=variant.sep, schema=SILVER_AREAS_SCHEMA)
    gold_rows = silver_to_gold(spark, listings, areas, gold_root).collect()
    rows = [("silver", r["table"], r["rows"]) for r in silver_rows] + [("gold", r["table"], r["rows"]) for r in gold_rows]
    return spark.createDataFrame(rows, "layer string, table string, rows bigint")


def bronze_to_silver_query(spark: SparkSession, root: str) -> DataFrame:
    """Bronze to silver into a fresh folder; ``(table, rows, columns)`` read back."""
    return bronze_to_silver(spark, root, run_folder(spark, "silver"))


def bronze_to_silver_float_query(spark: SparkSession, root: str) -> DataFrame:
    """The float, semicolon variant of bronze to silver."""
    return bronze_to_silver(spark, root, run_folder(spark, "silver_float"), FLOAT_SILVER)


def silver_to_gold_query(spark: SparkSession, root: str) -> DataFrame:
    """Silver to gold over the silver tables computed from the landing tables."""
    return silver_to_gold(
        spark, to_silver_listings(listing_feed(spark, root)), to_silver_areas(area_stats(spark, root)),
        run_folder(spark, "gold"),
    )


def medallion_run_query(spark: SparkSession, root: str) -> DataFrame:
    """The whole pipeline into a fresh folder; ``(layer, table, rows)``."""
    return run_pipeline(spark, root, run_folder(spark, "medallion"))
