"""Queries that write a table as CSV and return what they read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.columns import SILVER_AREAS_SCHEMA, SILVER_LISTINGS_SCHEMA
from realtyflow.plans.gold import price_by_bedrooms
from realtyflow.plans.layers import silver_areas_of, silver_listings_of
from realtyflow.session import run_folder
from realtyflow.sources.csv_io import read_csv, readback_counts, write_csv

#: Schema of the bedroom price report as written.
BEDROOM_REPORT_SCHEMA = "Bedrooms INT, mean_price DOUBLE"


def csv_sink_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Silver listings written as a comma CSV folder (overwriting) and read back."""
    path = f"{run_folder(spark, 'csv_sink_roundtrip')}/listings"
    write_csv(silver_listings_of(spark, root), path)
    return read_csv(spark, path, schema=SILVER_LISTINGS_SCHEMA)


def csv_sink_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Silver areas written as a semicolon CSV folder and read back."""
    path = f"{run_folder(spark, 'csv_sink_delimited')}/areas"
    write_csv(silver_areas_of(spark, root), path, sep=";")
    return read_csv(spark, path, sep=";", schema=SILVER_AREAS_SCHEMA)


def _single_file_report(spark: SparkSession, root: str, folder: str) -> DataFrame:
    path = f"{run_folder(spark, folder)}/{folder}"
    write_csv(price_by_bedrooms(spark, root), path, single_file=True, order_by=[F.col("Bedrooms").asc_nulls_first()])
    return read_csv(spark, path, schema=BEDROOM_REPORT_SCHEMA)


def csv_sink_single(spark: SparkSession, root: str) -> DataFrame:
    """The bedroom price report written as exactly one CSV file and read back in order."""
    return _single_file_report(spark, root, "bedroom_report")


def price_by_bedrooms_export(spark: SparkSession, root: str) -> DataFrame:
    """The bedroom price report exported as one file in the folder ``address``."""
    return _single_file_report(spark, root, "address")


def write_readback(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the silver tables re-read from their CSV folders."""
    base = run_folder(spark, "write_readback")
    tables = {"listings": f"{base}/listings", "areas": f"{base}/areas"}
    write_csv(silver_listings_of(spark, root), tables["listings"])
    write_csv(silver_areas_of(spark, root), tables["areas"])
    return readback_counts(spark, tables)
