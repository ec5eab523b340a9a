"""Landing tables stored as Parquet under one root folder.

``<root>/<name>.parquet`` holds one landing table: ``listing_feed`` (agency
stock exports), ``area_stats`` (area housing statistics), ``coverage_points``
(locations each agency covers), ``feed_lines`` (raw text of landing CSV files)
and ``feed_specs`` (settings of the landing feeds).  Reads are lazy; Catalyst
prunes the columns and pushes filters into the Parquet scan.

Intermediate tables are written with ``stored`` into the shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from realtyflow.session import run_folder

LANDING_TABLES = ("listing_feed", "area_stats", "coverage_points", "feed_lines", "feed_specs")


def landing_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table from ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written once as Parquet under the session's shared folder and read back.

    What reads the copy doesn't repeat the work before it, also after an executor is lost.
    """
    folder = run_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
