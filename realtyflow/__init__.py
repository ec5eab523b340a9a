"""realtyflow: housing-market analytics on Spark.

The package turns raw landing data of a housing-market analysis (agency stock
exports, area housing statistics, agency coverage points, raw CSV text of
landing files) into cleaned silver tables and published gold reports.  Every
operator is a lazy ``DataFrame -> DataFrame`` transformation made of Spark's
built-in expressions, so Catalyst plans, prunes and pushes down everything and
no table ever passes through the driver.

Layout:

* ``functions``  column expressions (decimal-comma parsing, interval index)
* ``operators``  table operators (cleaning, outlier trims, statistics, grid,
  binning, co-location, quality audits, reports, landing-line audit)
* ``sources``    table loading, CSV readers and writers, landing feeds
* ``plans``      one function per published query, taking ``(spark, root)``,
  plus the bronze -> silver -> gold jobs
* ``streaming``  the CSV -> Parquet area stream
"""

from realtyflow.columns import AREA_COLUMNS, AREA_MEASURES, COORDINATES, LISTING_COLUMNS

__all__ = ["AREA_COLUMNS", "AREA_MEASURES", "COORDINATES", "LISTING_COLUMNS"]
