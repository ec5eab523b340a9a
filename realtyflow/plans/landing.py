"""Queries over the raw text of landing files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.columns import AREA_COLUMNS, AREA_MEASURES, LISTING_COLUMNS
from realtyflow.functions.numbers import decimal_comma_number, decimal_point_number, finite_or_null
from realtyflow.operators.cleaning import all_present
from realtyflow.operators.lines import data_lines, line_audit
from realtyflow.session import run_folder
from realtyflow.sources.tables import landing_table, stored

#: Columns of a feed's files, by the kind of feed.
FILE_COLUMNS = {"stocks": LISTING_COLUMNS, "coverage": ["longitude", "latitude"], "areas": AREA_COLUMNS}

#: The column whose mean a feed reports.
VALUE_COLUMNS = {"stocks": "price", "areas": "median_house_value"}


def landing_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: header, empty, data and malformed line counts."""
    return line_audit(landing_table(spark, root, "feed_lines"), landing_table(spark, root, "feed_specs"))


def _typed(name: str) -> Column:
    """A field's text as the type its column has in the silver tables."""
    if name == "price":
        return decimal_comma_number(name)
    if name in ("Rooms", "Bedrooms"):
        return F.col(name).try_cast("int")
    return decimal_point_number(name) if name in AREA_MEASURES else F.col(name)


def _loaded(lines: DataFrame, feed: str, kind: str, delimiter: str) -> DataFrame:
    """One feed's well-formed lines as typed columns after ``feed``."""
    columns = FILE_COLUMNS[kind]
    schema = ", ".join(f"{c} string" for c in columns)
    record = F.from_csv("line", schema, {"sep": delimiter, "escape": '"'})
    fields = lines.filter((F.col("feed") == feed) & ~F.col("malformed")).select("feed", record.alias("record"))
    return fields.select("feed", "record.*").select("feed", *(_typed(c).alias(c) for c in columns))


def landing_to_silver(lines: DataFrame, specs: DataFrame, folder: str) -> DataFrame:
    """Load landing file lines into silver tables and account for every data line per feed.

    Writes three Parquet tables under ``folder``, which must not hold them yet:
    ``quarantine`` (malformed lines with file name and line number),
    ``silver_listings`` (every loaded stock line) and ``silver_areas`` (complete
    area lines).  To replace an earlier run's tables, write to a new folder and
    point readers there; they never see a half-written table.

    Returns ``feed, data, quarantined, complete, written, mean_value``; ``written``
    is counted in the tables read back.  Coverage feeds are only audited.
    """
    spark = lines.sparkSession
    data = stored(data_lines(lines, specs), "data-lines")
    data.filter("malformed").select("feed", "file_name", "line_no", "line").write.parquet(f"{folder}/quarantine")

    feeds = specs.select("feed", "kind", "delimiter").distinct().collect()  # one row per configured feed
    tables = {kind: [_loaded(data, f.feed, kind, f.delimiter) for f in feeds if f.kind == kind] for kind in FILE_COLUMNS}
    figures, written = [], []
    for kind, parts in tables.items():
        if not parts:
            continue
        table = reduce(DataFrame.unionByName, parts)
        complete = all_present(table, FILE_COLUMNS[kind])
        value = finite_or_null(VALUE_COLUMNS[kind]) if kind in VALUE_COLUMNS else F.lit(None).cast("double")
        figures.append(table.groupBy("feed").agg(F.count_if(complete).alias("complete"), F.avg(value).alias("mean_value")))
        if kind != "coverage":
            target = f"{folder}/silver_{'listings' if kind == 'stocks' else 'areas'}"
            (table if kind == "stocks" else table.filter(complete)).write.parquet(target)
            written.append(spark.read.schema(table.schema).parquet(target).groupBy("feed").agg(F.count("*").alias("written")))

    report = specs.select("feed").distinct()
    counts = data.groupBy("feed").agg(F.count("*").alias("data"), F.count_if("malformed").alias("quarantined"))
    for part in (counts, *(reduce(DataFrame.unionByName, p) for p in (figures, written) if p)):
        report = report.join(part, "feed", "left")
    whole = [F.coalesce(c, F.lit(0)).alias(c) for c in ("data", "quarantined", "complete", "written")]
    return report.select("feed", *whole, "mean_value")


def landing_to_silver_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: data, quarantined, complete and written lines of a load into a fresh folder."""
    lines, specs = landing_table(spark, root, "feed_lines"), landing_table(spark, root, "feed_specs")
    return landing_to_silver(lines, specs, run_folder(spark, "landing-to-silver"))
