"""Landing feeds: CSV folders found by name under one landing root.

Each feed has its own folder, delimiter and header flag (the feed settings
table).  A feed is read with a header; lines equal to the header that repeat
inside a file (files concatenated by an exporter) are dropped, and the types
are then those Spark infers for the folder, applied with ``try_cast`` so one
bad value never fails the read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class FeedSpec:
    """Settings of one landing feed."""

    feed: str
    folder: str
    delimiter: str
    has_header: bool = True
    kind: str | None = None


def feed_specs_from(df: DataFrame) -> list[FeedSpec]:
    """Feed settings from the (small, fixed) settings table."""
    return [
        FeedSpec(r["feed"], r["folder"], r["delimiter"], bool(r["has_header"]), r["kind"])
        for r in df.select("feed", "folder", "delimiter", "has_header", "kind").collect()
    ]


def read_feed(
    spark: SparkSession,
    path: str,
    sep: str,
    header: bool = True,
    infer: bool = True,
    glob: str | None = "*.csv",
) -> DataFrame:
    """Read one feed folder (files in sub-folders included).

    Rows are the data lines: not a file's first line, not empty, not a
    repeated header line.  With ``infer`` the columns get Spark's inferred
    types, otherwise they stay text exactly as read (quotes removed, spaces
    kept, empty field null).
    """
    # A quote inside a quoted field is doubled; a backslash is an ordinary character.
    reader = spark.read.option("sep", sep).option("header", header).option("escape", '"')
    reader = reader.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    text = reader.option("inferSchema", False).csv(path)
    names = text.columns
    if header:
        repeated = F.lit(True)
        for name in names:
            repeated = repeated & F.col(name).eqNullSafe(F.lit(name))
        text = text.filter(~repeated)
    if not infer:
        return text
    inferred = reader.option("inferSchema", True).csv(path).schema
    return text.select(
        *[
            F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType).alias(f.name)
            for f in inferred.fields
        ]
    )


def count_files(spark: SparkSession, path: str, glob: str | None = "*.csv") -> DataFrame:
    """One row ``files``: the number of files in a folder, listed by Spark."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path").agg(F.count(F.lit(1)).alias("files"))


def load_sources(spark: SparkSession, root: str, specs: list[FeedSpec], infer: bool = True) -> dict[str, DataFrame]:
    """Every feed by name: ``{feed: DataFrame}`` read from ``<root>/<folder>``."""
    root = root.rstrip("/")
    return {s.feed: read_feed(spark, f"{root}/{s.folder}", s.delimiter, s.has_header, infer) for s in specs}


def landing_report(spark: SparkSession, root: str, specs: list[FeedSpec]) -> DataFrame:
    """Per feed: ``feed, files, rows, columns`` of the landing folders."""
    feeds = load_sources(spark, root, specs)
    parts = []
    for spec in specs:
        df = feeds[spec.feed]
        files = count_files(spark, f"{root.rstrip('/')}/{spec.folder}")
        rows = F.lit(df.count())
        parts.append(
            files.select(
                F.lit(spec.feed).alias("feed"),
                F.col("files").cast("long").alias("files"),
                rows.cast("long").alias("rows"),
                F.lit(len(df.columns)).cast("int").alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
