"""CSV scans and sinks.

Batch layers are stored as CSV folders with a header.  ``read_csv`` either
takes a declared schema (the jobs do), infers types (one extra pass over the
data) or leaves every column as text.  ``write_csv`` overwrites a folder by
default, as the layers are rebuilt on every run; ``single_file`` writes a small
report as exactly one part file, keeping the order of a sorted input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ",",
    schema: T.StructType | str | None = None,
    infer: bool = True,
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Read a CSV file, folder or glob.

    With ``schema`` the columns are typed as declared and no inference pass
    runs; otherwise types are inferred when ``infer`` is true and every column
    stays text when it is false.
    """
    reader = spark.read.option("sep", sep).option("header", header)
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    single_file: bool = False,
    mode: str = "overwrite",
    header: bool = True,
    order_by: list[Column] | None = None,
    **options: str,
) -> None:
    """Write ``df`` as a CSV folder with a header.

    ``single_file`` writes one partition, sorted by ``order_by``; use it only
    for small reports.
    """
    if single_file:
        df = df.repartition(1)
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    writer = df.write.mode(mode).option("sep", sep).option("header", header)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.csv(path)


def readback_counts(spark: SparkSession, tables: dict[str, str], sep: str = ",",
                    schemas: dict[str, T.StructType] | None = None) -> DataFrame:
    """Re-read written CSV folders and report ``(table, rows, columns)``.

    Each folder is read with a header (typed by ``schemas`` where given,
    inferred otherwise); rows are counted by Spark, never on the driver, and
    do not depend on how many part files the writer made.
    """
    parts = []
    for name, path in tables.items():
        schema = (schemas or {}).get(name)
        df = read_csv(spark, path, sep=sep, schema=schema, infer=schema is None)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
