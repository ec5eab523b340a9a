"""Line-level validation of landing CSV files held as text rows.

Input: one row per physical line (``file_name, line_no, line``) and the feed
settings (``feed, folder, delimiter``).  A file belongs to the feed whose
folder is the file's folder.  Per file the audit counts header lines (line 1
and every later line equal to it), empty lines, data lines and malformed data
lines, whose number of fields (split on the feed's delimiter outside double
quotes) differs from line 1's.

The plan never gathers a file into one task: lines are first counted per
distinct text within a file (partial aggregation collapses repeated lines),
then per field count, and only those few rows per file are joined with the
file's header field count.  A file holding a third of all lines spreads over
as many tasks as its distinct lines do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A quoted section: an opening double quote up to the next one or the end of
# the line.  Doubled quotes inside a field close and reopen a section, which
# leaves the text between sections unchanged.
_QUOTED = r'"[^"]*("|$)'


def field_count(line: Column, delimiter: Column) -> Column:
    """Number of fields of a CSV line, counting delimiters outside double quotes."""
    bare = F.regexp_replace(line, _QUOTED, "")
    return ((F.length(bare) - F.length(F.replace(bare, delimiter, F.lit("")))) / F.length(delimiter)).cast(
        "long"
    ) + F.lit(1)


def folder_of(path: Column) -> Column:
    """The folder part of a slash-separated path."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def data_lines(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """The data lines of every configured feed: ``feed, file_name, line_no, line, malformed``.

    Data lines are neither a file's first line, nor equal to it, nor empty.  One
    is malformed if its number of fields differs from the first line's.  Copies
    of one ``(file_name, line_no)`` count as one line; null lines are left out.
    """
    feeds = F.broadcast(specs.select(F.col("folder").alias("_folder"), "feed", "delimiter"))
    distinct = lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    tagged = distinct.withColumn("_folder", folder_of(F.col("file_name"))).join(feeds, "_folder")
    first = lines.filter("line_no = 1").groupBy("file_name").agg(F.min("line").alias("header"))
    fields = field_count(F.col("line"), F.col("delimiter"))
    malformed = ~fields.eqNullSafe(field_count(F.col("header"), F.col("delimiter")))
    is_data = (F.col("line_no") != 1) & (F.length("line") > 0) & ~F.col("line").eqNullSafe(F.col("header"))
    return (
        tagged.join(first, "file_name", "left")
        .filter(is_data)
        .select("feed", "file_name", "line_no", "line", malformed.alias("malformed"))
    )


def line_audit(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Per file: ``file_name, feed, lines, headers, empty, data, malformed``.

    ``data + headers + empty = lines``.  Copies of one ``(file_name, line_no)``
    count as one line.
    """
    # One row per configured feed: a bounded lookup table.
    feeds = F.broadcast(specs.select(F.col("folder").alias("_folder"), "feed", "delimiter"))
    tagged = lines.withColumn("_folder", folder_of(F.col("file_name"))).join(feeds, "_folder", "left")
    per_text = tagged.groupBy("file_name", "feed", "delimiter", "line").agg(
        F.count_distinct("line_no").alias("n"),
        F.max((F.col("line_no") == 1).cast("int")).alias("is_first"),
    )
    per_text = per_text.select(
        "file_name",
        "feed",
        "n",
        (F.col("is_first") == 1).alias("is_header"),
        (F.length("line") == 0).alias("is_empty"),
        field_count(F.col("line"), F.col("delimiter")).alias("fields"),
    )
    per_shape = per_text.groupBy("file_name", "feed", "is_header", "is_empty", "fields").agg(F.sum("n").alias("n"))
    header_fields = per_shape.filter("is_header").select("file_name", F.col("fields").alias("header_fields"))
    shaped = per_shape.join(header_fields, "file_name", "left")
    is_data = ~F.col("is_header") & ~F.col("is_empty")
    return shaped.groupBy("file_name", "feed").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("is_header"), F.col("n")).otherwise(0)).alias("headers"),
        F.sum(F.when(~F.col("is_header") & F.col("is_empty"), F.col("n")).otherwise(0)).alias("empty"),
        F.sum(F.when(is_data, F.col("n")).otherwise(0)).alias("data"),
        F.sum(
            F.when(is_data & ~F.col("fields").eqNullSafe(F.col("header_fields")), F.col("n")).otherwise(0)
        ).alias("malformed"),
    ).select(
        "file_name",
        "feed",
        *[F.col(c).cast("long").alias(c) for c in ("lines", "headers", "empty", "data", "malformed")],
    )
