"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``); ``root`` is the component's smallest node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise.  Every
    component ends as a star around its smallest node after a few rounds, and no
    component is ever gathered in one task.  The joins are sort-merge joins, since
    a broadcast in every round would fill the driver's memory with links.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = both.join(least.hint("merge"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = stored(larger.distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        smaller = large.join(least.hint("merge"), "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        small = stored(smaller.union(least.select("a", "root")).distinct(), "links")
        changed = not small.exceptAll(links).isEmpty()
        links = small
        if not changed:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
