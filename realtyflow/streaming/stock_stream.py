"""The newest state of every listing, kept while the agencies' exports stream in.

States merge in any order, hence the current table doesn't depend on how exports
arrive or how the stream is cut into batches.  They lie in a few folders, the
levels: level ``k`` holds what ``2 ** k`` micro-batches brought, one row per
listing.  Each batch is merged with the levels below the first free one and
written there, like a carry in a binary number.  So a state is written again only
when as much has arrived once more, and not in every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from realtyflow.columns import LISTING_COLUMNS
from realtyflow.functions.numbers import decimal_comma_number
from realtyflow.streaming.checkpoints import prepare_checkpoint

KEYS = ["agency", "listing_id"]


def listing_states(exports: DataFrame) -> DataFrame:
    """One state per exported row: ``agency, listing_id, first_exported_at, newest``.

    Of two states the smaller ``newest`` is the current one: the later export,
    or in the same export the row that comes first with nulls last.
    """
    rows = exports.withColumn("price", decimal_comma_number("price"))
    values = (F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c) for c in LISTING_COLUMNS)
    newest = F.struct((-F.unix_micros("exported_at")).alias("age"), *values)
    return rows.select(*KEYS, F.col("exported_at").alias("first_exported_at"), newest.alias("newest"))


def merge_states(states: DataFrame) -> DataFrame:
    """One state per listing."""
    return states.groupBy(*KEYS).agg(
        F.min("first_exported_at").alias("first_exported_at"), F.min("newest").alias("newest")
    )


def states_by_export(states: DataFrame) -> DataFrame:
    """One state per listing and time of export."""
    return states.groupBy(*KEYS, F.col("first_exported_at").alias("exported_at")).agg(F.min("newest").alias("newest"))


def current_stock(states: DataFrame) -> DataFrame:
    """The current table: first and latest export of every listing, and its row in the latest one."""
    return merge_states(states).select(
        *KEYS,
        "first_exported_at",
        F.timestamp_micros(-F.col("newest.age")).alias("exported_at"),
        *(F.col(f"newest.{c}.value").alias(c) for c in LISTING_COLUMNS),
    )


def dealt_by_listing(levels: DataFrame) -> DataFrame:
    """States read from the stream's levels, brought together by listing, to be merged.

    A listing has one row in each level.  Merging rows before they are brought
    together would sort every level in its readers and leave as many rows.
    """
    return levels.repartition(*KEYS)


def start_stock_stream(exports: DataFrame, folder: str, checkpoint: str, name: str) -> StreamingQuery:
    """Take in the exports that are present, in capped batches, and keep the listings' states in ``folder``.

    A level that was merged into a higher one stays until it is written again.
    Reading it too changes nothing, and a batch that runs again after a failure
    finds all it needs.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        free = ((batch_id + 1) & -(batch_id + 1)).bit_length() - 1
        # Exports may hold a listing many times, so a batch is merged on its own first.
        states = merge_states(listing_states(batch))
        if free:
            lower = [f"{folder}/level={level}" for level in range(free)]
            levels = batch.sparkSession.read.schema(states.schema).parquet(*lower)
            states = merge_states(states.union(dealt_by_listing(levels)))
        states.write.mode("overwrite").parquet(f"{folder}/level={free}")

    prepare_checkpoint(exports.sparkSession, checkpoint)
    writer = exports.writeStream.queryName(name).foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()
