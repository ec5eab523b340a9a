"""Token-id files: an encoded corpus as ORC, and its reader.

ORC stores the ids run-length encoded in stripes that tasks read in parallel.
Row indexes and Bloom filters on ``doc_id`` let a lookup skip the stripes and
row groups that can't hold the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realtyflow.llm.encoding import encoder, slices

FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"

#: Partitions whose sizes are summed together when documents get their places in the corpus.
PARTS_PER_BLOCK = 1000

ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int, keeps_spaces: bool = False) -> None:
    """Encode every text of ``docs`` and write the ids to ORC files in ascending ``doc_id`` order.

    A null text counts as empty and gives ``end_id`` alone.  Rows with a null
    ``doc_id`` come first, repeated rows each get their own ids, and an empty
    table gives a folder without rows.  Other columns are not written.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        encode_texts = encoder(definition, keeps_spaces).encode
        for batch in batches:
            for rows in slices(batch):
                ids, bounds = encode_texts(rows.column(1), end_id)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array(np.full(rows.num_rows, part, np.int32)),
                        pa.array(start + bounds[:-1]),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32))),
                    ],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                start += int(bounds[-1])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(encode, FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: ``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before.

    The files hold each document's place in its part.  The sizes of the parts,
    summed within blocks of parts and over the blocks, turn that into the place
    in the corpus, so no documents are moved.
    """
    rows = spark.read.schema(FILE_SCHEMA).orc(folder)
    parts = rows.groupBy("part", F.floor(F.col("part") / PARTS_PER_BLOCK).alias("block")).agg(F.sum("n_tokens").alias("size"))
    blocks = parts.groupBy("block").agg(F.sum("size").alias("block_size"))
    # A single task orders the blocks: one row for each ``PARTS_PER_BLOCK`` partitions of the writing job.
    earlier_blocks = (F.sum("block_size").over(Window.orderBy("block")) - F.col("block_size")).alias("earlier_blocks")
    earlier_parts = F.sum("size").over(Window.partitionBy("block").orderBy("part")) - F.col("size")
    placed = parts.withColumn("earlier_parts", earlier_parts).join(blocks.select("block", earlier_blocks), "block")
    starts = placed.select("part", (F.col("earlier_blocks") + F.col("earlier_parts")).alias("before"))
    # One row for each partition of the writing job, so small whatever the corpus.
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def with_checksum(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    import zlib

    kept = [c for c in rows.columns if c != "ids"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            bounds, ids = lists.offsets.to_numpy(), memoryview(lists.values.to_numpy().astype("<u4")).cast("B")
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sums, pa.int64())], names=[*kept, "ids_crc32"]
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "ids")
    return rows.mapInArrow(digest, f"{schema}, ids_crc32 long")
