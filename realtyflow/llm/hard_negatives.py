"""Hard negatives: rows of another label that are nearly as close to an anchor as its own kind."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realtyflow.llm.vectors import Heaps, blocks, matrix, one_row_each, usable
from realtyflow.session import run_folder

#: Anchors that every task compares with its rows at once, some 500 bytes each.
ANCHORS_PER_BLOCK = 4096

#: Anchors and candidates in a tile of the product.
TILE = (512, 1024)

#: Tiles are halved until a side is this short.
LEAF = 16

#: Components must be smaller than this, so that products of up to 2,048 of them fit in 64 bits.
LARGEST = float(1 << 18)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integers by Strassen's seven products of halves.

    Odd sides get a row or column of zeros.  Sums may wrap around in 64 bits on
    the way, which cancels out: the result is exact if it fits.
    """
    (rows, width), columns = a.shape, len(b)
    if min(rows, width, columns) <= LEAF:
        return a @ b.T
    a = np.pad(a, ((0, rows % 2), (0, width % 2)))
    b = np.pad(b, ((0, columns % 2), (0, width % 2)))
    r, w, c = a.shape[0] // 2, a.shape[1] // 2, len(b) // 2
    a11, a12, a21, a22 = a[:r, :w], a[:r, w:], a[r:, :w], a[r:, w:]
    b11, b21, b12, b22 = b[:c, :w], b[:c, w:], b[c:, :w], b[c:, w:]
    m1, m2, m3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    m4, m5 = product(a22, b21 - b11), product(a11 + a12, b22)
    m6, m7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    result = np.empty((2 * r, 2 * c), np.int64)
    result[:r, :c], result[:r, c:] = m1 + m4 - m5 + m7, m3 + m5
    result[r:, :c], result[r:, c:] = m2 + m4, m1 - m2 + m3 + m6
    return result[:rows, :columns]


def _tiles(rows: pa.RecordBatch, anchors: np.ndarray, scale: int) -> Iterator[tuple]:
    """First anchor, ids, labels and scores of each tile."""
    for start in range(0, rows.num_rows, TILE[1]):
        part = rows.slice(start, TILE[1])
        vectors = _scaled(matrix(part.column("vector"), anchors.shape[1]), scale)
        ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
        for first in range(0, len(anchors), TILE[0]):
            yield first, ids, labels, product(anchors[first : first + TILE[0]], vectors)


def _scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(scale * vectors).astype(np.int64)


def _best(entries: DataFrame, keys: list[str], size: int) -> DataFrame:
    """The tasks' heaps merged: ``rank`` from 1 for the ``size`` best entries of each key."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return entries.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels within a window of scores.

    ``rows`` has ``vec_id``, ``label`` and ``vector``; ``is_anchor`` is a
    condition on them.  A score is the inner product of two vectors whose
    components are ``floor(scale * x)``.  An anchor's positives are the rows of
    its label that score highest.  A row of another label is a negative for a
    positive if its score is between ``window`` percent of the positive's.

    Columns: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Ties go to the smaller ``vec_id``.  Anchors without
    positives and positives without negatives give no rows.

    Rows take no part if their id, label or vector is null or a component is
    null, not finite or 2^18 or more in size.  Of rows with one ``vec_id`` the
    smallest by label and vector counts.  Shorter vectors are filled up with zeros.  An
    empty table gives no rows; other columns are ignored.

    Each task multiplies its rows with a block of anchors tile by tile and
    returns a short heap per anchor: the positives first, and once they are known, the negatives.
    """
    spark = rows.sparkSession
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"), LARGEST)
    rows = one_row_each(rows.select("vec_id", "label", "vector").filter(known), "candidates")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    folder = run_folder(spark, "hard-negatives")
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in blocks(rows.filter(is_anchor), ANCHORS_PER_BLOCK):
        anchors = _scaled(matrix(block["vector"].combine_chunks()), scale)
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        shared = spark.sparkContext.broadcast((anchors, ids, labels))
        closest = rows.mapInArrow(_positives(shared, positives, scale), "anchor int, vec_id long, score long")
        # At most ``positives`` rows for each anchor of the block.
        found = _best(closest, ["anchor"], positives).toArrow()
        at, place = found["anchor"].to_numpy(), found["rank"].to_numpy() - 1
        # An anchor with fewer positives has windows that hold nothing.
        low, high, partner, scores = np.zeros((4, len(ids), positives), np.int64)
        low[:], high[:] = 1, 0
        scores[at, place], partner[at, place] = found["score"].to_numpy(), found["vec_id"].to_numpy()
        low[at, place] = -(-window[0] * scores[at, place] // 100)
        high[at, place] = window[1] * scores[at, place] // 100
        bounds = spark.sparkContext.broadcast((low, high, partner, scores))
        pairs = rows.mapInArrow(
            _negatives(shared, bounds, negatives, scale),
            "anchor_id long, positive_id long, positive_score long, vec_id long, score long",
        )
        best = _best(pairs, ["anchor_id", "positive_id", "positive_score"], negatives)
        best.select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def _positives(shared, size: int, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that finds the rows of each anchor's label that score highest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, anchor_ids, anchor_labels = shared.value
        heaps = Heaps(len(anchors), size, np.int64)
        for batch in batches:
            for first, ids, labels, scores in _tiles(batch, anchors, scale):
                own = slice(first, first + len(scores))
                at, column = np.nonzero((labels == anchor_labels[own, None]) & (scores >= heaps.floor[own, None]))
                other = ids[column] != anchor_ids[first + at]
                at, column = at[other], column[other]
                heaps.add(first + at, ids[column], scores[at, column])
        yield pa.RecordBatch.from_arrays(
            [pa.array(heaps.keys.astype(np.int32)), pa.array(heaps.ids), pa.array(heaps.scores)], names=["anchor", "vec_id", "score"]
        )

    return run


def _negatives(shared, bounds, size: int, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that finds the rows of other labels that score highest within the window of each positive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, anchor_ids, anchor_labels = shared.value
        low, high, partner, partner_scores = bounds.value
        count = low.shape[1]
        heaps = Heaps(low.size, size, np.int64)
        for batch in batches:
            for first, ids, labels, scores in _tiles(batch, anchors, scale):
                own = slice(first, first + len(scores))
                other = labels != anchor_labels[own, None]
                found = []
                for i in range(count):
                    least = np.maximum(low[own, i], heaps.floor[i::count][own])
                    at, column = np.nonzero((scores >= least[:, None]) & (scores <= high[own, i, None]) & other)
                    found.append(((first + at) * count + i, ids[column], scores[at, column]))
                heaps.add(*map(np.concatenate, zip(*found)))
        at, place = np.divmod(heaps.keys, count)
        columns = [anchor_ids[at], partner[at, place], partner_scores[at, place], heaps.ids, heaps.scores]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in columns], names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
        )

    return run
