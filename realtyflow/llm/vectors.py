"""Tables of vectors, and searches of a set of their rows against all of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realtyflow.sources.tables import stored

#: Rows that are compared in one task, about.
ROWS_PER_TASK = 50_000


def usable(vector: Column, limit: float = float("inf")) -> Column:
    """Whether every component is a finite number below ``limit`` in size; false for a null vector."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)), F.lit(False))


def one_row_each(rows: DataFrame, name: str) -> DataFrame:
    """``vec_id`` and the other columns of ``rows``, stored with a single row for each ``vec_id``: the smallest.

    Rows are spread evenly, over at least as many files as the cluster has cores.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))
    others = [c for c in rows.columns if c != "vec_id"]
    spread = rows.repartition(tasks, "vec_id")
    return stored(spread.groupBy("vec_id").agg(F.min(F.struct(*others)).alias("row")).select("vec_id", "row.*"), name)


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of doubles, filled up with zeros or cut to ``width``, by default the longest one's length."""
    bounds = vectors.offsets.to_numpy().astype(np.int64)
    lengths, values = np.diff(bounds), vectors.values.to_numpy()[bounds[0] : bounds[-1]].astype(np.float64)
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    filled = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))))
    filled[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(bounds[:-1] - bounds[0], lengths)] = values
    return np.ascontiguousarray(filled[:, :width])


def blocks(rows: DataFrame, size: int) -> Iterator[pa.Table]:
    """``rows`` on the driver, about ``size`` at a time."""
    count = -(-rows.count() // size)
    for block in range(count):
        yield rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(count)) == block).toArrow().combine_chunks()


class Heaps:
    """The ``size`` best entries of each of ``count`` keys: highest score first, then smallest id."""

    def __init__(self, count: int, size: int, dtype: type):
        self.size = size
        self.keys, self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype)
        #: An entry with a lower score can't enter its key's heap.
        self.floor = np.full(count, np.iinfo(dtype).min if np.issubdtype(dtype, np.integer) else -np.inf, dtype)

    def add(self, keys: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge entries, or another heap's, into this one."""
        keys, ids, scores = (np.concatenate(p) for p in ((self.keys, keys), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, keys))
        keys, ids, scores = keys[order], ids[order], scores[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        place = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
        kept = place < self.size
        full = place == self.size - 1
        self.floor[keys[full]] = scores[full]
        self.keys, self.ids, self.scores = keys[kept], ids[kept], scores[kept]
