"""Packing of documents into training windows by the sum-of-squares rule."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.llm.encoding import byte_slices, encoder, forget

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

#: Text that is encoded at once; little, since its ids and their places take many times its size.
SLICE_BYTES = 1 << 20

#: Sequences one task can number.
_PER_TASK = 1 << 40


class WindowPacker:
    """Places pieces into windows of ``size`` ids, one after another.

    ``levels[h]`` counts the open windows filled up to ``h``.  A piece goes to
    the fill level that leaves the smallest sum of squared counts, which keeps
    the levels varied, so that later pieces find windows they fill exactly.
    """

    def __init__(self, size: int, first_id: int = 0):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self._open: dict[int, list[list]] = defaultdict(list)
        self._next = first_id

    def _rows(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Number a finished window and lay its pieces out from offset 0."""
        sequence, offset = self._next, 0
        self._next += 1
        for doc_id, start, ids, doc_tokens in pieces:
            yield doc_id, start, len(ids), doc_tokens, sequence, offset, ids.tobytes()
            offset += len(ids)

    def _level_for(self, length: int) -> int:
        """The fill level whose move up by ``length`` leaves the smallest sum of squares."""
        n = self.levels
        left, entered = n[: self.size - length + 1], n[length : self.size + 1]
        change = 2 * (entered - left) + 2
        change[0] = 2 * n[length] + 1
        change[-1] = 1 - 2 * left[-1] if length < self.size else 0
        change[1:][left[1:] == 0] = np.iinfo(np.int64).max
        return int(change.argmin())

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Pack one document; yields the pieces of every window this fills."""
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            yield from self._rows([(doc_id, start, ids[start : start + self.size], len(ids))])
        if whole == len(ids):
            return
        piece = (doc_id, whole, ids[whole:].copy(), len(ids))
        length = len(piece[2])
        level = self._level_for(length)
        window = self._open[level].pop() if level else []
        self.levels[level] -= level > 0
        window.append(piece)
        if level + length == self.size:
            yield from self._rows(window)
        else:
            self._open[level + length].append(window)
            self.levels[level + length] += 1

    def close(self) -> Iterator[tuple]:
        """Merge the windows still open, cutting pieces where one is full; only the last one needs padding."""
        window, fill = [], 0
        for pieces in (w for level in sorted(self._open) for w in self._open[level]):
            for doc_id, start, ids, doc_tokens in pieces:
                while len(ids):
                    part = ids[: self.size - fill]
                    window.append((doc_id, start, part, doc_tokens))
                    start, ids, fill = start + len(part), ids[len(part) :], fill + len(part)
                    if fill == self.size:
                        yield from self._rows(window)
                        window, fill = [], 0
        if window:
            yield from self._rows(window)
        self._open.clear()
        self.levels[:] = 0


def pack(docs: DataFrame, definition: str, end_id: int, size: int = 1024, keeps_spaces: bool = True) -> DataFrame:
    """Pack the ids of every document into sequences of at most ``size`` ids.

    One row per piece: ``doc_id``, ``start`` in the document, ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids`` as
    little-endian unsigned 32-bit integers.  Each document ends with ``end_id``;
    a null text counts as empty and gives that id alone.  Repeated rows and rows
    with a null ``doc_id`` are packed like any other.  An empty table gives no
    rows; other columns are dropped.

    Each task packs its own input, so nothing is shuffled; it holds only its
    open windows and pads one sequence at its end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = WindowPacker(size, TaskContext.get().partitionId() * _PER_TASK)
        encode_texts = encoder(definition, keeps_spaces).encode
        for batch in batches:
            for rows in byte_slices(batch, "text", SLICE_BYTES):
                ids, bounds = encode_texts(rows.column(1), end_id)
                docs_ids = rows.column(0).to_pylist()
                yield _batch([r for i, d in enumerate(docs_ids) for r in packer.add(d, ids[bounds[i] : bounds[i + 1]])])
        yield _batch(list(packer.close()))
        forget()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECE_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names=names
    )
