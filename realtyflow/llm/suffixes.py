"""Repeated passages, found with a sparse suffix array over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from realtyflow.llm.encoding import slices
from realtyflow.llm.language_model import words_of
from realtyflow.sources.tables import stored

#: Words per gram, and grams per window; each window's smallest gram starts a suffix.
GRAM, GRAMS = 8, 16

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Stands for a null ``doc_id`` while suffixes are compared.
_NO_ID = -(1 << 63)

SUFFIX_SCHEMA = "head long, after binary, doc_id long, at int, before binary"
SUFFIX_COLUMNS = ["head", "after", "doc_id", "at", "before"]


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on."""
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=sums[1:])
    hashes = (sums[length:] - sums[:-length]) * _powers(_INVERSE, len(codes) - length + 1)
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def minimisers(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions whose gram is the smallest in some window of ``GRAMS`` grams.

    ``ends`` has the end of each position's text; no window reaches beyond it.
    """
    grams = _window_hashes(codes, GRAM)
    if len(grams) < GRAMS:
        return np.zeros(0, np.int64)
    least = grams
    for step in (1, 2, 4, 8):
        least = np.minimum(least[:-step], least[step:])
    least[np.arange(len(least)) + GRAM + GRAMS - 1 > ends[: len(least)]] = 0
    edge = np.zeros(GRAMS - 1, np.uint64)
    most = np.concatenate([edge, least, edge])
    for step in (1, 2, 4, 8):
        most = np.maximum(most[:-step], most[step:])
    return np.flatnonzero(most == grams)


def suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """Suffixes that start at minimisers, cut to what decides whether ``min_words`` words are shared.

    ``head`` stands for the first words, as many as a shared passage has from
    its first minimiser on at least; ``after`` and ``before`` hold 15-bit codes
    of the words after them and, backwards, before the suffix.
    """
    reach = GRAMS - 1
    head = min_words - reach

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows for batch in batches for rows in slices(batch, 2000)):
            bounds, distinct, index = words_of(batch.column(1))
            hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in distinct.to_pylist()), np.uint64, len(distinct))
            codes = hashes[index]
            lengths = np.diff(bounds)
            starts, ends = np.repeat(bounds[:-1], lengths), np.repeat(bounds[1:], lengths)
            at = minimisers(codes, ends)
            at = at[at + head <= ends[at]]
            short = np.pad((codes & np.uint64(0xFFFF)).astype("<u2") | np.uint16(1), reach)
            views, place = np.lib.stride_tricks.sliding_window_view(short, reach), np.arange(reach)
            # Code 0 stands for what lies outside the text, where no match goes on.
            after = views[at + head + reach] * ((at + head)[:, None] + place < ends[at][:, None])
            before = views[at][:, ::-1] * (at[:, None] - 1 - place >= starts[at][:, None])
            ids = np.repeat(pc.fill_null(batch.column(0), _NO_ID).to_numpy(), lengths)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_window_hashes(codes, head)[at].view(np.int64)),
                    _fixed(after),
                    pa.array(ids[at]),
                    pa.array((at - starts[at]).astype(np.int32)),
                    _fixed(before),
                ],
                names=["head", "after", "doc_id", "at", "before"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SUFFIX_SCHEMA)


def _fixed(rows: np.ndarray) -> pa.Array:
    rows = rows.astype("<u2")
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1] * 2
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many codes two rows share from the first on."""
    return np.cumprod((a == b) & (a != 0), axis=1).sum(axis=1)


def _codes(column: pa.Array) -> np.ndarray:
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data.view("<u2").reshape(len(column), -1) if len(column) else np.zeros((0, GRAMS - 1), "<u2")


def _compare(rows: pa.Table, head_words: int, min_words: int) -> tuple[pa.RecordBatch, int]:
    """Passages that sorted suffixes share with the nearest ones of other documents, and where the last document's run starts."""
    head, doc_id, at = (rows[c].to_numpy() for c in ("head", "doc_id", "at"))
    after, before = _codes(rows["after"].chunk(0)), _codes(rows["before"].chunk(0))
    begins = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]) | (doc_id[1:] != doc_id[:-1])]))
    run = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(head))))
    spans = []
    for other in (begins[run] - 1, np.append(begins, len(head))[run + 1]):
        i = np.flatnonzero((other >= 0) & (other < len(head)))
        i = i[head[i] == head[other[i]]]
        left, right = _common(before[i], before[other[i]]), head_words + _common(after[i], after[other[i]])
        long = left + right >= min_words
        i, left, right = i[long], left[long], right[long]
        spans.append((doc_id[i], at[i] - left, at[i] + right))
    found = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*spans)]
    return pa.RecordBatch.from_arrays(found, names=["doc_id", "start_word", "end_word"]), int(begins[-1])


def _crowded(rows: pa.Table) -> pa.Table:
    """Sorted suffixes whose head has three or more places in several documents, or may have: those at either end of ``rows`` can go on beyond it."""
    head, doc_id = rows["head"].to_numpy(), rows["doc_id"].to_numpy()
    new_head = np.concatenate([[True], head[1:] != head[:-1]])
    new_run = new_head | np.concatenate([[True], doc_id[1:] != doc_id[:-1]])
    group = np.cumsum(new_head) - 1
    # A document with several such suffixes counts for each: the nearest of them may not be the one that shares most.
    many = (np.bincount(group) >= 3) & (np.bincount(group, new_run) >= 2)
    many[[0, -1]] = True
    return rows.filter(pa.array(many[group]))


def _windows(crowded: DataFrame) -> DataFrame:
    """Every way to add the words missing from a passage to a suffix's head, from the left and the right: ``key, doc_id, at, start_word``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            head, at = batch.column("head").to_numpy().view(np.uint64), batch.column("at").to_numpy()
            sides = []
            for name, salt in (("before", 0xBF58476D1CE4E5B9), ("after", 0x94D049BB133111EB)):
                codes, sums = _codes(batch.column(name)).astype(np.uint64), [np.zeros(len(head), np.uint64)]
                for column in codes.T:
                    mixed = (sums[-1] + column) * np.uint64(salt)
                    sums.append(mixed ^ (mixed >> np.uint64(29)))
                sides.append((sums, np.cumprod(codes != 0, axis=1).sum(axis=1)))
            (left, left_words), (right, right_words) = sides
            for k in range(GRAMS):
                inside = np.flatnonzero((left_words >= k) & (right_words >= GRAMS - 1 - k))
                key = (head + left[k] * np.uint64(_BASE) + np.uint64(k)) * np.uint64(_INVERSE) ^ right[GRAMS - 1 - k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[inside].view(np.int64)), batch.column("doc_id").take(pa.array(inside)), pa.array(at[inside]), pa.array((at - k)[inside].astype(np.int64))],
                    names=["key", "doc_id", "at", "start_word"],
                )

    return crowded.mapInArrow(run, "key long, doc_id long, at int, start_word long")


def _shared_in_crowds(crowded: DataFrame, min_words: int) -> DataFrame:
    """Passages that crowded suffixes share with any other document, not only with the nearest."""
    windows = _windows(crowded)
    documents = windows.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # Stored, so that Spark can split the rows of a very common key when it joins.
    keys = stored(documents.filter("first < last").select("key"), "shared-windows")
    shared = windows.join(keys, "key")
    # All windows of a suffix hold its head, so they make one passage.
    return shared.groupBy("doc_id", "at").agg(
        F.min("start_word").alias("start_word"), (F.max("start_word") + min_words).alias("end_word")
    ).drop("at")


def _shared(ordered: DataFrame, head_words: int, min_words: int) -> DataFrame:
    """Compare neighbours within each partition of sorted suffixes.

    Returns the shared passages, the suffixes at both ends of a partition, whose
    other neighbours lie in the next one, and the crowded ones (``end_word`` -1).
    """
    names = SUFFIX_COLUMNS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, True

        def edges(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            for batch in rows.select(names).to_batches():
                yield _padded(batch, ["start_word", "end_word"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]).combine_chunks() if held else table
            found, last = _compare(held, head_words, min_words)
            yield _padded(found, ["head", "after", "at", "before"])
            for crowd in _crowded(held).select(names).to_batches():
                crowd = crowd.append_column("end_word", pa.array(np.full(crowd.num_rows, -1)))
                yield _padded(crowd, ["start_word"])
            if first:
                yield from edges(held.slice(0, 1))
                first = False
            held = held.slice(max(0, last - 1)).combine_chunks()
        if held:
            yield from edges(held.slice(0, 1))
            yield from edges(held.slice(held.num_rows - 1))

    return ordered.mapInArrow(run, f"{SUFFIX_SCHEMA}, start_word long, end_word long")


def _padded(batch: pa.RecordBatch, missing: list[str]) -> pa.RecordBatch:
    types = {
        "head": pa.int64(),
        "after": pa.binary(),
        "doc_id": pa.int64(),
        "at": pa.int32(),
        "before": pa.binary(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
    }
    columns = [pa.nulls(batch.num_rows, t) if n in missing else batch.column(n) for n, t in types.items()]
    return pa.RecordBatch.from_arrays(columns, names=list(types))


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that also stand in another document.

    One row per passage: ``doc_id, start_word, end_word`` (exclusive) and
    ``n_words``; passages that overlap are joined.  Words count from 0, with A to Z
    in lower case.

    Only suffixes at minimisers are kept, which both documents choose alike.
    Sorted, those with the same beginning stand together, and each is compared
    with its nearest neighbours from other documents and extended both ways.
    Where three or more documents share a beginning, the nearest neighbour may
    share less than another does, so there all stretches of ``min_words`` words
    around it are compared by hash.  Every passage of ``min_words`` words is found.

    Equal suffixes are sorted on by ``doc_id``, so a passage that very many
    documents share is spread over tasks.  Null and short texts have no
    passages; rows with one ``doc_id``, or with none, count as one document.  An
    empty table gives no rows.
    """
    if min_words < GRAM + 2 * GRAMS:
        raise ValueError(f"min_words must be at least {GRAM + 2 * GRAMS}")
    keys, head_words = ["head", "after", "doc_id", "at"], min_words - GRAMS + 1
    ordered = suffixes(docs, min_words).repartitionByRange(*keys).sortWithinPartitions(*keys)
    compared = stored(_shared(ordered, head_words, min_words), "passages")
    # Three suffixes of each partition at most.
    edges = compared.filter("start_word is null and end_word is null").drop("start_word", "end_word").repartition(1).sortWithinPartitions(*keys)
    spans = compared.union(_shared(edges, head_words, min_words)).filter("start_word is not null")
    crowded = compared.filter("start_word is null and end_word = -1").select(*SUFFIX_COLUMNS)
    spans = spans.select("doc_id", "start_word", "end_word").union(_shared_in_crowds(crowded, min_words)).distinct()

    order = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    before = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start_word") > before, F.lit(True)).cast("int")
    numbered = spans.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(order))
    merged = numbered.groupBy("doc_id", "passage").agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"))
    return merged.select(
        F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"),
        "start_word",
        "end_word",
        (F.col("end_word") - F.col("start_word")).alias("n_words"),
    )
