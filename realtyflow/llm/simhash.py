"""Near-duplicates by SimHash fingerprints and covering codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.llm.components import connected_components
from realtyflow.llm.encoding import release_memory
from realtyflow.llm.storage import without
from realtyflow.sources.tables import stored

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: Shingles whose bits are counted at a time, to bound memory on long texts.
_BLOCK = 1 << 15


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """64-bit SimHash of the text's word shingles, as a signed number; 0 for a text without words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = iter([b" ".join(words)])
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    count, digest = max(1, len(words) - shingle + 1), xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _BLOCK):
        size = min(_BLOCK, count - start)
        hashes = np.fromiter((digest(next(grams), seed) for _ in range(size)), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"]
            )
        release_memory()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def anchors(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors near each fingerprint: row number, anchor, and whether it is the row's nearest one.

    The 64 bits are cut into so many segments that two fingerprints within
    ``distance`` differ in at most one bit of some segment.  The anchors of a
    segment are the words of a Hamming code, which covers every value within
    one bit.  So if each fingerprint goes to all anchors within two bits, it
    meets every partner at the partner's nearest anchor.
    """
    segments = distance // 2 + 1
    width = 64 // segments
    parity = (width + 1).bit_length() - 1
    length = (1 << parity) - 1
    flips = np.array([0, *(1 << i for i in range(length))], np.uint64)
    values = prints.astype(np.int64).view(np.uint64)
    rows, found, nearest = [], [], []
    for segment in range(segments):
        part = (values >> np.uint64(segment * width)) & np.uint64((1 << length) - 1)
        syndrome = np.zeros(len(part), np.int64)
        for bit in range(parity):
            mask = sum(1 << i for i in range(length) if (i + 1) >> bit & 1)
            syndrome |= (np.bitwise_count(part & np.uint64(mask)).astype(np.int64) & 1) << bit
        for first in range(length + 1):
            second = syndrome ^ first
            chosen = np.flatnonzero((first < second) | ((second == first) & (first == 0)))
            anchor = part[chosen] ^ flips[first] ^ flips[second[chosen]]
            rows.append(chosen)
            found.append(anchor.astype(np.int64) * segments + segment)
            nearest.append(np.full(len(chosen), first == 0))
    return np.concatenate(rows), np.concatenate(found), np.concatenate(nearest)


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct values in ``prints`` that differ in 1 to ``distance`` bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            rows, found, nearest = anchors(values, distance)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(values[rows]), pa.array(nearest)], names=["anchor", "value", "nearest"]
            )

    placed = prints.select("fingerprint").mapInArrow(run, "anchor long, value long, nearest boolean")
    homes = placed.filter("nearest").select("anchor", F.col("value").alias("a"))
    visits = placed.select("anchor", F.col("value").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = homes.join(visits.hint("merge"), (homes.anchor == visits.anchor) & (F.col("a") != F.col("b")) & near)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents linked by fingerprints that differ in at most ``distance`` bits.

    One row per input row: ``doc_id``, ``fingerprint`` as 16 hexadecimal digits
    and ``component_id``, the smallest ``doc_id`` reachable over links.

    Letters A to Z count as lower case.  Texts of fewer words than a shingle
    give one shingle; null and blank texts have fingerprint 0 and are linked
    like any other.  Repeated rows share their component.  A component whose
    documents all have a null ``doc_id`` gets a null ``component_id``.  An empty
    table gives no rows.

    Only distinct fingerprints are compared, so copies cost nothing extra.  All
    joins are sort-merge joins: a broadcast would gather a table that grows with
    the corpus on the driver.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_fingerprints(distinct, distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = stored(rooted.join(first.hint("merge"), "root").select("fingerprint", "component_id"), "components")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(components.hint("merge"), "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns kept."""
    grouped = near_duplicates(docs, shingle, distance)
    return without(docs, grouped.filter("doc_id <> component_id"))
