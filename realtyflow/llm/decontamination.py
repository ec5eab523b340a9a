"""Benchmark passages inside training documents, found by spaced seeds."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realtyflow.llm.storage import without
from realtyflow.sources.tables import stored

#: Word positions that a seed compares; the others may differ.  Between them the masks
#: hit every stretch of 13 words or more in which a fifth was replaced.
MASKS = ((0, 1, 2, 3, 5), (0, 1, 3, 4, 5))
SPAN = 6

#: Shorter passages have masks of their own, which cover them whole.
SHORT = 13

#: Words of a passage that are compared around a hit.
WINDOW = 30

#: Distinct seeds that are sent to all tasks at once, 8 bytes each.
SEEDS_PER_BLOCK = 1_000_000


def words(text: Column) -> Column:
    """Words in lower case; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def short_masks(size: int, similarity: float) -> list[tuple[int, ...]]:
    """Masks of which one hits a passage of ``size`` words whichever words the ``similarity`` lets differ.

    The passage is cut into blocks, two more than words may differ, and each mask leaves out as many blocks as words may differ.
    """
    differ = int(size * (1 - similarity) + 1e-9)
    blocks = min(size, differ + 2)
    left_out = combinations(range(blocks), min(differ, blocks - 1))
    return [tuple(i for i in range(size) if i * blocks // size not in out) for out in left_out]


def _seeds(rows: DataFrame, *carried: str, size: int | None = None, similarity: float = 0.8) -> DataFrame:
    """``at`` and ``seed`` for every position and mask in ``words``, an array of hashes, and the carried columns.

    With ``size``, the masks are those of passages of so many words.
    """
    masks, span = (short_masks(size, similarity), size) if size else (MASKS, SPAN)
    last = F.size("words") - span
    seeds = F.transform(
        F.when(last >= 0, F.sequence(F.lit(0), last)),
        lambda i: F.array(*(F.xxhash64(F.lit(size or 0), F.lit(m), *(F.get("words", i + k) for k in mask)) for m, mask in enumerate(masks))),
    )
    placed = rows.select(*carried, F.posexplode(seeds).alias("at", "seeds"))
    return placed.select(*carried, "at", F.explode("seeds").alias("seed"))


def _hashed(rows: DataFrame, *carried: str) -> DataFrame:
    return rows.select(*carried, F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))


def benchmark_seeds(benchmark: DataFrame, sizes: list[int], similarity: float) -> DataFrame:
    """Seeds of all passages, each with the words around it and its place among them."""
    passages = _hashed(benchmark, "item_id").withColumn("size", F.size("words"))
    long = _seeds(passages.filter(F.col("size") >= SHORT), "item_id", "words", "size")
    short = [_seeds(passages.filter(F.col("size") == n), "item_id", "words", "size", size=n, similarity=similarity) for n in sizes]
    begin = F.greatest(F.lit(0), F.least(F.col("at") - (WINDOW - SPAN) // 2, F.col("size") - WINDOW))
    seeds = reduce(DataFrame.union, short, long)
    return seeds.select("seed", "item_id", (F.col("at") - begin).alias("lead"), F.slice("words", begin + 1, F.lit(WINDOW)).alias("passage"))


def _hits(docs: DataFrame, seeds: DataFrame, sizes: list[int], similarity: float) -> DataFrame:
    """Places in documents that hold any of the seeds: ``doc_id, at, seed``."""
    hashed = _hashed(docs, "doc_id")
    rows = reduce(DataFrame.union, [_seeds(hashed, "doc_id", size=n, similarity=similarity) for n in sizes], _seeds(hashed, "doc_id"))
    distinct = seeds.select("seed").distinct()
    blocks = -(-distinct.count() // SEEDS_PER_BLOCK) or 1
    parts = [F.broadcast(distinct.filter(F.pmod(F.col("seed"), F.lit(blocks)) == block)) for block in range(blocks)]
    return reduce(DataFrame.union, [rows.join(part, "seed", "left_semi") for part in parts]).select("doc_id", "at", "seed")


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark passage it holds, in whole or in part.

    One row per pair: ``doc_id, item_id, start_word`` (in the document, from 0),
    ``n_words`` compared and ``n_equal`` of them.

    Seeds of both sides are joined by their hash.  Around each hit, up to 30
    words of the passage are compared with the document word by word, and the
    pair counts if the share of equal words reaches ``similarity``, which the
    masks for longer passages expect to be 0.8 or more.  Words may be replaced, not inserted or left out.

    Null and empty texts match nothing.  Repeated rows give one row, rows with a
    null ``doc_id`` none, and an empty table gives no rows.

    A document's hits are found by the seeds alone, so a phrase that many
    passages share counts once there.  It meets those passages only where their
    words are compared, and nothing but found pairs is moved after that.  Seeds are
    sent to the tasks in blocks of bounded size; more of them than a block holds
    cost another pass over the documents.
    """
    size = F.size(words(F.col("text")))
    # At most a row for each size below ``SHORT``.
    sizes = sorted(r[0] for r in benchmark.select(size.alias("size")).filter(F.col("size").between(1, SHORT - 1)).distinct().collect())
    seeds = stored(benchmark_seeds(benchmark, sizes, similarity), "benchmark-seeds")
    hits = stored(_hits(docs, seeds, sizes, similarity), "seed-hits")

    reach = WINDOW - 1
    places = hits.groupBy("doc_id").agg(F.collect_set(F.struct("at", "seed")).alias("hits"))
    held = _hashed(docs.select("doc_id", "text").join(places, "doc_id"), "doc_id", "hits")
    first = lambda at: F.greatest(at - reach, F.lit(0))
    around = F.transform("hits", lambda h: F.struct(
        h.seed.alias("seed"), h.at.alias("at"), F.slice("words", first(h.at) + 1, h.at - first(h.at) + WINDOW).alias("around")
    ))
    found = held.select("doc_id", F.inline(around)).join(seeds, "seed").withColumn("start_word", F.col("at") - F.col("lead"))
    here = F.slice("around", F.greatest(F.col("start_word"), F.lit(0)) - first(F.col("at")) + 1, F.lit(WINDOW))
    there = F.slice("passage", F.greatest(-F.col("start_word"), F.lit(0)) + 1, F.lit(WINDOW))
    equal = F.size(F.filter(F.zip_with(here, there, lambda a, b: a == b), lambda same: same))
    found = found.select("doc_id", "item_id", "start_word", F.size("passage").alias("n_words"), equal.alias("n_equal"))
    found = found.filter(F.col("n_equal") >= similarity * F.col("n_words"))
    best = F.max_by(F.struct("start_word", "n_words", "n_equal"), F.struct("n_equal", -F.col("start_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage, all columns kept."""
    return without(docs, contaminated(docs, benchmark).select("doc_id").distinct())
