"""Phrases whose words occur together more often than their parts would by chance."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from realtyflow.llm.encoding import byte_slices
from realtyflow.sources.tables import stored

#: Size of the filter of frequent phrases that every task gets: 16 MB, whatever the corpus.
FILTER_BITS = 27

#: The filter is counted in parts of so many buckets that two bytes tell them apart.
PART_BITS = 16

#: Text that is counted at once.
SLICE_BYTES = 8 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BLANKS, _PIECE_ENDS = b" \t", b".,;:!?\n\v\f\r"

#: Bytes by what they do: 1 stands between words, 2 ends a piece of text, 0 is part of a word.
_ROLES = bytes((b in _BLANKS) + 2 * (b in _PIECE_ENDS) for b in range(256))
_LOWER = bytes(range(256)).lower()


class Words:
    """The words of several texts, one after another.

    ``names`` holds the distinct words, ``code`` the number of each word among
    them and ``lang`` that of its text's language.  ``left`` says how many words
    follow in the same piece.
    """

    def __init__(self, texts: pa.Array, langs: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = bytes(memoryview(texts.buffers()[2] or b"")[bounds[0] : bounds[-1]])
        bounds, roles = bounds - bounds[0], np.frombuffer(data.translate(_ROLES), np.uint8)
        in_word = roles == 0
        first = in_word.copy()
        first[1:] &= ~in_word[:-1]
        # A text's first word starts a word of its own even if the text before ends without a space.
        begins = bounds[:-1][bounds[:-1] < len(data)]
        first[begins] = in_word[begins]
        starts, letters = np.flatnonzero(first), data.translate(_LOWER, _BLANKS + _PIECE_ENDS)
        offsets = np.append(np.flatnonzero(first[in_word]), len(letters))
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
        words = words.dictionary_encode()
        self.names, self.code = words.dictionary, words.indices.to_numpy().astype(np.int64)

        places = np.searchsorted(starts, bounds)
        langs = pc.fill_null(langs, "und").dictionary_encode()
        self.langs, self.lang = langs.dictionary, np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(places))
        opens = np.zeros(len(starts) + 1, bool)
        opens[places] = opens[-1] = True
        opens[np.searchsorted(starts, np.flatnonzero(roles == 2))] = True
        last = np.flatnonzero(opens[1:])
        self.left = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(starts))

    def hashes(self, length: int) -> np.ndarray:
        """Number in the filter of the phrase of ``length`` words from each word on, where the piece holds it."""
        own = _hashes(self.names)[self.code]
        value = _hashes(self.langs)[self.lang]
        count = max(0, len(own) - length + 1)
        value = value[:count].copy()
        for i in range(length):
            value = value * _MULTIPLIER + own[i : i + count]
            value ^= value >> np.uint64(29)
        value = (value * _MULTIPLIER) >> np.uint64(64 - FILTER_BITS)
        return np.concatenate([value, np.zeros(len(own) - count, np.uint64)]).astype(np.int64)

    def known(self, length: int, bits: np.ndarray) -> np.ndarray:
        """Whether the piece holds a phrase of ``length`` words from each word on that is in the filter."""
        numbers = self.hashes(length)
        return (self.left >= length - 1) & (bits[numbers >> 3] >> (numbers & 7) & 1).astype(bool)


def _hashes(names: pa.Array) -> np.ndarray:
    """A number for each name: its bytes, weighted by place."""
    names = names.cast(pa.large_string())
    bounds = np.frombuffer(names.buffers()[1], np.int64)[names.offset : names.offset + len(names) + 1]
    lengths = np.diff(bounds)
    data = np.frombuffer(names.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    weights = np.cumprod(np.full(lengths.max(initial=0) + 1, _MULTIPLIER))
    place = np.arange(len(data)) - np.repeat(bounds[:-1] - bounds[0], lengths)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * weights[place])])
    value = np.diff(sums[bounds - bounds[0]])
    return (value ^ value >> np.uint64(32)) * _MULTIPLIER


def _groups(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of ``columns`` in ascending order, as columns, and how often each occurs."""
    sizes = [int(column.max(initial=0)) + 1 for column in columns]
    if math.prod(sizes) >= 1 << 62:
        heads, head = np.unique(columns[0] * sizes[1] + columns[1], return_inverse=True)
        found, counts = _groups([head, *columns[2:]])
        return [*np.divmod(heads[found[0]], sizes[1]), *found[1:]], counts
    key = columns[0]
    for column, size in zip(columns[1:], sizes[1:]):
        key = key * size + column
    key, counts = np.unique(key, return_counts=True)
    found = []
    for size in sizes[:0:-1]:
        key, column = np.divmod(key, size)
        found.insert(0, column)
    return [key, *found], counts


def count_buckets(words: Words, length: int, bits: np.ndarray) -> pa.RecordBatch:
    """How often phrases of ``length`` words fall into each bucket of the filter, a row for each part of it.

    Only phrases whose parts of one word less are in the filter count.
    """
    at = words.left >= length - 1
    if length > 1:
        known = words.known(length - 1, bits)
        at &= known & np.append(known[1:], False)
    buckets, counts = np.unique(words.hashes(length)[at], return_counts=True)
    parts, begins = np.unique(buckets >> PART_BITS, return_index=True)
    begins = np.append(begins, len(buckets))
    columns = [
        pa.Array.from_buffers(pa.binary(), len(parts), [None, *map(pa.py_buffer, ((begins * data.itemsize).astype(np.int32), data))])
        for data in (buckets.astype("<u2"), counts.astype("<u4"))
    ]
    return pa.RecordBatch.from_arrays([pa.array(parts), *columns], names=["part", "buckets", "counts"])


def count_stripes(words: Words, length: int, phrases: np.ndarray) -> pa.RecordBatch:
    """One stripe per language and prefix of ``length`` words: how often each next word follows.

    ``phrases`` tells from which words on a phrase of one word more is in the filter;
    only these are counted.
    """
    at = np.flatnonzero(phrases)
    following = words.code[at + length]
    (*columns, following), counts = _groups([words.lang[at], *(words.code[at + i] for i in range(length)), following])
    new = np.zeros(len(counts), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    begins = np.flatnonzero(new)
    lang, *prefix = (column[begins] for column in columns)
    names = [words.names.take(pa.array(code)) for code in prefix]
    joined = pc.binary_join_element_wise(*names, pa.scalar(" ", pa.large_string())) if names else pa.array([""] * len(lang))
    nexts = words.names.take(pa.array(following))
    stripes = pa.MapArray.from_arrays(
        pa.array(np.append(begins, len(counts)).astype(np.int32)), nexts.cast(pa.string()), pa.array(counts.astype(np.int64))
    )
    langs = words.langs.take(pa.array(lang))
    return pa.RecordBatch.from_arrays(
        [langs.cast(pa.string()), joined.cast(pa.string()), stripes], names=["lang", "prefix", "stripe"]
    )


def count_words(words: Words) -> pa.RecordBatch:
    """The number of all words of each language, as a stripe without a prefix whose next word is empty."""
    counts = np.bincount(words.lang, minlength=len(words.langs)).tolist()
    stripes = pa.array([[("", n)] for n in counts], pa.map_(pa.string(), pa.int64()))
    return pa.RecordBatch.from_arrays(
        [words.langs.cast(pa.string()), pa.array([""] * len(counts), pa.string()), stripes], names=["lang", "prefix", "stripe"]
    )


def _each_slice(docs: DataFrame, count: Callable[[Words], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``count`` gives for the words of each slice of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in byte_slices(batch, "text", SLICE_BYTES):
                yield from count(Words(rows.column("text"), rows.column("lang")))

    return docs.select("text", F.col("lang").cast("string").alias("lang")).mapInArrow(run, schema)


def _frequent_buckets(counts: DataFrame, min_count: int) -> DataFrame:
    """``part, bits``: which buckets of each part of the filter hold at least ``min_count`` phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sums = None, np.zeros(1 << PART_BITS, np.int64)

        def row() -> pa.RecordBatch:
            bits = np.packbits(sums >= min_count, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([bits])], names=["part", "bits"])

        for batch in batches:
            for at, buckets, found in zip(*(column.to_pylist() for column in batch.columns)):
                if at != part:
                    if part is not None:
                        yield row()
                    part = at
                    sums[:] = 0
                sums[np.frombuffer(buckets, "<u2")] += np.frombuffer(found, "<u4")
        if part is not None:
            yield row()

    return counts.repartition("part").sortWithinPartitions("part").mapInArrow(run, "part long, bits binary")


def frequent_filter(docs: DataFrame, max_words: int, min_count: int) -> np.ndarray:
    """Bits of the hashes of all phrases of up to ``max_words`` words that occur ``min_count`` times.

    Some rarer phrases whose hashes are alike pass too.  A phrase can't occur more
    often than its parts, so each pass over the texts counts only what the pass
    before, over phrases one word shorter, leaves open.  Numbers are counted, not
    texts, so the many rare phrases take little room.
    """
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for length in range(1, max_words + 1):
        known = docs.sparkSession.sparkContext.broadcast(bits)

        def count(words: Words, length: int = length, known: Broadcast = known) -> Iterator[pa.RecordBatch]:
            yield count_buckets(words, length, known.value)

        counts = _each_slice(docs, count, "part long, buckets binary, counts binary")
        bits = bits.reshape(-1, 1 << (PART_BITS - 3)).copy()
        # At most a row for each part of the filter.
        for part, found in _frequent_buckets(counts, min_count).collect():
            bits[part] |= np.frombuffer(found, np.uint8)
        bits = bits.reshape(-1)
    return bits


def phrase_stripes(docs: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``lang, prefix, next, count``: how often each phrase of up to ``max_words`` words occurs, from ``min_count`` times on.

    A phrase is a prefix, which may be empty, and the next word.  An empty next word
    stands for all words of the language.  Since the rows of a stripe are summed apart,
    a very common prefix doesn't burden one task.
    """
    bits = docs.sparkSession.sparkContext.broadcast(frequent_filter(docs, max_words, min_count))

    def count(words: Words) -> Iterator[pa.RecordBatch]:
        yield count_words(words)
        for length in range(max_words):
            yield count_stripes(words, length, words.known(length + 1, bits.value))

    stripes = _each_slice(docs, count, "lang string, prefix string, stripe map<string, long>")
    entries = stripes.select("lang", "prefix", F.explode("stripe").alias("next", "count"))
    sums = entries.groupBy("lang", "prefix", "next").agg(F.sum("count").alias("count"))
    return stored(sums.filter((F.col("count") >= min_count) | (F.col("next") == "")), "stripes")


def collocations(
    docs: DataFrame, max_words: int = 5, min_count: int = 100, subsumed: int = 100, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than by chance.

    ``docs`` has ``text`` and ``lang``; a null text counts as empty, a null
    language as ``und``.  Texts are cut at ``. , ; : ! ?`` and line ends into
    pieces, these at spaces and tabs into words, with A to Z in lower case.

    A phrase of ``a`` occurrences, cut into parts of ``l`` and ``r``, scores
    ``floor(1000 * a * n / (l * r))`` of ``n`` words in all.  Its lowest-scoring
    cut counts, the earliest if several score alike.  Phrases are dropped if a
    longer one around them occurs at least ``subsumed`` percent as often.

    Columns: ``lang, rank, phrase, a, l, r, n, score``, ranked by score, ``a``
    and phrase.  Repeated rows count each time, other columns are ignored, and an
    empty table gives no rows.

    One table of stripes answers everything: its entries are the phrases and their
    parts, and its maxima tell which phrases a longer one subsumes.
    """
    stripes = phrase_stripes(docs, max_words, min_count)
    parts = stripes.filter("next <> ''").select("lang", F.concat_ws(" ", F.nullif("prefix", F.lit("")), "next").alias("part"), "count")
    entries = stripes.filter("prefix <> ''")
    phrases = entries.select(
        "lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), F.split("prefix", " ").alias("before"), "next", F.col("count").alias("a")
    )
    longer = entries.select("lang", F.col("prefix").alias("phrase"), "count").union(
        phrases.filter(F.size("before") > 1).select("lang", F.expr("substring_index(phrase, ' ', -size(before))"), "a")
    )
    longest = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    open_phrases = phrases.join(longest, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.lit(100) * F.col("longer") < F.lit(subsumed) * F.col("a"))
    )

    cuts = open_phrases.select("lang", "phrase", "a", F.size("before").alias("k"), F.explode(F.sequence(F.lit(1), F.size("before"))).alias("cut"))
    cuts = cuts.withColumns({
        "left": F.expr("substring_index(phrase, ' ', cut)"),
        "right": F.expr("substring_index(phrase, ' ', cut - k - 1)"),
    })
    part = lambda side, name: parts.select("lang", F.col("part").alias(side), F.col("count").alias(name))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    words = stripes.filter("next = ''").select("lang", F.col("count").alias("n"))
    # Products of counts pass 64 bits, so they are taken as decimals of up to 38 digits.
    score = F.expr("(1000BD * cast(a as decimal(16)) * cast(n as decimal(17))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    scored = scored.join(words, "lang").withColumn("score", score)
    lowest = F.min(F.struct("score", "cut", "l", "r", "n")).alias("lowest")
    best = scored.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
