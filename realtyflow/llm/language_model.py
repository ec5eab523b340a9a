"""Likelihood of texts under a subword model that sums over all segmentations."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.llm.encoding import slices
from realtyflow.sources.tables import stored
from realtyflow.llm.token_counts import SPACE

#: A word at least this frequent is looked up in a table that every task gets.  No more than
#: 1 / FREQUENT words can be that frequent, so the table's size is bounded.
FREQUENT = 4e-6

#: Added to every count, so that nothing has probability zero.
SMOOTHING = 0.1

#: A group of texts has frequencies of its own if it holds this share of the training texts,
#: so there are 1 / GROUP_SHARE groups at most.
GROUP_SHARE = 0.05

#: Weight of a group's own word frequencies against those of all training texts.
OWN_SHARE = 0.95

#: Share of new words taken as a known stem with other marks at its end; the rest are spelled.
NEW_FORMS = 0.5

#: Marks that end a word without belonging to its stem.
MARKS = string.punctuation

_LOG10 = math.log(10)


def words_of(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Words of texts with A to Z in lower case: text bounds, distinct words, and each word's number among them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    # ascii_lower misreads a slice of an array, so it gets the copy made here.
    lists = pc.split_pattern(pc.ascii_lower(pc.replace_substring_regex(texts, "[\t-\r]", " ")), " ")
    bounds = lists.offsets.to_numpy().astype(np.int64)
    words = lists.values.slice(bounds[0], bounds[-1] - bounds[0])
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(filled)])[bounds - bounds[0]]
    coded = words.filter(pa.array(filled)).dictionary_encode()
    return bounds, coded.dictionary, coded.indices.to_numpy()


def text_groups(docs: DataFrame, by: str) -> dict[str | None, int]:
    """Number the values of ``by`` that hold at least ``GROUP_SHARE`` of the training rows; 0 stands for the others."""
    counts = docs.filter("trains").groupBy(by).count()
    least = GROUP_SHARE * (counts.agg(F.sum("count")).first()[0] or 0)
    frequent = counts.filter(F.col("count") >= least).orderBy(by)
    return {row[0]: n for n, row in enumerate(frequent.collect(), 1)}


def count_words(docs: DataFrame, groups: int) -> DataFrame:
    """``word, counts`` for every word of ``docs``, with one count for each group of training rows.

    Rows with a null ``trains_in`` aren't counted, but their words are listed.
    """
    names = [f"n{k}" for k in range(groups)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, distinct, index = words_of(batch.column(1))
            group = np.repeat(pc.fill_null(batch.column(0), groups).to_numpy(), np.diff(bounds))
            counts = np.bincount(index * (groups + 1) + group, minlength=len(distinct) * (groups + 1))
            columns = counts.reshape(len(distinct), groups + 1).T
            yield pa.RecordBatch.from_arrays(
                [distinct.cast(pa.string()), *(pa.array(c) for c in columns[:groups])], names=["word", *names]
            )

    schema = ", ".join(["word string", *(f"{n} long" for n in names)])
    counted = docs.select("trains_in", "text").mapInArrow(run, schema)
    sums = counted.groupBy("word").agg(*(F.sum(n).alias(n) for n in names))
    return sums.select("word", F.array(*names).alias("counts"), sum(F.col(n) for n in names).alias("n"))


def add_stem_counts(words: DataFrame, groups: int) -> DataFrame:
    """Add ``stem_counts``, how often each group of training rows has the word's stem, whatever marks follow it."""
    stems = words.withColumn("stem", F.rtrim("word", F.lit(MARKS)))
    known = stems.filter("n > 0").groupBy("stem").agg(F.array(*(F.sum(F.col("counts")[k]) for k in range(groups))).alias("stem_counts"))
    none = F.array(*[F.lit(0).cast("long")] * groups)
    return stems.join(known, "stem", "left").select("word", "counts", "n", F.coalesce("stem_counts", none).alias("stem_counts"))


@lru_cache(maxsize=1)
def _vocabulary(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def piece_weights(words: DataFrame, model: bytes) -> dict[str, float]:
    """Log-probability of each vocabulary piece and of the end of a word (key "").

    Learned from the distinct training words, each counted once: the model is
    there for new words, which resemble the stock of words more than running text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        counts = np.zeros(vocabulary.get_piece_size() + 1, np.int64)
        for batch in batches:
            encoded = vocabulary.encode(batch.column(0).to_pylist(), num_threads=1)
            counts[-1] += len(encoded)
            counts[:-1] += np.bincount([i for ids in encoded for i in ids], minlength=len(counts) - 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["piece", "n"])

    counted = words.filter("n > 0").select("word").mapInArrow(run, "piece long, n long")
    found = {r.piece: r.n for r in counted.groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    vocabulary = _vocabulary(model)
    size = vocabulary.get_piece_size()
    total = math.log(sum(found.values()) + SMOOTHING * (size + 1))
    names = ["" if i == size else vocabulary.id_to_piece(i) for i in range(size + 1)]
    return {name: math.log(found.get(i, 0) + SMOOTHING) - total for i, name in enumerate(names)}


def word_log_probability(word: str, weights: dict[str, float], longest: int) -> float:
    """Natural logarithm of the word's probability, summed over all its segmentations."""
    return log_probability(SPACE + word, weights, longest)


def log_probability(text: str, weights: dict[str, float], longest: int) -> float:
    """Natural logarithm of the probability that pieces spell ``text`` and then end.

    Runs forward over the text: the sum at a position collects every piece that
    ends there.  A character can also be written as its bytes, so no text is impossible.
    """
    sums = [0.0]
    for end in range(1, len(text) + 1):
        terms = [
            sums[start] + weights[text[start:end]]
            for start in range(max(0, end - longest), end)
            if text[start:end] in weights
        ]
        terms.append(sums[end - 1] + sum(weights.get(f"<0x{b:02X}>", -20.0) for b in text[end - 1].encode()))
        most = max(terms)
        sums.append(most + math.log(sum(math.exp(t - most) for t in terms)))
    return sums[-1] + weights[""]


def score_words(words: DataFrame, weights: dict[str, float], totals: np.ndarray, distinct: int) -> DataFrame:
    """Add to each word its base-10 log-probabilities: ``base`` (add-0.1 word model) and ``scores`` (one per group).

    A group takes a word whole, mostly with the frequency it has in the group
    and else with the overall one.  Or the word is new: then it is a known stem
    with marks spelled by pieces, or spelled by pieces altogether.  The share of
    new words is that met in training.
    """
    total, longest = int(totals.sum()), max(map(len, weights))
    whole = total / (total + distinct)

    def frequencies(column: pa.Array) -> np.ndarray:
        counts = column.flatten().to_numpy().reshape(len(column), len(totals))
        return OWN_SHARE * counts / np.maximum(totals, 1) + (1 - OWN_SHARE) * counts.sum(axis=1, keepdims=True) / max(total, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ending = lru_cache(10_000)(lambda marks: log_probability(marks, weights, longest))
        for batch in batches:
            n, words = batch.column(2).to_numpy(), batch.column(0).to_pylist()
            spelled = np.array([word_log_probability(w, weights, longest) for w in words])
            marks = np.array([ending(w[len(w.rstrip(MARKS)) :]) for w in words])
            with np.errstate(divide="ignore"):
                new = np.logaddexp(
                    np.log(NEW_FORMS * frequencies(batch.column(3))) + marks[:, None], (spelled + math.log1p(-NEW_FORMS))[:, None]
                )
                scores = np.logaddexp(np.log(whole * frequencies(batch.column(1))), new + math.log1p(-whole)) / _LOG10
            base = np.log10((n + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
            each = pa.array(np.arange(len(n) + 1, dtype=np.int32) * len(totals))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(base), pa.ListArray.from_arrays(each, pa.array(scores.ravel()))],
                names=["word", "n", "base", "scores"],
            )

    return words.select("word", "counts", "n", "stem_counts").mapInArrow(run, "word string, n long, base double, scores array<double>")


def score_texts(docs: DataFrame, model: bytes, group_by: str | None = None) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text, trains``) with a model learned from the rows with ``trains`` true.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are the words in lower case, then one end of text.  ``score`` is the
    text's log10 probability: for each word the sum over all its segmentations
    into pieces of the vocabulary, and the frequency of the word or its stem if seen.
    With ``group_by``, a column such as the language, each large group of
    training rows has its own frequencies, and the text's probability is the
    mixture of the groups' ones; the scored row's own value isn't used.

    Null texts count as empty and hold the end alone.  A null ``trains`` counts
    as false.  Every row gets its own result, repeated rows and null ``doc_id``
    included.  An empty table gives no rows; without training rows every word is spelled.
    """
    group = F.col(group_by) if group_by else F.lit(None).cast("string")
    docs = docs.select("doc_id", F.coalesce("trains", F.lit(False)).alias("trains"), group.cast("string").alias("group"), "text")
    numbers = text_groups(docs, "group")
    number = F.lit(0)
    for value, n in numbers.items():
        number = F.when(F.col("group").eqNullSafe(F.lit(value)), n).otherwise(number)
    docs = docs.withColumn("trains_in", F.when(F.col("trains"), number).cast("long"))
    groups = len(numbers) + 1

    words = stored(count_words(docs, groups), "words")
    texts = np.zeros(groups)
    for row in docs.filter("trains").groupBy("trains_in").count().collect():
        texts[row[0]] = row[1]
    sums = words.agg(F.count_if(F.col("n") > 0), *(F.coalesce(F.sum(F.col("counts")[k]), F.lit(0)) for k in range(groups))).first()
    totals, distinct = np.array(sums[1:]) + texts, sums[0] + int(texts.any())
    total = int(totals.sum())
    formed = add_stem_counts(words, groups)
    scored = stored(score_words(formed, piece_weights(words, model), totals, max(distinct, 1)), "word-scores")
    end_base = math.log10((texts.sum() + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))

    frequent = scored.filter(F.col("n") >= max(1.0, FREQUENT * total)).toArrow().combine_chunks()
    scores = np.array(frequent["scores"].to_pylist(), dtype=float).reshape(-1, groups)
    table = docs.sparkSession.sparkContext.broadcast((frequent["word"].to_pylist(), frequent["base"].to_numpy(), scores))
    partial = stored(_partial_scores(docs, table, end_base, int(texts.any()), groups), "text-scores")
    rare = partial.filter("word is not null").select("row", "word").join(scored, "word")
    rare = rare.select("row", F.lit(0).alias("n_tokens"), (F.col("n") > 0).cast("long").alias("n_known"), "base", "scores")
    sums = partial.filter("word is null").drop("word").unionByName(rare, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("held_out").alias("held_out"),
        *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base")),
        F.array(*(F.sum(F.col("scores")[k]) + F.lit(_share(totals, k)) for k in range(groups))).alias("scores"),
    )
    most = F.array_max("scores")
    return sums.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        (most + F.log10(F.aggregate("scores", F.lit(0.0), lambda x, s: x + F.pow(F.lit(10.0), s - most)))).alias("score"),
    )


def _share(totals: np.ndarray, group: int) -> float:
    """Log10 of the group's share of the training tokens."""
    return math.log10((totals[group] + SMOOTHING) / (totals.sum() + SMOOTHING * len(totals)))


@lru_cache(maxsize=1)
def _indexed(table) -> tuple[pa.Array, np.ndarray]:
    """The frequent words, and their ``base`` and ``scores`` in columns, with a row of zeros for other words."""
    words, base, scores = table.value
    values = np.column_stack([np.ones(len(words)), base, scores])
    return pa.array(words, pa.large_string()), np.vstack([values, np.zeros(values.shape[1])])


def _partial_scores(docs: DataFrame, table, end_base: float, end_known: int, groups: int) -> DataFrame:
    """One row per text with the sums over its frequent words, and one row per other word, to be looked up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, values = _indexed(table)
        names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "scores", "word"]
        row = TaskContext.get().partitionId() << 40
        for batch in (rows for batch in batches for rows in slices(batch, 2000)):
            bounds, distinct, index = words_of(batch.column(2))
            place = pc.fill_null(pc.index_in(distinct, value_set=words), -1).to_numpy()
            found = place[index]
            sums = [np.diff(np.concatenate([[0], np.cumsum(column[found])])[bounds]) for column in values.T]
            scores = np.column_stack(sums[2:]) + end_base
            each = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * groups)
            rows = np.arange(row, row + batch.num_rows)
            row += batch.num_rows
            held_out = pc.invert(batch.column(1))
            # The end of the text is a token like any other; all models give it its training frequency.
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows),
                    batch.column(0),
                    held_out,
                    pa.array(np.diff(bounds) + 1),
                    pa.array(sums[0].astype(np.int64) + end_known),
                    pa.array(sums[1] + end_base),
                    pa.ListArray.from_arrays(each, pa.array(scores.ravel())),
                    pa.nulls(batch.num_rows, pa.string()),
                ],
                names=names,
            )
            rare = np.flatnonzero(found < 0)
            types = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(rows, np.diff(bounds))[rare]),
                    *(pa.nulls(len(rare), t) for t in types),
                    distinct.take(pa.array(index[rare])).cast(pa.string()),
                ],
                names=names,
            )

    schema = (
        "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
        "base double, scores array<double>, word string"
    )
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "trains", "text").mapInArrow(run, schema)
