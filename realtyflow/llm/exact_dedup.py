"""Exact duplicates by content-defined chunks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realtyflow.sources.tables import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: A chunk ends after a word that ends in one of these characters, 600 characters in at the
#: earliest; text without such a place is cut at 4,000.  The cuts follow the content alone.
CHUNK = r"(?s).{600,4000}?[aeiodnrst.] |.{1,4000}"

#: Ways to name a chunk, from the shortest; the last is the chunk itself and can't clash.
IDENTIFIERS: Sequence[Callable[[Column], Column]] = (
    lambda chunk: F.xxhash64(chunk),
    lambda chunk: F.sha2(chunk, 256),
    lambda chunk: chunk,
)


def normalised(text: Column) -> Column:
    """``text`` with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def chunks(text: Column) -> Column:
    """The text's chunks in order; joined, they give the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _clashes(texts: DataFrame, identify: Callable[[Column], Column]) -> bool:
    """Whether two different chunks share an identifier.  Each distinct chunk is moved once."""
    distinct = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).select(
        identify(F.col("chunk")).alias("id"), "chunk"
    )
    named = distinct.distinct().groupBy("id").count()
    return not named.filter(F.col("count") > 1).isEmpty()


def exact_duplicates(docs: DataFrame, identifiers: Sequence[Callable[[Column], Column]] = IDENTIFIERS) -> DataFrame:
    """Group documents whose texts are equal but for the amount and kind of white space.

    One row per input row: ``doc_id``, ``keep_id`` (the group's smallest
    ``doc_id``), ``group_size``, ``kept``, ``text_sha256`` and ``n_chunks``.

    Each text becomes a recipe, the ordered identifiers of its chunks.  The
    identifiers are checked against the chunks first and longer ones are taken
    if two chunks share one, so equal recipes mean equal texts.  Grouping then
    moves recipes, not texts.

    Null texts count as empty.  ``doc_id`` names a document: repeated rows count
    in ``group_size`` and share one decision.  A null ``doc_id`` is kept only if
    the group has no other.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id"), normalised(F.col("text")).alias("text"))
    identify = next(i for n, i in enumerate(identifiers) if n == len(identifiers) - 1 or not _clashes(texts, i))
    recipes = stored(
        texts.select(
            "doc_id",
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(chunks(F.col("text")), identify).alias("recipe"),
        ),
        "recipes",
    )
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    repeated = stored(groups.filter("group_size > 1"), "repeated-recipes")
    return recipes.join(repeated, "recipe", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns kept.

    A text decides together with its ``doc_id``, so different texts under one id
    all stay.  Of rows that repeat an id and its text, one stays.
    """
    digest = F.sha2(normalised(F.col("text")), 256)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), digest.alias("digest"))
    copies = exact_duplicates(docs).filter("not kept").select("doc_id", "text_sha256").distinct()
    same = rows.id.eqNullSafe(copies.doc_id) & (rows.digest == copies.text_sha256)
    return rows.join(copies, same, "left_anti").dropDuplicates(["id", "digest"]).select("row.*")
