"""Personal data in texts: fixed patterns, and contexts learned from what those find."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realtyflow.sources.tables import stored

#: Kinds in the order in which spans with one start are listed.  A match starts where a run
#: of its characters starts, or right after the match before, so long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: E-mail addresses with "at" or "dot" spelt out, and words with a digit or an at sign; those in a row count as one.
MENTION = (
    r"(?<![^\x20\x09-\x0D])(?:"
    r"[A-Za-z0-9._%+-]++(?:\x20?[\[({<][Aa][Tt][\])}>]\x20?|\x20[Aa][Tt]\x20(?=[A-Za-z0-9-]++\x20[Dd][Oo][Tt]\x20))[A-Za-z0-9-]++"
    r"(?:(?:\.|\x20?[\[({<][Dd][Oo][Tt][\])}>]\x20?|\x20[Dd][Oo][Tt]\x20)[A-Za-z0-9-]++)*+"
    r"|[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
    r"(?:\x20[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+)*+)"
)

#: Characters kept of the text before and after a match.
CONTEXT = 40

ROUNDS = 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the end counts double."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 1, 2 * digit).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def is_valid(kind: Column, value: Column) -> Column:
    """Whether a match of a kind's pattern is one of that kind."""
    digits = _digits(value)
    parts = F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    card = F.length(digits).between(14, 19)
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", parts)
        .when(kind == "card", F.when(card, _passes_luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _matches(kind: str, pattern: str, text: Column) -> Column:
    """All matches in order, each with the text since the one before (length and end) and the start of what follows."""
    gaps = F.transform(
        F.split(text, pattern, -1),
        lambda g: F.struct(F.length(g).alias("length"), F.right(g, F.lit(CONTEXT)).alias("end"), F.left(g, F.lit(CONTEXT)).alias("begin")),
    )
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.transform(
        values,
        lambda v, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), v.alias("value"), F.get(gaps, i).alias("gap"), F.get(gaps, i + 1).begin.alias("after")
        ),
    )


def find_matches(docs: DataFrame) -> DataFrame:
    """Every match and mention with its place: ``row, doc_id, kind, value, before, after, start, end``.

    A row of ``docs`` without any gives one row with null ``kind``.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*(_matches(k, p, F.col("text")) for k, p in {**PATTERNS, "mention": MENTION}.items()))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
    matches = stored(rows.select("row", "doc_id", F.explode_outer(found).alias("m")), "matches")
    so_far = Window.partitionBy("row", "m.kind").orderBy("m.i").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("m.value")
    end = F.sum(F.col("m.gap.length") + length).over(so_far)
    before = F.col("m.gap.end").alias("before")
    return matches.select("row", "doc_id", "m.kind", "m.value", before, "m.after", (end - length).alias("start"), end.alias("end"))


def _kind_of(value: Column) -> Column:
    """The kind a whole value belongs to by its pattern, or null."""
    kinds = [F.when(value.rlike(rf"\A{p}\z") & is_valid(F.lit(k), value), k) for k, p in PATTERNS.items()]
    return F.coalesce(*kinds)


def _patterns(value: Column, before: Column, after: Column) -> Column:
    """The word before a value and the one after it, each with the value's coarse shape.

    The shape only says whether there is an at sign, or else letters, and about
    how many digits, so that other ways to write a value share it.
    """
    digits = F.length(_digits(value))
    size = F.when(digits < 4, "1").when(digits < 7, "4").when(digits < 14, "7").otherwise("14")
    shape = F.when(value.rlike(r"@|(?i:[^\pL]at[^\pL])"), "@").otherwise(F.concat(F.when(value.rlike(r"\pL"), "a").otherwise(""), size))
    last = F.regexp_extract(before, r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*\z", 1)
    first = F.regexp_extract(after, r"\A[^\x20\x09-\x0D]*[\x20\x09-\x0D]+([^\x20\x09-\x0D]+)", 1)
    words = [F.regexp_replace(F.lower(w), r"[^\pL\pN]+", "") for w in (last, first)]
    return F.array_compact(
        F.array(*(F.when(w != "", F.concat_ws(" ", F.lit(side), w, shape)) for side, w in zip(("after", "before"), words)))
    )


def trusted_contexts(mentions: DataFrame, least: float = 0.8, support: int = 5) -> DataFrame:
    """Contexts that nearly always go with one kind of personal data: ``pattern, kind, confidence``.

    ``mentions`` has ``pattern`` and ``value``.  Values of a known kind are the
    seeds.  In each round a pattern's confidence in a kind is the mean of its
    distinct values', and an unknown value takes the mean of its patterns'.  A
    pattern is trusted from a confidence of ``least`` on, with ``support`` seeds.
    """
    edges = stored(mentions.select("pattern", "value", _kind_of(F.col("value")).alias("kind")).distinct(), "mentions")
    own = {k: F.coalesce((F.col("kind") == k).cast("double"), F.lit(0.0)) for k in PATTERNS}
    belief = edges.select("*", *(is_kind.alias(k) for k, is_kind in own.items()))
    for _ in range(ROUNDS):
        patterns = belief.groupBy("pattern").agg(
            *((F.sum(k) / (F.count("*") + 1)).alias(k) for k in PATTERNS),
            *(F.count_if(F.col("kind") == k).alias(f"{k}_seeds") for k in PATTERNS),
            F.count("kind").alias("seeds"),
        )
        patterns = stored(patterns.filter("seeds > 0"), "patterns")
        unknown = edges.filter("kind is null").select("pattern", "value")
        means = (F.avg(F.coalesce(k, F.lit(0.0))).alias(f"{k}_mean") for k in PATTERNS)
        values = unknown.join(patterns, "pattern", "left").groupBy("value").agg(*means)
        belief = edges.join(values, "value", "left").select(
            "pattern", "value", "kind", *(F.coalesce(f"{k}_mean", is_kind).alias(k) for k, is_kind in own.items())
        )
    kinds = F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("confidence"), F.col(f"{k}_seeds").alias("seeds")) for k in PATTERNS))
    by_kind = patterns.select("pattern", F.inline(kinds))
    return by_kind.filter((F.col("confidence") >= least) & (F.col("seeds") >= support)).drop("seeds")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs``: ``doc_id`` and ``spans``, in order.

    A span has ``start`` and ``end`` (in characters, end exclusive), ``kind`` and
    ``learned``.  Spans of e-mail and IP addresses, card and phone numbers come
    from their patterns.  Others are learned: what stands next to a word next to
    which nearly all values of about that shape are of one kind, and doesn't
    overlap a span found by pattern.

    Null and empty texts have no spans; every row gets its own result, repeated
    rows and null ``doc_id`` included.  An empty table gives no rows.
    """
    found = stored(find_matches(docs), "placed-matches")
    known = found.filter(F.col("kind") != "mention").filter(is_valid(F.col("kind"), F.col("value")))
    core = F.regexp_extract("value", r"[+0-9A-Za-z](?:.*[0-9A-Za-z])?", 0)
    start = F.col("start") + F.instr("value", core) - 1
    mentions = found.filter(F.col("kind") == "mention").select(
        "row",
        core.alias("value"),
        _patterns(core, F.col("before"), F.col("after")).alias("patterns"),
        start.alias("start"),
        (start + F.length(core)).alias("end"),
    )
    mentions = stored(mentions.filter("value != ''").withColumn("pattern", F.explode("patterns")).drop("patterns"), "shaped-mentions")
    unknown = mentions.filter(_kind_of(F.col("value")).isNull())
    learned = unknown.join(trusted_contexts(mentions), "pattern").groupBy("row", "start", "end").agg(F.max_by("kind", "confidence").alias("kind"))
    learned = learned.withColumn("learned", F.lit(True))
    free = learned.alias("l").join(
        known.alias("k"),
        (F.col("l.row") == F.col("k.row")) & (F.col("l.start") < F.col("k.end")) & (F.col("k.start") < F.col("l.end")),
        "left_anti",
    )
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "end", "kind", "learned")
    all_rows = found.select("row", "doc_id").distinct().select("row", "doc_id", F.lit(None).cast("long").alias("start"))
    spans = all_rows.unionByName(
        known.select("row", "start", "end", "kind", F.lit(False).alias("learned")).unionByName(free), allowMissingColumns=True
    )
    grouped = spans.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.when(F.col("start").isNotNull(), span))).alias("spans")
    )
    return grouped.select("doc_id", "spans")
