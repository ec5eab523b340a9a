"""Document quality: a text classifier combined with what is known of the document's site."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realtyflow.llm.encoding import release_memory, slices
from realtyflow.llm.language_model import words_of
from realtyflow.llm.storage import without
from realtyflow.sources.tables import stored

#: Labelled documents the text classifier is fitted on, at most.
TRAINING_ROWS = 8000

#: What a document can be rejected for.
FAULTS = ("low_quality", "toxic")

#: Numbers of features and pulls of their weights towards 0 that are tried, on so many folds.
FEATURES, PULLS, FOLDS = (50, 400), (0.0003, 0.003), 3

#: Letters in the beginning of a word, and how many words with one beginning make a feature each.
START, START_COUNTS = 5, (1, 2, 4, 8)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Features of texts: text number and feature number of each distinct pair, and the features' names.

    A text has the words in it, without punctuation, and their shapes: letters
    as ``a``, digits as ``0``, the rest as it is.  It has the beginnings of its
    longer words, which compounds and inflected forms share, and again for 2,
    4 and 8 words with one beginning.  ``repeats`` marks a text in which a tenth
    of the words equal the word before.
    """
    bounds, distinct, index = words_of(texts)
    plain = pc.replace_substring_regex(distinct, r"[^\pL\pN]+", "")
    shapes = pc.replace_substring_regex(pc.replace_substring_regex(distinct, r"\pL+", "a"), r"\pN+", "0")
    starts = pc.if_else(pc.greater(pc.utf8_length(plain), START), pc.utf8_slice_codeunits(plain, 0, START), "")
    named = [plain, _named("shape", shapes), *(_named(f"start{n}", starts) for n in START_COUNTS), pa.array(["repeats"])]
    names = pa.concat_arrays([n.cast(pa.large_string()) for n in named]).dictionary_encode()
    numbers = names.indices.to_numpy().astype(np.int64)
    rows, size = numbers[:-1].reshape(-1, len(distinct)), max(1, len(names.dictionary))
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))

    begun, counts = np.unique(text * size + rows[2][index], return_counts=True)
    level = np.zeros((len(START_COUNTS), size), np.int64)
    level[:, rows[2]] = rows[2:]
    found = [text * size + row[index] for row in rows[:2]]
    for least, row in zip(START_COUNTS, level):
        often = begun[counts >= least]
        found.append(often - often % size + row[often % size])
    same = np.bincount(text[1:][(index[1:] == index[:-1]) & (text[1:] == text[:-1])], minlength=len(texts))
    found.append(np.flatnonzero(same * 10 > np.diff(bounds)) * size + numbers[-1])
    return *np.divmod(np.unique(np.concatenate(found)), size), names.dictionary


def _named(kind: str, values: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(pa.scalar(kind, values.type), values, pa.scalar(" ", values.type))


def _listed_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (rows for batch in batches for rows in slices(batch)):
        text, feature, names = text_features(batch.column(0))
        bounds = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(bounds), names.take(pa.array(feature)).cast(pa.string()))
        yield pa.RecordBatch.from_arrays([tokens, *batch.columns[1:]], names=["tokens", *FAULTS, "fold"])
    release_memory()


@dataclass(frozen=True)
class FaultModel:
    """Weights of text features for one fault, and the probability from which a text is rejected.

    ``share`` is the fault's share of the labelled documents.  ``recall`` and
    ``false_alarms`` are the shares of faulty and of faultless documents that are
    rejected by models fitted without them.
    """

    weights: dict[str, float]
    intercept: float
    share: float
    threshold: float
    recall: float
    false_alarms: float


#: Rejects nothing.
_NO_FAULT = FaultModel({}, -np.inf, 0.0, 1.0, 0.0, 0.0)


@dataclass(frozen=True)
class TextClassifier:
    """One model for each of two faults, so that a text can be rejected for either."""

    low_quality: FaultModel
    toxic: FaultModel

    def evidence(self, docs: DataFrame) -> DataFrame:
        """``docs`` with two columns in place of ``text``.

        ``evidence`` is how much the text moves the log-odds of good quality,
        ``toxicity`` the probability that it is toxic.
        """
        low, toxic = self.low_quality, self.toxic
        names = list(dict.fromkeys([*low.weights, *toxic.weights]))
        weights = np.array([[m.weights.get(n, 0.0) for n in names] + [0.0] for m in (low, toxic)])
        start = low.intercept - float(np.log(low.share / (1 - low.share))) if low.weights else 0.0
        others = [c for c in docs.columns if c != "text"]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = pa.array(names, pa.large_string())
            for batch in (rows for batch in batches for rows in slices(batch)):
                text, feature, found = text_features(batch.column("text"))
                place = pc.fill_null(pc.index_in(found, value_set=known), -1).to_numpy()
                moved = [np.bincount(text, w[place][feature], minlength=batch.num_rows) for w in weights]
                toxicity = 1 / (1 + np.exp(-(moved[1] + toxic.intercept)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in others), pa.array(-(moved[0] + start)), pa.array(toxicity)],
                    names=[*others, "evidence", "toxicity"],
                )
            release_memory()

        schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
        return docs.mapInArrow(run, f"{schema}evidence double, toxicity double")


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def fit_text_classifier(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TextClassifier:
    """Fit on at most ``rows`` labelled documents, the same ones each time.

    Low quality (``quality`` isn't 1) and toxicity (``toxic`` isn't 0) are learned
    apart, each from the features that go with it most.  How many features, how
    strongly weights are held back and where to reject is what does best on
    documents left out of the fit.  Rows with a null label are left out.  A fault
    that none or all of the labelled documents have rejects nothing, and so does
    a classifier without labelled documents.
    """
    faults = [(F.col("quality") != 1).cast("int").alias("low_quality"), (F.col("toxic") != 0).cast("int").alias("toxic")]
    chosen = labels.select("doc_id", *faults).dropna().dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # Copies of a text share a fold, so none is judged by a model that knows it.
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold")
    # At most ``rows`` pairs of numbers.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", *FAULTS, fold), "labelled")
    listed = stored(sample.mapInArrow(_listed_features, "tokens array<string>, low_quality int, toxic int, fold int"), "labelled-features")
    ranked = _telling_features(listed)
    if not ranked:
        return TextClassifier(_NO_FAULT, _NO_FAULT)
    names = sorted({name for found in ranked.values() for name in found})
    marks, truth, folds = _marks(listed, names)
    place = {name: i for i, name in enumerate(names)}
    models = []
    for k, fault in enumerate(FAULTS):
        columns = {left_out: [place[n] for n in ranked.get((fault, left_out), [])] for left_out in range(-1, FOLDS)}
        models.append(_fit_fault(marks, truth[:, k], folds, columns, names))
    return TextClassifier(*models)


def _telling_features(listed: DataFrame) -> dict[tuple[str, int], list[str]]:
    """Features that go with each fault most, by the chi-squared statistic, for all rows (-1) and without each fold."""
    parts = {-1: F.lit(True), **{k: F.col("fold") != k for k in range(FOLDS)}}
    sums = [
        F.sum((part & (F.col(c) == 1 if c else F.lit(True))).cast("int")).alias(f"{c}{k}")
        for k, part in parts.items()
        for c in ("", *FAULTS)
    ]
    totals = listed.agg(*sums).first()
    counts = stored(listed.select(F.explode("tokens").alias("name"), *FAULTS, "fold").groupBy("name").agg(*sums), "feature-counts")
    best = []
    for k in parts:
        for fault in FAULTS:
            rows, faulty = totals[str(k)], totals[f"{fault}{k}"]
            if not faulty or faulty == rows:  # null if there are no rows
                continue
            n, share = F.col(str(k)), faulty / rows
            score = F.pow(F.col(f"{fault}{k}") - n * share, 2) / (n * (1 - n / rows))
            told = counts.filter((n >= 3) & (n < rows)).select(F.lit(fault).alias("fault"), F.lit(k).alias("left_out"), "name", score.alias("score"))
            best.append(told.orderBy(F.desc("score"), "name").limit(max(FEATURES)))
    ranked: dict[tuple[str, int], list[str]] = {}
    if not best:
        return ranked
    # At most ``max(FEATURES)`` rows for each fault and fold.
    for row in sorted(reduce(DataFrame.union, best).collect(), key=lambda r: (-r.score, r.name)):
        ranked.setdefault((row.fault, row.left_out), []).append(row.name)
    return ranked


def _marks(listed: DataFrame, names: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the named features each row has, its faults and its fold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(names, pa.string())
        for batch in batches:
            tokens = batch.column(0)
            place = pc.index_in(tokens.flatten(), value_set=known)
            row, found = pc.list_parent_indices(tokens).to_numpy(), place.is_valid().to_numpy(zero_copy_only=False)
            has = np.zeros((batch.num_rows, len(names)), bool)
            has[row[found], place.drop_null().to_numpy()] = True
            bits = pa.array([r.tobytes() for r in np.packbits(has, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([bits, *batch.columns[1:]], names=["bits", *FAULTS, "fold"])

    # One bit for each feature of at most ``TRAINING_ROWS`` rows; sorted, so that sums come out alike each time.
    rows = sorted(map(tuple, listed.mapInArrow(run, "bits binary, low_quality int, toxic int, fold int").collect()))
    bits = np.frombuffer(b"".join(r[0] for r in rows), np.uint8).reshape(len(rows), -1)
    numbers = np.array([r[1:] for r in rows])
    return np.unpackbits(bits, axis=1, count=len(names)), numbers[:, :2], numbers[:, 2]


def _fit_fault(marks: np.ndarray, faulty: np.ndarray, folds: np.ndarray, columns: dict[int, list[int]], names: list[str]) -> FaultModel:
    share = float(faulty.mean())
    if share in (0.0, 1.0) or not columns[-1]:
        # Nothing tells the documents apart, so none is rejected.
        return _NO_FAULT
    best = None
    for count in FEATURES:
        for pull in PULLS:
            scores = np.full(len(faulty), share)
            for k in range(FOLDS):
                used, rest = columns[k][:count], folds != k
                if used:
                    weights = _logistic(marks[rest][:, used], faulty[rest], pull)
                    scores[~rest] = 1 / (1 + np.exp(-(weights[0] + marks[~rest][:, used] @ weights[1:])))
            for threshold in np.arange(1, 20) / 20:
                rejected = scores >= threshold
                hits = (rejected & (faulty == 1)).sum()
                f1 = 2 * hits / (rejected.sum() + faulty.sum())
                if best is None or (f1, -abs(threshold - 0.5)) > best[0]:
                    false_alarms = (rejected.sum() - hits) / (faulty == 0).sum()
                    best = (f1, -abs(threshold - 0.5)), count, pull, float(threshold), hits / faulty.sum(), false_alarms
    _, count, pull, threshold, recall, false_alarms = best
    used = columns[-1][:count]
    weights = _logistic(marks[:, used], faulty, pull).tolist()
    return FaultModel(dict(zip((names[i] for i in used), weights[1:])), weights[0], share, threshold, float(recall), float(false_alarms))


def _logistic(marks: np.ndarray, truth: np.ndarray, pull: float) -> np.ndarray:
    """Intercept and weights of a logistic regression by Newton's method; ``pull`` draws weights towards 0."""
    x = np.column_stack([np.ones(len(marks)), marks])
    pulls = np.full(x.shape[1], pull * len(x))
    pulls[0] = 1e-6

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * truth) * (x @ w)).sum() + pulls @ (w * w) / 2

    weights = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-(x @ weights)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pulls), x.T @ (p - truth) + pulls * weights)
        while np.abs(step).max() > 1e-4 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def site_shares(scored: DataFrame) -> DataFrame:
    """Share of good documents per ``host`` and ``path``, shrunk towards the levels above.

    Each path's mean is drawn towards its host's, and each host's towards that
    of all documents, as if a level had ``strength`` more documents like the one
    above.  The strengths come from the data: the less the sites of a level
    differ beyond chance, the stronger the pull.
    """
    paths = stored(
        scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("good")), "paths"
    )
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    mean = paths.agg((F.sum("good") + 1) / (F.sum("n") + 2)).first()[0] or 0.5
    host_pull = _strength(hosts.select(F.col("host_n").alias("n"), F.col("host_good").alias("good")), mean)
    path_pull = _strength(paths, mean)
    host_share = (F.col("host_good") + host_pull * mean) / (F.col("host_n") + host_pull)
    hosts = hosts.withColumn("host_share", host_share)
    joined = paths.alias("p").join(hosts.alias("h"), F.col("p.host").eqNullSafe(F.col("h.host")))
    share = (F.col("good") + path_pull * F.col("host_share")) / (F.col("n") + path_pull)
    return joined.select("p.host", "p.path", "host_share", share.alias("path_share"))


def _strength(sites: DataFrame, mean: float) -> float:
    """Strength of the pull towards ``mean``, by the method of moments; between 1 and 10,000 documents."""
    spread = mean * (1 - mean)
    total, squares, sites_n, distance = sites.agg(
        F.sum("n"), F.sum(F.col("n") * F.col("n")), F.count("*"), F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - mean, 2))
    ).first()
    if not total or sites_n < 2:
        return 10_000.0
    between = (distance - spread * (sites_n - 1)) / (total - squares / total) if total > squares / total else 0.0
    return min(10_000.0, max(1.0, spread / between - 1)) if between > 0 else 10_000.0


def classify(docs: DataFrame, classifier: TextClassifier, host: Column, path: Column) -> DataFrame:
    """``doc_id``, ``quality_score`` and ``toxicity_score`` (probabilities of good quality and of toxicity) and ``kept``.

    The text's evidence of quality is added to the log-odds of its site's share
    of good documents, see ``site_shares``.  Toxicity is judged by the text alone.
    A document is kept if neither score reaches its model's threshold for
    rejection.

    A null text counts as empty; null hosts and paths are sites of their own.
    Every row gets its scores, repeated rows and null ``doc_id`` included.  An
    empty table gives no rows.
    """
    low, toxic = classifier.low_quality, classifier.toxic
    placed = stored(classifier.evidence(docs.select("doc_id", host.alias("host"), path.alias("path"), "text")), "evidence")
    good_share = min(max(1 - low.share, 1e-6), 1 - 1e-6)
    p = 1 / (1 + F.exp(-(F.col("evidence") + _log_odds(F.lit(good_share)))))
    shares = stored(site_shares(placed.select("host", "path", p.alias("p"))), "sites")
    same = placed.host.eqNullSafe(shares.host) & placed.path.eqNullSafe(shares.path)
    score = 1 / (1 + F.exp(-(F.col("evidence") + _log_odds(F.col("path_share")))))
    scored = placed.join(shares, same).select("doc_id", score.alias("quality_score"), F.col("toxicity").alias("toxicity_score"))
    good = (1 - F.col("quality_score") < low.threshold) & (F.col("toxicity_score") < toxic.threshold)
    return scored.withColumn("kept", good)


def drop_rejected(docs: DataFrame, classified: DataFrame) -> DataFrame:
    """``docs`` without those that ``classified`` rejects, all columns kept."""
    return without(docs, classified.filter("not kept"))
