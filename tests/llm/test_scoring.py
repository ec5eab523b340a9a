import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from realtyflow.llm import decontamination, language_model, personal_data, quality, token_counts


def test_forward_sum_equals_all_segmentations():
    weights = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "b": -2.5, "ab": -3.0, "": -0.5, **{f"<0x{b:02X}>": -9.0 for b in range(256)}}

    def every(text):
        if not text:
            return 1.0
        own = math.exp(sum(-9.0 for _ in text[0].encode())) * every(text[1:])
        return own + sum(math.exp(w) * every(text[len(p) :]) for p, w in weights.items() if p and text.startswith(p))

    for word in ("a", "ab", "abab", "é"):
        expected = math.log(every("▁" + word)) - 0.5
        assert language_model.word_log_probability(word, weights, 6) == pytest.approx(expected)


def test_text_scores(docs, tokenizers):
    model = token_counts.model_of(os.path.join(tokenizers, "piece_bpe_32k.model"))
    texts = {1: "the cat The end", 2: "the dog", 3: None, 4: "the zebra", 5: ""}
    rows = docs(texts.items()).withColumn("trains", F.col("doc_id") < 4)
    counts = Counter(w for i in (1, 2) for w in texts[i].lower().split()) + Counter({None: 3})
    total, distinct = sum(counts.values()), len(counts)
    for r in language_model.score_texts(rows, model, group_by="n").collect():
        tokens = [*(texts[r.doc_id] or "").lower().split(), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        known = sum(counts[t] > 0 for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(tokens), known, total, r.doc_id >= 4)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert language_model.score_texts(rows.limit(0), model).count() == 0


def test_known_stem_with_new_marks_beats_a_new_word(docs, tokenizers):
    model = token_counts.model_of(os.path.join(tokenizers, "piece_bpe_32k.model"))
    rows = docs([(1, "quorvex runs, quorvex sleeps."), (2, "quorvex."), (3, "quarvox."), (4, "...")])
    scores = language_model.score_texts(rows.withColumn("trains", F.col("doc_id") < 2), model)
    found = {r.doc_id: r.score for r in scores.collect()}
    assert found[2] > found[3] + 1 and math.isfinite(found[4])


def test_benchmark_leaks(spark, docs):
    draw = random.Random(2)
    words = lambda n: ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]
    passages = {k: words(15 + 10 * k) for k in range(4)}
    rows, expected = [(90, None), (91, ""), (92, "short"), (93, " ".join(words(300)))], set()
    for k, passage in passages.items():
        for replaced in (0, 3, len(passage) // 2):
            changed = list(passage)
            for i in draw.sample(range(min(15, len(passage))), min(replaced, 3)) if replaced <= 3 else range(0, len(passage), 2):
                changed[i] = "other"
            doc_id = 10 * k + replaced % 10
            rows.append((doc_id, " ".join([*words(20), *changed, *words(5)])))
            expected |= {(doc_id, k)} if replaced <= 3 else set()
    benchmark = spark.createDataFrame([*((k, " ".join(p)) for k, p in passages.items()), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs(rows), benchmark).collect()}
    assert found == expected
    assert decontamination.contaminated(docs([]), benchmark).count() == 0
    assert decontamination.contaminated(docs(rows), benchmark.limit(0)).count() == 0


def test_leaks_of_every_length_match_brute_force(spark, docs):
    # Invented words; passages share a phrase, some documents hold a passage with up to a third of its words replaced.
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdef", k=4))
    shared = [word() for _ in range(8)]
    passages = {n: [word() for _ in range(n)] for n in range(1, 19)} | {50 + i: [*shared, *(word() for _ in range(10))] for i in range(5)}
    rows = {}
    for i in range(400):
        changed = list(passages[draw.choice(list(passages))])
        for at in draw.sample(range(len(changed)), draw.randint(0, len(changed) // 3)):
            changed[at] = word()
        rows[i] = [*(word() for _ in range(draw.randint(0, 40))), *changed, *(word() for _ in range(draw.choice([0, 30])))]
    expected = set()
    for i, text in rows.items():
        for item, passage in passages.items():
            for start in range(len(text) - len(passage) + 1):
                if sum(a == b for a, b in zip(passage, text[start:])) >= 0.8 * len(passage):
                    expected.add((i, item))
    benchmark = spark.createDataFrame([(k, " ".join(p)) for k, p in passages.items()], "item_id long, text string")
    table = docs([(i, f" {' '.join(t)}\n") for i, t in rows.items()])
    found = decontamination.contaminated(table, benchmark).collect()
    assert expected <= {(r.doc_id, r.item_id) for r in found}
    for r in found:
        text, passage = rows[r.doc_id], passages[r.item_id]
        held = sum(0 <= r.start_word + i < len(text) and text[r.start_word + i] == w for i, w in enumerate(passage))
        assert (r.n_words, r.n_equal) == (len(passage), held) and held >= 0.8 * len(passage)


def test_personal_data(docs):
    # Addresses and numbers are made up for the test; the card number only has a right check digit.
    text = "é mail a.b@mail.example.com, call +1 (068) 555-2748 or 10.0.0.1 300.1.1.1 card 4539 5787 6362 1486."
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs([(1, text), (2, None), (3, "9" * 5000)])).collect()}
    found = [(s.kind, text[s.start : s.end]) for s in rows[1]]
    assert found == [
        ("email", "a.b@mail.example.com"), ("phone", "+1 (068) 555-2748"), ("ip", "10.0.0.1"), ("card", "4539 5787 6362 1486"),
    ]
    assert rows[2] == rows[3] == []
    assert personal_data.find_personal_data(docs([])).count() == 0


def test_learned_context(docs):
    # Made-up numbers: after "reach", nearly all are phone numbers; the last lacks a plus sign.
    rows = [(i, f"reach +1 555 010 {1000 + i} now") for i in range(30)]
    rows += [(40, "reach +1 555 010 1000000009 now"), (41, "total 123456789")]
    found = {r.doc_id: [s.learned for s in r.spans] for r in personal_data.find_personal_data(docs(rows)).collect()}
    assert all(found[i] == [False] for i in range(30)) and found[41] == []


def test_other_forms_are_learned(docs):
    # Made-up numbers and addresses; the last of each kind is written in a way that no pattern covers.
    rows = [(i, f"please call +1 (555) 010-{1000 + i} today") for i in range(20)]
    rows += [(i, f"write to user{i}@example.com soon") for i in range(20, 40)]
    rows += [(50, "please call 555 010 2000, thanks"), (51, "write to jane.doe (at) example (dot) com, thanks"), (52, "order 5550102000 came")]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs(rows)).collect()}
    texts = dict(rows)
    spans = {i: [(s.kind, s.learned, texts[i][s.start : s.end]) for s in found[i]] for i in (50, 51, 52)}
    assert spans == {50: [("phone", True, "555 010 2000")], 51: [("email", True, "jane.doe (at) example (dot) com")], 52: []}
    assert all([s.learned for s in found[i]] == [False] for i in range(40))


def test_quality(spark):
    draw = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        words = draw.choices(["house", "river", "stone", "walks", "green"], k=30) + (["rubbish###"] if bad else [])
        rows.append((i, " ".join(words), "site%d" % (i % 5), "en"))
        labels += [(i, int(not bad), 0)] if i < 200 else []
    docs = spark.createDataFrame([*rows, (900, None, None, None)], "doc_id long, text string, source string, lang string")
    model = quality.fit_text_classifier(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {r.doc_id: r.kept for r in quality.classify(docs, model, F.col("source"), F.col("lang")).collect()}
    assert all(found[i] == (i % 4 != 0) for i in range(200, 400)) and 900 in found
    assert quality.classify(docs.limit(0), model, F.col("source"), F.col("lang")).count() == 0


def test_both_faults_are_found_in_unlabelled_documents(spark):
    # Made-up texts: some hold one of ten words that stand for insults, others stammer; all else is chance.
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(3000)]
    rude = ["insult" + c for c in "qrstuvwxyz"]
    rows, labels = [], []
    for i in range(1200):
        toxic, low = i % 8 == 0, i % 8 == 1
        words = draw.choices(vocabulary, k=100)
        if toxic:
            words[50] = draw.choice(rude)
        if low:
            words[20:60] = [words[20]] * 40
        rows.append((i, " ".join(words), "site", "en"))
        labels += [(i, int(not low), int(toxic))] if i < 800 else []
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    model = quality.fit_text_classifier(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    kept = {r.doc_id: r.kept for r in quality.classify(docs, model, F.col("source"), F.col("lang")).collect()}
    share = {k: sum(kept[i] for i in range(800, 1200) if i % 8 == k) / 50 for k in range(8)}
    assert share[0] <= 0.1 and share[1] <= 0.1 and min(share[k] for k in range(2, 8)) >= 0.95
    assert min(model.toxic.recall, model.low_quality.recall) >= 0.9


def test_sparse_sites_are_shrunk(spark):
    rows = [("big", "a", 0.9)] * 200 + [("low", "a", 0.1)] * 200 + [("tiny", "a", 0.0)]
    shares = {r.host: r.path_share for r in quality.site_shares(spark.createDataFrame(rows, "host string, path string, p double")).collect()}
    assert shares["big"] > 0.8 and shares["low"] < 0.2 and 0.1 < shares["tiny"] < 0.5


@pytest.mark.parametrize("quality_label, toxic", [(1, 0), (0, 1), (None, None)])
def test_labels_of_one_kind_reject_nothing(spark, quality_label, toxic):
    docs = spark.createDataFrame([(i, f"text {i}", "site", "en") for i in range(20)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, quality_label, toxic) for i in range(10)], "doc_id long, quality int, toxic int")
    for rows, known in ((docs, labels), (docs, labels.limit(0)), (docs.limit(0), labels)):
        model = quality.fit_text_classifier(rows, known)
        found = quality.classify(rows, model, F.col("source"), F.col("lang"))
        assert found.count() == found.filter("kept").count() == rows.count()
