import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from realtyflow.llm import exact_dedup, simhash, suffixes

ODD = [(1, None), (2, ""), (3, "a  b"), (4, "a\tb"), (5, "A b"), (5, "A b"), (None, "a b"), (7, "long " * 9000)]


def prose(seed, words):
    """Invented words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(words))


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(docs, weak):
    clashing = (lambda c: F.length(c), *exact_dedup.IDENTIFIERS[1:])
    rows = exact_dedup.exact_duplicates(docs([*ODD, (8, "b a")]), clashing if weak else exact_dedup.IDENTIFIERS).collect()
    found = sorted(((r.doc_id or 0), r.keep_id, r.group_size, r.kept) for r in rows)
    assert found == [
        (0, 3, 3, False), (1, 1, 2, True), (2, 1, 2, False), (3, 3, 3, True), (4, 3, 3, False),
        (5, 5, 2, True), (5, 5, 2, True), (7, 7, 1, True), (8, 8, 1, True),
    ]
    assert exact_dedup.exact_duplicates(docs([])).count() == 0
    kept = exact_dedup.drop_exact_duplicates(docs(ODD))
    assert kept.columns == ["doc_id", "text", "n"]
    assert sorted((r.doc_id, (r.text or "")[:5]) for r in kept.collect()) == [(1, ""), (3, "a  b"), (5, "A b"), (7, "long ")]


def test_texts_under_one_id_are_judged_apart(docs):
    rows = [(1, "first"), (2, "first"), (2, "second"), (3, "second"), (3, "third"), (3, "third"), (None, "fourth"), (None, "fourth")]
    kept = exact_dedup.drop_exact_duplicates(docs(rows))
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("first", 1), ("fourth", None), ("second", 2), ("third", 3)]
    assert exact_dedup.drop_exact_duplicates(docs([])).count() == 0


def test_exact_duplicates_match_brute_force(docs):
    draw = random.Random(4)
    spaces = [" ", "  ", "\t", " \n", "\r\n"]
    texts = {i: "".join(w + draw.choice(spaces) for w in prose(draw.randrange(30), draw.choice([3, 300, 1500])).split()) for i in range(200)}
    groups = {}
    for i, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text), []).append(i)
    expected = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    rows = exact_dedup.exact_duplicates(docs(texts.items())).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == expected


def test_near_duplicates_match_brute_force(docs):
    texts = {i: prose(i % 40, 120) + (" " + prose(i, 1 + i % 3) if i >= 40 else "") for i in range(120)}
    rows = simhash.near_duplicates(docs([*texts.items(), (200, None), (201, " ")])).collect()
    prints = {i: simhash.fingerprint(t, 3) & (2**64 - 1) for i, t in {**texts, 200: None, 201: " "}.items()}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in rows} == root
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert simhash.near_duplicates(docs([])).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_close_fingerprints_meet_at_an_anchor(distance):
    draw = np.random.default_rng(distance)
    for _ in range(50):
        value = int(draw.integers(0, 2**63))
        other = value
        for bit in draw.choice(63, distance, replace=False):
            other ^= 1 << int(bit)
        rows, found, nearest = simhash.anchors(np.array([value, other]), distance)
        assert set(found[(rows == 0) & nearest]) & set(found[rows == 1])


def test_repeated_passages(docs):
    shared, rows = prose("shared", 80), []
    for i in range(12):
        rows.append((i, f"{prose(i, 40 + i)} {shared if i % 2 else ''} {prose(i + 50, 30)}"))
    rows += [(20, None), (21, "short"), (22, f"{prose(99, 60)} {prose(99, 60)}")]
    found = {(r.doc_id, r.start_word, r.end_word) for r in suffixes.repeated_passages(docs(rows)).collect()}
    assert found == {(i, 40 + i, 120 + i) for i in range(1, 12, 2)}
    assert suffixes.repeated_passages(docs([])).count() == 0


def test_short_passages_are_found_between_other_documents(docs):
    # Invented words: documents of a group share a core, and more or fewer of the words around it.
    draw, texts = random.Random(6), []
    for group in range(40):
        core, left, right = (prose(f"{part}{group}", n).split() for part, n in (("core", 36), ("left", 14), ("right", 14)))
        for k in range(0, 15, 2):
            for copy in range(draw.choice([1, 2])):
                own = [prose(f"{group} {k} {copy} {side}", 30).split() for side in "lr"]
                texts.append([*own[0], *left[14 - k :], *core, *right[: draw.randint(0, 14)], *own[1]])
    places = {}
    for i, words in enumerate(texts):
        for start in range(len(words) - 49):
            places.setdefault(tuple(words[start : start + 50]), set()).add((i, start))
    expected = {(i, w) for found in places.values() if len({i for i, _ in found}) > 1 for i, start in found for w in range(start, start + 50)}
    rows = suffixes.repeated_passages(docs(enumerate(" ".join(t) for t in texts))).collect()
    assert {(r.doc_id, w) for r in rows for w in range(r.start_word, r.end_word)} == expected


def test_near_duplicates_send_no_table_through_the_driver(spark, docs):
    texts = docs([(i, prose(i % 20, 60)) for i in range(60)])
    # With this limit, any table that a join would broadcast fails the query.
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")
    try:
        rows = simhash.near_duplicates(texts).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert {r.doc_id: r.component_id for r in rows} == {i: i % 20 for i in range(60)}
