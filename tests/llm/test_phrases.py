import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from realtyflow.llm import phrases
from realtyflow.llm.encoding import byte_slices


def expected_rows(rows, min_count, top, max_words=5):
    """Plain counting of every phrase."""
    counts, words_of = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            words_of[lang] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in candidates.items():
            if any(
                len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q, b in candidates.items()
            ):
                continue
            n = words_of[lang]
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.mark.parametrize("seed", range(3))
def test_collocations_match_plain_counting(spark, seed):
    # Invented words; a few fixed phrases stand among them, and texts end in the middle of pieces.
    draw = random.Random(seed)
    vocabulary = ["a", "b", "É", "Cat", "dog\x00", "the", "\xa0x", "run"]
    fixed = ["new York City hall", "the quick brown fox jumps over", "a a a"]
    rows = []
    for _ in range(250):
        parts = draw.choices([*vocabulary, *fixed], weights=[4] * 8 + [2, 2, 1], k=draw.randint(0, 25))
        rows.append(("".join(p + draw.choice([" ", " ", "  ", "\t", ", ", "\n", ".", " "]) for p in parts).rstrip(), draw.choice(["en", "de", None])))
    rows += [(None, "en"), ("", None), (" . ", "en"), ("word " * 30000, "long")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, count int")
    found = phrases.collocations(docs, min_count=6, top=40)
    assert sorted(tuple(r) for r in found.collect()) == expected_rows(rows, 6, 40)


def test_rare_pairs_of_frequent_words_are_not_counted_as_text(spark):
    # Invented words: each stands in 60 texts, but only "x y" occurs as a pair more than a few times.
    draw = random.Random(1)
    words = [f"w{i}" for i in range(300)] * 60
    draw.shuffle(words)
    rows = [(f"{a} {b}. x y", "en") for a, b in zip(words[::2], words[1::2])]
    bits = phrases.frequent_filter(spark.createDataFrame(rows, "text string, lang string"), 2, 50)
    assert np.unpackbits(bits).sum() == 303
    texts = phrases.Words(pa.array([t for t, _ in rows]), pa.array([g for _, g in rows]))
    stripes = phrases.count_stripes(texts, 1, texts.known(2, bits)).to_pydict()
    assert stripes == {"lang": ["en"], "prefix": ["x"], "stripe": [[("y", len(rows))]]}


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_score_of_the_lowest_cut(spark):
    docs = spark.createDataFrame([("one two three. one two", "en")] * 50, "text string, lang string")
    found = [tuple(r) for r in phrases.collocations(docs, min_count=50).collect()]
    assert found == [("en", 1, "one two", 100, 100, 100, 250, 2500), ("en", 2, "one two three", 50, 100, 50, 250, 2500)]


def test_slices_hold_all_texts():
    texts = pa.array(["a" * n for n in (3, 0, 9, 1, 1, 20)] + [None])
    parts = list(byte_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", 5))
    assert [p.num_rows for p in parts] == [2, 1, 2, 1, 1]
    assert pa.concat_arrays([p.column(0) for p in parts]).equals(texts)
