import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from realtyflow.llm import hard_negatives, vector_index

SCHEMA = "vec_id long, label int, vector array<float>, score int"


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 64, 70), (33, 35, 37), (100, 5, 80)])
def test_product_is_exact(shape):
    draw = np.random.default_rng(1)
    rows, width, columns = shape
    a, b = draw.integers(-(2**28), 2**28, (rows, width)), draw.integers(-(2**28), 2**28, (columns, width))
    assert (hard_negatives.product(a, b) == a @ b.T).all()


def odd_vectors(count, width=20):
    """Rounded, so that scores tie; with rows that take no part."""
    draw = np.random.default_rng(2)
    rows = [(i, int(draw.integers(3)), [round(x, 1) for x in draw.normal(size=width).tolist()], 0) for i in range(count)]
    rows += [(900, 1, None, 0), (901, None, [1.0] * width, 0), (902, 1, [math.nan] * width, 0), (903, 1, [None, 1.0], 0)]
    rows += [(904, 2, [math.inf] * width, 0), (905, 9, [1.0] * width, 0), (906, 1, [3.0, -2.0], 0), (30, 1, rows[30][2], 0)]
    return rows


def vectors_of(rows, scale=None):
    """Usable rows by id, the smallest label for an id that repeats."""
    good = {}
    for i, label, v, _ in sorted((r for r in rows if r[2] and r[1] is not None), key=lambda r: (r[0], r[1]), reverse=True):
        if all(x is not None and math.isfinite(x) for x in v):
            good[i] = (label, np.pad(np.array(v, np.float32).astype(float), (0, 20 - len(v))))
    return good


def test_hard_negatives_match_brute_force(spark):
    rows = odd_vectors(300)
    good = {i: (label, np.floor(256 * v).astype(int)) for i, (label, v) in vectors_of(rows).items()}
    expected = []
    for a in (i for i in good if i % 30 == 0):
        ranked = sorted((-int(good[a][1] @ v), i) for i, (_, v) in good.items() if i != a)
        for score, p in [(-s, i) for s, i in ranked if good[i][0] == good[a][0]][:5]:
            window = [(-s, i) for s, i in ranked if good[i][0] != good[a][0] and 30 * score <= -100 * s <= 90 * score]
            expected += [(a, p, rank, i, score, s) for rank, (s, i) in enumerate(window[:10], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 30 == 0)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 30 == 0).count() == 0


def nearest(good, query, count):
    scores = sorted((-float(good[query][1] @ v), i) for i, (_, v) in good.items() if i != query and v.any())
    return [(i, pytest.approx(-s)) for s, i in scores[:count]]


def test_nearest_vectors_match_brute_force_on_few_rows(spark):
    # A hundred copies of one vector, rows that take no part, and one vector of zeros.
    rows = odd_vectors(90) + [(1000 + i, 1, [0.5] * 20, 0) for i in range(100)] + [(1200, 1, [0.0] * 20, 0)]
    good, table = vectors_of([(r[0], 0, *r[2:]) for r in rows]), spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in vector_index.nearest_vectors(table, F.col("vec_id") % 30 == 0, 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == {q: nearest(good, q, 20) for q in good if q % 30 == 0 and good[q][1].any()}
    assert vector_index.nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0
    pair = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in vector_index.nearest_vectors(pair, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2.0)]


def test_search_in_several_shards_finds_nine_in_ten(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "SHARD_ROWS", 1500)
    vectors = np.random.default_rng(3).normal(size=(4000, 48)) * np.linspace(0.5, 2, 4000)[:, None]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, vector array<double>")
    rows = vector_index.nearest_vectors(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, found in rows.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(found["vec_id"]) & set(np.argsort(-scores)[:20]))
        assert sorted(found["rank"]) == list(range(1, 21))
    assert hits / (200 * 20) >= 0.95
