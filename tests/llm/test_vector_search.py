"""Top-k search and hard-negative mining against brute force. All vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstat.llm import hard_negatives, nearest_vectors
from quillstat.llm.hard_negatives import mine_hard_negatives
from quillstat.llm.nearest_vectors import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, label int, id string, cell int"


def made_up_rows(seed, n=700, width=6):
    """Clusters of different length, exact copies under other ids, ties and rows that must be left out."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, width))
    rows = []
    for i in range(n):
        vector = centres[rng.integers(9)] * rng.choice([0.2, 1, 3]) + rng.normal(size=width) * rng.choice([0, 0.02, 0.5])
        rows.append((i, [float(x) for x in vector], int(rng.integers(3)), "x", 1))
    rows += rows[:5]
    rows += [(n, None, 1, None, None), (None, [1.0] * width, 1, "", 0), (n + 1, [], 1, "", 0), (n + 2, [0.5], 2, "", 0)]
    rows += [(n + 3, [float("nan")] * width, 0, "", 0), (n + 4, [float("inf")] * width, 0, "", 0), (n + 5, [None] * width, 0, "", 0)]
    return rows + [(n + 6, [1.0] * width, None, "", 0)]


def whole_vectors(rows, need_label=False):
    out = {}
    for i, vector, label, *_ in rows:
        if i is None or vector is None or (need_label and label is None):
            continue
        if all(x is not None and math.isfinite(x) for x in vector):
            values = [math.floor(256 * float(np.float32(x))) for x in vector]
            out[i] = (values, label)
    return out


def product(a, b):
    return sum(x * y for x, y in zip(a, b, strict=False))


@pytest.mark.parametrize("seed", [1, 2])
def test_top_rows_equal_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(nearest_vectors, "SLICE_ROWS", 100)
    monkeypatch.setattr(nearest_vectors, "BLOCK_QUERIES", 30)
    rows = made_up_rows(seed)
    got = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k=4).collect()
    vectors = whole_vectors(rows)
    want = []
    for q in (i for i in vectors if i % 5 == 0):
        order = sorted((-product(vectors[q][0], v), i) for i, (v, _) in vectors.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(order[:4], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("seed", [3, 4])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(hard_negatives, "SLICE_ROWS", 200)
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", 50)
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 40)
    rows = made_up_rows(seed)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, positives=3, negatives=4).collect()
    vectors = whole_vectors(rows, need_label=True)
    want = []
    for a in (i for i in vectors if i % 5 == 0):
        scores = sorted((-product(vectors[a][0], v), i, label) for i, (v, label) in vectors.items() if i != a)
        for s, p, _ in [x for x in scores if x[2] == vectors[a][1]][:3]:
            fit = [x for x in scores if x[2] != vectors[a][1] and 30 * -s <= 100 * -x[0] <= 90 * -s]
            want += [(a, p, rank, n, -s, -score) for rank, (score, n, _) in enumerate(fit[:4], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_coordinate_ranges_exclude_rows():
    """An anchor inside a tight cluster must not need the rest of its bucket."""
    rng = np.random.default_rng(5)
    units = rng.normal(size=(500, 8))
    units /= np.linalg.norm(units, axis=1)[:, None]
    bucket = hard_negatives._Bucket(np.arange(500), np.zeros(500), units, np.ones(500))
    focus = np.argsort(-np.abs(units[:1]), axis=1)[:, :3]
    (found,) = hard_negatives._candidates(bucket, focus, np.take_along_axis(units[:1], focus, axis=1), np.array([0.99]))
    near = np.flatnonzero(units @ units[0] >= 0.99)
    assert found is not None and len(found) < 60 and set(near) <= set(found)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert top_inner_products(empty, F.col("vec_id") % 50 == 0).count() == 0
    assert mine_hard_negatives(empty, F.col("vec_id") % 100 == 0).count() == 0
