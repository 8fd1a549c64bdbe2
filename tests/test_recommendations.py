"""Similar films and recommendations against reference SQL and brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quillstat.operators import similar
from quillstat.plans import recommendations as R
from quillstat.plans.rating_tables import fit_factors
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_similar_films_match_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(R.similar_films(spark, path), path, R.SIMILAR_FILMS_SQL, places=8)


def test_shared_out_users_give_the_same_films(spark, sf0001, monkeypatch):
    whole = sorted(map(tuple, R.similar_films(spark, sf0001).drop("similarity").collect()))
    monkeypatch.setattr(similar, "ENTRIES_PER_TASK", 200)
    monkeypatch.setattr(similar, "MIN_BLOCK_ITEMS", 8)
    assert sorted(map(tuple, R.similar_films(spark, sf0001).drop("similarity").collect())) == whole


def test_entries_go_only_to_blocks_of_their_user():
    rng = np.random.default_rng(3)
    # made-up entries: 200 users with three of 640 items each, in 64 blocks
    numbers = np.concatenate([rng.choice(640, 3, replace=False) for _ in range(200)])
    table = pa.table({"pack": np.zeros(600, np.int32), "user": np.repeat(np.arange(200), 3), "number": numbers, "value": rng.normal(size=600)})
    packed = similar._packer(64, 1)(table)
    sent = sum(len(row) for side in ("low_place", "high_place") for row in packed.column(side).to_pylist())
    assert sent <= 600 * 3


def test_recommendations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(R, "FILMS_PER_STEP", 16)
    monkeypatch.setattr(R, "FILMS_PER_ROUND", 100)
    rng = np.random.default_rng(2)
    # made-up factors; a few films are equal, so that scores tie
    films = (rng.normal(size=(150, 4)) * rng.choice([0.1, 1, 2], size=(150, 1))).astype(np.float32)
    films[100:105] = films[0]
    users = rng.normal(size=(40, 4)).astype(np.float32)
    pairs = [(int(u), int(f)) for u in range(39) for f in rng.choice(150, size=145 if u == 3 else 20, replace=False)]
    got = R.recommend(
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(users)], "user_id long, factors array<float>"),
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(films)], "movie_id long, factors array<float>"),
        spark.createDataFrame(pairs, "user_id long, movie_id long"),
        k=7,
    ).collect()
    scores, seen, want = R._dot(users, films), set(pairs), []
    for u in range(40):
        order = sorted((-float(scores[u, f]), f) for f in range(150) if (u, f) not in seen)[:7]
        want += [(u, rank, f, -s) for rank, (s, f) in enumerate(order, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_recommended_films_are_unseen_and_complete(spark, sf0001):
    got = R.film_recommendations(spark, sf0001)
    model = fit_factors(spark, sf0001, 10, 0.1, 10, 1)
    assert got.join(model.train, ["user_id", "movie_id"], "left_semi").count() == 0
    left = model.films.count() - F.count_distinct("movie_id")
    expected = model.train.groupBy("user_id").agg(F.least(F.lit(10), left).alias("n"))
    counts = got.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("last"))
    assert counts.where("n <> last").count() == 0
    assert expected.where("n > 0").exceptAll(counts.select("user_id", F.col("n").cast("bigint"))).count() == 0
