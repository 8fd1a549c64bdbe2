import math

from pyspark.sql import functions as F

from quillstat.plans import rating_tables as T
from tests.oracle import assert_same


def test_latest_matches_sql(spark, sf001):
    assert_same(T.latest_rating_upsert(spark, sf001), sf001, T.LATEST_RATING_UPSERT_SQL)


def test_latest_independent_of_batch_split(spark, sf001):
    from quillstat.session import read_table, scratch_path

    events = read_table(spark, sf001, "rating_events")
    target = scratch_path(spark, "latest-split")
    # Three batches in reverse time order.
    parts = [events.where(F.col("ts") % 3 == i) for i in (2, 0, 1)]
    for part in parts:
        out = T.upsert_latest(spark, target, part)
    one = T.latest_rating_upsert(spark, sf001)
    assert sorted(map(tuple, out.select(*T.LATEST_COLUMNS).collect())) == sorted(map(tuple, one.collect()))


def test_factorization_beats_mean_and_is_repeatable(spark, sf001):
    preds = T.factorization_rating_model(spark, sf001)
    rows = preds.collect()
    assert rows and all(math.isfinite(r["prediction"]) for r in rows)
    from quillstat.plans.ratings import RatingStudy
    from quillstat.session import read_table

    mu = RatingStudy(read_table(spark, sf001, "rating_events"), read_table(spark, sf001, "films")).mu
    rmse = math.sqrt(sum((r["rating"] - r["prediction"]) ** 2 for r in rows) / len(rows))
    base = math.sqrt(sum((r["rating"] - mu) ** 2 for r in rows) / len(rows))
    assert rmse < base
    again = T.factorization_rating_model(spark, sf001).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_upsert_merges_into_the_newest_version(spark, sf0001, tmp_path):
    table = str(tmp_path / "latest")
    first = T.latest_rating_upsert(spark, sf0001, table)
    pairs, total = first.count(), first.agg({"n_ratings": "sum"}).first()[0]
    again = T.latest_rating_upsert(spark, sf0001, table)
    assert again.count() == pairs
    assert again.agg({"n_ratings": "sum"}).first()[0] == 2 * total


def test_upsert_rewrites_only_touched_buckets(spark, sf0001, tmp_path):
    table = str(tmp_path / "latest")
    before = {r[:2]: r for r in map(tuple, T.latest_rating_upsert(spark, sf0001, table).collect())}
    user, film, _, ts, *_ = next(iter(before.values()))
    newer = spark.createDataFrame(
        [(user, film, 0.5, ts + 1, None)], "user_id long, movie_id long, rating double, ts long, received_at timestamp"
    )
    after = {r[:2]: r for r in map(tuple, T.upsert_latest(spark, table, newer).collect())}
    assert len(list((tmp_path / "latest" / "v=1").glob("bucket=*"))) == 1
    assert after.pop((user, film))[2:4] == (0.5, ts + 1)
    before.pop((user, film))
    assert after == before
