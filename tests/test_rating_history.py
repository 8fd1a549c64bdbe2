import numpy as np
import pytest

from quillstat.plans import exam_models, exams, ratings, ratings_sql
from quillstat.plans import rating_history as H
from tests.oracle import assert_same

CASES = [
    (H.film_running_mean_feature, H.FILM_RUNNING_MEAN_FEATURE_SQL),
    (H.film_crowd_features, H.FILM_CROWD_FEATURES_SQL),
    (ratings.rating_residual_by_segment, ratings_sql.RATING_RESIDUAL_BY_SEGMENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_history_matches_sql(spark, sf0001, odd, query, sql):
    assert_same(query(spark, sf0001), sf0001, sql)
    assert_same(query(spark, odd), odd, sql)


@pytest.mark.parametrize("query,most", [(H.film_running_mean_feature, 4), (H.film_crowd_features, 7)])
def test_history_takes_few_shuffles(spark, sf0001, query, most):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("Exchange hashpartitioning") <= most


def test_scaled_neighbours_match_brute_force(spark, sf0001):
    clean = exams.clean_exams(exams.exams(spark, sf0001)).toPandas()
    held = clean["exam_id"] % 10 == 0
    train, test = clean[~held], clean[held]
    mean, spread = train[exams.MEASURES].mean(), train[exams.MEASURES].std()
    points = ((train[exams.MEASURES] - mean) / spread).to_numpy()
    got = {r["exam_id"]: r for r in exam_models.knn_scaled_classifier(spark, sf0001).collect()}
    assert len(got) == len(test)
    for exam_id, row in zip(test["exam_id"], ((test[exams.MEASURES] - mean) / spread).to_numpy()):
        far = ((points - row) ** 2).sum(axis=1)
        near = train["class"][far <= np.sort(far)[9] + 1e-12]
        assert got[exam_id]["n_neighbours"] == len(near)
        assert got[exam_id]["predicted"] == near.mode().min()
