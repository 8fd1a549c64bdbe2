"""Single measurements against a comparison of all pairs, and the effect of more patients."""

import pytest

from quillstat.operators.separation import class_separation
from quillstat.plans import exam_studies as S
from quillstat.plans.exams_sql import KNN_CLASSIFIER_SQL
from tests.oracle import assert_same, sql_rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_separation_matches_all_pairs(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(S.measurement_separation(spark, path), path, S.MEASUREMENT_SEPARATION_SQL)


def test_separation_of_extreme_classes(spark):
    rows = [("a", 1.0), ("a", 2.0), ("b", 2.0), ("b", 3.0), ("c", None)]
    table = spark.createDataFrame(rows, "kind string, x double")
    found = class_separation(table, ["x"], "kind", ["a", "b", "c"]).collect()
    assert [tuple(r) for r in found] == [("x", "a", "b", 2, 2, 0.875)]
    assert class_separation(table, ["x"], "kind", ["a"]).count() == 0
    assert class_separation(table.limit(0), ["x"], "kind", ["a", "b"]).count() == 0


def test_more_patients_reach_every_classifier(spark, sf0001):
    rows = {(r["model"], r["pool"]): r for r in S.larger_exam_pool_study(spark, sf0001, trees=20).collect()}
    assert len(rows) == 8
    for model in ("mode", "regression", "knn", "random_forest"):
        assert rows[model, "enlarged"]["n_train"] > rows[model, "known"]["n_train"]
        assert rows[model, "enlarged"]["n_test"] == rows[model, "known"]["n_test"]
    exact = sql_rows(sf0001, KNN_CLASSIFIER_SQL)
    assert rows["knn", "known"]["accuracy"] == pytest.approx(sum(truth == predicted for _, truth, predicted, _ in exact) / len(exact))
