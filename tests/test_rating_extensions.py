"""Penalised user effects, history predictors, the sweep without test rows, and automatic histogram breaks."""

import pytest

from quillstat.operators.profiling import histogram, round_breaks
from quillstat.plans import rating_extensions as X
from quillstat.plans.ratings import RatingStudy
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_user_effects_match_sql_and_write_the_sweep(spark, folder, request, tmp_path):
    path = request.getfixturevalue(folder)
    assert_same(X.regularized_user_effects(spark, path, sweep_dir=str(tmp_path / "sweep")), path, X.REGULARIZED_USER_EFFECTS_SQL)
    assert spark.read.parquet(str(tmp_path / "sweep")).where("rmse is not null").count() == 41


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_crowd_predictors_match_sql(spark, folder, request, tmp_path):
    path = request.getfixturevalue(folder)
    assert_same(X.crowd_predictor_study(spark, path, str(tmp_path / "effects")), path, X.CROWD_PREDICTOR_STUDY_SQL)
    assert spark.read.parquet(str(tmp_path / "effects")).select("model").distinct().count() == 3


def test_sweep_has_every_penalty_without_test_rows(spark):
    # made-up ratings, all in training
    rows = [(1, 1, 4.0, 1, "Drama", 2000, 1990, 10, "train"), (2, 1, 3.0, 1, "Drama", 2000, 1990, 10, "train")]
    columns = "user_id long, movie_id long, rating double, ts long, genres string, rating_year int, release_year int, age int, split string"
    sweep = RatingStudy(None, None, labelled=spark.createDataFrame(rows, columns)).sweep.collect()
    assert len(sweep) == 41 and all(r["rmse"] is None and not r["best"] for r in sweep)


def test_automatic_breaks(spark):
    assert round_breaks(0.3, 9.8, 500) == [float(x) for x in range(11)]
    assert round_breaks(0, 1, 12) == pytest.approx([0, 0.2, 0.4, 0.6, 0.8, 1.0])
    assert len(round_breaks(0, 1000, 10**6)) > len(round_breaks(0, 1000, 100))
    assert round_breaks(5, 5, 1)[0] <= 5 <= round_breaks(5, 5, 1)[-1]
    rows = spark.createDataFrame([(float(i % 97),) for i in range(1000)] + [(None,)], "x double")
    bins = histogram(rows, "x").orderBy("bin").collect()
    assert sum(b["n"] for b in bins) == 1000 and bins[0]["lower"] <= 0 and bins[-1]["upper"] >= 96
    assert histogram(rows.where("x is null"), "x").count() == 0
