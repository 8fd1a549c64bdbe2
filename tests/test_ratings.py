import pytest

from quillstat.plans import ratings as R
from quillstat.plans import ratings_sql as S
from tests.oracle import assert_same

CASES = [
    (R.title_release_year, S.TITLE_RELEASE_YEAR_SQL),
    (R.rating_age_features, S.RATING_AGE_FEATURES_SQL),
    (R.user_first_rating_year, S.USER_FIRST_RATING_YEAR_SQL),
    (R.rater_tenure, S.RATER_TENURE_SQL),
    (R.mean_rating, S.MEAN_RATING_SQL),
    (R.mean_baseline_rmse, S.MEAN_BASELINE_RMSE_SQL),
    (R.film_effects, S.FILM_EFFECTS_SQL),
    (R.user_effects, S.USER_EFFECTS_SQL),
    (R.lambda_sweep, S.LAMBDA_SWEEP_SQL),
    (R.regularized_film_effects, S.REGULARIZED_FILM_EFFECTS_SQL),
    (R.age_effects, S.AGE_EFFECTS_SQL),
    (R.genre_effects, S.GENRE_EFFECTS_SQL),
    (R.genre_effects_after_age, S.GENRE_EFFECTS_AFTER_AGE_SQL),
    (R.tenure_effects, S.TENURE_EFFECTS_SQL),
    (R.minimum_slice_rmse, S.MINIMUM_SLICE_RMSE_SQL),
    (R.rmse_leaderboard, S.RMSE_LEADERBOARD_SQL),
    (R.predict_ratings, S.PREDICT_RATINGS_SQL),
    (R.validate_final_model, S.VALIDATE_FINAL_MODEL_SQL),
    (R.rmse_by_genre, S.RMSE_BY_GENRE_SQL),
    (R.holdout_coverage_repair, S.HOLDOUT_COVERAGE_REPAIR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_rating_query_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES[:8], ids=[q.__name__ for q, _ in CASES[:8]])
def test_rating_query_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_study_from_raw_lines(spark, sf001):
    rows = {(r["scored_on"], r["model"]): r for r in R.rating_study_end_to_end(spark, sf001).collect()}
    assert set(rows) == {("test", f"M{i}") for i in range(1, 10)} | {("validation", "M9")}
    assert len({r["n"] for (scored_on, _), r in rows.items() if scored_on == "test"}) == 1
    assert rows["test", "M3"]["rmse_scored"] < rows["test", "M2"]["rmse_scored"] < rows["test", "M1"]["rmse_scored"]
