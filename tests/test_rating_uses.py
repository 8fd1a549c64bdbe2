"""Best films of a genre, personal genre tastes and the test on later years, against SQL."""

import pytest

from quillstat.plans import rating_uses as U
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_queries_match_sql(spark, folder, request, tmp_path):
    path = request.getfixturevalue(folder)
    assert_same(U.best_films_by_genre(spark, path), path, U.BEST_FILMS_BY_GENRE_SQL)
    assert_same(U.rating_backtest(spark, path), path, U.RATING_BACKTEST_SQL)
    assert_same(U.user_genre_tastes(spark, path, sweep_dir=str(tmp_path / "sweep")), path, U.USER_GENRE_TASTES_SQL)
    sweep = spark.read.parquet(str(tmp_path / "sweep")).collect()
    assert len(sweep) == 21 and len({r["rmse_final_model"] for r in sweep}) == 1


def test_single_genres(spark):
    rows = [("Drama|Comedy|Drama||",), ("(no genres listed)",), ("",), (None,)]
    table = spark.createDataFrame(rows, "genres string")
    assert [r[0] for r in table.select(U.single_genres()).collect()] == [["Drama", "Comedy"], [], [], []]


def test_genres_of_all_users_are_not_broadcast(spark, sf0001, monkeypatch):
    offered, broadcast = [], U.broadcast_if_small
    monkeypatch.setattr(U, "broadcast_if_small", lambda rows: offered.append(rows.columns) or broadcast(rows))
    assert U.user_genre_tastes(spark, sf0001).count() > 0
    assert not [columns for columns in offered if "user_id" in columns]
