"""Monthly error of the saved model: against SQL, and unchanged by batches and restarts."""

import pytest

from quillstat.session import read_table
from quillstat.streaming import monitoring as M
from tests.oracle import assert_same, rows_of


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_monitoring_matches_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(M.rating_model_monitoring(spark, path), path, M.RATING_MODEL_MONITORING_SQL)


def test_restart_counts_no_line_twice(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    whole = rows_of(M.rating_model_monitoring(spark, sf0001, out))
    films, lines = read_table(spark, sf0001, "films"), read_table(spark, sf0001, "rating_lines")
    for part in lines.randomSplit([0.5, 0.5], seed=1):
        part.coalesce(2).write.mode("append").parquet(f"{out}/arrived")
        for _ in range(2):  # the second start finds nothing new
            stream = M.rating_line_stream(spark, f"{out}/arrived", files_per_batch=1)
            M.start_monitoring(stream, films, f"{out}/model", f"{out}/again", f"{out}/checkpoint-again").awaitTermination()
    assert sorted(rows_of(M.monthly_errors(spark, f"{out}/again"))) == sorted(whole)
