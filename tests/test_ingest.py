import pytest

from quillstat.plans import ingest as I
from quillstat.plans import ingest_sql as S
from tests.oracle import assert_same

CASES = [
    (I.ratings_text_ingest, S.RATINGS_TEXT_INGEST_SQL),
    (I.catalog_text_ingest, S.CATALOG_TEXT_INGEST_SQL),
    (I.exam_csv_ingest, S.EXAM_CSV_INGEST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, query, sql, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, folder), folder, sql, places=10)
