import pytest

from quillstat.plans import rating_profiles as P
from quillstat.plans import rating_profiles_sql as S
from tests.oracle import assert_same, duck

CASES = [
    (P.ratings_enriched, S.RATINGS_ENRICHED_SQL),
    (P.catalog_cardinality, S.CATALOG_CARDINALITY_SQL),
    (P.rating_value_histogram, S.RATING_VALUE_HISTOGRAM_SQL),
    (P.film_popularity_log_histogram, S.FILM_POPULARITY_LOG_HISTOGRAM_SQL),
    (P.user_activity_log_histogram, S.USER_ACTIVITY_LOG_HISTOGRAM_SQL),
    (P.genre_string_counts, S.GENRE_STRING_COUNTS_SQL),
    (P.yearly_rating_volume, S.YEARLY_RATING_VOLUME_SQL),
    (P.most_rated_films, S.MOST_RATED_FILMS_SQL),
    (P.film_rating_stats, S.FILM_RATING_STATS_SQL),
    (P.user_rating_stats, S.USER_RATING_STATS_SQL),
    (P.rating_events_validation, S.RATING_EVENTS_VALIDATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_profile_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_profile_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_approx_cardinality_within_two_percent(spark, sf001):
    approx = P.approx_catalog_cardinality(spark, sf001).first()
    exact = P.catalog_cardinality(spark, sf001).first()
    for name in ["n_users", "n_films", "n_genres"]:
        assert abs(approx[name] - exact[name]) <= 0.02 * exact[name]


def test_approx_quantiles_within_rank_bound(spark, sf001):
    got = {r["q"]: r["value"] for r in P.approx_rating_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    values = sorted(
        v for (v,) in con.execute(
            "SELECT rating FROM rating_events WHERE rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)"
        ).fetchall()
    )
    n = len(values)
    assert got[0.0] == values[0] and got[1.0] == values[-1]
    for q in [0.25, 0.5, 0.75]:
        v = got[q]
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        # some rank of v must be within 0.01 n of q n
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
