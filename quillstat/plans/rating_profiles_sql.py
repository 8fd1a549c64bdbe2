"""Reference SQL (DuckDB dialect) for the rating and catalog profiles."""

_VALID = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

RATINGS_ENRICHED_SQL = """
SELECT e.user_id, e.movie_id, e.rating, e.ts, f.title, f.genres
FROM rating_events e LEFT JOIN films f USING (movie_id)"""

CATALOG_CARDINALITY_SQL = """
SELECT count(DISTINCT e.user_id) AS n_users, count(DISTINCT e.movie_id) AS n_films,
       count(DISTINCT f.genres) + max(CASE WHEN f.genres IS NULL THEN 1 ELSE 0 END) AS n_genres
FROM rating_events e LEFT JOIN films f USING (movie_id)"""

RATING_VALUE_HISTOGRAM_SQL = f"""
WITH edges AS (
  SELECT i AS bin, (i - 1) / 2.0 AS lower, i / 2.0 AS upper FROM range(1, 11) t(i)),
v AS (SELECT rating FROM rating_events WHERE rating IN {_VALID}),
c AS (
  SELECT e.bin, e.lower, e.upper,
         (SELECT count(*) FROM v WHERE (v.rating > e.lower OR (e.bin = 1 AND v.rating >= e.lower)) AND v.rating <= e.upper) AS n
  FROM edges e)
SELECT CAST(bin AS INTEGER), lower, upper, n, n / (SELECT count(*) FROM v) AS share FROM c"""


def _log_histogram(key: str) -> str:
    return f"""
WITH per AS (
  SELECT {key}, count(*) AS c, log10(count(*)) AS x FROM rating_events WHERE rating IN {_VALID} GROUP BY {key}),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 25 AS w FROM per),
binned AS (
  SELECT CASE WHEN b.w > 0 THEN least(greatest(CAST(floor((per.x - b.lo) / b.w) AS INTEGER), 0), 24) ELSE 0 END AS bin, per.c
  FROM per CROSS JOIN b),
grid AS (SELECT CAST(i AS INTEGER) AS bin FROM range(0, 25) t(i))
SELECT g.bin, power(10.0, b.lo + g.bin * b.w) AS lower_count, power(10.0, b.lo + (g.bin + 1) * b.w) AS upper_count,
       coalesce(count(binned.c), 0) AS n_keys, coalesce(sum(binned.c), 0) AS n_ratings
FROM grid g CROSS JOIN b LEFT JOIN binned ON binned.bin = g.bin
GROUP BY g.bin, b.lo, b.w"""


FILM_POPULARITY_LOG_HISTOGRAM_SQL = _log_histogram("movie_id")

USER_ACTIVITY_LOG_HISTOGRAM_SQL = _log_histogram("user_id")

GENRE_STRING_COUNTS_SQL = f"""
SELECT f.genres, count(*) AS n_ratings, count(DISTINCT e.movie_id) AS n_films, avg(e.rating) AS mean_rating
FROM rating_events e LEFT JOIN films f USING (movie_id)
WHERE e.rating IN {_VALID} GROUP BY f.genres"""

YEARLY_RATING_VOLUME_SQL = f"""
SELECT CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS rating_year, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       avg(CASE WHEN rating IN {_VALID} THEN rating END) AS mean_rating
FROM rating_events GROUP BY 1"""

MOST_RATED_FILMS_SQL = f"""
WITH per AS (
  SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating
  FROM rating_events WHERE rating IN {_VALID} GROUP BY movie_id),
r AS (SELECT *, row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS rank FROM per)
SELECT CAST(r.rank AS INTEGER) AS rank, r.movie_id, f.title, r.n_ratings, r.mean_rating
FROM r LEFT JOIN films f USING (movie_id) WHERE r.rank <= 10"""

FILM_RATING_STATS_SQL = f"""
SELECT movie_id, count(*) AS n, sum(rating) AS total, avg(rating) AS mean_rating, stddev_samp(rating) AS stddev,
       min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT user_id) AS n_users
FROM rating_events WHERE rating IN {_VALID} GROUP BY movie_id"""

USER_RATING_STATS_SQL = f"""
WITH v AS (SELECT * FROM rating_events WHERE rating IN {_VALID}),
rr AS (SELECT user_id, movie_id FROM v GROUP BY user_id, movie_id HAVING count(DISTINCT ts) >= 2)
SELECT v.user_id, count(*) AS n, avg(rating) AS mean_rating, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT movie_id) AS n_films,
       (SELECT count(*) FROM rr WHERE rr.user_id = v.user_id) AS n_rerated
FROM v GROUP BY v.user_id"""

RATING_EVENTS_VALIDATION_SQL = f"""
WITH t AS (SELECT count(*) AS total FROM rating_events),
r AS (
  SELECT 'null_rating' AS rule, count(*) FILTER (WHERE rating IS NULL) AS n FROM rating_events
  UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN {_VALID}) FROM rating_events
  UNION ALL SELECT 'unknown_film', count(*) FROM rating_events WHERE movie_id NOT IN (SELECT movie_id FROM films)
  UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM rating_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rating_events))
  UNION ALL SELECT 'late_arrival', count(*) FILTER (WHERE epoch_us(received_at) - ts * 1000000 > CAST(604800 AS BIGINT) * 1000000) FROM rating_events)
SELECT rule, n, n / total AS share FROM r CROSS JOIN t"""
