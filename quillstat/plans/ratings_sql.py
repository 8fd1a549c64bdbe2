"""Reference SQL (DuckDB dialect) for the rating study queries.

Each constant states, over views named after the tables, what the matching
query in ``quillstat.plans.ratings`` returns; the tests compare the two.
"""

# Half-star ratings, as a SQL list.
_VALID = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

# Clean rows, their split, the training mean and the per-film training sums.
CLEAN_CTE = f"""
valid AS (SELECT * FROM rating_events WHERE rating IN {_VALID}),
fy AS (
  SELECT movie_id, genres,
         TRY_CAST(NULLIF(regexp_extract(title, '\\(([0-9]{{4}})\\)', 1), '') AS INTEGER) AS release_year
  FROM films),
clean AS (
  SELECT v.user_id, v.movie_id, v.rating, v.ts, f.genres,
         CAST(year(epoch_ms(v.ts * 1000)) AS INTEGER) AS rating_year, f.release_year,
         CAST(year(epoch_ms(v.ts * 1000)) AS INTEGER) - f.release_year AS age,
         CASE WHEN v.ts % 10 = 0 THEN 'test' WHEN v.ts % 10 = 5 THEN 'validation' ELSE 'train' END AS split
  FROM valid v JOIN fy f USING (movie_id)
  WHERE f.release_year IS NOT NULL
    AND CAST(year(epoch_ms(v.ts * 1000)) AS INTEGER) - f.release_year >= 0),
train AS (SELECT * FROM clean WHERE split = 'train'),
test AS (SELECT * FROM clean WHERE split = 'test'),
mu AS (SELECT avg(rating) AS mu, count(*) AS n_train FROM train),
fs AS (SELECT movie_id, count(*) AS n, sum(rating - (SELECT mu FROM mu)) AS s FROM train GROUP BY movie_id)
"""

# The penalty sweep and its first minimum.
SWEEP_CTE = """
grid AS (SELECT i / 4.0 AS "lambda" FROM range(0, 41) t(i)),
tp AS (
  SELECT g."lambda", t.rating, fs.s / (fs.n + g."lambda") AS b
  FROM test t CROSS JOIN grid g LEFT JOIN fs USING (movie_id)),
tfill AS (SELECT "lambda", avg(b) AS fill_b FROM tp GROUP BY "lambda"),
sweep AS (
  SELECT tp."lambda",
         sqrt(avg(power(tp.rating - ((SELECT mu FROM mu) + coalesce(tp.b, tfill.fill_b)), 2))) AS rmse
  FROM tp JOIN tfill USING ("lambda") GROUP BY tp."lambda"),
best AS (SELECT min("lambda") AS "lambda" FROM sweep WHERE round(rmse, 12) = (SELECT round(min(rmse), 12) FROM sweep)),
films_eff AS (
  SELECT movie_id, n, s / n AS b_i0, s / (n + (SELECT "lambda" FROM best)) AS b_i FROM fs)
"""

# Every later effect, fitted on training rows.
EFFECTS_CTE = """
users AS (
  SELECT t.user_id, avg(t.rating - (SELECT mu FROM mu) - f.b_i0) AS b_u, count(*) AS n, min(t.rating_year) AS start
  FROM train t JOIN films_eff f USING (movie_id) GROUP BY t.user_id),
res AS (
  SELECT t.age, t.genres, t.rating_year - u.start AS tenure,
         t.rating - (SELECT mu FROM mu) - f.b_i - u.b_u AS res1
  FROM train t JOIN films_eff f USING (movie_id) JOIN users u USING (user_id)),
ages AS (SELECT age, avg(res1) AS b_a, count(*) AS n FROM res GROUP BY age),
genres0 AS (SELECT genres, avg(res1) AS b_g0, count(*) AS n FROM res GROUP BY genres),
genres1 AS (SELECT r.genres, avg(r.res1 - a.b_a) AS b_g, count(*) AS n FROM res r JOIN ages a USING (age) GROUP BY r.genres),
tenures AS (
  SELECT r.tenure, avg(r.res1 - a.b_a - g.b_g) AS b_ra, count(*) AS n
  FROM res r JOIN ages a USING (age) JOIN genres1 g USING (genres) GROUP BY r.tenure)
"""


def scored_cte(rows: str) -> str:
    """Score the rows of CTE ``rows`` with all nine models."""
    return f"""
sr AS (
  SELECT r.*, r.rating_year - min(r.rating_year) OVER (PARTITION BY r.user_id) AS tenure FROM {rows} r),
sj AS (
  SELECT sr.user_id, sr.movie_id, sr.ts, sr.rating, sr.genres, sr.age, sr.tenure, f.b_i0, f.b_i, u.b_u, a.b_a, g0.b_g0, g.b_g, tn.b_ra
  FROM sr LEFT JOIN films_eff f USING (movie_id) LEFT JOIN users u USING (user_id)
  LEFT JOIN ages a ON a.age = sr.age LEFT JOIN genres0 g0 ON g0.genres = sr.genres
  LEFT JOIN genres1 g ON g.genres = sr.genres LEFT JOIN tenures tn ON tn.tenure = sr.tenure),
fills AS (SELECT avg(b_i0) AS f0, avg(b_i) AS f FROM sj),
sp AS (
  SELECT sj.*, m.mu AS m1,
         m.mu + coalesce(b_i0, fills.f0) AS m2,
         m.mu + coalesce(b_i0, fills.f0) + b_u AS m3,
         m.mu + coalesce(b_i, fills.f) AS m4,
         m.mu + coalesce(b_i, fills.f) + b_u AS m5,
         coalesce(m.mu + coalesce(b_i, fills.f) + b_u + b_a, m.mu) AS m6,
         m.mu + coalesce(b_i, fills.f) + b_u + b_g0 AS m7,
         m.mu + coalesce(b_i, fills.f) + b_u + b_a + b_g AS m8,
         m.mu + coalesce(b_i, fills.f) + b_u + b_a + b_g + b_ra AS m9
  FROM sj CROSS JOIN fills CROSS JOIN mu m)
"""


def _rmse_rows(models: list[str], extra: bool = True) -> str:
    parts = []
    for i in models:
        cols = f"'M{i}' AS model, CASE WHEN count(*) FILTER (WHERE m{i} IS NULL) = 0 AND count(*) > 0 THEN sqrt(avg(power(rating - m{i}, 2))) END AS rmse, count(*) FILTER (WHERE m{i} IS NULL) AS n_missing"
        if extra:
            cols += f", sqrt(avg(power(rating - m{i}, 2))) AS rmse_scored"
        parts.append(f"SELECT {cols} FROM sp")
    return " UNION ALL ".join(parts)


MEAN_RATING_SQL = f"WITH {CLEAN_CTE} SELECT mu, n_train FROM mu"

MEAN_BASELINE_RMSE_SQL = f"""WITH {CLEAN_CTE}
SELECT 'Use the average' AS approach, sqrt(avg(power(rating - (SELECT mu FROM mu), 2))) AS rmse, count(*) AS n_test FROM test"""

FILM_EFFECTS_SQL = f"WITH {CLEAN_CTE} SELECT movie_id, s / n AS b_i0, n FROM fs"

USER_EFFECTS_SQL = f"""WITH {CLEAN_CTE}
SELECT t.user_id, avg(t.rating - (SELECT mu FROM mu) - fs.s / fs.n) AS b_u, count(*) AS n
FROM train t JOIN fs USING (movie_id) GROUP BY t.user_id"""

LAMBDA_SWEEP_SQL = f"""WITH {CLEAN_CTE}, {SWEEP_CTE}
SELECT "lambda", rmse, "lambda" = (SELECT "lambda" FROM best) AS best FROM sweep"""

REGULARIZED_FILM_EFFECTS_SQL = f"WITH {CLEAN_CTE}, {SWEEP_CTE} SELECT movie_id, b_i, n FROM films_eff"

AGE_EFFECTS_SQL = f"WITH {CLEAN_CTE}, {SWEEP_CTE}, {EFFECTS_CTE} SELECT age, b_a, n FROM ages"

GENRE_EFFECTS_SQL = f"WITH {CLEAN_CTE}, {SWEEP_CTE}, {EFFECTS_CTE} SELECT genres, b_g0, n FROM genres0"

GENRE_EFFECTS_AFTER_AGE_SQL = f"WITH {CLEAN_CTE}, {SWEEP_CTE}, {EFFECTS_CTE} SELECT genres, b_g, n FROM genres1"

TENURE_EFFECTS_SQL = f"WITH {CLEAN_CTE}, {SWEEP_CTE}, {EFFECTS_CTE} SELECT tenure, b_ra, n FROM tenures"

MINIMUM_SLICE_RMSE_SQL = f"""WITH {CLEAN_CTE}, {SWEEP_CTE}, {EFFECTS_CTE}, {scored_cte('test')}
{_rmse_rows(['1', '2', '3'], extra=False)}"""

RMSE_LEADERBOARD_SQL = f"""WITH {CLEAN_CTE}, {SWEEP_CTE}, {EFFECTS_CTE}, {scored_cte('test')}
{_rmse_rows([str(i) for i in range(1, 10)])}"""

RMSE_BY_GENRE_SQL = f"""WITH {CLEAN_CTE}, {SWEEP_CTE}, {EFFECTS_CTE}, {scored_cte('test')}
SELECT genres, count(*) AS n, count(*) FILTER (WHERE m9 IS NULL) AS n_missing,
       CASE WHEN count(*) FILTER (WHERE m9 IS NULL) = 0 THEN sqrt(avg(power(rating - m9, 2))) END AS rmse,
       sqrt(avg(power(rating - m9, 2))) AS rmse_scored
FROM sp GROUP BY genres"""

RATING_RESIDUAL_BY_SEGMENT_SQL = f"""WITH {CLEAN_CTE}, {SWEEP_CTE}, {EFFECTS_CTE}, {scored_cte('test')}
SELECT tenure, CAST(age - age % 10 AS INTEGER) AS age_band, count(*) AS n, count(*) FILTER (WHERE m9 IS NULL) AS n_missing,
       CASE WHEN count(*) FILTER (WHERE m9 IS NULL) = 0 THEN sqrt(avg(power(rating - m9, 2))) END AS rmse,
       sqrt(avg(power(rating - m9, 2))) AS rmse_scored, avg(rating - m9) AS mean_error
FROM sp GROUP BY ALL"""

PREDICT_RATINGS_SQL = f"""WITH {CLEAN_CTE}, {SWEEP_CTE}, {EFFECTS_CTE}, {scored_cte('test')}
SELECT user_id, movie_id, ts, rating, m9 AS prediction FROM sp"""

VALIDATE_FINAL_MODEL_SQL = f"""WITH {CLEAN_CTE}, {SWEEP_CTE}, {EFFECTS_CTE},
val AS (
  SELECT * FROM clean WHERE split = 'validation'
    AND user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)),
{scored_cte('val')}
SELECT count(*) AS n_rows, count(*) FILTER (WHERE m9 IS NULL) AS n_missing,
       CASE WHEN count(*) FILTER (WHERE m9 IS NULL) = 0 AND count(*) > 0 THEN sqrt(avg(power(rating - m9, 2))) END AS rmse,
       sqrt(avg(power(rating - m9, 2))) AS rmse_scored
FROM sp"""

TITLE_RELEASE_YEAR_SQL = """
SELECT movie_id, TRY_CAST(NULLIF(regexp_extract(title, '\\(([0-9]{4})\\)', 1), '') AS INTEGER) AS release_year FROM films"""

RATING_AGE_FEATURES_SQL = f"""WITH {CLEAN_CTE}
SELECT user_id, movie_id, rating, ts, genres, rating_year, release_year, age FROM clean"""

USER_FIRST_RATING_YEAR_SQL = f"""
SELECT user_id, CAST(min(year(epoch_ms(ts * 1000))) AS INTEGER) AS first_year, count(*) AS n_ratings
FROM rating_events WHERE rating IN {_VALID} GROUP BY user_id"""

RATER_TENURE_SQL = f"""WITH {CLEAN_CTE}
SELECT user_id, movie_id, ts, split, rating_year,
       min(rating_year) OVER (PARTITION BY split, user_id) AS start,
       rating_year - min(rating_year) OVER (PARTITION BY split, user_id) AS tenure
FROM clean"""

HOLDOUT_COVERAGE_REPAIR_SQL = f"""
WITH v AS (SELECT user_id, movie_id, rating, ts, CASE WHEN ts % 10 = 5 THEN 'holdout' ELSE 'train' END AS s
           FROM rating_events WHERE rating IN {_VALID}),
tu AS (SELECT DISTINCT user_id FROM v WHERE s = 'train'),
tf AS (SELECT DISTINCT movie_id FROM v WHERE s = 'train')
SELECT user_id, movie_id, rating, ts,
       CASE WHEN s = 'holdout' AND user_id IN (SELECT user_id FROM tu) AND movie_id IN (SELECT movie_id FROM tf)
            THEN 'holdout' ELSE 'train' END AS split,
       s = 'holdout' AND NOT (user_id IN (SELECT user_id FROM tu) AND movie_id IN (SELECT movie_id FROM tf)) AS moved
FROM v"""
