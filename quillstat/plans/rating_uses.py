"""Uses of the rating models: films for new visitors, personal genre tastes, and a test on later years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstat.operators.effects import best_parameter, penalty_grid
from quillstat.plans.ratings import RatingStudy, film_totals, valid_ratings
from quillstat.plans.ratings_sql import CLEAN_CTE, EFFECTS_CTE, SWEEP_CTE, scored_cte
from quillstat.session import broadcast_if_small, cut_lineage, read_table, scratch_path

NO_GENRES = "(no genres listed)"
LIST_LENGTH = 10

# Reference SQL (DuckDB dialect)
_GENRES_OF = f"(SELECT DISTINCT unnest(string_split(genres, '|')) AS genre) WHERE genre NOT IN ('', '{NO_GENRES}')"

BEST_FILMS_BY_GENRE_SQL = f"""WITH {CLEAN_CTE}, {SWEEP_CTE},
rated AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM valid JOIN films USING (movie_id) GROUP BY movie_id),
mean AS (SELECT sum(total) / sum(n) AS m FROM rated),
scores AS (SELECT movie_id, n, round(m + (total - n * m) / (n + (SELECT "lambda" FROM best)), 9) AS score FROM rated CROSS JOIN mean),
listed AS (
  SELECT genre, movie_id, title, score, n, row_number() OVER (PARTITION BY genre ORDER BY score DESC, movie_id) AS rank
  FROM scores JOIN films USING (movie_id), LATERAL (SELECT genre FROM {_GENRES_OF}))
SELECT genre, CAST(rank AS INTEGER), movie_id, title, score, n FROM listed WHERE rank <= {LIST_LENGTH}"""

USER_GENRE_TASTES_SQL = f"""WITH {CLEAN_CTE}, {SWEEP_CTE}, {EFFECTS_CTE},
trained AS (WITH {scored_cte('train')} SELECT * FROM sp),
tested AS (SELECT row_number() OVER () AS id, * FROM (WITH {scored_cte('test')} SELECT * FROM sp) WHERE m9 IS NOT NULL),
stats AS (SELECT user_id, genre, sum(rating - m9) AS s, count(*) AS n
          FROM trained, LATERAL (SELECT genre FROM {_GENRES_OF}) GROUP BY user_id, genre),
penalties AS (SELECT 5.0 * i AS p FROM range(0, 21) t(i)),
liked AS (SELECT id, p, avg(coalesce(s / (n + p), 0)) AS taste
          FROM (SELECT * FROM tested, LATERAL (SELECT genre FROM {_GENRES_OF})) CROSS JOIN penalties LEFT JOIN stats USING (user_id, genre)
          GROUP BY id, p),
curve AS (SELECT p, sqrt(avg(power(rating - m9 - coalesce(taste, 0), 2))) AS rmse
          FROM tested CROSS JOIN penalties LEFT JOIN liked USING (id, p) GROUP BY p),
pick AS (SELECT coalesce(min(p), 0)::DOUBLE AS penalty FROM curve WHERE round(rmse, 12) = (SELECT round(min(rmse), 12) FROM curve))
SELECT user_id, genre, s / (n + penalty) AS taste, n, penalty FROM stats CROSS JOIN pick"""

RATING_BACKTEST_SQL = f"""WITH {CLEAN_CTE}, {SWEEP_CTE},
years AS (SELECT DISTINCT rating_year AS y FROM clean WHERE rating_year > (SELECT min(rating_year) FROM clean)),
past AS (SELECT y, c.* FROM years JOIN clean c ON c.rating_year < y),
mean AS (SELECT y, avg(rating) AS m, count(*) AS n_train FROM past GROUP BY y),
film AS (SELECT y, movie_id, avg(rating - m) AS b0, sum(rating - m) / (count(*) + (SELECT "lambda" FROM best)) AS bi
         FROM past JOIN mean USING (y) GROUP BY y, movie_id),
rater AS (SELECT y, user_id, avg(rating - m - b0) AS bu FROM past JOIN mean USING (y) JOIN film USING (y, movie_id) GROUP BY y, user_id),
rest AS (SELECT y, age, genres, rating - m - bi - bu AS e
         FROM past JOIN mean USING (y) JOIN film USING (y, movie_id) JOIN rater USING (y, user_id)),
aged AS (SELECT y, age, avg(e) AS ba FROM rest GROUP BY y, age),
kind AS (SELECT y, genres, avg(e - ba) AS bg FROM rest JOIN aged USING (y, age) GROUP BY y, genres),
met AS (SELECT c.rating_year AS y, rating, m, n_train, bi, bu + ba + bg AS others, avg(bi) OVER (PARTITION BY c.rating_year) AS fill
        FROM clean c JOIN mean ON mean.y = c.rating_year LEFT JOIN film f ON f.y = c.rating_year AND f.movie_id = c.movie_id
        LEFT JOIN rater r ON r.y = c.rating_year AND r.user_id = c.user_id LEFT JOIN aged a ON a.y = c.rating_year AND a.age = c.age
        LEFT JOIN kind k ON k.y = c.rating_year AND k.genres = c.genres),
predicted AS (SELECT *, m + coalesce(bi, fill) + others AS p FROM met)
SELECT y, any_value(n_train), count(*), count(*) - count(p), sqrt(avg(power(rating - p, 2))),
       sqrt(avg(power(rating - m, 2)) FILTER (WHERE p IS NOT NULL)) FROM predicted GROUP BY y"""


def single_genres(genres: str = "genres") -> Column:
    """The different genres of a genre string, exactly as written; none for films without genres."""
    parts = F.filter(F.split(F.col(genres), r"\|"), lambda g: ~g.isin("", NO_GENRES))
    return F.coalesce(F.array_distinct(parts), F.array().cast("array<string>"))


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "rating_events"), read_table(spark, folder, "films")


def best_films_by_genre(spark: SparkSession, folder: str, lam: float | None = None, length: int = LIST_LENGTH) -> DataFrame:
    """The best-rated films of every genre, for visitors whose taste is unknown.

    A film's score is its mean rating, drawn towards the mean of all ratings the more the fewer ratings it has. Each film
    is summed up before anything else, so that only one row of each film is joined and ranked.
    """
    events, films = _tables(spark, folder)
    totals = cut_lineage(film_totals(valid_ratings(events)).join(films, "movie_id"))
    mean = F.lit(totals.agg(F.sum("total") / F.sum("n")).first()[0]).cast("double")
    penalty = F.lit(RatingStudy(events, films, lam).penalty)
    score = F.round(mean + (F.col("total") - F.col("n") * mean) / (F.col("n") + penalty), 9)
    listed = totals.select(F.explode(single_genres()).alias("genre"), "movie_id", "title", score.alias("score"), F.col("n").alias("n_ratings"))
    rank = F.row_number().over(Window.partitionBy("genre").orderBy(F.desc("score"), "movie_id"))
    return listed.withColumn("rank", rank).where(F.col("rank") <= length).select("genre", "rank", "movie_id", "title", "score", "n_ratings")


def user_genre_tastes(
    spark: SparkSession, folder: str, penalties: tuple[float, ...] = tuple(penalty_grid(0, 100, 5)), sweep_dir: str | None = None
) -> DataFrame:
    """What each user likes about single genres beyond the final rating model.

    The penalty that predicts the test ratings best is chosen. Writes the test RMSE of every penalty, beside that of the
    final model alone, to ``sweep_dir``.
    """
    study = RatingStudy(*_tables(spark, folder))
    trained = study.score(study.train).select("user_id", (F.col("rating") - F.col("m9")).alias("e"), F.explode(single_genres()).alias("genre"))
    stats = cut_lineage(trained.groupBy("user_id", "genre").agg(F.sum("e").alias("s"), F.count("*").alias("n")))
    known = stats.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("genre", F.struct("s", "n")))).alias("known"))
    tested = study.score(study.test).where("m9 is not null").select("user_id", (F.col("rating") - F.col("m9")).alias("e"), single_genres().alias("own"))
    # not broadcast, however few users there are: a row holds all genres of its user
    tested = tested.join(known, "user_id", "left")

    def mean_taste(p: float) -> Column:
        def more(total: Column, genre: Column) -> Column:
            seen = F.col("known")[genre]
            return total + F.coalesce(seen["s"] / (seen["n"] + F.lit(float(p))), F.lit(0.0))

        return F.when(F.size("own") > 0, F.aggregate("own", F.lit(0.0), more) / F.size("own")).otherwise(0.0)

    errors = tested.agg(
        F.sqrt(F.avg(F.col("e") * F.col("e"))), *(F.sqrt(F.avg(F.pow(F.col("e") - mean_taste(p), 2))) for p in penalties)
    ).first()
    path = sweep_dir or scratch_path(spark, "genre-taste-sweep")
    curve = [(float(p), rmse, errors[0]) for p, rmse in zip(penalties, errors[1:])]
    spark.createDataFrame(curve, "penalty double, rmse double, rmse_final_model double").coalesce(1).write.parquet(path)
    best = F.lit(float(best_parameter(spark.read.parquet(path), "penalty", "rmse") or 0.0))
    return stats.select("user_id", "genre", (F.col("s") / (F.col("n") + best)).alias("taste"), "n", best.alias("penalty"))


def rating_backtest(spark: SparkSession, folder: str, lam: float | None = None) -> DataFrame:
    """How well each year's ratings are predicted from earlier years only.

    The model has film, user, age and genre effects. All years are fitted together: every film and user has one row,
    with an effect for each year, so the ratings are read once for each effect, not once for each year, and never multiplied.
    """
    study = RatingStudy(*_tables(spark, folder), lam)
    rows, penalty = study.clean, study.penalty
    years = sorted(r[0] for r in rows.select("rating_year").distinct().collect())[1:]

    def each(value) -> Column:
        """An array with the sum of ``value(i)`` over the rows before year i."""
        return F.array(*(F.sum(F.when(F.col("rating_year") < y, value(i))) for i, y in enumerate(years)))

    if not years:
        columns = "rating_year int, n_train long, n_test long, n_missing long, rmse_scored double, rmse_mean double"
        return spark.createDataFrame([], columns)
    films = cut_lineage(rows.groupBy("movie_id").agg(each(lambda i: F.lit(1)).alias("n"), each(lambda i: F.col("rating")).alias("total")))
    sums = films.agg(*(F.sum(F.col(c)[i]) for c in ("n", "total") for i in range(len(years)))).first()
    n_train, means = sums[: len(years)], [t / n for n, t in zip(sums, sums[len(years) :])]
    mean = F.array(*(F.lit(m) for m in means))
    residual = F.transform("total", lambda t, i: t - F.col("n")[i] * mean[i])
    films = films.select("movie_id", "n", residual.alias("s")).select(
        "movie_id",
        F.zip_with("s", "n", lambda s, n: s / n).alias("plain"),
        F.zip_with("s", "n", lambda s, n: s / (n + F.lit(penalty))).alias("film"),
    )
    with_film = rows.join(broadcast_if_small(cut_lineage(films)), "movie_id")
    users = with_film.groupBy("user_id").agg(
        each(lambda i: F.lit(1)).alias("n"), each(lambda i: F.col("rating") - means[i] - F.col("plain")[i]).alias("s")
    )
    users = cut_lineage(users.select("user_id", F.zip_with("s", "n", lambda s, n: s / n).alias("user")))
    with_user = with_film.join(broadcast_if_small(users), "user_id")

    # ages and genres are few: their effects follow from the sums of each pair
    pairs = with_user.groupBy("age", "genres").agg(
        each(lambda i: F.lit(1)).alias("n"), each(lambda i: F.col("rating") - means[i] - F.col("film")[i] - F.col("user")[i]).alias("s")
    )
    pairs = cut_lineage(pairs.select("age", "genres", F.posexplode(F.arrays_zip("n", "s")).alias("at", "x")).select("age", "genres", "at", "x.*"))
    ages = pairs.groupBy("at", "age").agg((F.sum("s") / F.sum("n")).alias("b_a"))
    genres = pairs.join(ages, ["at", "age"]).groupBy("at", "genres").agg((F.sum(F.col("s") - F.col("n") * F.col("b_a")) / F.sum("n")).alias("b_g"))

    at = F.array_position(F.array(*(F.lit(y) for y in years)), F.col("rating_year")).cast("int") - 1
    tested = with_user.withColumn("at", at).where("at >= 0").select("at", "age", "genres", "rating", F.get("film", "at").alias("b_i"), F.get("user", "at").alias("b_u"))
    tested = tested.join(broadcast_if_small(cut_lineage(ages)), ["at", "age"], "left").join(broadcast_if_small(cut_lineage(genres)), ["at", "genres"], "left")
    off = F.col("rating") - F.get(mean, F.col("at"))
    error, known = off - F.col("b_u") - F.col("b_a") - F.col("b_g"), F.col("b_i").isNotNull()
    sums = tested.select("at", "b_i", off.alias("off"), error.alias("e"), known.alias("known")).groupBy("at").agg(
        F.count("*").alias("n_test"),
        F.avg("b_i").alias("fill"),
        *(
            x.alias(f"{name}_{kind}")
            for kind, rows_of in (("known", F.col("known")), ("new", ~F.col("known")))
            for name, x in (
                ("n", F.count(F.when(rows_of, F.col("e")))),
                ("e", F.sum(F.when(rows_of, F.col("e")))),
                ("sse", F.sum(F.when(rows_of, F.pow(F.col("e") - F.coalesce("b_i", F.lit(0.0)), 2)))),
                ("off", F.sum(F.when(rows_of & F.col("e").isNotNull(), F.col("off") * F.col("off")))),
            )
        ),
    )
    # a film without earlier ratings takes the mean effect of the year's other rows
    new = F.when(F.col("fill").isNotNull(), F.col("n_new")).otherwise(0)
    scored = F.col("n_known") + new
    sse_new = F.col("sse_new") - 2 * F.col("fill") * F.col("e_new") + F.col("n_new") * F.col("fill") * F.col("fill")
    sse = F.coalesce("sse_known", F.lit(0.0)) + F.when(new > 0, sse_new).otherwise(0.0)
    off_all = F.coalesce("off_known", F.lit(0.0)) + F.when(new > 0, F.col("off_new")).otherwise(0.0)
    return sums.select(
        F.get(F.array(*(F.lit(y) for y in years)), F.col("at")).cast("int").alias("rating_year"),
        F.get(F.array(*(F.lit(n) for n in n_train)), F.col("at")).cast("long").alias("n_train"),
        "n_test",
        (F.col("n_test") - scored).alias("n_missing"),
        F.when(scored > 0, F.sqrt(sse / scored)).alias("rmse_scored"),
        F.when(scored > 0, F.sqrt(off_all / scored)).alias("rmse_mean"),
    )
