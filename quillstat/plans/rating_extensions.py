"""Steps beyond the nine rating models: a penalised user effect, and what a film's history adds to the final model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.operators.effects import best_parameter, penalty_grid, penalty_sweep
from quillstat.plans.rating_history import FILM_CROWD_FEATURES_SQL, FILM_RUNNING_MEAN_FEATURE_SQL, film_history
from quillstat.plans.ratings import RATING_COLUMNS, RatingStudy, valid_ratings
from quillstat.plans.ratings_sql import CLEAN_CTE, EFFECTS_CTE, SWEEP_CTE, scored_cte
from quillstat.session import broadcast_if_small, cut_lineage, read_table, scratch_path

# Reference SQL (DuckDB dialect)
REGULARIZED_USER_EFFECTS_SQL = f"""WITH {CLEAN_CTE}, {SWEEP_CTE},
stats AS (SELECT user_id, count(*) AS n, sum(rating - (SELECT mu FROM mu) - b_i) AS s
          FROM train JOIN films_eff USING (movie_id) GROUP BY user_id),
met AS (SELECT t.user_id, t.rating, f.b_i FROM test t LEFT JOIN films_eff f USING (movie_id)),
errors AS (SELECT user_id, rating - (SELECT mu FROM mu) - coalesce(b_i, (SELECT avg(b_i) FROM met)) AS e FROM met),
curve AS (SELECT g."lambda", sqrt(avg(power(e - s / (n + g."lambda"), 2))) AS rmse
          FROM errors JOIN stats USING (user_id) CROSS JOIN grid g GROUP BY g."lambda"),
pick AS (SELECT coalesce(min("lambda"), 0)::DOUBLE AS lambda_u FROM curve
         WHERE round(rmse, 12) = (SELECT round(min(rmse), 12) FROM curve))
SELECT user_id, s / (n + lambda_u) AS b_u, n, lambda_u FROM stats CROSS JOIN pick"""

CROWD_PREDICTOR_STUDY_SQL = f"""WITH {CLEAN_CTE}, {SWEEP_CTE}, {EFFECTS_CTE},
means AS (SELECT DISTINCT movie_id, ts, mean_before FROM ({FILM_RUNNING_MEAN_FEATURE_SQL})),
crowds AS (SELECT DISTINCT user_id, movie_id, ts, raters_before, rater_place FROM ({FILM_CROWD_FEATURES_SQL})),
both_splits AS (
  SELECT 'train' AS split, user_id, movie_id, ts, rating, m9 FROM (WITH {scored_cte('train')} SELECT * FROM sp)
  UNION ALL SELECT 'test', user_id, movie_id, ts, rating, m9 FROM (WITH {scored_cte('test')} SELECT * FROM sp)),
known AS (SELECT * FROM both_splits JOIN means USING (movie_id, ts) JOIN crowds USING (user_id, movie_id, ts)),
long AS (
  SELECT split, rating, m9, 'final' AS model, 0 AS bin FROM known
  UNION ALL SELECT split, rating, m9, 'mean_before', floor(mean_before * 2) / 2 FROM known
  UNION ALL SELECT split, rating, m9, 'raters_before', floor(log2(raters_before + 1)) FROM known
  UNION ALL SELECT split, rating, m9, 'rater_place', floor(log2(rater_place)) FROM known),
fitted AS (SELECT model, bin, CASE WHEN model = 'final' THEN 0 ELSE avg(rating - m9) END AS e
           FROM long WHERE split = 'train' GROUP BY model, bin),
tested AS (SELECT l.model, rating, m9 + e AS p
           FROM long l LEFT JOIN fitted f ON f.model = l.model AND f.bin IS NOT DISTINCT FROM l.bin WHERE split = 'test')
SELECT model, count(*) AS n_test, count(*) - count(p) AS n_missing, sqrt(avg(power(rating - p, 2))) AS rmse_scored
FROM tested GROUP BY model"""

PREDICTORS = ("mean_before", "raters_before", "rater_place")


def regularized_user_effects(spark: SparkSession, folder: str, lam: float | None = None, sweep_dir: str | None = None) -> DataFrame:
    """User effect after the penalised film effect, with the user penalty that predicts the test ratings best.

    Writes the test RMSE of every penalty to ``sweep_dir``.
    """
    study = RatingStudy(read_table(spark, folder, "rating_events"), read_table(spark, folder, "films"), lam)
    mu, films = F.lit(study.mu).cast("double"), broadcast_if_small(study.films.select("movie_id", "b_i"))
    train = study.train.join(films, "movie_id").groupBy("user_id")
    users = cut_lineage(train.agg(F.count("*").alias("n"), F.sum(F.col("rating") - mu - F.col("b_i")).alias("s")))
    met = study.test.join(films, "movie_id", "left")
    error = F.col("rating") - mu - F.coalesce("b_i", F.lit(met.agg(F.avg("b_i")).first()[0]).cast("double"))
    tested = met.select("user_id", error.alias("e")).groupBy("user_id")
    tested = tested.agg(F.count("*").alias("m"), F.sum("e").alias("t"), F.sum(F.col("e") * F.col("e")).alias("q"))
    curve = penalty_sweep(users, tested.join(users.select("user_id"), "user_id", "left_semi"), "user_id", penalty_grid())
    path = sweep_dir or scratch_path(spark, "user-penalty-sweep")
    curve.write.parquet(path)
    best = best_parameter(spark.read.parquet(path), "lambda", "rmse") or 0.0
    return users.select("user_id", (F.col("s") / (F.col("n") + best)).alias("b_u"), "n", F.lit(float(best)).alias("lambda_u"))


def crowd_predictor_study(spark: SparkSession, folder: str, effects_dir: str | None = None) -> DataFrame:
    """Test error of the final rating model alone, and with an effect of each predictor from the film's history.

    Predictors are cut into bins: half stars of the film's earlier mean, powers of two of the film's earlier raters and
    of the user's place among them. Writes the effect of every bin to ``effects_dir``.
    """
    events = read_table(spark, folder, "rating_events")
    study = RatingStudy(events, read_table(spark, folder, "films"))
    history = film_history(valid_ratings(events).select(*RATING_COLUMNS))

    def power(x: F.Column) -> F.Column:  # the b with 2^b <= x < 2^(b+1)
        return (F.length(F.bin(x)) - 1).cast("double")

    bins = {
        "mean_before": F.floor(F.col("mean_before") * 2) / 2,
        "raters_before": power(F.col("raters_before") + 1),
        "rater_place": power(F.col("rater_place")),
    }

    # the effect of the final model alone is none
    models = [*((name, b.cast("double")) for name, b in bins.items()), ("final", F.lit(None).cast("double"))]
    each = F.array(*(F.struct(F.lit(name).alias("model"), b.alias("bin")) for name, b in models))
    splits = {"train": study.train, "test": study.test}
    train, test = (
        study.score(rows).select("user_id", "movie_id", "ts", (F.col("rating") - F.col("m9")).alias("e"), F.lit(split).alias("split"))
        for split, rows in splits.items()
    )
    known = train.unionByName(test).join(history, ["user_id", "movie_id", "ts"]).select("split", "e", F.inline(each))
    # a few rows, from which the errors follow with and without an effect
    moments = cut_lineage(
        known.groupBy("split", "model", "bin").agg(
            F.count("*").alias("n"), F.count("e").alias("m"), F.sum("e").alias("t"), F.sum(F.col("e") * F.col("e")).alias("q")
        )
    )
    path = effects_dir or scratch_path(spark, "crowd-effects")
    fitted = moments.where((F.col("split") == "train") & (F.col("model") != "final"))
    fitted.select("model", "bin", F.when(F.col("m") > 0, F.col("t") / F.col("m")).alias("effect"), "n").write.parquet(path)
    effects = spark.read.parquet(path).select(F.col("model").alias("_model"), F.col("bin").alias("_bin"), "effect")
    tested = moments.where(F.col("split") == "test")
    joined = tested.join(effects, (F.col("model") == F.col("_model")) & F.col("bin").eqNullSafe(F.col("_bin")), "left")
    effect = F.when(F.col("model") == "final", F.lit(0.0)).otherwise(F.col("effect"))
    scored = F.when(effect.isNotNull(), F.col("m")).otherwise(0)
    squares = F.col("q") - 2 * effect * F.col("t") + effect * effect * F.col("m")
    return joined.groupBy("model").agg(
        F.sum("n").alias("n_test"),
        F.sum(F.col("n") - scored).alias("n_missing"),
        F.when(F.sum(scored) > 0, F.sqrt(F.greatest(F.sum(squares), F.lit(0.0)) / F.sum(scored))).alias("rmse_scored"),
    )
