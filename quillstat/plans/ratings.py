"""The rating study: additive bias models of film ratings, fitted and compared by RMSE.

Ratings are first cleaned: only half-star ratings count; the film must be in
the catalog with a release year in its title; the film's age at rating time
(UTC rating year minus release year) must not be negative.  Clean rows are
split by the rating time: ``ts % 10 == 0`` is the test set, ``ts % 10 == 5``
the validation set, the rest train.

Models add effects one at a time, each fitted once on the residual of the
ones before it::

    mu      mean training rating
    b_i0    plain film effect            mean(r - mu)               per film
    b_u     user effect                  mean(r - mu - b_i0)        per user
    b_i     penalised film effect        sum(r - mu) / (n + lambda) per film
    b_a     age effect                   mean(r - mu - b_i - b_u)   per age
    b_g0    genre effect                 mean(r - mu - b_i - b_u)   per genre string
    b_g     genre effect after age       mean(r - mu - b_i - b_u - b_a)
    b_ra    tenure effect                mean(r - mu - b_i - b_u - b_a - b_g) per tenure

``lambda`` defaults to the first minimum of the test RMSE of the penalised
film-only model over 0, 0.25, ..., 10.  When scoring, a film without an
effect takes the row-weighted mean effect of the scored rows that have one;
any other missing effect leaves the prediction null.

Scale notes: each effect is a partial (map-side combined) aggregation, so a
hot film or user costs one record per task before the shuffle.  Effect
tables are small and cut from their lineage once fitted; they are broadcast
only after their row count is proven below a bound, otherwise joined by a
shuffle that AQE's skew rule splits.  Jobs that pass over the ratings once or
twice write nothing.  The others write the clean table once, a folder for each
split, and every later stage reads only the split and columns that it needs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.functions.scalar import release_year, utc_year, valid_rating_filter
from quillstat.operators.effects import best_parameter, first_minimum, key_effect, penalty_grid, penalty_sweep
from quillstat.operators.metrics import rmse_table
from quillstat.session import broadcast_if_small, cut_lineage, read_table, scratch_path

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]

# Model labels and the prediction column of each, from the mean alone to all five effects.
MODEL_COLUMNS = [(f"M{i}", f"m{i}") for i in range(1, 10)]


def valid_ratings(events: DataFrame) -> DataFrame:
    """Rating rows with a half-star rating; repeated rows stay repeated."""
    return events.where(valid_rating_filter("rating"))


def film_years(films: DataFrame) -> DataFrame:
    """``(movie_id, genres, release_year)`` of each catalog film."""
    return films.select("movie_id", "genres", release_year("title").alias("release_year"))


def clean_ratings(events: DataFrame, films: DataFrame) -> DataFrame:
    """Valid ratings of catalog films with a release year and a non-negative age.

    Columns: user_id, movie_id, rating, ts, genres, rating_year, release_year, age.
    """
    catalog = broadcast_if_small(film_years(films).where(F.col("release_year").isNotNull()))
    rows = valid_ratings(events).select(*RATING_COLUMNS).join(catalog, "movie_id", "inner")
    rows = rows.withColumn("rating_year", utc_year("ts")).withColumn("age", F.col("rating_year") - F.col("release_year"))
    return rows.where(F.col("age") >= 0).select(
        "user_id", "movie_id", "rating", "ts", "genres", "rating_year", "release_year", "age"
    )


def quarantined_ratings(events: DataFrame, films: DataFrame) -> DataFrame:
    """Valid ratings that are not clean, with the reason: unknown film, no year or negative age."""
    catalog = broadcast_if_small(film_years(films).withColumn("_in_catalog", F.lit(True)))
    rows = valid_ratings(events).join(catalog, "movie_id", "left")
    age = utc_year("ts") - F.col("release_year")
    reason = (
        F.when(F.col("_in_catalog").isNull(), F.lit("unknown_film"))
        .when(F.col("release_year").isNull(), F.lit("no_release_year"))
        .when(age < 0, F.lit("negative_age"))
    )
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "user_id", "movie_id", "rating", "ts", "received_at", "reason"
    )


def split_label(ts: str = "ts") -> F.Column:
    """``test`` when ts % 10 == 0, ``validation`` when 5, otherwise ``train``."""
    r = F.col(ts) % 10
    return F.when(r == 0, F.lit("test")).when(r == 5, F.lit("validation")).otherwise(F.lit("train"))


def film_totals(rows: DataFrame) -> DataFrame:
    """``(movie_id, n, total)``: number and sum of the ratings of each film."""
    return rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))


def plain_film_effects(totals: DataFrame, mu: float | None) -> DataFrame:
    """``(movie_id, n, s, b_i0)``: sum and mean of each film's residuals from the mean rating."""
    residuals = F.col("total") - F.col("n") * F.lit(mu).cast("double")
    return totals.select("movie_id", "n", residuals.alias("s"), (residuals / F.col("n")).alias("b_i0"))


@dataclass
class RatingStudy:
    """Fits the additive models lazily; each piece is computed once and kept.

    ``lam`` fixes the film penalty; by default it is chosen by the sweep.
    ``labelled`` supplies clean rows already split into ``train``, ``test``
    and ``validation`` instead of the split on the rating time.
    """

    events: DataFrame | None
    films_catalog: DataFrame | None
    lam: float | None = None
    labelled: DataFrame | None = None
    _memo: dict = field(default_factory=dict, repr=False)

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # -- rows -------------------------------------------------------------
    @property
    def source(self) -> DataFrame:
        """Clean rows with their ``split``, read from the given tables each time: for jobs that need them once."""
        if self.labelled is not None:
            return self.labelled
        return self._get("source", lambda: clean_ratings(self.events, self.films_catalog).withColumn("split", split_label()))

    @property
    def clean(self) -> DataFrame:
        """The same rows, written once in a folder for each split, so that later stages read only what they need."""

        def build():
            spark = self.source.sparkSession
            path = scratch_path(spark, "clean-ratings")
            self.source.write.partitionBy("split").parquet(path)
            return spark.read.schema(self.source.schema).parquet(path)

        return self._get("clean", build)

    @property
    def train(self) -> DataFrame:
        return self.clean.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.clean.where(F.col("split") == "test")

    @property
    def mu_and_count(self) -> tuple[float | None, int]:
        def build():
            row = self.film_totals.agg((F.sum("total") / F.sum("n")).alias("mu"), F.sum("n").alias("n")).first()
            return row["mu"], row["n"] or 0

        return self._get("mu", build)

    @property
    def mu(self) -> float | None:
        return self.mu_and_count[0]

    # -- effects ----------------------------------------------------------
    @property
    def film_totals(self) -> DataFrame:
        """``(movie_id, n, total)``: training count and sum of each film; half stars add up without rounding."""
        return self._get("film_totals", lambda: cut_lineage(film_totals(self.train)))

    @property
    def film_stats(self) -> DataFrame:
        """``(movie_id, n, s, b_i0)``: training count, residual sum and plain effect."""
        return plain_film_effects(self.film_totals, self.mu)

    @property
    def sweep(self) -> DataFrame:
        """``(lambda, rmse, best)`` of the penalised film-only model on the test set."""

        def build():
            mu = F.lit(self.mu)
            test_stats = self.test.groupBy("movie_id").agg(
                F.count(F.lit(1)).alias("m"),
                F.sum(F.col("rating") - mu).alias("t"),
                F.sum(F.pow(F.col("rating") - mu, 2)).alias("q"),
            )
            curve = penalty_sweep(self.film_stats.select("movie_id", "n", "s"), test_stats, "movie_id", penalty_grid())
            return first_minimum(cut_lineage(curve), "lambda", "rmse")

        return self._get("sweep", build)

    @property
    def penalty(self) -> float:
        def build():
            if self.lam is not None:
                return float(self.lam)
            best = best_parameter(self.sweep, "lambda", "rmse")
            return 0.0 if best is None else float(best)

        return self._get("penalty", build)

    @property
    def films(self) -> DataFrame:
        """``(movie_id, n, b_i0, b_i)`` with the chosen penalty."""
        return self.film_stats.select(
            "movie_id", "n", "b_i0", (F.col("s") / (F.col("n") + F.lit(self.penalty))).alias("b_i")
        )

    @property
    def users(self) -> DataFrame:
        """``(user_id, b_u, n, start)``: user effect against the plain film effect, first training year."""

        def build():
            rows = self.train.join(broadcast_if_small(self.film_stats.select("movie_id", "b_i0")), "movie_id")
            stats = rows.groupBy("user_id").agg(
                F.avg(F.col("rating") - F.lit(self.mu) - F.col("b_i0")).alias("b_u"),
                F.count(F.lit(1)).alias("n"),
                F.min("rating_year").alias("start"),
            )
            return cut_lineage(stats)

        return self._get("users", build)

    @property
    def residuals(self) -> DataFrame:
        """Training rows reduced to ``(age, genres, tenure, res1)``, res1 = r - mu - b_i - b_u."""

        def build():
            rows = self.train.join(broadcast_if_small(self.films.select("movie_id", "b_i")), "movie_id").join(
                broadcast_if_small(self.users.select("user_id", "b_u", "start")), "user_id"
            )
            return cut_lineage(
                rows.select(
                    "age",
                    "genres",
                    (F.col("rating_year") - F.col("start")).alias("tenure"),
                    (F.col("rating") - F.lit(self.mu) - F.col("b_i") - F.col("b_u")).alias("res1"),
                )
            )

        return self._get("residuals", build)

    @property
    def ages(self) -> DataFrame:
        return self._get("ages", lambda: cut_lineage(key_effect(self.residuals, "age", F.col("res1"), "b_a")))

    @property
    def genres0(self) -> DataFrame:
        return self._get("genres0", lambda: cut_lineage(key_effect(self.residuals, "genres", F.col("res1"), "b_g0")))

    @property
    def genres(self) -> DataFrame:
        def build():
            rows = self.residuals.join(broadcast_if_small(self.ages.select("age", "b_a")), "age")
            return cut_lineage(key_effect(rows, "genres", F.col("res1") - F.col("b_a"), "b_g"))

        return self._get("genres", build)

    @property
    def tenures(self) -> DataFrame:
        def build():
            rows = self.residuals.join(broadcast_if_small(self.ages.select("age", "b_a")), "age").join(
                broadcast_if_small(self.genres.select("genres", "b_g")), "genres"
            )
            return cut_lineage(key_effect(rows, "tenure", F.col("res1") - F.col("b_a") - F.col("b_g"), "b_ra"))

        return self._get("tenures", build)

    # -- scoring ------------------------------------------------------------
    def score(self, rows: DataFrame, effects: tuple[str, ...] = ("film", "user", "age", "genre0", "genre", "tenure")) -> DataFrame:
        """Attach every effect to ``rows`` and add the nine model predictions ``m1``..``m9``.

        Tenure is measured from the user's first rating year among ``rows``
        themselves, so it restarts in each scored set.
        """
        mu = F.lit(self.mu).cast("double")
        scored = rows
        if "tenure" in effects:
            starts = rows.groupBy("user_id").agg(F.min("rating_year").alias("_start"))
            scored = scored.join(broadcast_if_small(starts), "user_id").withColumn("tenure", F.col("rating_year") - F.col("_start"))
        # The penalised film effect (and so the penalty sweep) is needed only by models M4 to M9.
        penalised = any(e in effects for e in ("age", "genre0", "genre", "tenure"))
        film_table = (
            self.films.select("movie_id", "b_i0", "b_i")
            if penalised
            else self.film_stats.select("movie_id", "b_i0", F.lit(None).cast("double").alias("b_i"))
        )
        # each effect is fitted only when it is asked for
        lookups = {
            "film": lambda: (film_table, "movie_id"),
            "user": lambda: (self.users.select("user_id", "b_u"), "user_id"),
            "age": lambda: (self.ages.select("age", "b_a"), "age"),
            "genre0": lambda: (self.genres0.select("genres", "b_g0"), "genres"),
            "genre": lambda: (self.genres.select("genres", "b_g"), "genres"),
            "tenure": lambda: (self.tenures.select("tenure", "b_ra"), "tenure"),
        }
        for name in effects:
            table, key = lookups[name]()
            scored = scored.join(broadcast_if_small(table), key, "left")
        for name, cols in [("film", ["b_i0", "b_i"]), ("user", ["b_u"]), ("age", ["b_a"]), ("genre0", ["b_g0"]), ("genre", ["b_g"]), ("tenure", ["b_ra"])]:
            if name not in effects:
                for c in cols:
                    scored = scored.withColumn(c, F.lit(None).cast("double"))
        scored = cut_lineage(scored)
        fills = scored.agg(F.avg("b_i0").alias("f0"), F.avg("b_i").alias("f")).first()
        bi0 = F.coalesce(F.col("b_i0"), F.lit(fills["f0"]).cast("double"))
        bi = F.coalesce(F.col("b_i"), F.lit(fills["f"]).cast("double"))
        m5 = mu + bi + F.col("b_u")
        return scored.select(
            *rows.columns,
            *(["tenure"] if "tenure" in effects and "tenure" not in rows.columns else []),
            mu.alias("m1"),
            (mu + bi0).alias("m2"),
            (mu + bi0 + F.col("b_u")).alias("m3"),
            (mu + bi).alias("m4"),
            m5.alias("m5"),
            F.coalesce(m5 + F.col("b_a"), mu).alias("m6"),
            (m5 + F.col("b_g0")).alias("m7"),
            (m5 + F.col("b_a") + F.col("b_g")).alias("m8"),
            (m5 + F.col("b_a") + F.col("b_g") + F.col("b_ra")).alias("m9"),
        )

    def validation(self) -> DataFrame:
        """Validation rows whose user and film both occur in training."""
        rows = self.clean.where(F.col("split") == "validation")
        rows = rows.join(self.users.select("user_id"), "user_id", "left_semi")
        return rows.join(self.film_stats.select("movie_id"), "movie_id", "left_semi")


def _study(spark: SparkSession, folder: str, lam: float | None = None) -> RatingStudy:
    return RatingStudy(read_table(spark, folder, "rating_events"), read_table(spark, folder, "films"), lam)


# ---------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------


def title_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Release year of each catalog film, from the first ``(YYYY)`` in its title."""
    films = read_table(spark, folder, "films")
    return films.select("movie_id", release_year("title").alias("release_year"))


def rating_age_features(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Clean rating rows with rating year, release year and age; the rest are quarantined."""
    events, films = read_table(spark, folder, "rating_events"), read_table(spark, folder, "films")
    target = quarantine_dir or scratch_path(spark, "rating-age-quarantine")
    quarantined_ratings(events, films).write.mode("overwrite").parquet(target)
    return clean_ratings(events, films)


def user_first_rating_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's earliest UTC rating year and number of valid ratings."""
    events = valid_ratings(read_table(spark, folder, "rating_events"))
    return events.groupBy("user_id").agg(
        F.min(utc_year("ts")).alias("first_year"), F.count(F.lit(1)).alias("n_ratings")
    )


def rater_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Years since the user's first rating, counted within each split separately."""
    study = _study(spark, folder)
    rows = study.clean
    # One small row per (split, user); broadcast when its size is proven, so a prolific
    # user's rows are never gathered by a shuffle join on the user key.
    starts = rows.groupBy("split", "user_id").agg(F.min("rating_year").alias("start"))
    return rows.join(broadcast_if_small(starts), ["split", "user_id"]).select(
        "user_id", "movie_id", "ts", "split", "rating_year", "start", (F.col("rating_year") - F.col("start")).alias("tenure")
    )


def mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """The training mean rating ``mu`` and the training row count, in one pass over the ratings."""
    train = _study(spark, folder).source.where(F.col("split") == "train")
    return train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n_train"))


def mean_baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of predicting the training mean for every rating, in one pass over the ratings."""
    train, test = F.col("split") == "train", F.col("split") == "test"
    r = F.col("rating")
    # sums of half stars and of their squares are exact
    sums = _study(spark, folder).source.where(train | test).agg(
        F.avg(F.when(train, r)).alias("mu"), F.avg(F.when(test, r)).alias("m"), F.avg(F.when(test, r * r)).alias("q"), F.count_if(test).alias("n_test")
    )
    rmse = F.sqrt(F.greatest(F.col("q") - 2 * F.col("mu") * F.col("m") + F.col("mu") * F.col("mu"), F.lit(0.0)))
    return sums.select(F.lit("Use the average").alias("approach"), F.when(F.col("mu").isNotNull() & (F.col("n_test") > 0), rmse).alias("rmse"), "n_test")


def film_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Plain film effect ``b_i0`` per training film; reads the ratings twice and writes nothing."""
    train = _study(spark, folder).source.where(F.col("split") == "train")
    mu = train.agg(F.avg("rating")).first()[0]
    return plain_film_effects(film_totals(train), mu).select("movie_id", "b_i0", "n")


def user_effects(spark: SparkSession, folder: str) -> DataFrame:
    """User effect ``b_u`` fitted after the plain film effect."""
    return _study(spark, folder).users.select("user_id", "b_u", "n")


def lambda_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of the penalised film-only model for penalties 0..10 by 0.25."""
    return _study(spark, folder).sweep


def regularized_film_effects(spark: SparkSession, folder: str, lam: float | None = None) -> DataFrame:
    """Penalised film effect ``b_i``; the penalty defaults to the sweep's best."""
    return _study(spark, folder, lam).films.select("movie_id", "b_i", "n")


def age_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of a film's age at rating time after film and user effects."""
    return _study(spark, folder).ages.select(F.col("age").cast("int").alias("age"), "b_a", "n")


def genre_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of the whole genre string after film and user effects."""
    return _study(spark, folder).genres0.select("genres", "b_g0", "n")


def genre_effects_after_age(spark: SparkSession, folder: str) -> DataFrame:
    """Genre-string effect after film, user and age effects."""
    return _study(spark, folder).genres.select("genres", "b_g", "n")


def tenure_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of rater tenure on the residual of every earlier effect."""
    return _study(spark, folder).tenures.select(F.col("tenure").cast("int").alias("tenure"), "b_ra", "n")


def minimum_slice_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """How much film and user effects improve on the mean: test RMSE of M1, M2, M3."""
    study = _study(spark, folder)
    scored = study.score(study.test, effects=("film", "user"))
    table = rmse_table(scored, "rating", MODEL_COLUMNS[:3])
    return table.select("model", "rmse", "n_missing")


def rmse_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of the nine additive models."""
    study = _study(spark, folder)
    table = rmse_table(study.score(study.test), "rating", MODEL_COLUMNS)
    return table.select("model", "rmse", "n_missing", "rmse_scored")


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows scored by the final model: mean plus five effects."""
    study = _study(spark, folder)
    return study.score(study.test).select("user_id", "movie_id", "ts", "rating", F.col("m9").alias("prediction"))


def rmse_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of the final model per genre string: where the additive model errs most.

    ``rmse`` is null for a genre string with any unscored test row (an age,
    genre or tenure unseen in training); ``rmse_scored`` uses the scored rows.
    """
    study = _study(spark, folder)
    scored = study.score(study.test).withColumn("_se", F.pow(F.col("rating") - F.col("m9"), 2))
    per = scored.groupBy("genres").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("m9").isNull()).cast("bigint").alias("n_missing"),
        F.avg("_se").alias("_mse"),
    )
    return per.select(
        "genres", "n", "n_missing",
        F.when(F.col("n_missing") == 0, F.sqrt("_mse")).alias("rmse"),
        F.sqrt("_mse").alias("rmse_scored"),
    )


def rating_residual_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of the final model by rater tenure and film age in decades.

    ``rmse`` is null for a segment with any unscored test row; the last two columns use the scored rows.
    """
    study = _study(spark, folder)
    error = F.col("rating") - F.col("m9")
    band = (F.col("age") - F.col("age") % 10).cast("int").alias("age_band")
    per = study.score(study.test).groupBy(F.col("tenure").cast("int").alias("tenure"), band).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("m9").isNull()).cast("bigint").alias("n_missing"),
        F.sqrt(F.avg(error * error)).alias("rmse_scored"),
        F.avg(error).alias("mean_error"),
    )
    rmse = F.when(F.col("n_missing") == 0, F.col("rmse_scored")).alias("rmse")
    return per.select("tenure", "age_band", "n", "n_missing", rmse, "rmse_scored", "mean_error")


def validate_final_model(spark: SparkSession, folder: str) -> DataFrame:
    """The final model, fitted on training rows, scored on the untouched validation rows."""
    study = _study(spark, folder)
    table = rmse_table(study.score(study.validation()), "rating", [("M9", "m9")])
    return table.select(F.col("n").alias("n_rows"), "n_missing", "rmse", "rmse_scored")


# ---------------------------------------------------------------------------
# Splits of the rating table
# ---------------------------------------------------------------------------

HOLDOUT_SEED = 1


def quantile_breaks(rows: DataFrame, column: str, probs: tuple[float, ...] = (0.0, 0.25, 0.5, 0.75, 1.0)) -> list[float]:
    """Distinct exact quantiles (linear interpolation at (n - 1) q) of a column, ascending.

    ``percentile`` keeps a count per distinct value, so for a column with few
    distinct values (half-star ratings) its buffer stays tiny at any scale.
    """
    row = rows.agg(F.percentile(F.col(column), list(probs)).alias("q")).first()
    values = row["q"] or []
    return sorted(set(float(v) for v in values if v is not None))


def stratified_rating_holdout(spark: SparkSession, folder: str, p: float = 0.1, seed: int = HOLDOUT_SEED) -> DataFrame:
    """A seeded holdout of exactly ceil(p m) ratings from each rating-quantile stratum.

    Strata are the right-closed intervals between consecutive distinct
    quartile breaks (the first also holds the lowest break), numbered from 1.
    """
    from quillstat.operators.profiling import break_bin
    from quillstat.operators.splits import exact_stratified_split

    events = read_table(spark, folder, "rating_events")
    valid = valid_ratings(events)
    breaks = quantile_breaks(valid, "rating")
    stratum = break_bin(F.col("rating"), breaks) if len(breaks) > 1 else F.lit(1)
    rows = valid.withColumn("stratum", stratum.cast("int"))
    split = exact_stratified_split(rows, "stratum", p, seed, label="split", chosen="holdout", rest="train", content=events.columns)
    return split.select("user_id", "movie_id", "rating", "ts", "stratum", "split")


def repair_coverage(rows: DataFrame, split: str, keys: list[str], holdout: str = "holdout", train: str = "train") -> DataFrame:
    """One pass: holdout rows whose keys do not all occur in training go back to training.

    Adds ``moved``.  The distinct training keys are joined back as flags, so
    a row is never multiplied; rows moved do not make others eligible.
    """
    out = rows
    train_rows = rows.where(F.col(split) == train)
    flags = []
    for k in keys:
        seen = train_rows.select(k).distinct().withColumn(f"_seen_{k}", F.lit(True))
        out = out.join(broadcast_if_small(seen), k, "left")
        flags.append(F.col(f"_seen_{k}").isNotNull())
    covered = flags[0]
    for f in flags[1:]:
        covered = covered & f
    was_holdout = F.col(split) == holdout
    moved = was_holdout & ~covered
    return out.select(
        *[c for c in rows.columns if c != split],
        F.when(moved, F.lit(train)).otherwise(F.col(split)).alias(split),
        moved.alias("moved"),
    )


def holdout_coverage_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout ratings (ts % 10 == 5) whose user or film never occurs in training move to training."""
    valid = valid_ratings(read_table(spark, folder, "rating_events")).select(*RATING_COLUMNS)
    initial = valid.withColumn("split", F.when(F.col("ts") % 10 == 5, F.lit("holdout")).otherwise(F.lit("train")))
    return repair_coverage(initial, "split", ["user_id", "movie_id"]).select(
        "user_id", "movie_id", "rating", "ts", "split", "moved"
    )


# Labels of the nine models, as the study names them, then the final validation row.
MODEL_LABELS = [
    "Use the average",
    "Add movie effects",
    "Movie and User effects",
    "Regularized movie effects only",
    "Regularized movie effects and user effects",
    "Regularized movie, user, and age of movie effects",
    "Regularized movie, user, and genre of movie effects",
    "Regularized movie, user, age, and genre of movie effects",
    "Regularized movie, user, age, genre, and rater age effects",
]
FINAL_LABEL = "Final model on the validation set"
OUTER_SEED = 1
INNER_SEED = 2


def catalog_from_lines(films: DataFrame) -> DataFrame:
    """One catalog row per numeric id; repeated lines collapse, and a conflicting id keeps its least (title, genres)."""
    best = films.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.min(F.struct("title", "genres")).alias("f"))
    return best.select("movie_id", "f.title", "f.genres")


def study_splits(clean: DataFrame, p: float = 0.1, outer_seed: int = OUTER_SEED, inner_seed: int = INNER_SEED) -> DataFrame:
    """Label clean rows ``validation`` / ``test`` / ``train`` by two seeded rating-stratified holdouts.

    The outer holdout is repaired in one pass, so its users and films occur
    in the rest; the inner holdout of the rest is the test set (not repaired).
    """
    from quillstat.operators.profiling import break_bin
    from quillstat.operators.splits import exact_stratified_split

    breaks = quantile_breaks(clean, "rating")
    stratum = break_bin(F.col("rating"), breaks) if len(breaks) > 1 else F.lit(1)
    rows = clean.withColumn("_stratum", stratum)
    content = [c for c in clean.columns]
    outer = exact_stratified_split(rows, "_stratum", p, outer_seed, label="_outer", chosen="holdout", rest="train", content=content)
    outer = repair_coverage(outer, "_outer", ["user_id", "movie_id"]).drop("moved")
    outer = cut_lineage(outer)
    rest = outer.where(F.col("_outer") == "train").drop("_outer")
    inner = exact_stratified_split(rest, "_stratum", p, inner_seed, label="split", chosen="test", rest="train", content=content)
    validation = outer.where(F.col("_outer") == "holdout").drop("_outer").withColumn("split", F.lit("validation"))
    return inner.unionByName(validation).drop("_stratum")


def rating_study_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """From raw rating and catalog lines to the RMSE of nine models on the test set and the final one on validation."""
    from quillstat.sources.text_ingest import parse_catalog_lines, parse_rating_lines

    ratings, _ = parse_rating_lines(read_table(spark, folder, "rating_lines"))
    films, _ = parse_catalog_lines(read_table(spark, folder, "film_lines"))
    clean = cut_lineage(clean_ratings(ratings, catalog_from_lines(films)))
    study = RatingStudy(None, None, labelled=study_splits(clean))
    board = rmse_table(study.score(study.test), "rating", MODEL_COLUMNS).withColumn("scored_on", F.lit("test"))
    final = rmse_table(study.score(study.validation()), "rating", [("M9", "m9")]).withColumn("scored_on", F.lit("validation"))
    labels = F.create_map(*[x for i, name in enumerate(MODEL_LABELS, start=1) for x in (F.lit(f"M{i}"), F.lit(name))])
    rows = board.unionByName(final)
    approach = F.when(F.col("scored_on") == "validation", F.lit(FINAL_LABEL)).otherwise(labels[F.col("model")])
    return rows.select(approach.alias("approach"), "model", "rmse", "n_missing", "rmse_scored", "n", "scored_on")
