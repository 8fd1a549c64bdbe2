"""Profiles of the rating stream and the film catalog.

Counts, distributions and per-key statistics that a data team checks before
modelling: how many users, films and genre strings there are, how ratings
are distributed, how popular films and how active users are, and which rows
break the ingest rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstat.functions.scalar import VALID_RATINGS, is_valid_rating, later_by, utc_year
from quillstat.operators.profiling import (
    approx_distinct_counts,
    distinct_counts,
    histogram,
    log_count_histogram,
)
from quillstat.plans.ratings import valid_ratings
from quillstat.session import broadcast_if_small, read_table

# Rating histogram breaks: 0 then every half star up to 5.
RATING_BREAKS = [0.0] + VALID_RATINGS

LATE_SECONDS = 7 * 86_400


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_events")


def _films(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "films")


def ratings_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with its film's title and genres; unknown films keep nulls."""
    films = broadcast_if_small(_films(spark, folder).select("movie_id", "title", "genres"))
    return _events(spark, folder).join(films, "movie_id", "left").select(
        "user_id", "movie_id", "rating", "ts", "title", "genres"
    )


def catalog_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users, films and genre strings over all ratings joined to the catalog."""
    films = broadcast_if_small(_films(spark, folder).select("movie_id", "genres"))
    rows = _events(spark, folder).select("user_id", "movie_id").join(films, "movie_id", "left")
    counts = distinct_counts(rows, ["user_id", "movie_id", "genres"])
    return counts.select(
        F.col("user_id").alias("n_users"), F.col("movie_id").alias("n_films"), F.col("genres").alias("n_genres")
    )


def approx_catalog_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct users, films and genre strings."""
    films = broadcast_if_small(_films(spark, folder).select("movie_id", "genres"))
    rows = _events(spark, folder).select("user_id", "movie_id").join(films, "movie_id", "left")
    counts = approx_distinct_counts(rows, ["user_id", "movie_id", "genres"])
    return counts.select(
        F.col("user_id").alias("n_users"), F.col("movie_id").alias("n_films"), F.col("genres").alias("n_genres")
    )


def rating_value_histogram(spark: SparkSession, folder: str, breaks: list[float] | None = None) -> DataFrame:
    """Valid ratings in right-closed bins (default breaks 0, 0.5, ..., 5)."""
    return histogram(valid_ratings(_events(spark, folder)), "rating", breaks or RATING_BREAKS)


def film_popularity_log_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Films by number of valid ratings, in 25 equal bins on a log10 axis."""
    return log_count_histogram(valid_ratings(_events(spark, folder)), "movie_id", 25)


def user_activity_log_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Users by number of valid ratings, in 25 equal bins on a log10 axis."""
    return log_count_histogram(valid_ratings(_events(spark, folder)), "user_id", 25)


def genre_string_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings, films and mean rating per whole genre string (null for unknown films)."""
    films = broadcast_if_small(_films(spark, folder).select("movie_id", "genres"))
    rows = valid_ratings(_events(spark, folder)).join(films, "movie_id", "left")
    # Pre-aggregate per (genres, film) so a popular film is one record before the genre shuffle.
    per_film = rows.groupBy("genres", "movie_id").agg(F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
    return per_film.groupBy("genres").agg(
        F.sum("c").cast("bigint").alias("n_ratings"),
        F.count(F.lit(1)).cast("bigint").alias("n_films"),
        (F.sum("s") / F.sum("c")).alias("mean_rating"),
    )


def yearly_rating_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct raters and mean valid rating per UTC calendar year of the rating time."""
    rows = _events(spark, folder).withColumn("rating_year", utc_year("ts"))
    per_user = rows.groupBy("rating_year", "user_id").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(F.when(is_valid_rating("rating"), F.col("rating"))).alias("s"),
        F.count_if(is_valid_rating("rating")).alias("v"),
    )
    return per_user.groupBy("rating_year").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        F.when(F.sum("v") > 0, F.sum("s") / F.sum("v")).alias("mean_rating"),
    )


def most_rated_films(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The films with the most valid ratings, ties to the smaller id, with title and mean rating."""
    per_film = valid_ratings(_events(spark, folder)).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    # The top-k is the feature: Spark keeps a bounded heap per partition and merges them.
    leaders = per_film.orderBy(F.desc("n_ratings"), F.asc("movie_id")).limit(top)
    ranked = leaders.withColumn(
        "rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("n_ratings"), F.asc("movie_id")))
    )
    titles = _films(spark, folder).select("movie_id", "title")
    return F.broadcast(ranked).join(titles, "movie_id", "left").select(
        F.col("rank").cast("int"), "movie_id", "title", "n_ratings", "mean_rating"
    )


def film_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per film: count, sum, mean, sample deviation, time range and distinct raters of valid ratings.

    One grouped aggregation: the moments merge partially, and Spark plans the
    single distinct count as a two-phase aggregate on (film, user), so a
    film holding a tenth of all rows is combined map-side.
    """
    rows = valid_ratings(_events(spark, folder))
    return rows.groupBy("movie_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum("rating").alias("total"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("user_id").cast("bigint").alias("n_users"),
    )


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: valid ratings, mean, time range, distinct films and films re-rated at another time."""
    rows = valid_ratings(_events(spark, folder))
    per_pair = rows.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum("rating").alias("s"),
        F.min("ts").alias("lo"),
        F.max("ts").alias("hi"),
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("c").cast("bigint").alias("n"),
        (F.sum("s") / F.sum("c")).alias("mean_rating"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
        F.count(F.lit(1)).cast("bigint").alias("n_films"),
        # Two or more distinct rating times for a film is exactly min(ts) < max(ts).
        F.count_if(F.col("lo") < F.col("hi")).cast("bigint").alias("n_rerated"),
    )


def rating_events_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each ingest rule: null rating, out-of-range rating, unknown film, exact repeat, late arrival."""
    events = _events(spark, folder)
    films = broadcast_if_small(_films(spark, folder).select("movie_id", F.lit(True).alias("_known")))
    flagged = events.join(films, "movie_id", "left")
    per_rule = flagged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.col("rating").isNotNull() & ~is_valid_rating("rating")).alias("rating_out_of_range"),
        F.count_if(F.col("_known").isNull()).alias("unknown_film"),
        F.count_if(later_by("received_at", "ts", LATE_SECONDS)).alias("late_arrival"),
    )
    # Copies beyond the first: grouping keys compare nulls as equal.
    repeats = events.groupBy(*events.columns).count().agg(F.sum(F.col("count") - 1).alias("exact_repeat"))
    counts = per_rule.first()
    extra = repeats.first()["exact_repeat"] or 0
    total = counts["total"]
    rules = [
        ("null_rating", counts["null_rating"]),
        ("rating_out_of_range", counts["rating_out_of_range"]),
        ("unknown_film", counts["unknown_film"]),
        ("exact_repeat", extra),
        ("late_arrival", counts["late_arrival"]),
    ]
    return spark.createDataFrame(
        [(r, int(n), (n / total) if total else None) for r, n in rules], "rule string, n bigint, share double"
    )


def approx_rating_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Quantiles 0, .25, .5, .75, 1 of valid ratings: exact ends, sketch-based middle (rank error 1/accuracy)."""
    rows = valid_ratings(_events(spark, folder))
    agg = rows.agg(
        F.min("rating").alias("q0"),
        F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy).alias("mid"),
        F.max("rating").alias("q4"),
    )
    points = F.array(
        F.struct(F.lit(0.0).alias("q"), F.col("q0").alias("value")),
        F.struct(F.lit(0.25).alias("q"), F.col("mid")[0].alias("value")),
        F.struct(F.lit(0.5).alias("q"), F.col("mid")[1].alias("value")),
        F.struct(F.lit(0.75).alias("q"), F.col("mid")[2].alias("value")),
        F.struct(F.lit(1.0).alias("q"), F.col("q4").alias("value")),
    )
    return agg.select(F.inline(points))
