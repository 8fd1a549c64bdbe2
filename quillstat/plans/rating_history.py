"""What was known about a film before each of its ratings: predictors that never look ahead.

Totals are accumulated in two steps, over the days of a film and over the seconds of a day, so that no window holds all
ratings of a popular film. The ratings themselves carry the totals, which saves joining them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstat.plans.ratings import RATING_COLUMNS, valid_ratings
from quillstat.session import read_table

_VALID = """v AS (SELECT user_id, movie_id, rating, ts FROM rating_events
      WHERE rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0))"""

# Reference SQL (DuckDB dialect)
FILM_RUNNING_MEAN_FEATURE_SQL = f"""WITH {_VALID}
SELECT *, count(*) OVER w AS n_before, avg(rating) OVER w AS mean_before
FROM v WINDOW w AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

FILM_CROWD_FEATURES_SQL = f"""WITH {_VALID},
firsts AS (SELECT user_id, movie_id, min(ts) AS first_ts FROM v GROUP BY ALL)
SELECT v.user_id, v.movie_id, v.rating, v.ts,
       (SELECT count(*) FROM firsts o WHERE o.movie_id = v.movie_id AND o.first_ts < v.ts AND o.user_id <> v.user_id) AS raters_before,
       1 + (SELECT count(*) FROM firsts o WHERE o.movie_id = v.movie_id AND o.first_ts < own.first_ts) AS rater_place
FROM v JOIN firsts own USING (user_id, movie_id)"""


def with_totals_before(rows: DataFrame, values: dict[str, str]) -> DataFrame:
    """``rows`` with each SQL value summed over the film's earlier seconds, 0 if there are none."""
    rows = rows.withColumn("_day", F.floor(F.col("ts") / 86400))
    days = rows.groupBy("movie_id", "_day").agg(*[F.sum(F.expr(v)).alias(c) for c, v in values.items()])
    over_days = Window.partitionBy("movie_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    over_seconds = Window.partitionBy("movie_id", "_day").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    days = days.select("movie_id", "_day", *[F.coalesce(F.sum(c).over(over_days), F.lit(0)).alias(f"_{c}") for c in values])
    within = rows.withColumns({c: F.coalesce(F.sum(F.expr(v)).over(over_seconds), F.lit(0)) for c, v in values.items()})
    total = {c: F.col(c) + F.col(f"_{c}") for c in values}
    return within.join(days, ["movie_id", "_day"]).withColumns(total).drop("_day", *[f"_{c}" for c in values])


# SQL of what is summed
MEAN_VALUES = {"n_before": "1", "sum_before": "rating"}
CROWD_VALUES = {"users": "bigint(_begins)"}


def with_first_ratings(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_begins``, true for one first rating of each user and film, and ``_again``, true for later seconds."""
    order = Window.partitionBy("user_id", "movie_id").orderBy("ts")
    known = rows.where("user_id is not null")
    return known.withColumns({"_begins": F.row_number().over(order) == 1, "_again": F.rank().over(order) > 1})


def with_mean(rows: DataFrame) -> DataFrame:
    """``mean_before`` from the totals of MEAN_VALUES."""
    mean = F.when(F.col("n_before") > 0, F.col("sum_before") / F.col("n_before"))
    return rows.withColumn("mean_before", mean).drop("sum_before")


def with_crowd(rows: DataFrame) -> DataFrame:
    """``raters_before`` and ``rater_place`` from the totals of CROWD_VALUES."""
    # users only grow in number, so the least one is that of the pair's first rating
    began = F.min("users").over(Window.partitionBy("user_id", "movie_id"))
    crowd = {"raters_before": F.col("users") - F.col("_again").cast("bigint"), "rater_place": began + 1}
    return rows.withColumns(crowd).drop("users", "_begins", "_again")


def film_history(rows: DataFrame) -> DataFrame:
    """``(user_id, movie_id, ts, mean_before, raters_before, rater_place)``, once for every user, film and second."""
    known = with_crowd(with_mean(with_totals_before(with_first_ratings(rows), MEAN_VALUES | CROWD_VALUES)))
    keys = ["user_id", "movie_id", "ts"]
    return known.select(*keys, "mean_before", "raters_before", "rater_place").dropDuplicates(keys)


def film_running_mean_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid rating with the number and mean of the film's ratings before its second."""
    rows = valid_ratings(read_table(spark, folder, "rating_events")).select(*RATING_COLUMNS)
    return with_mean(with_totals_before(rows, MEAN_VALUES)).select(*RATING_COLUMNS, "n_before", "mean_before")


def film_crowd_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid rating with the number of other users who had rated the film, and its user's place among them.

    Users who began in the same second share a place; rating again changes no place.
    """
    rows = valid_ratings(read_table(spark, folder, "rating_events")).select(*RATING_COLUMNS)
    crowd = with_crowd(with_totals_before(with_first_ratings(rows), CROWD_VALUES))
    return crowd.select(*RATING_COLUMNS, "raters_before", "rater_place")
