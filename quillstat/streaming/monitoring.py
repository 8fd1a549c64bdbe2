"""Watches the final rating model: its monthly error on newly delivered rating files.

The model is fitted once on all known ratings and saved.  New rating lines are
read as a stream and scored with the saved effects; the stream's state is one
record for each month.  A job stopped at any point and started again with the
same folders goes on where it stopped and counts no line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillstat.functions.scalar import utc_date
from quillstat.plans.ingest_sql import RATINGS_TEXT_INGEST_SQL
from quillstat.plans.ratings import RatingStudy, clean_ratings
from quillstat.plans.ratings_sql import CLEAN_CTE, EFFECTS_CTE, SWEEP_CTE
from quillstat.session import broadcast_if_small, read_table, scratch_path, table_path
from quillstat.sources.text_ingest import parse_rating_lines
from quillstat.streaming.snapshots import create_commit_log, read_result, snapshot_upsert

MONTH_SCHEMA = "month date, n bigint, n_missing bigint, sse double, total_error double"
EFFECTS = {"films": "movie_id", "users": "user_id", "ages": "age", "genres": "genres", "tenures": "tenure"}

# Reference SQL (DuckDB dialect): the effects are those of the rating study, fitted on all clean rows
_ALL_ROWS = (
    EFFECTS_CTE.replace("FROM train t", "FROM clean t").replace("(SELECT mu FROM mu)", "(SELECT m FROM mean)").replace("films_eff", "all_films")
)
RATING_MODEL_MONITORING_SQL = f"""WITH {CLEAN_CTE}, {SWEEP_CTE},
mean AS (SELECT avg(rating) AS m FROM clean),
all_films AS (SELECT movie_id, count(*) AS n, avg(rating - m) AS b_i0, sum(rating - m) / (count(*) + (SELECT "lambda" FROM best)) AS b_i
              FROM clean CROSS JOIN mean GROUP BY movie_id),
{_ALL_ROWS},
fill AS (SELECT sum(n * b_i) / sum(n) AS f FROM all_films),
fresh AS (
  SELECT l.*, genres, CAST(year(epoch_ms(l.ts * 1000)) AS INTEGER) AS y, release_year
  FROM ({RATINGS_TEXT_INGEST_SQL}) l JOIN fy USING (movie_id) WHERE l.rating * 2 = floor(l.rating * 2)),
scored AS (
  SELECT date_trunc('month', epoch_ms(r.ts * 1000))::DATE AS month, rating,
         m + coalesce(f.b_i, fill.f) + b_u + b_a + b_g + b_ra AS p
  FROM fresh r CROSS JOIN mean CROSS JOIN fill LEFT JOIN all_films f USING (movie_id) LEFT JOIN users u USING (user_id)
  LEFT JOIN ages a ON a.age = y - release_year LEFT JOIN genres1 g ON g.genres = r.genres
  LEFT JOIN tenures t ON t.tenure = greatest(y - u.start, 0) AND u.start IS NOT NULL
  WHERE y >= release_year)
SELECT month, count(*) AS n, count(*) - count(p) AS n_missing, sqrt(avg(power(rating - p, 2))) AS rmse_scored, avg(rating - p) AS mean_error
FROM scored GROUP BY month"""


def save_model(events: DataFrame, films: DataFrame, model_dir: str, lam: float | None = None) -> None:
    """Fit the effects of the final model on all clean ratings and write each as a table.

    ``lam`` defaults to the penalty that the rating study chooses on its own split.
    """
    study = RatingStudy(events, films, lam)
    full = RatingStudy(None, None, study.penalty, labelled=study.clean.withColumn("split", F.lit("train")))
    fill = full.films.agg(F.sum(F.col("n") * F.col("b_i")) / F.sum("n")).first()[0]
    constants = events.sparkSession.createDataFrame([(full.mu, fill)], "mu double, fill double")
    tables = {
        "constants": constants,
        "films": full.films.select("movie_id", "b_i"),
        "users": full.users.select("user_id", "b_u", "start"),
        "ages": full.ages.select("age", "b_a"),
        "genres": full.genres.select("genres", "b_g"),
        "tenures": full.tenures.select("tenure", "b_ra"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{model_dir}/{name}")


def rating_line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Rating lines from the Parquet files that arrive in ``source``."""
    reader = spark.readStream.schema("line string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source)


def start_monitoring(lines: DataFrame, films: DataFrame, model_dir: str, result_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Score all lines that have arrived with the saved model and add them up by month of rating.

    Lines that don't parse, and ratings that the model's own cleaning would drop, take no part.
    """
    spark = lines.sparkSession
    constants = spark.read.parquet(f"{model_dir}/constants").first()
    rows = clean_ratings(parse_rating_lines(lines)[0], films)
    for name, key in EFFECTS.items():
        if name == "tenures":
            years = F.col("rating_year") - F.col("start")
            rows = rows.withColumn("tenure", F.when(years < 0, 0).otherwise(years))
        rows = rows.join(broadcast_if_small(spark.read.parquet(f"{model_dir}/{name}")), key, "left")
    film = F.coalesce("b_i", F.lit(constants["fill"]).cast("double"))
    prediction = F.lit(constants["mu"]).cast("double") + film + F.col("b_u") + F.col("b_a") + F.col("b_g") + F.col("b_ra")
    scored = rows.select(F.trunc(utc_date("ts"), "month").alias("month"), (F.col("rating") - prediction).alias("e"))
    months = scored.groupBy("month").agg(
        F.count("*").alias("n"), F.count_if(F.col("e").isNull()).alias("n_missing"), F.sum(F.col("e") * F.col("e")).alias("sse"), F.sum("e").alias("total_error")
    )
    create_commit_log(spark, result_dir)
    writer = months.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(snapshot_upsert(result_dir, ["month"])).trigger(availableNow=True).start()


def monthly_errors(spark: SparkSession, result_dir: str) -> DataFrame:
    """The error of each month so far; null where no rating could be predicted."""
    scored = F.col("n") - F.col("n_missing")
    return read_result(spark, result_dir, MONTH_SCHEMA).select(
        "month", "n", "n_missing",
        F.when(scored > 0, F.sqrt(F.col("sse") / scored)).alias("rmse_scored"),
        F.when(scored > 0, F.col("total_error") / scored).alias("mean_error"),
    )


def rating_model_monitoring(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Monthly error of the final rating model on the raw rating lines, read as a stream.

    ``out_dir`` keeps the model, the results and the stream's checkpoint.
    """
    out_dir = out_dir or scratch_path(spark, "rating-monitoring")
    films = read_table(spark, folder, "films")
    save_model(read_table(spark, folder, "rating_events"), films, f"{out_dir}/model")
    # a pattern, since a stream accepts a table of a single file only as the match of one
    lines = rating_line_stream(spark, table_path(folder, "rating_lines") + "*")
    start_monitoring(lines, films, f"{out_dir}/model", f"{out_dir}/months", f"{out_dir}/checkpoint").awaitTermination()
    return monthly_errors(spark, f"{out_dir}/months")
