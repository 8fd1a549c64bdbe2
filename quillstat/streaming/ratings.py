"""Streaming jobs over rating events arriving as Parquet files.

The source is a folder that receives files of rating events in arrival
(``received_at``) order.  Every job writes through a checkpoint, so a job
stopped at any point and started again with the same folders continues
where it stopped: no row is lost and none is written twice.

* ``start_ingest`` appends valid ratings, each distinct row once however far
  apart its copies arrive (the state store remembers the rows seen), and
  sends null or out-of-range ratings to a quarantine.
* ``start_late_quarantine`` writes rows that arrive more than seven days
  after they were made, with their lateness in seconds.
* ``start_daily_counts`` counts on-time rows per UTC day of the rating time.
* ``start_film_stats`` keeps a running count, sum and latest arrival per
  film.

The two aggregates are emitted in update mode and merged into keyed result
tables (``quillstat.streaming.snapshots``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillstat.functions.scalar import is_valid_rating, later_by, seconds_between, utc_date, valid_rating_filter
from quillstat.streaming.snapshots import create_commit_log, read_result, snapshot_upsert

EVENT_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint, received_at timestamp"
EVENT_COLUMNS = ["user_id", "movie_id", "rating", "ts", "received_at"]
LATE_SECONDS = 7 * 86_400

DAILY_SCHEMA = "day date, n_rows bigint, n_valid bigint, mean_rating double"
FILM_SCHEMA = "movie_id bigint, n bigint, total double, mean_rating double, last_received timestamp"


def rating_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Rating events from the Parquet files arriving in ``source_dir``, with an explicit schema."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source_dir)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ingest(
    events: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Append distinct valid rows to ``table_dir``; invalid ratings to ``quarantine_dir``."""
    valid = is_valid_rating("rating")
    distinct = events.where(valid_rating_filter("rating")).dropDuplicates(EVENT_COLUMNS)
    table = _run(
        distinct.writeStream.format("parquet").outputMode("append")
        .option("path", table_dir).option("checkpointLocation", f"{checkpoint_dir}/table"),
        available_now,
    )
    invalid = events.where(~valid).dropDuplicates(EVENT_COLUMNS).withColumn(
        "reason", F.when(F.col("rating").isNull(), F.lit("null_rating")).otherwise(F.lit("rating_out_of_range"))
    )
    quarantine = _run(
        invalid.writeStream.format("parquet").outputMode("append")
        .option("path", quarantine_dir).option("checkpointLocation", f"{checkpoint_dir}/quarantine"),
        available_now,
    )
    return [table, quarantine]


def with_lateness(events: DataFrame) -> DataFrame:
    return events.withColumn("lateness_s", seconds_between("received_at", "ts"))


def is_late() -> Column:
    """True for rows that arrive more than seven days after ``ts``, to the microsecond."""
    return later_by("received_at", "ts", LATE_SECONDS)


def start_late_quarantine(events: DataFrame, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append rows arriving more than seven days after ``ts``, with ``lateness_s``."""
    late = with_lateness(events).where(is_late()).select(*EVENT_COLUMNS, "lateness_s")
    return _run(
        late.writeStream.format("parquet").outputMode("append")
        .option("path", quarantine_dir).option("checkpointLocation", checkpoint_dir),
        available_now,
    )


def start_daily_counts(events: DataFrame, result_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Per UTC day of ``ts``: on-time rows, valid rows and their mean, kept in a keyed result table."""
    # No watermark: one rating dated ahead would advance it and drop rows that are on time. State is a record per day.
    valid = is_valid_rating("rating")
    daily = events.where(~is_late()).groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(valid).alias("n_valid"),
        F.sum(F.when(valid, F.col("rating"))).alias("_sum"),
    )
    out = daily.select(
        "day",
        F.col("n_rows").cast("bigint"),
        F.col("n_valid").cast("bigint"),
        F.when(F.col("n_valid") > 0, F.col("_sum") / F.col("n_valid")).alias("mean_rating"),
    )
    create_commit_log(events.sparkSession, result_dir)
    return _run(
        out.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(snapshot_upsert(result_dir, ["day"])),
        available_now,
    )


def start_film_stats(events: DataFrame, result_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running count, sum, mean and latest arrival of valid ratings per film."""
    per_film = events.where(valid_rating_filter("rating")).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.max("received_at").alias("last_received")
    )
    out = per_film.select(
        "movie_id", F.col("n").cast("bigint"), "total", (F.col("total") / F.col("n")).alias("mean_rating"), "last_received"
    )
    create_commit_log(events.sparkSession, result_dir)
    return _run(
        out.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(snapshot_upsert(result_dir, ["movie_id"])),
        available_now,
    )


def await_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def daily_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    return read_result(spark, result_dir, DAILY_SCHEMA).select("day", "n_rows", "n_valid", "mean_rating")


def film_stats(spark: SparkSession, result_dir: str) -> DataFrame:
    return read_result(spark, result_dir, FILM_SCHEMA).select("movie_id", "n", "total", "mean_rating", "last_received")
