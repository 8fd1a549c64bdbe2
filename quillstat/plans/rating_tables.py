"""Maintained rating tables: the current rating per (user, film), and a latent-factor model.

``merge_latest`` keeps, per pair, the row that wins by (ts, received_at,
rating) and the count of the pair's rows.  The winner is a ``max`` over a
struct and the count a sum, both associative and commutative, so merging the
input in any split into batches, in any order, gives the same table; the
merge is a partial aggregation, so a prolific pair is combined map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.operators.splits import dense_index
from quillstat.plans.ratings import RatingStudy, valid_ratings
from quillstat.session import broadcast_if_small, cut_lineage, read_table, scratch_path

LATEST_COLUMNS = ["user_id", "movie_id", "rating", "ts", "received_at", "n_ratings"]
LATEST_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint, received_at timestamp, n_ratings bigint"
# Folders that the table is cut into by a hash of its key; the same for the life of a table.
BUCKETS = 64

# Reference SQL (DuckDB dialect): the latest valid rating per pair and the pair's row count.
LATEST_RATING_UPSERT_SQL = """
WITH v AS (SELECT * FROM rating_events WHERE rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0))
SELECT user_id, movie_id, arg_max(rating, struct_pack(a := ts, b := received_at, c := rating)) AS rating,
       max(ts) AS ts, arg_max(received_at, struct_pack(a := ts, b := received_at)) AS received_at, count(*) AS n_ratings
FROM v GROUP BY user_id, movie_id"""

INT_MAX = 2**31 - 1


def as_latest(rows: DataFrame) -> DataFrame:
    """Rating rows in the shape of the latest-rating table (each row counts once)."""
    return rows.select("user_id", "movie_id", "rating", "ts", "received_at", F.lit(1).cast("bigint").alias("n_ratings"))


def latest_of(rows: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id) from rows in table shape: the latest rating and the number of ratings."""
    merged = rows.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("ts", "received_at", "rating")).alias("w"), F.sum("n_ratings").alias("n_ratings")
    )
    return merged.select("user_id", "movie_id", "w.rating", "w.ts", "w.received_at", F.col("n_ratings").cast("bigint"))


def merge_latest(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch (already in table shape) into the table by (user_id, movie_id)."""
    return latest_of(table.select(*LATEST_COLUMNS).unionByName(batch.select(*LATEST_COLUMNS)))


def _buckets(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(BUCKETS)).cast("int"))


def _sources(spark: SparkSession, table_dir: str) -> dict[int, int]:
    """The newest version of every bucket that holds rows; empty if the folder holds no table."""
    try:
        held = spark.read.parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return {}
        raise
    return {r["bucket"]: r["v"] for r in held.groupBy("bucket").agg(F.max("v").alias("v")).collect()}


def _read_buckets(spark: SparkSession, table_dir: str, sources: dict[int, int]) -> DataFrame:
    """The rows of the given buckets, each from its own version."""
    if not sources:
        return spark.createDataFrame([], LATEST_SCHEMA)
    paths = [f"{table_dir}/v={v}/bucket={bucket}" for bucket, v in sorted(sources.items())]
    return spark.read.schema(LATEST_SCHEMA).parquet(*paths)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: the newest version of every bucket."""
    return _read_buckets(spark, table_dir, _sources(spark, table_dir))


def upsert_latest(spark: SparkSession, table_dir: str, batch_rows: DataFrame) -> DataFrame:
    """Merge valid ``batch_rows`` into the table in ``table_dir`` and return the table.

    Rows lie in ``BUCKETS`` folders by a hash of their key. Only buckets that the batch touches are read and written
    again, as a new version; the others stay. A missing folder is an empty table.
    """
    batch = _buckets(as_latest(valid_ratings(batch_rows)))
    touched = {r["bucket"] for r in batch.select("bucket").distinct().collect()}
    sources = _sources(spark, table_dir)
    version = max(sources.values(), default=-1) + 1
    current = _read_buckets(spark, table_dir, {b: v for b, v in sources.items() if b in touched})
    merged = _buckets(merge_latest(current, batch))
    merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{table_dir}/v={version}")
    return read_latest(spark, table_dir)


def latest_rating_upsert(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """The current rating of every (user, film) pair: all valid rating events merged into the table in ``table_dir``.

    Without a folder, a new table starts.
    """
    return upsert_latest(spark, table_dir or scratch_path(spark, "latest-ratings"), read_table(spark, folder, "rating_events"))


def _int_ids(rows: DataFrame, column: str) -> DataFrame:
    """``(column, _column)``: every id with the int that ALS knows it by; ids beyond the int range are numbered densely."""
    ids = rows.select(column).distinct()
    bounds = rows.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if bounds["lo"] is None or (bounds["lo"] >= 0 and bounds["hi"] <= INT_MAX):
        return ids.withColumn(f"_{column}", F.col(column).cast("int"))
    numbered = dense_index(ids, [column], name=f"_{column}")
    return numbered.withColumn(f"_{column}", F.col(f"_{column}").cast("int"))


@dataclass
class FactorModel:
    """User and film factors, ``(user_id, factors)`` and ``(movie_id, factors)``, with the rows behind them."""

    train: DataFrame
    test: DataFrame
    users: DataFrame
    films: DataFrame


def fit_factors(spark: SparkSession, folder: str, rank: int, reg: float, iterations: int, seed: int) -> FactorModel:
    """Alternating-least-squares factors of the training ratings, on the clean rows and split of the additive models."""
    study = RatingStudy(read_table(spark, folder, "rating_events"), read_table(spark, folder, "films"))
    users, films = (cut_lineage(_int_ids(study.train, c)) for c in ("user_id", "movie_id"))
    als = ALS(
        userCol="_user_id", itemCol="_movie_id", ratingCol="rating", rank=rank, regParam=reg, maxIter=iterations,
        seed=seed, nonnegative=False, implicitPrefs=False,
    )
    model = als.fit(study.train.join(users, "user_id").join(films, "movie_id"))

    def named(factors: DataFrame, ids: DataFrame, column: str) -> DataFrame:
        return cut_lineage(factors.join(ids, factors["id"] == ids[f"_{column}"]).select(column, F.col("features").alias("factors")))

    return FactorModel(study.train, study.test, named(model.userFactors, users, "user_id"), named(model.itemFactors, films, "movie_id"))


def factorization_rating_model(
    spark: SparkSession, folder: str, rank: int = 10, reg: float = 0.1, iterations: int = 10, seed: int = 1
) -> DataFrame:
    """Latent user and film factors fitted on training ratings, scored on test ratings.

    Test rows whose user or film has no factors are dropped.
    """
    model = fit_factors(spark, folder, rank, reg, iterations, seed)
    users, films = model.users.toDF("user_id", "_u"), model.films.toDF("movie_id", "_f")
    scored = model.test.join(broadcast_if_small(users), "user_id").join(broadcast_if_small(films), "movie_id")
    # single precision, term by term
    prediction = F.aggregate(F.zip_with("_u", "_f", lambda u, f: u * f), F.lit(0.0).cast("float"), lambda total, x: total + x)
    return scored.select("user_id", "movie_id", "ts", "rating", prediction.cast("double").alias("prediction")).where(
        ~F.isnan("prediction")
    )
