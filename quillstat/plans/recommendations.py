"""Films for people: the most similar films of every film, and unseen films for every user."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstat.functions.best_rows import BestRows
from quillstat.operators.similar import most_similar
from quillstat.plans.rating_tables import LATEST_RATING_UPSERT_SQL, as_latest, fit_factors, latest_of
from quillstat.plans.ratings import valid_ratings
from quillstat.session import broadcast_if_small, cut_lineage, read_table

# Reference SQL (DuckDB dialect)
SIMILAR_FILMS_SQL = f"""
WITH latest AS ({LATEST_RATING_UPSERT_SQL}),
known AS (SELECT * FROM latest WHERE movie_id IN (SELECT movie_id FROM films)),
d AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM known),
norms AS (SELECT movie_id, sqrt(sum(d * d)) AS norm FROM d GROUP BY movie_id HAVING sum(d * d) > 0),
pairs AS (SELECT a.movie_id, b.movie_id AS similar_id, sum(a.d * b.d) AS dot, count(*) AS n_common
          FROM d a JOIN d b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
scored AS (SELECT p.movie_id, similar_id, round(dot / (a.norm * b.norm), 9) AS similarity, n_common
           FROM pairs p JOIN norms a ON a.movie_id = p.movie_id JOIN norms b ON b.movie_id = similar_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS rank
           FROM scored WHERE similarity > 0)
SELECT r.movie_id, rank, similar_id, title AS similar_title, similarity, n_common
FROM ranked r JOIN films f ON f.movie_id = similar_id WHERE rank <= 10"""

# Films whose factors go to every task at once; more films are searched in several rounds.
FILMS_PER_ROUND = 1_000_000
FILMS_PER_STEP = 512


def similar_films(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The films that people liked and disliked most alike, from ratings relative to each user's mean."""
    films = read_table(spark, folder, "films")
    current = latest_of(as_latest(valid_ratings(read_table(spark, folder, "rating_events"))))
    current = cut_lineage(current.join(films.select("movie_id"), "movie_id", "left_semi").select("user_id", "movie_id", "rating"))
    means = current.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    relative = current.join(means, "user_id").select("movie_id", "user_id", (F.col("rating") - F.col("mean")).alias("d"))
    similar = most_similar(relative, "movie_id", "user_id", "d", k)
    titles = films.select(F.col("movie_id").alias("other"), F.col("title").alias("similar_title"))
    return similar.join(titles, "other").select(
        "movie_id", "rank", F.col("other").alias("similar_id"), "similar_title", "similarity", "n_common"
    )


def _dot(users: np.ndarray, films: np.ndarray) -> np.ndarray:
    """Products in single precision, added up in the order that the fitted model uses, so that scores are equal."""
    total = np.zeros((len(users), len(films)), np.float32)
    for factor in range(users.shape[1]):
        total += users[:, factor, None] * films[:, factor]
    return total


def _recommender(ids: np.ndarray, factors: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds each user's k best unseen films; films come by falling length of their factors.

    No product exceeds the product of the lengths, so a user is done once that bound falls below the k-th score.
    """
    lengths = np.linalg.norm(factors.astype(float), axis=1)
    falling = np.argsort(-lengths, kind="stable")
    ids, factors, lengths = ids[falling], factors[falling], lengths[falling] * (1 + 1e-5)
    by_id = np.argsort(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            users = np.stack(batch.column("factors").to_numpy(zero_copy_only=False)).astype(np.float32)
            own_lengths = np.linalg.norm(users.astype(float), axis=1)
            seen = batch.column("seen")
            seer = np.repeat(np.arange(len(users)), seen.value_lengths().to_numpy(zero_copy_only=False))
            films = seen.flatten().to_numpy(zero_copy_only=False)
            at = np.searchsorted(ids[by_id], films)
            known = (at < len(ids)) & (ids[by_id[np.minimum(at, len(ids) - 1)]] == films)
            place, seer = by_id[at[known]], seer[known]
            order = np.argsort(place)
            place, seer = place[order], seer[order]
            best = BestRows(len(users), k, np.float32)
            for start in range(0, len(ids), FILMS_PER_STEP):
                asking = own_lengths * lengths[start] >= best.least
                if not asking.any():
                    break
                step = slice(start, start + FILMS_PER_STEP)
                row = np.cumsum(asking) - 1
                scores = _dot(users[asking], factors[step])
                hidden = slice(*np.searchsorted(place, [start, start + FILMS_PER_STEP]))
                hide = asking[seer[hidden]]
                scores[row[seer[hidden][hide]], place[hidden][hide] - start] = -np.inf
                best.add_block(np.flatnonzero(asking), scores, ids[step])
            user = batch.column("user_id").take(pa.array(best.query))
            yield pa.RecordBatch.from_arrays([user, pa.array(best.id), pa.array(best.score.astype(float))], ["user_id", "movie_id", "score"])

    return run


def recommend(users: DataFrame, films: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, rank, movie_id, score)``: the ``k`` films that each user has not seen with the highest predictions.

    ``users`` and ``films`` hold an id and ``factors``; ``seen`` holds pairs of ids. Equal scores go to the smaller film
    id. Exact: films are left out only where their length rules them out.
    """
    lists = seen.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    asked = cut_lineage(users.join(lists, "user_id", "left").select("user_id", "factors", F.coalesce("seen", F.array().cast("array<bigint>")).alias("seen")))
    rounds = max(1, -(-films.count() // FILMS_PER_ROUND))
    found = None
    for number in range(rounds):
        part = films.where(F.pmod(F.xxhash64("movie_id"), F.lit(rounds)) == number).toArrow()
        if part.num_rows:
            factors = np.stack(part.column("factors").to_numpy()).astype(np.float32)
            best = asked.mapInArrow(_recommender(part.column("movie_id").to_numpy(), factors, k), "user_id long, movie_id long, score double")
            found = best if found is None else found.union(best)
    if found is None:
        return users.sparkSession.createDataFrame([], "user_id long, rank int, movie_id long, score double")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "movie_id", "score")


def film_recommendations(
    spark: SparkSession, folder: str, k: int = 10, rank: int = 10, reg: float = 0.1, iterations: int = 10, seed: int = 1
) -> DataFrame:
    """Ten unseen films for every user in training, by the ratings that the latent-factor model predicts."""
    model = fit_factors(spark, folder, rank, reg, iterations, seed)
    best = recommend(model.users, model.films, model.train.select("user_id", "movie_id"), k)
    titles = read_table(spark, folder, "films").select("movie_id", "title")
    return best.join(broadcast_if_small(titles), "movie_id").select("user_id", "rank", "movie_id", "title", "score")
