"""Additive bias effects: one grouped mean of a residual per key.

Every effect of the rating models is the same operator with different
arguments: a key, the residual left by the effects fitted before it, and a
penalty.  ``effect = sum(residual) / (n + penalty)``; with penalty 0 it is
the plain mean.  The aggregation is partial (map-side) so a hot key, such
as one film holding a tenth of all ratings, costs one small record per
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_effect(rows: DataFrame, key: str | Sequence[str], residual: Column, name: str, penalty: float = 0.0) -> DataFrame:
    """``(key, name, n)``: the penalised mean of ``residual`` per key."""
    keys = [key] if isinstance(key, str) else list(key)
    stats = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(residual).alias("_s"))
    return stats.select(*keys, (F.col("_s") / (F.col("n") + F.lit(float(penalty)))).alias(name), "n")


def penalty_grid(start: float = 0.0, stop: float = 10.0, step: float = 0.25) -> list[float]:
    """Evenly spaced penalties, both ends included."""
    count = int(round((stop - start) / step))
    return [start + i * step for i in range(count + 1)]


def penalty_sweep(train_stats: DataFrame, test_stats: DataFrame, key: str, penalties: Sequence[float]) -> DataFrame:
    """Test RMSE of ``mu + s / (n + penalty)`` for every penalty in one pass.

    ``train_stats`` has ``(key, n, s)`` with ``s = sum(rating - mu)`` over the
    key's training rows; ``test_stats`` has ``(key, m, t, q)``: the key's test
    row count, ``sum(rating - mu)`` and ``sum((rating - mu)^2)``.  A key's
    squared error under effect ``b`` is ``q - 2 b t + m b^2``, so the sweep
    multiplies keys, not ratings, by the grid.  Test keys without training
    rows take the row-weighted mean effect of the test rows that have one.

    Returns ``(lambda, rmse)``; rmse is null when a prediction would be null
    (no test row has a fitted effect) or there are no test rows, but each
    penalty has its row.
    """
    grid = F.array(*[F.lit(float(p)) for p in penalties])
    joined = test_stats.join(train_stats, on=key, how="left")
    swept = joined.select(
        F.explode(grid).alias("lambda"),
        "m",
        "t",
        "q",
        "n",
        "s",
    ).withColumn("b", F.col("s") / (F.col("n") + F.col("lambda")))
    seen = F.col("n").isNotNull()
    per_lambda = swept.groupBy("lambda").agg(
        F.sum(F.when(seen, F.col("q") - 2 * F.col("b") * F.col("t") + F.col("m") * F.col("b") * F.col("b"))).alias("sse_seen"),
        F.sum(F.when(seen, F.col("m") * F.col("b"))).alias("mb_seen"),
        F.sum(F.when(seen, F.col("m"))).alias("m_seen"),
        F.sum(F.when(~seen, F.col("q"))).alias("q_unseen"),
        F.sum(F.when(~seen, F.col("t"))).alias("t_unseen"),
        F.sum(F.when(~seen, F.col("m"))).alias("m_unseen"),
        F.sum("m").alias("n_test"),
    )
    fill = F.col("mb_seen") / F.col("m_seen")
    unseen_sse = F.when(
        F.coalesce(F.col("m_unseen"), F.lit(0)) > 0,
        F.col("q_unseen") - 2 * fill * F.col("t_unseen") + F.col("m_unseen") * fill * fill,
    ).otherwise(F.lit(0.0))
    sse = F.coalesce(F.col("sse_seen"), F.lit(0.0)) + unseen_sse
    rmse = F.when(F.col("n_test") > 0, F.sqrt(F.greatest(sse, F.lit(0.0)) / F.col("n_test")))
    every = test_stats.sparkSession.createDataFrame([(float(p),) for p in penalties], "lambda double")
    return every.join(per_lambda.select("lambda", rmse.alias("rmse")), "lambda", "left")


def first_minimum(curve: DataFrame, param: str, metric: str, flag: str = "best") -> DataFrame:
    """Flag the smallest ``param`` reaching the least ``metric`` (nulls never win).

    The curve is one row per grid value, so the winner is read back as one
    scalar and compared as a literal.
    """
    best = best_parameter(curve, param, metric)
    hit = F.lit(False) if best is None else (F.col(param) == F.lit(best))
    return curve.select(*[F.col(c) for c in curve.columns], F.coalesce(hit, F.lit(False)).alias(flag))


def best_parameter(curve: DataFrame, param: str, metric: str, larger_is_better: bool = False, prefer_larger_param: bool = False):
    """The grid value with the best metric; ties go to the smaller (or larger) value."""
    m = F.col(metric) if not larger_is_better else -F.col(metric)
    p = F.col(param) if not prefer_larger_param else -F.col(param)
    row = curve.where(F.col(metric).isNotNull()).agg(F.min_by(F.col(param), F.struct(m, p)).alias("b")).first()
    return None if row is None else row["b"]
