"""Error and agreement metrics as single aggregations.

RMSE follows the strict rule of the additive models: one missing prediction
makes the RMSE of that model null, and ``n_missing`` says how many were
missing.  ``rmse_scored`` is the lenient figure over the scored rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rmse_aggregates(truth: str, prediction: str, label: str) -> list[Column]:
    """Aggregate expressions for one model: strict RMSE, misses and scored RMSE."""
    pred = F.col(prediction)
    se = F.pow(F.col(truth) - pred, 2)
    n = F.count(F.lit(1))
    n_missing = F.count_if(pred.isNull())
    n_scored = F.count(pred)
    sse = F.sum(se)
    return [
        F.when((n_missing == 0) & (n > 0), F.sqrt(sse / n)).alias(f"{label}__rmse"),
        n_missing.cast("bigint").alias(f"{label}__n_missing"),
        F.when(n_scored > 0, F.sqrt(sse / n_scored)).alias(f"{label}__rmse_scored"),
        n.cast("bigint").alias(f"{label}__n"),
    ]


def rmse_table(scored: DataFrame, truth: str, models: Sequence[tuple[str, str]], name_col: str = "model") -> DataFrame:
    """One row per model ``(name, prediction column)`` from one pass over ``scored``.

    All models are aggregated together, so the scored rows are read once;
    the one-row result is then turned into one row per model.
    """
    aggs = [e for label, column in models for e in rmse_aggregates(truth, column, label)]
    wide = scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias(name_col),
                F.col(f"{label}__rmse").alias("rmse"),
                F.col(f"{label}__n_missing").alias("n_missing"),
                F.col(f"{label}__rmse_scored").alias("rmse_scored"),
                F.col(f"{label}__n").alias("n"),
            )
            for label, _ in models
        ]
    )
    return wide.select(F.inline(rows))
