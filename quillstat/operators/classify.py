"""Classifiers and their evaluation.

The regression is an MLlib pipeline (one ``treeAggregate`` per solver
iteration); forests are in ``quillstat.operators.forest``.  Labels are indexed alphabetically so
that class order is the code-point order of their names.  Evaluation tables
(confusion matrix, accuracy, kappa, per-class errors) are single grouped
aggregations over predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def class_levels(df: DataFrame, label: str) -> list[str]:
    """Distinct non-null labels in code-point order (a handful of classes)."""
    return sorted(r[0] for r in df.select(label).where(F.col(label).isNotNull()).distinct().collect())


def frequency_rank(df: DataFrame, label: str) -> DataFrame:
    """``(label, n, share, rank)``: classes by descending count, ties in code-point order."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # One row per class: the window runs over the small count table only.
    everything = Window.partitionBy(F.lit(0))
    ranked = counts.select(
        label,
        "n",
        (F.col("n") / F.sum("n").over(everything)).alias("share"),
        F.row_number().over(everything.orderBy(F.desc("n"), F.asc(label))).cast("int").alias("rank"),
    )
    return ranked


def majority_class(df: DataFrame, label: str) -> str | None:
    """The most frequent label, ties to the alphabetically first."""
    row = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).agg(
        F.min_by(F.col(label), F.struct(-F.col("n"), F.col(label))).alias("mode")
    ).first()
    return None if row is None else row["mode"]


def probability_columns(levels: Sequence[str]) -> list[str]:
    return [f"p_{v.lower()}" for v in levels]


def _pipeline(features: Sequence[str], label: str, levels: Sequence[str], estimator) -> Pipeline:
    indexer = StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    return Pipeline(stages=[indexer, assembler, estimator])


def fit_multinomial(train: DataFrame, features: Sequence[str], label: str, max_iter: int = 100) -> PipelineModel:
    """Softmax regression with intercepts and no penalty."""
    levels = class_levels(train, label)
    lr = LogisticRegression(
        featuresCol="_features", labelCol="_label", family="multinomial", regParam=0.0, elasticNetParam=0.0,
        maxIter=max_iter, fitIntercept=True, standardization=True, tol=1e-10,
    )
    return _pipeline(features, label, levels, lr).fit(train)


def accuracy_kappa_from_counts(pairs: Sequence[tuple]) -> tuple[float | None, float | None]:
    """Accuracy and Cohen's kappa from ``(predicted, truth, count)`` triples of a few classes."""
    n = sum(c for _, _, c in pairs)
    if not n:
        return None, None
    correct = sum(c for p, t, c in pairs if p == t)
    pred, true = {}, {}
    for p, t, c in pairs:
        pred[p] = pred.get(p, 0) + c
        true[t] = true.get(t, 0) + c
    pe = sum(pred.get(v, 0) * true.get(v, 0) for v in set(pred) | set(true)) / (n * n)
    acc = correct / n
    return acc, (None if pe == 1 else (acc - pe) / (1 - pe))


def predict_classes(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, one probability per class (``p_<class>``) and the predicted class."""
    indexer = model.stages[0]
    levels = list(indexer.labels)
    assembler, estimator = model.stages[1], model.stages[2]
    scored = estimator.transform(assembler.transform(rows))
    probs = vector_to_array(F.col("probability"))
    names = F.array(*[F.lit(v) for v in levels])
    return scored.select(
        *keep,
        F.element_at(names, (F.col("prediction").cast("int") + 1)).alias("predicted"),
        *[probs[i].alias(c) for i, c in enumerate(probability_columns(levels))],
    )


def confusion_matrix(preds: DataFrame, levels: Sequence[str], predicted: str = "predicted", truth: str = "class") -> DataFrame:
    """``(predicted, truth, n)`` for every pair of levels, zeros included."""
    spark = preds.sparkSession
    grid = spark.createDataFrame([(p, t) for p in levels for t in levels], "predicted string, truth string")
    counts = preds.groupBy(F.col(predicted).alias("predicted"), F.col(truth).alias("truth")).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["predicted", "truth"], "left").select(
        "predicted", "truth", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def accuracy_kappa(preds: DataFrame, predicted: str = "predicted", truth: str = "class", group: Sequence[str] = ()) -> DataFrame:
    """``(group..., n, correct, accuracy, kappa)``; kappa is null when chance agreement is 1."""
    g = list(group)
    per_pair = preds.groupBy(*g, F.col(predicted).alias("_p"), F.col(truth).alias("_t")).agg(F.count(F.lit(1)).alias("_c"))
    pred_share = per_pair.groupBy(*g, F.col("_p").alias("_v")).agg(F.sum("_c").alias("_np"))
    true_share = per_pair.groupBy(*g, F.col("_t").alias("_v")).agg(F.sum("_c").alias("_nt"))
    totals = per_pair.groupBy(*g).agg(
        F.sum("_c").cast("bigint").alias("n"),
        F.sum(F.when(F.col("_p") == F.col("_t"), F.col("_c")).otherwise(F.lit(0))).cast("bigint").alias("correct"),
    )
    chance = pred_share.join(true_share, [*g, "_v"], "full").groupBy(*g).agg(
        F.sum(F.coalesce(F.col("_np"), F.lit(0)) * F.coalesce(F.col("_nt"), F.lit(0))).alias("_pp")
    )
    joined = totals.join(chance, g, "left") if g else _one_row_join(totals, chance)
    acc = F.col("correct") / F.col("n")
    pe = F.col("_pp") / (F.col("n") * F.col("n"))
    return joined.select(*g, "n", "correct", acc.alias("accuracy"), F.when(pe != 1, (acc - pe) / (1 - pe)).alias("kappa"))


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two single-row aggregates side by side through a constant key."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")


def class_error_breakdown(preds: DataFrame, levels: Sequence[str], predicted: str = "predicted", truth: str = "class") -> DataFrame:
    """Per level: true count, correct, false positives, misses and recall."""
    cm = confusion_matrix(preds, levels, predicted, truth)
    as_truth = cm.groupBy(F.col("truth").alias("class")).agg(
        F.sum("n").cast("bigint").alias("n_true"),
        F.sum(F.when(F.col("predicted") == F.col("truth"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("correct"),
    )
    as_pred = cm.groupBy(F.col("predicted").alias("class")).agg(
        F.sum(F.when(F.col("predicted") != F.col("truth"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("false_positives")
    )
    out = as_truth.join(as_pred, "class")
    return out.select(
        "class", "n_true", "correct", "false_positives", (F.col("n_true") - F.col("correct")).alias("misses"),
        F.when(F.col("n_true") > 0, F.col("correct") / F.col("n_true")).alias("recall"),
    )
