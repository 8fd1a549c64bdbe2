"""Diagnosis classifiers on the cleaned spine exams, and their comparison.

Models: the majority class, an unpenalised multinomial regression, a k
nearest neighbour vote over the unscaled measurements (exact, see
``quillstat.operators.knn``) and a random forest.  kNN and forest are tuned
by bootstrap: each resample draws the training exams with replacement, fits
on the drawn exams and scores the out-of-bag ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.operators import classify as C
from quillstat.operators.forest import fit_forest, forest_votes, out_of_bag_votes
from quillstat.operators.knn import bootstrap_votes, knn_predict
from quillstat.operators.splits import bootstrap_weights, with_bootstrap_draws
from quillstat.plans.exams import BOOTSTRAP_SEED, MEASURES, SPLIT_SEED, clean_exams, exams, split_exams
from quillstat.session import cut_lineage, read_table

FEATURES = MEASURES
K_DEFAULT = 10
K_GRID = list(range(4, 45, 2))
MTRY_DEFAULT = 4
MTRY_GRID = [2, 4, 6]
FOREST_TREES = 500
FOREST_SEED = 1
RESAMPLES = 25


class ExamData:
    """The cleaned exams, split, with the class levels; computed once per query.

    By default the exams of a folder, with ids ending in 0 as the test set;
    ``split`` supplies rows already labelled ``train`` / ``test`` instead.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, split: DataFrame | None = None):
        if split is not None:
            self.clean = cut_lineage(split)
            self.train = self.clean.where(F.col("split") == "train").drop("split")
            self.test = self.clean.where(F.col("split") == "test").drop("split")
        else:
            self.clean = cut_lineage(clean_exams(exams(spark, folder)))
            self.train, self.test = split_exams(self.clean)
        self.levels = C.class_levels(self.clean, "class")


def knn_votes(train: DataFrame, test: DataFrame, k: int, exact: bool = True) -> DataFrame:
    preds = knn_predict(train, test.select("exam_id", *FEATURES), FEATURES, "class", [k], "exam_id", exact=exact)
    return test.select("exam_id", "class").join(preds.drop("k"), "exam_id", "left")


def majority_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Every test exam predicted as the most frequent training class."""
    data = ExamData(spark, folder)
    mode = C.majority_class(data.train, "class")
    predicted = F.lit(mode).cast("string")
    return data.test.select("exam_id", "class", predicted.alias("predicted"), F.coalesce(F.col("class") == predicted, F.lit(False)).alias("correct"))


def knn_classifier(spark: SparkSession, folder: str, k: int = K_DEFAULT) -> DataFrame:
    """kNN vote (ties at the k-th distance kept) for each test exam."""
    data = ExamData(spark, folder)
    return knn_votes(data.train, data.test, k).select("exam_id", "class", "predicted", "n_neighbours")


def knn_scaled_classifier(spark: SparkSession, folder: str, k: int = K_DEFAULT) -> DataFrame:
    """kNN vote over measurements standardised by their training mean and deviation; constant ones do not count."""
    data = ExamData(spark, folder)
    stats = data.train.agg(*[F.avg(f).alias(f"mean_{f}") for f in FEATURES], *[F.stddev_samp(f).alias(f"sd_{f}") for f in FEATURES]).first()
    scaled = {
        f: (F.col(f) - stats[f"mean_{f}"]) / stats[f"sd_{f}"] if stats[f"sd_{f}"] else F.lit(0.0) for f in FEATURES
    }
    preds = knn_votes(data.train.withColumns(scaled), data.test.withColumns(scaled), k)
    return preds.select("exam_id", "class", "predicted", "n_neighbours")


def approx_knn_classifier(spark: SparkSession, folder: str, k: int = K_DEFAULT) -> DataFrame:
    """kNN vote that leaves out cells far from a test exam, nearly always exact."""
    data = ExamData(spark, folder)
    return knn_votes(data.train, data.test, k, exact=False).select("exam_id", "class", "predicted")


def confusion_matrix(spark: SparkSession, folder: str, k: int = K_DEFAULT) -> DataFrame:
    """Test exams by kNN prediction and true class, every pair of levels present."""
    data = ExamData(spark, folder)
    return C.confusion_matrix(knn_votes(data.train, data.test, k), data.levels)


def accuracy_kappa(spark: SparkSession, folder: str, k: int = K_DEFAULT) -> DataFrame:
    """Test accuracy and Cohen's kappa of the kNN classifier."""
    data = ExamData(spark, folder)
    return C.accuracy_kappa(knn_votes(data.train, data.test, k))


def class_error_breakdown(spark: SparkSession, folder: str, k: int = K_DEFAULT) -> DataFrame:
    """Per class: test exams, correct, false positives, misses and recall of kNN."""
    data = ExamData(spark, folder)
    return C.class_error_breakdown(knn_votes(data.train, data.test, k), data.levels)


def _probabilities(preds: DataFrame, levels: Sequence[str]) -> DataFrame:
    cols = C.probability_columns(levels)
    # a class without training exams has no column of its own and probability 0
    known = [F.col(c) if c in preds.columns else F.lit(0.0).alias(c) for c in cols]
    return preds.select("exam_id", "class", "predicted", *known)


def multinomial_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Softmax regression on the six measurements; class probabilities of test exams."""
    data = ExamData(spark, folder)
    model = C.fit_multinomial(data.train, FEATURES, "class")
    return _probabilities(C.predict_classes(model, data.test, ["exam_id", "class"]), data.levels)


def forest_predictions(forest: DataFrame, rows: DataFrame, levels: Sequence[str]) -> DataFrame:
    """``rows`` with the forest's ``predicted`` class and its vote shares, one column per class."""
    shares = [F.coalesce(F.col("shares")[level], F.lit(0.0)).alias(c) for level, c in zip(levels, C.probability_columns(levels), strict=True)]
    return forest_votes(forest, rows).select(*rows.columns, "predicted", *shares)


def forest_classifier(
    spark: SparkSession, folder: str, mtry: int = MTRY_DEFAULT, trees: int = FOREST_TREES, seed: int = FOREST_SEED
) -> DataFrame:
    """Random forest vote shares for each test exam."""
    data = ExamData(spark, folder)
    forest = fit_forest(data.train, FEATURES, "class", trees=trees, mtry=mtry, seed=seed)
    return forest_predictions(forest, data.test, data.levels).drop(*FEATURES)


# ---------------------------------------------------------------------------
# Bootstrap tuning
# ---------------------------------------------------------------------------


def _resampled(data: ExamData, resamples: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """In-bag rows (with their draw counts) and out-of-bag rows, keyed by resample."""
    weights = bootstrap_weights(data.train.select("exam_id"), "exam_id", resamples, seed)
    rows = cut_lineage(weights.join(data.train, "exam_id"))
    return rows.where(F.col("weight") > 0), rows.where(F.col("weight") == 0)


def _curve(scores: DataFrame, param: str, prefer_larger: bool) -> DataFrame:
    """Mean and spread of accuracy and kappa per parameter; flag the best (ties by preference)."""
    curve = scores.groupBy(param).agg(
        F.avg("accuracy").alias("accuracy"),
        F.avg("kappa").alias("kappa"),
        F.stddev_samp("accuracy").alias("accuracy_sd"),
        F.stddev_samp("kappa").alias("kappa_sd"),
    )
    order_param = F.col(param) if prefer_larger else -F.col(param)
    best = curve.agg(F.max_by(F.col(param), F.struct(F.round(F.col("accuracy"), 12), order_param)).alias("b")).first()["b"]
    return curve.withColumn("selected", F.col(param) == F.lit(best))


def knn_bootstrap_scores(data: ExamData, ks: Sequence[int], resamples: int, seed: int) -> DataFrame:
    """Out-of-bag accuracy and kappa per (resample, k); neighbours counted as often as drawn.

    One exact search serves all resamples: every exam knows how often each of them has drawn it.
    """
    train, drawn = with_bootstrap_draws(data.train.select("exam_id", *FEATURES, "class"), "exam_id", resamples, seed)
    pairs: dict[tuple[int, int], list[tuple]] = {}
    for r in bootstrap_votes(train, FEATURES, "class", ks, drawn).collect():
        pairs.setdefault((r["resample"], r["k"]), []).append((r["predicted"], r["truth"], r["n"]))
    rows = []
    for key, found in sorted(pairs.items()):
        correct = sum(n for predicted, truth, n in found if predicted == truth)
        rows.append((*key, sum(n for *_, n in found), correct, *C.accuracy_kappa_from_counts(found)))
    return data.clean.sparkSession.createDataFrame(rows, "resample int, k int, n long, correct long, accuracy double, kappa double")


def knn_bootstrap_scores_by_search(data: ExamData, ks: Sequence[int], resamples: int, seed: int) -> DataFrame:
    """The same scores with one grouped search per resample (no shared one); slower, kept as a cross-check."""
    inbag, oob = _resampled(data, resamples, seed)
    preds = knn_predict(
        inbag, oob.select("resample", "exam_id", *FEATURES), FEATURES, "class", ks, "exam_id", weight="weight", group="resample"
    )
    truth = oob.select("resample", "exam_id", "class")
    return C.accuracy_kappa(preds.join(truth, ["resample", "exam_id"]), group=["resample", "k"])


def knn_tuning(
    spark: SparkSession, folder: str, ks: Sequence[int] = tuple(K_GRID), resamples: int = RESAMPLES, seed: int = BOOTSTRAP_SEED
) -> DataFrame:
    """Bootstrap accuracy and kappa of kNN for k = 4, 6, ..., 44; the best k is selected (ties to larger k)."""
    data = ExamData(spark, folder)
    scores = cut_lineage(knn_bootstrap_scores(data, ks, resamples, seed))
    return _curve(scores, "k", prefer_larger=True).select(
        F.col("k").cast("int"), "accuracy", "kappa", "accuracy_sd", "kappa_sd", "selected"
    )


def forest_bootstrap_scores(data: ExamData, mtrys: Sequence[int], resamples: int, seed: int, trees: int) -> DataFrame:
    """Out-of-bag accuracy and kappa per (resample, mtry), from a handful of counts for each forest."""
    counts = out_of_bag_votes(data.train, FEATURES, "class", mtrys, resamples, trees, seed)
    pairs: dict[tuple[int, int], list[tuple]] = {}
    for r in counts.collect():
        pairs.setdefault((r["resample"], r["mtry"]), []).append((r["predicted"], r["truth"], r["n"]))
    rows = [(*key, *C.accuracy_kappa_from_counts(found)) for key, found in sorted(pairs.items())]
    return data.clean.sparkSession.createDataFrame(rows, "resample int, mtry int, accuracy double, kappa double")


def forest_tuning(
    spark: SparkSession,
    folder: str,
    mtrys: Sequence[int] = tuple(MTRY_GRID),
    resamples: int = RESAMPLES,
    seed: int = BOOTSTRAP_SEED,
    trees: int = FOREST_TREES,
) -> DataFrame:
    """Bootstrap accuracy and kappa of the forest for mtry 2, 4, 6; the best is selected (ties to smaller)."""
    data = ExamData(spark, folder)
    scores = forest_bootstrap_scores(data, mtrys, resamples, seed, trees)
    return _curve(scores, "mtry", prefer_larger=False).select(F.col("mtry").cast("int"), "accuracy", "kappa", "selected")


def _accuracy(preds: DataFrame) -> float | None:
    row = preds.agg(F.avg((F.col("predicted") == F.col("class")).cast("double")).alias("a")).first()
    return None if row is None else row["a"]


def _share_of(rows: DataFrame, label: str | None) -> float | None:
    return rows.agg(F.avg((F.col("class") == F.lit(label)).cast("double"))).first()[0]


def compare_classifiers(data: ExamData, trees: int = FOREST_TREES) -> tuple[list[tuple], dict[str, DataFrame]]:
    """Train and test accuracy of the four models, and the test predictions of the three learned ones.

    Train figures are in-sample for the mode and the regression, and the
    selected bootstrap accuracy for kNN and the forest, which are then refitted
    on all training exams with the selected parameter.
    """
    mode = C.majority_class(data.train, "class")
    lr = C.fit_multinomial(data.train, FEATURES, "class")
    lr_test = C.predict_classes(lr, data.test, ["exam_id", "class"])
    knn_curve = _curve(cut_lineage(knn_bootstrap_scores(data, K_GRID, RESAMPLES, BOOTSTRAP_SEED)), "k", prefer_larger=True)
    k_row = knn_curve.where("selected").first()
    knn_test = knn_votes(data.train, data.test, int(k_row["k"]))
    rf_scores = forest_bootstrap_scores(data, MTRY_GRID, RESAMPLES, BOOTSTRAP_SEED, trees)
    m_row = _curve(rf_scores, "mtry", prefer_larger=False).where("selected").first()
    rf = fit_forest(data.train, FEATURES, "class", trees=trees, mtry=int(m_row["mtry"]), seed=FOREST_SEED)
    rf_test = cut_lineage(forest_predictions(rf, data.test, data.levels))
    rows = [
        ("train", _share_of(data.train, mode), _accuracy(C.predict_classes(lr, data.train, ["exam_id", "class"])), k_row["accuracy"], m_row["accuracy"]),
        ("test", _share_of(data.test, mode), _accuracy(lr_test), _accuracy(knn_test), _accuracy(rf_test)),
    ]
    return rows, {"regression": lr_test, "knn": knn_test, "random_forest": rf_test}


def accuracy_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test accuracy of mode, multinomial regression, tuned kNN and tuned forest, side by side."""
    rows, _ = compare_classifiers(ExamData(spark, folder))
    return spark.createDataFrame(rows, "set string, mode double, regression double, knn double, random_forest double")


def classifier_comparison_end_to_end(spark: SparkSession, folder: str, p: float = 0.1, seed: int = SPLIT_SEED) -> DataFrame:
    """From raw exam CSV lines to the accuracy table and the confusion matrices of the three learned models.

    Parsed exams that are complete and below the degree bound are split by a
    seeded class-stratified holdout.  Rows of the result are either
    ``kind = 'accuracy'`` (model, set, value) or ``kind = 'confusion'``
    (model, predicted, truth, value = count).
    """
    from quillstat.operators.splits import exact_stratified_split
    from quillstat.plans.exams import DEGREE_BOUND
    from quillstat.sources.text_ingest import parse_exam_csv_lines

    parsed, _ = parse_exam_csv_lines(read_table(spark, folder, "exam_lines"))
    complete = parsed.dropna(subset=[*FEATURES, "class"]).where(F.col("degree_spondylolisthesis") < F.lit(DEGREE_BOUND))
    # Lines carry no id: number the rows once and keep the numbering by writing it.
    numbered = cut_lineage(complete.withColumn("exam_id", F.monotonically_increasing_id()))
    split = exact_stratified_split(numbered, "class", p, seed, label="split", chosen="test", rest="train", content=[*FEATURES, "class"])
    data = ExamData(spark, split=split)
    rows, preds = compare_classifiers(data)
    names = ["mode", "regression", "knn", "random_forest"]
    accuracy = [("accuracy", names[j], r[0], None, None, r[j + 1]) for r in rows for j in range(4)]
    schema = "kind string, model string, set string, predicted string, truth string, value double"
    out = spark.createDataFrame(accuracy, schema)
    for name, p_df in preds.items():
        cm = C.confusion_matrix(p_df, data.levels).select(
            F.lit("confusion").alias("kind"), F.lit(name).alias("model"), F.lit("test").alias("set"),
            "predicted", "truth", F.col("n").cast("double").alias("value"),
        )
        out = out.unionByName(cm)
    return out
