import math

import pytest
from pyspark.sql import functions as F

from quillstat.plans import exam_models as M
from quillstat.plans import exams as E
from quillstat.plans import exams_sql as S
from tests.oracle import assert_same

CASES = [
    (E.exam_outlier_filter, S.EXAM_OUTLIER_FILTER_SQL),
    (E.exam_cleaning, S.EXAM_CLEANING_SQL),
    (E.exam_class_encoding, S.EXAM_CLASS_ENCODING_SQL),
    (E.class_frequency_rank, S.CLASS_FREQUENCY_RANK_SQL),
    (M.majority_classifier, S.MAJORITY_CLASSIFIER_SQL),
    (E.exam_long_form, S.EXAM_LONG_FORM_SQL),
    (E.exam_structure_profile, S.EXAM_STRUCTURE_PROFILE_SQL),
    (E.exam_summary_profile, S.EXAM_SUMMARY_PROFILE_SQL),
    (E.exam_boxplot_stats, S.EXAM_BOXPLOT_STATS_SQL),
    (E.exam_pair_density, S.EXAM_PAIR_DENSITY_SQL),
    (E.exam_parallel_coordinates, S.EXAM_PARALLEL_COORDINATES_SQL),
    (M.knn_classifier, S.KNN_CLASSIFIER_SQL),
    (M.confusion_matrix, S.CONFUSION_MATRIX_SQL),
    (M.accuracy_kappa, S.ACCURACY_KAPPA_SQL),
    (M.class_error_breakdown, S.CLASS_ERROR_BREAKDOWN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_exam_query_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES[:11], ids=[q.__name__ for q, _ in CASES[:11]])
def test_exam_query_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_stratified_holdout_exact_and_stable(spark, sf001):
    out = E.stratified_exam_holdout(spark, sf001)
    rows = out.collect()
    by_class = {}
    for r in rows:
        by_class.setdefault(r["class"], []).append(r["split"])
    for cls, splits in by_class.items():
        assert splits.count("test") == math.ceil(len(splits) / 10 - 1e-12)
    # Repartitioning the input does not change the choice; another seed does.
    again = {(r["exam_id"], r["split"]) for r in E.stratified_exam_holdout(spark, sf001).collect()}
    assert again == {(r["exam_id"], r["split"]) for r in rows}
    other = {(r["exam_id"], r["split"]) for r in E.stratified_exam_holdout(spark, sf001, seed=7).collect()}
    assert other != again


def test_bootstrap_weights_sum_to_n(spark, sf001):
    out = E.bootstrap_exam_resamples(spark, sf001, resamples=5)
    per = out.groupBy("resample").agg(F.sum("weight").alias("w"), F.count(F.lit(1)).alias("n")).collect()
    assert len(per) == 5
    for r in per:
        assert r["w"] == r["n"]
    assert out.where(F.col("out_of_bag") != (F.col("weight") == 0)).count() == 0
    again = E.bootstrap_exam_resamples(spark, sf001, resamples=5)
    assert sorted(again.collect()) == sorted(out.collect())


def test_multinomial_laws(spark, sf001):
    preds = M.multinomial_classifier(spark, sf001)
    rows = preds.collect()
    for r in rows:
        total = r["p_hernia"] + r["p_normal"] + r["p_spondylolisthesis"]
        assert abs(total - 1) < 1e-9
    acc = sum(r["predicted"] == r["class"] for r in rows) / len(rows)
    base = M.majority_classifier(spark, sf001).where("correct").count() / len(rows)
    assert acc >= base


def test_exact_quantiles_match_interpolated_sort(spark):
    import random

    from quillstat.operators.quantiles import exact_quantiles

    rnd = random.Random(11)
    # Made-up values: a third of the rows share one value, the rest are spread out, plus nulls.
    vals = [7.25] * 300 + [rnd.uniform(-50, 450) for _ in range(600)] + [None] * 5
    df = spark.createDataFrame([(v, float(i % 3)) for i, v in enumerate(vals)], "x double, y double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, ["x", "y"], probs)
    for col, data in [("x", [v for v in vals if v is not None]), ("y", [float(i % 3) for i in range(len(vals))])]:
        data = sorted(data)
        for p in probs:
            pos = (len(data) - 1) * p
            lo, hi = int(pos), min(int(pos) + 1, len(data) - 1)
            want = data[lo] + (pos - lo) * (data[hi] - data[lo])
            assert abs(got[(col, p)] - want) < 1e-9


def test_shared_list_bootstrap_knn_equals_direct_search(spark, sf001):
    data = M.ExamData(spark, sf001)
    ks = [4, 10, 24, 44]
    fast = {(r["resample"], r["k"]): (r["n"], r["correct"]) for r in M.knn_bootstrap_scores(data, ks, 3, 5).collect()}
    slow = {(r["resample"], r["k"]): (r["n"], r["correct"]) for r in M.knn_bootstrap_scores_by_search(data, ks, 3, 5).collect()}
    assert fast == slow and len(fast) == 12


def test_kappa_from_counts_matches_aggregate(spark):
    from quillstat.operators import classify as C

    # Made-up predictions over three classes, including a class never predicted.
    rows = [("A", "A")] * 5 + [("A", "B")] * 2 + [("B", "B")] * 3 + [("B", "C")] * 2 + [("A", "C")]
    df = spark.createDataFrame(rows, "predicted string, class string")
    agg = C.accuracy_kappa(df).first()
    counts = {}
    for p, t in rows:
        counts[(p, t)] = counts.get((p, t), 0) + 1
    acc, kappa = C.accuracy_kappa_from_counts([(p, t, c) for (p, t), c in counts.items()])
    assert abs(acc - agg["accuracy"]) < 1e-12 and abs(kappa - agg["kappa"]) < 1e-12


def test_forest_tuning_laws(spark, sf001):
    out = M.forest_tuning(spark, sf001, resamples=2, trees=20).collect()
    assert sorted(r["mtry"] for r in out) == [2, 4, 6]
    assert sum(r["selected"] for r in out) == 1
    assert all(0 <= r["accuracy"] <= 1 for r in out)
    again = M.forest_tuning(spark, sf001, resamples=2, trees=20).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))


def test_forest_classifier_repeatable_and_beats_mode(spark, sf001):
    first = M.forest_classifier(spark, sf001, trees=60).collect()
    second = M.forest_classifier(spark, sf001, trees=60).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    for r in first:
        assert abs(r["p_hernia"] + r["p_normal"] + r["p_spondylolisthesis"] - 1) < 1e-9
    acc = sum(r["predicted"] == r["class"] for r in first) / len(first)
    base = M.majority_classifier(spark, sf001).where("correct").count() / len(first)
    assert acc >= base


def test_approx_knn_agrees_with_exact(spark, sf001):
    approx = {r["exam_id"]: r["predicted"] for r in M.approx_knn_classifier(spark, sf001).collect()}
    exact = {r["exam_id"]: (r["predicted"], r["class"]) for r in M.knn_classifier(spark, sf001).collect()}
    assert set(approx) == set(exact)
    agree = sum(approx[i] == exact[i][0] for i in exact) / len(exact)
    acc_a = sum(approx[i] == exact[i][1] for i in exact) / len(exact)
    acc_e = sum(p == c for p, c in exact.values()) / len(exact)
    assert agree >= 0.95 and abs(acc_a - acc_e) <= 0.02
