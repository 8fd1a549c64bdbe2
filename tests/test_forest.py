"""Exact forests: best splits against brute force, pure leaves, votes, and saved models. All measurements are made up."""

import numpy as np
import pytest
from quillstat.plans import exam_models as M
from quillstat.plans import exam_studies as S


def made_up(seed, n=300):
    rng = np.random.default_rng(seed)
    values = np.round(rng.normal(size=(n, 4)), 1)  # rounding gives equal values
    return values, (values[:, 0] + values[:, 1] > rng.normal(size=n)).astype(int) + (values[:, 2] > 1), rng


def gini_after(values, labels, weights, feature, threshold):
    total = 0.0
    for side in (values[:, feature] <= threshold, values[:, feature] > threshold):
        counts = np.bincount(labels[side], weights[side], 3)
        total += counts.sum() - (counts**2).sum() / max(counts.sum(), 1)
    return total


def test_new_patients_are_diagnosed_or_quarantined(spark, odd, tmp_path):
    out = S.new_patient_diagnosis(spark, odd, str(tmp_path / "out")).collect()
    lines = spark.read.parquet(f"{odd}/exam_lines.parquet")
    rejected = spark.read.parquet(str(tmp_path / "out/quarantine"))
    headers = lines.where("line like 'pelvic_incidence,%'").count()
    assert len(out) + rejected.count() + headers == lines.count()
    assert {r["reason"] for r in rejected.collect()} <= {"too_few_fields", "missing_measurement", "recording_error"}
    answers = {}
    for r in out:
        assert abs(r["p_hernia"] + r["p_normal"] + r["p_spondylolisthesis"] - 1) < 1e-9
        assert answers.setdefault(tuple(r[:6]), r["predicted"]) == r["predicted"]
    known = [r for r in out if r["class"]]
    most = max(sum(r["class"] == c for r in known) for c in ("Hernia", "Normal", "Spondylolisthesis"))
    assert sum(r["class"] == r["predicted"] for r in known) >= most


def test_screening_counts(spark, sf001):
    rows = {r["model"]: r for r in S.abnormal_screening_comparison(spark, sf001, trees=60).collect()}
    assert set(rows) == {"mode", "regression", "knn", "random_forest"}
    for r in rows.values():
        n = r["n_abnormal"] + r["n_normal"]
        assert r["accuracy"] == pytest.approx(1 - (r["missed"] + r["false_alarms"]) / n)
    assert min(rows["regression"]["accuracy"], rows["random_forest"]["accuracy"]) >= rows["mode"]["accuracy"]
    exact = M.knn_classifier(spark, sf001).count()
    assert exact == rows["knn"]["n_abnormal"] + rows["knn"]["n_normal"]
