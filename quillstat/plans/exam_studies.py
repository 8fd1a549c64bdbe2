"""Uses of the diagnosis classifiers: new patients from raw files, screening, more patients, single measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstat.operators import classify as C
from quillstat.operators.forest import fit_forest
from quillstat.operators.separation import class_separation
from quillstat.plans.exam_models import FEATURES, FOREST_SEED, FOREST_TREES, K_DEFAULT, MTRY_DEFAULT, ExamData, forest_predictions, knn_votes
from quillstat.plans.exams import DEGREE_BOUND, clean_exams, exams
from quillstat.plans.exams_sql import CLEAN_EXAMS_CTE
from quillstat.session import cut_lineage, read_table, scratch_path
from quillstat.sources.text_ingest import parse_exam_csv_lines, typed_exam_lines

ABNORMAL, NORMAL = "abnormal", "normal"
HEALTHY = "Normal"

# Reference SQL (DuckDB dialect): compares every two exams of different classes
MEASUREMENT_SEPARATION_SQL = f"""WITH {CLEAN_EXAMS_CTE},
long AS (UNPIVOT (SELECT class, {', '.join(FEATURES)} FROM clean) ON {', '.join(FEATURES)} INTO NAME measurement VALUE value),
pairs AS (
  SELECT a.measurement, a.class AS class_a, b.class AS class_b, avg(CASE WHEN b.value > a.value THEN 1 WHEN b.value = a.value THEN 0.5 ELSE 0 END) AS separation
  FROM long a JOIN long b ON a.measurement = b.measurement AND a.class < b.class GROUP BY ALL),
sizes AS (SELECT class, count(*) AS n FROM clean GROUP BY class)
SELECT measurement, class_a, class_b, a.n AS n_a, b.n AS n_b, separation,
       CAST(row_number() OVER (PARTITION BY class_a, class_b ORDER BY round(abs(separation - 0.5), 9) DESC, measurement) AS INTEGER) AS rank
FROM pairs JOIN sizes a ON a.class = class_a JOIN sizes b ON b.class = class_b"""


def train_diagnosis_model(spark: SparkSession, folder: str, path: str, trees: int = FOREST_TREES, seed: int = FOREST_SEED) -> DataFrame:
    """The recommended forest, fitted on all known exams, written to ``path`` and read back."""
    known = clean_exams(exams(spark, folder))
    fit_forest(known, FEATURES, "class", trees=trees, mtry=MTRY_DEFAULT, seed=seed).write.parquet(path)
    return spark.read.parquet(path)


def sort_new_patients(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exam lines that can be diagnosed, and the others with a reason.

    A patient needs all six measurements and a degree of spondylolisthesis below the bound for recording errors. The
    class may be missing.
    """
    typed = typed_exam_lines(lines)
    missing = F.greatest(*(F.col(f).isNull() for f in FEATURES))
    reason = (
        F.when(missing & (F.col("_n") <= len(FEATURES)), "too_few_fields")
        .when(missing, "missing_measurement")
        .when(F.col("degree_spondylolisthesis") >= F.lit(DEGREE_BOUND), "recording_error")
    )
    sorted_lines = typed.withColumn("reason", reason)
    patients = sorted_lines.where("reason is null").select(*FEATURES, "class")
    return patients, sorted_lines.where("reason is not null").select(F.col("_line").alias("line"), "reason")


def new_patient_diagnosis(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """A diagnosis for every patient in the raw exam lines.

    Writes the model to ``out_dir/model`` and lines that cannot be diagnosed to ``out_dir/quarantine``.
    """
    out_dir = out_dir or scratch_path(spark, "new-patients")
    patients, rejected = sort_new_patients(read_table(spark, folder, "exam_lines"))
    rejected.write.parquet(f"{out_dir}/quarantine")
    model = train_diagnosis_model(spark, folder, f"{out_dir}/model")
    levels = C.class_levels(clean_exams(exams(spark, folder)), "class")
    return forest_predictions(model, patients, levels)


def all_predictions(train: DataFrame, test: DataFrame, levels: list[str], k: int, trees: int, seed: int) -> dict[str, DataFrame]:
    """The test exams as each of the four classifiers predicts them."""
    forest = fit_forest(train, FEATURES, "class", trees=trees, mtry=MTRY_DEFAULT, seed=seed)
    return {
        "mode": test.withColumn("predicted", F.lit(C.majority_class(train, "class")).cast("string")),
        "regression": C.predict_classes(C.fit_multinomial(train, FEATURES, "class"), test, ["class"]),
        "knn": knn_votes(train, test, k),
        "random_forest": forest_predictions(forest, test, levels),
    }


def abnormal_screening_comparison(
    spark: SparkSession, folder: str, k: int = K_DEFAULT, trees: int = FOREST_TREES, seed: int = FOREST_SEED
) -> DataFrame:
    """Abnormal patients missed, and normal ones alarmed, by each of the four classifiers on two classes."""
    data = ExamData(spark, folder)
    kind = F.when(F.col("class") == HEALTHY, NORMAL).otherwise(ABNORMAL)
    train, test = (cut_lineage(rows.withColumn("class", kind)) for rows in (data.train, data.test))
    predictions = all_predictions(train, test, [ABNORMAL, NORMAL], k, trees, seed)
    abnormal, wrong = F.col("class") == ABNORMAL, ~F.col("class").eqNullSafe(F.col("predicted"))
    rows = None
    for model, predicted in predictions.items():
        row = predicted.agg(
            F.count_if(abnormal).alias("n_abnormal"),
            F.count_if(~abnormal).alias("n_normal"),
            F.count_if(abnormal & wrong).alias("missed"),
            F.count_if(~abnormal & wrong).alias("false_alarms"),
            F.avg((~wrong).cast("double")).alias("accuracy"),
        ).select(F.lit(model).alias("model"), "*")
        rows = row if rows is None else rows.unionByName(row)
    return rows


def larger_exam_pool_study(
    spark: SparkSession, folder: str, k: int = K_DEFAULT, trees: int = FOREST_TREES, seed: int = FOREST_SEED
) -> DataFrame:
    """Whether the patients of new exam files make the four classifiers better, judged on the same test exams.

    Repeated lines are different patients. ``missed`` counts patients with a finding who are taken for healthy.
    """
    data = ExamData(spark, folder)
    typed, _ = parse_exam_csv_lines(read_table(spark, folder, "exam_lines"))
    new = typed.dropna(subset=[*FEATURES, "class"]).where(F.col("degree_spondylolisthesis") < F.lit(DEGREE_BOUND))
    known = data.train.select(*FEATURES, "class")
    right, healthy = F.col("class").eqNullSafe(F.col("predicted")), F.col("class") == HEALTHY
    rows = None
    for pool, train in {"known": known, "enlarged": cut_lineage(known.unionByName(new.select(*FEATURES, "class")))}.items():
        n_train, levels = train.count(), C.class_levels(train, "class")
        for model, predicted in all_predictions(train, data.test, levels, k, trees, seed).items():
            row = predicted.agg(
                F.count("*").alias("n_test"),
                F.avg(right.cast("double")).alias("accuracy"),
                F.count_if(~healthy & (F.col("predicted") == HEALTHY)).alias("missed"),
            ).select(F.lit(model).alias("model"), F.lit(pool).alias("pool"), F.lit(n_train).cast("long").alias("n_train"), "*")
            rows = row if rows is None else rows.unionByName(row)
    return rows


def measurement_separation(spark: SparkSession, folder: str) -> DataFrame:
    """How well each measurement alone tells two diagnoses apart, the best one of each pair of diagnoses first."""
    clean = cut_lineage(clean_exams(exams(spark, folder)))
    found = class_separation(clean, FEATURES, "class", sorted(C.class_levels(clean, "class")))
    order = Window.partitionBy("class_a", "class_b").orderBy(F.desc(F.round(F.abs(F.col("separation") - 0.5), 9)), "measurement")
    return found.withColumn("rank", F.row_number().over(order))
