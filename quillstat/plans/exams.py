"""Spine exams: cleaning, profiles, splits and resamples for the diagnosis classifiers.

An exam is six measurements of one patient and a diagnosis class.  The
modelling table keeps complete exams whose spondylolisthesis degree is
below 400 (larger values are recording errors), one row per exam id.  Exams
whose id ends in 0 form the test set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstat.operators.classify import frequency_rank
from quillstat.operators.profiling import (
    approx_quartile_summary,
    boxplot_stats,
    exact_quartile_summary,
    long_form,
    pair_density,
    range_scaled,
    structure_profile,
)
from quillstat.operators.splits import bootstrap_weights, exact_stratified_split
from quillstat.session import read_table, scratch_path

# The six measurements, in table order.
MEASURES = [
    "pelvic_incidence",
    "pelvic_tilt",
    "lumbar_lordosis_angle",
    "sacral_slope",
    "pelvic_radius",
    "degree_spondylolisthesis",
]
EXAM_COLUMNS = ["exam_id", *MEASURES, "class"]
DEGREE_BOUND = 400.0
SPLIT_SEED = 1
BOOTSTRAP_SEED = 1


def exams(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "spine_exams")


def _complete(df: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*MEASURES, "class"]])


def clean_exams(df: DataFrame, bound: float = DEGREE_BOUND) -> DataFrame:
    """Complete exams below the degree bound, one row per exam id."""
    kept = df.where(_complete(df) & (F.col("degree_spondylolisthesis") < F.lit(bound)))
    return kept.dropDuplicates(["exam_id"]).select(*EXAM_COLUMNS)


def quarantined_exams(df: DataFrame, bound: float = DEGREE_BOUND) -> DataFrame:
    """Dropped exams, one per id, with the reason: a missing value or a degree at or above the bound."""
    reason = F.when(~_complete(df), F.lit("missing_value")).when(
        F.col("degree_spondylolisthesis") >= F.lit(bound), F.lit("degree_out_of_bound")
    )
    dropped = df.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return dropped.dropDuplicates(["exam_id"]).select(*EXAM_COLUMNS, "reason")


def is_test(exam_id: str = "exam_id") -> Column:
    return F.col(exam_id) % 10 == 0


def split_exams(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test exams of the modelling table."""
    return clean.where(~is_test()), clean.where(is_test())


# ---------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------


def exam_cleaning(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned modelling table and the quarantine of dropped exams; return the cleaned table."""
    target = out_dir or scratch_path(spark, "exam-cleaning")
    raw = exams(spark, folder)
    quarantined_exams(raw).write.mode("overwrite").parquet(f"{target}/quarantine")
    clean_exams(raw).write.mode("overwrite").parquet(f"{target}/exams")
    return spark.read.parquet(f"{target}/exams").select(*EXAM_COLUMNS)


def exam_outlier_filter(spark: SparkSession, folder: str, bound: float = DEGREE_BOUND) -> DataFrame:
    """Rows with a spondylolisthesis degree below the bound; repeats stay, nulls go."""
    return exams(spark, folder).where(F.col("degree_spondylolisthesis") < F.lit(bound)).select(*EXAM_COLUMNS)


def exam_class_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Class labels numbered from 0 in code-point order, with their row counts."""
    counts = exams(spark, folder).where(F.col("class").isNotNull()).groupBy("class").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the per-class counts: one row per class.
    order = Window.partitionBy(F.lit(0)).orderBy("class")
    return counts.select("class", (F.row_number().over(order) - 1).cast("int").alias("class_index"), "n")


def class_frequency_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Training classes ranked by count, the basis of the majority baseline."""
    train, _ = split_exams(clean_exams(exams(spark, folder)))
    return frequency_rank(train, "class")


def exam_long_form(spark: SparkSession, folder: str) -> DataFrame:
    """Every exam row as six ``(exam_id, class, variable, value)`` rows."""
    return long_form(exams(spark, folder), ["exam_id", "class"], MEASURES)


def exam_structure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: type, rows, nulls, distinct values and string levels."""
    return structure_profile(exams(spark, folder))


def exam_summary_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Six-number summary and null count of each measurement."""
    return exact_quartile_summary(exams(spark, folder), MEASURES).select(
        "variable", "min", "q1", "median", "mean", "q3", "max", "n_null"
    )


def approx_exam_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact range and sketch-based quartiles of each measurement."""
    return approx_quartile_summary(exams(spark, folder), MEASURES)


def exam_boxplot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot figures per measurement: quartiles, whiskers, outliers and maximum."""
    return boxplot_stats(exams(spark, folder), MEASURES)


def exam_pair_density(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Class counts over a 20x20 grid for each pair of the first five measurements."""
    return pair_density(clean_exams(exams(spark, folder)), MEASURES[:5], "class", bins)


def exam_parallel_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned exams in long form with each measurement scaled to 0..1 by its range."""
    return range_scaled(clean_exams(exams(spark, folder)), ["exam_id", "class"], MEASURES)


def stratified_exam_holdout(spark: SparkSession, folder: str, p: float = 0.1, seed: int = SPLIT_SEED) -> DataFrame:
    """Exactly ceil(p n) exams of each class held out as test, chosen by a seeded hash."""
    clean = clean_exams(exams(spark, folder)).select("exam_id", "class")
    split = exact_stratified_split(clean, "class", p, seed, label="split", chosen="test", rest="train", content=["exam_id"])
    return split.select("exam_id", "class", "split")


def bootstrap_exam_resamples(spark: SparkSession, folder: str, resamples: int = 25, seed: int = BOOTSTRAP_SEED) -> DataFrame:
    """Bootstrap weights of the training exams for each resample, zeros (out of bag) included."""
    train, _ = split_exams(clean_exams(exams(spark, folder)))
    return bootstrap_weights(train.select("exam_id"), "exam_id", resamples, seed)
