"""Turns the raw documents into tokens ready for training, in five stages.

Each stage takes the documents that the one before kept. ``run`` writes every result as Parquet to the
session's shared folder and reads it again, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm.byte_bpe import encode_decode
from quillstat.llm.decontamination import drop_contaminated
from quillstat.llm.line_quality import keep_clean_documents
from quillstat.llm.near_duplicates import drop_near_duplicates
from quillstat.llm.queries import ranks_path
from quillstat.llm.repeated_passages import remove_repeated_passages
from quillstat.session import read_table, scratch_path


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with a changed text."""
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.char_length("text").cast(kind)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality; cut failed lines from the rest."""
    return _with_length(keep_clean_documents(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every class of near copies."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred before; drop documents with nothing left."""
    cut = remove_repeated_passages(docs)
    left = cut.where((F.col(cut.columns[-1]) == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    return _with_length(left.select(*docs.columns))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, and whether decoding them gives the text back."""
    coded = encode_decode(docs, ranks_path())
    return coded.withColumn("decoded", F.col("decoded") == F.col("text").cast("binary")).withColumnRenamed(
        "decoded", "decodes_to_text"
    )


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("repeated passages", substring_dedup),
    ("benchmark decontamination", decontamination),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
