"""The corpus operators as jobs over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm.balanced_shards import assign_shards
from quillstat.llm.byte_bpe import encode_decode
from quillstat.llm.context_tree import score_texts
from quillstat.llm.decontamination import find_benchmark_items
from quillstat.llm.licences import scan_licences
from quillstat.llm.line_quality import clean_lines
from quillstat.llm.near_duplicates import near_duplicate_classes
from quillstat.llm.nearest_vectors import top_inner_products
from quillstat.llm.repeated_passages import remove_repeated_passages
from quillstat.llm.toxicity import score_toxicity
from quillstat.llm.url_filter import judge_urls
from quillstat.session import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
ACCEPTED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def ranks_path(folder: str | None = None) -> str:
    """The rank file in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = encode_decode(docs, ranks_path(tokenizers))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that occurred before, and how many words that removed."""
    return remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether it stays after its failed lines are removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return clean_lines(docs).drop("text", "clean_text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their similarity and place."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_benchmark_items(docs, read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document: 40 contiguous shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, folder, "documents").select("doc_id", "text"), 40)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page may be crawled, by rule or by the character model."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, accept=ACCEPTED_URLS, block=BLOCKED_URLS)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences stated in every document."""
    return scan_licences(read_table(spark, folder, "documents").select("doc_id", "text"))


def _fold(folds: int) -> Column:
    """A fixed fold of the document, from its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a byte model and a word model of nine tenths of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_texts(docs, training=_fold(10) != 0)
    return scored.select("doc_id", (_fold(10) == 0).alias("held_out"), *scored.columns[1:])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read_table(spark, folder, "labels"), training=_fold(5) != 0)
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product to every fiftieth one."""
    return top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
