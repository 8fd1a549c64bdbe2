"""Ingest jobs: raw rating, catalog and exam text to typed tables plus quarantines.

Each job reads a table of raw lines, parses it with an explicit schema,
writes the typed table and the quarantine under ``out_dir`` (by default a
fresh folder under the session's checkpoint directory) and returns the typed
table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillstat.session import read_table, scratch_path
from quillstat.sources.text_ingest import ingest, parse_catalog_lines, parse_exam_csv_lines, parse_rating_lines


def ratings_text_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """``::``-delimited rating lines to typed ratings; bad lines quarantined with a reason."""
    lines = read_table(spark, folder, "rating_lines")
    return ingest(spark, parse_rating_lines(lines), out_dir or scratch_path(spark, "ratings-ingest"))


def catalog_text_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Catalog lines to ``(movie_id, title, genres)``; lines without a numeric id also quarantined."""
    lines = read_table(spark, folder, "film_lines")
    return ingest(spark, parse_catalog_lines(lines), out_dir or scratch_path(spark, "catalog-ingest"))


def exam_csv_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Exam CSV lines to six typed measurements and a class; short lines also quarantined."""
    lines = read_table(spark, folder, "exam_lines")
    return ingest(spark, parse_exam_csv_lines(lines), out_dir or scratch_path(spark, "exam-ingest"))
