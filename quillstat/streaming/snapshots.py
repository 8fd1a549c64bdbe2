"""Keyed result tables maintained from a stream by idempotent snapshot upserts.

Parquet has no MERGE, so a keyed result table is kept as numbered
snapshots: micro-batch ``b`` reads the latest snapshot committed before it,
replaces the rows whose key changed, writes snapshot ``b`` in overwrite mode
and appends ``b`` to a commit log.  A batch replayed after a failure
rewrites the same snapshot from the same predecessor, so restarts neither
lose nor double-count rows.  Readers take the newest committed snapshot.

This suits results whose key space is bounded (films, calendar days); the
stream's state store holds the running aggregates, and each batch rewrites
only the small keyed table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _commits(result_dir: str) -> str:
    return f"{result_dir}/_commits"


def _snapshot(result_dir: str, batch_id: int) -> str:
    return f"{result_dir}/snapshot={batch_id:012d}"


def latest_commit(spark: SparkSession, result_dir: str, before: int | None = None) -> int | None:
    """The newest committed batch id (optionally older than ``before``), or None."""
    log = spark.read.schema("batch_id bigint").parquet(_commits(result_dir))
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    row = log.agg(F.max("batch_id").alias("b")).first()
    return None if row is None else row["b"]


def create_commit_log(spark: SparkSession, result_dir: str) -> None:
    """Make sure the commit log exists (appending no rows), so the first batch finds it."""
    spark.createDataFrame([], "batch_id bigint").write.mode("append").parquet(_commits(result_dir))


def snapshot_upsert(result_dir: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function replacing changed keys in the snapshot table."""
    done: int | None = None  # the batch that this function committed last; after a restart the commit log knows it

    def apply(batch: DataFrame, batch_id: int) -> None:
        nonlocal done
        spark = batch.sparkSession
        # Read twice below: computed anew, it would load and commit the stream's state a second time.
        changed = (batch.dropDuplicates(list(keys)) if batch.columns else batch).persist()
        try:
            prev = done if done is not None and done < batch_id else latest_commit(spark, result_dir, before=batch_id)
            if prev is None:
                merged = changed
            else:
                old = spark.read.schema(changed.schema).parquet(_snapshot(result_dir, prev))
                merged = old.join(changed.select(*keys), list(keys), "left_anti").unionByName(changed)
            merged.write.mode("overwrite").parquet(_snapshot(result_dir, batch_id))
        finally:
            changed.unpersist()
        spark.range(batch_id, batch_id + 1, numPartitions=1).toDF("batch_id").write.mode("append").parquet(_commits(result_dir))
        done = batch_id

    return apply


def read_result(spark: SparkSession, result_dir: str, schema: str) -> DataFrame:
    """The newest committed snapshot, or an empty table of ``schema``."""
    b = latest_commit(spark, result_dir)
    if b is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(_snapshot(result_dir, b))
