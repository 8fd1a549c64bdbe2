"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.frames import row_key
from quillstat.session import cut_lineage

# Bytes that every row takes besides its text.
ROW_BYTES = 16


def assign_shards(docs: DataFrame, n_shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(key, id, size, text_crc32, shard, slot) for every row, in the order of the ids.

    ``size`` is the text's UTF-8 length plus 16. The rows are laid end to end in the order of their ids; a row goes to the
    shard whose equal share of all bytes holds the row's middle, so a shard misses its target by one row at
    each end at most. ``slot`` counts from 0 within a shard. ``key`` is a hash of id and text. Only
    sizes are sorted, texts are not moved. Null texts are empty, null ids come first, repeated rows follow each
    other. If one row is larger than a shard's share, shards may stay empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = docs.select(
        row_key(id_column, text_column).alias("key"),
        F.col(id_column).alias("id"),
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )
    # the order is written once, since both the totals and the running sums rely on it
    laid = cut_lineage(sized.repartitionByRange("id", "row").sortWithinPartitions("id", "row").drop("row"))
    laid = laid.withColumn("part", F.spark_partition_id())
    totals = laid.groupBy("part").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("part").collect()
    size_before = dict(zip([t["part"] for t in totals], np.cumsum([0, *(t["size"] for t in totals)]).tolist(), strict=False))
    rows_before = dict(zip([t["part"] for t in totals], np.cumsum([0, *(t["n"] for t in totals)]).tolist(), strict=False))
    total = sum(t["size"] for t in totals)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun, sum_, row = False, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if not begun:
                part = batch.column("part")[0].as_py()
                begun, sum_, row = True, size_before[part], rows_before[part]
            sizes = batch.column("size").to_numpy()
            ends = sum_ + np.cumsum(sizes)
            # twice the row's middle, as a share of twice the total, in exact integers
            shard = (2 * ends - sizes) // 2 // max(-(-total // n_shards), 1)
            index = row + np.arange(len(sizes))
            sum_, row = int(ends[-1]), row + len(sizes)
            columns = [batch.column(c) for c in ("key", "id", "size", "text_crc32")]
            shard = pa.array(np.minimum(shard, n_shards - 1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*columns, shard, pa.array(index)], ["key", "id", "size", "text_crc32", "shard", "row"])

    schema = laid.drop("part").withColumn("shard", F.lit(0)).withColumn("row", F.lit(0).cast("long")).schema
    placed = laid.mapInArrow(place, schema)
    starts = placed.groupBy("shard").agg(F.min("row").alias("start"))  # one row a shard
    return placed.join(F.broadcast(starts), "shard").select(
        "key", "id", "size", "text_crc32", "shard", (F.col("row") - F.col("start")).alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write the documents as Parquet, one folder ``shard=N`` for each shard of :func:`assign_shards`.

    Repeated rows all go to the shard of the first.
    """
    places = assign_shards(docs, n_shards, id_column, text_column).groupBy("key").agg(F.min("shard").alias("shard"))
    both = docs.join(places, row_key(id_column, text_column) == places["key"]).drop("key")
    both.write.partitionBy("shard").parquet(path)
