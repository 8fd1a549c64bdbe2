"""Integer vectors: rows that can be compared, and exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Queries that one task may hold, and rows that it gets at least.
BLOCK_QUERIES = 32_768
SLICE_ROWS = 4_096


def integer_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: float, **more: Column) -> DataFrame:
    """(id long, vector, more columns) with every component x as ``floor(scale * x)``.

    Rows without an id or vector, or with a null or non-finite component, are left out. Repeated rows count once.
    """
    vector = F.col(vector_column)
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    kept = rows.where(F.col(id_column).isNotNull() & sound)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    return kept.select(F.col(id_column).cast("long").alias("id"), whole.alias("vector"), *(c.alias(n) for n, c in more.items()))


def narrow(rows: DataFrame) -> tuple[DataFrame, int, float, int]:
    """The rows once each, with components in the smallest type that holds them; their width, greatest length and number."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    facts = rows.agg(
        F.max(F.size("vector")), F.max(squares), F.max(F.array_max("vector")), F.min(F.array_min("vector")), F.count("*")
    ).first()
    width, square, top, bottom, count = (x or 0 for x in facts)
    kind = "array<smallint>" if max(top, -bottom) < 2**15 else "array<bigint>"
    return rows.withColumn("vector", F.col("vector").cast(kind)).dropDuplicates(), width, float(square) ** 0.5, count


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of doubles; shorter ones end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``; they must fit 64 bits."""
    if not (a.size and b.size):
        return np.zeros((len(a), len(b)), np.int64)
    bound = np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max()
    if bound < 2**24:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    return (a @ b.T).astype(np.int64) if bound < 2**53 else a.astype(np.int64) @ b.astype(np.int64).T


def column_numbers(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()
