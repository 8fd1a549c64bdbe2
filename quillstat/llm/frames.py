"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.llm.words import slices


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def row_key(id_column: str, text_column: str) -> Column:
    """A 64-bit key of a document: its id and its text.

    Rows that share both are the same document twice and get the same key;
    null ids and ids of any type are fine.
    """
    return F.xxhash64(F.col(id_column), F.col(text_column))


def text_hash(text_column: str) -> Column:
    """A 64-bit hash of the text; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))


def per_slice(
    function: Callable[[pa.RecordBatch], pa.RecordBatch], text_column: str
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that applies ``function`` to pieces of bounded text size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text_column):
                yield function(piece)

    return run


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list column: the first ``counts[0]`` values are the first list, and so on."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
