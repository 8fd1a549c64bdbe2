"""Exact top-k search by inner product, as a Voronoi join.

Vectors get one more component that makes them all equally long, so that the highest inner product is the smallest
distance. Every vector falls to the nearest of a few pivots. From the radius of each cell and the rows nearest to its
pivot follows how far the k-th neighbour of a cell's queries can be, and from that which rows they may need. Only those
rows are sent to the tasks that hold these queries. Each task skips cells that are too far from a query, too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstat.functions.best_rows import BestRows
from quillstat.llm.vectors import BLOCK_QUERIES, SLICE_ROWS, column_numbers, integer_vectors, matrix, narrow, products
from quillstat.session import scratch_path

PIVOTS = 128
PLACED = "id long, vector {kind}, cell int, distance double, query_cell int, query_distance double"
FOUND = "query_id long, query_key long, vec_id long, score long"


def _lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with a last component that brings each to ``length``."""
    rest = np.maximum(length**2 - (vectors**2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _placer(pivots: np.ndarray, width: int, length: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the nearest pivot and its distance, once as a row and, for queries, once as a query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), width)
            asks = ~batch.column("is_query").to_numpy(zero_copy_only=False).astype(bool)
            columns = [batch.column("id"), batch.column("vector")]
            flat = np.column_stack([vectors, np.zeros(len(vectors))])
            for points, hidden in ((_lifted(vectors, length), None), (flat, asks)):
                away = _distances(points, pivots)
                cell = away.argmin(axis=1)
                columns += [pa.array(cell, pa.int32(), mask=hidden), pa.array(away[np.arange(len(cell)), cell], mask=hidden)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "cell", "distance", "query_cell", "query_distance"])

    return run


def _reach(between: np.ndarray, cell: int, radius: float, near: list, k: int) -> float:
    """No query of this cell has its k-th neighbour farther away than this.

    ``near`` holds (cell, id, distance) of the rows closest to each pivot. One row more is counted, as a query is no
    neighbour of itself.
    """
    bounds: dict[int, float] = {}
    for r in near:
        bound = radius + between[cell, r["cell"]] + r["distance"]
        bounds[r["id"]] = min(bound, bounds.get(r["id"], bound))
    return sorted(bounds.values())[k] if len(bounds) > k else float("inf")


def _parts(placed: DataFrame, pivots: np.ndarray, k: int, slack: float) -> tuple[list, list]:
    """Which queries share a task, and which rows they need.

    Returns (query_cell, split, splits, part, slices) and (cell, part, slices, low, high): a row of the cell is needed
    if its distance to the pivot lies between low and high. Reads only summaries of the cells.
    """
    rows = {r["cell"]: r["n"] for r in placed.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    asked = placed.where("query_cell is not null").groupBy("query_cell")
    queries = asked.agg(F.count("*").alias("n"), F.max("query_distance").alias("radius")).orderBy("query_cell").collect()
    closest = Window.partitionBy("cell").orderBy("distance", "id")
    near = placed.select("cell", "id", "distance", F.row_number().over(closest).alias("place")).where(F.col("place") <= k + 1)
    near = near.collect()
    between = _distances(pivots, pivots)
    members: list[list] = []
    held = BLOCK_QUERIES
    for q in sorted(queries, key=lambda q: between[0, q["query_cell"]]):
        splits = -(-q["n"] // BLOCK_QUERIES)
        if splits > 1 or held + q["n"] > BLOCK_QUERIES:
            members += [[] for _ in range(splits)]
            held = 0
        held = BLOCK_QUERIES if splits > 1 else held + q["n"]
        for split in range(splits):
            members[len(members) - splits + split].append((q, split, splits))
    asks, needs = [], []
    for part, cells in enumerate(members):
        low, high = np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf)
        for q, _, _ in cells:
            cell, radius = q["query_cell"], q["radius"]
            reach = radius + _reach(between, cell, radius, near, k) + slack
            low, high = np.minimum(low, between[cell] - reach), np.maximum(high, between[cell] + reach)
        together = sum(-(-q["n"] // splits) for q, _, splits in cells)
        slices = -(-sum(rows.values()) // max(SLICE_ROWS, together))
        asks += [(q["query_cell"], split, splits, part, slices) for q, split, splits in cells]
        needs += [(cell, part, slices, float(low[cell]), float(high[cell])) for cell in rows]
    return asks, needs


def _searcher(pivots: np.ndarray, width: int, length: float, k: int, slack: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds the k best rows of one slice for every query of one part."""

    def run(asked: pa.Table, rows: pa.Table) -> pa.Table:
        ids, cells, away = (column_numbers(rows, c) for c in ("id", "cell", "distance"))
        query_ids, query_keys = column_numbers(asked, "id"), column_numbers(asked, "key")
        vectors, queries = matrix(rows.column("vector"), width), matrix(asked.column("vector"), width)
        squares = (queries**2).sum(axis=1)
        to_pivots = _distances(np.column_stack([queries, np.zeros(len(queries))]), pivots)
        best = BestRows(len(queries), k)
        present = np.unique(cells)
        for cell in present[np.argsort(to_pivots[:, present].min(axis=0, initial=np.inf))]:
            inside = np.flatnonzero(cells == cell)
            gap = np.maximum(to_pivots[:, cell] - away[inside].max(), away[inside].min() - to_pivots[:, cell]) - slack
            # the distance of the k-th row held; not a number while fewer are held
            kth = squares + length**2 - 2 * np.where(best.least > best.lowest, best.least, -np.inf)
            open_queries = np.flatnonzero(np.maximum(gap, 0) ** 2 <= kth)
            for start in range(0, len(open_queries), 4096):
                some = open_queries[start : start + 4096]
                for begin in range(0, len(inside), 2048):
                    block = inside[begin : begin + 2048]
                    scores = products(queries[some], vectors[block])
                    scores[query_ids[some][:, None] == ids[block]] = best.lowest
                    best.add_block(some, scores, ids[block])
        return pa.table([query_ids[best.query], query_keys[best.query], best.id, best.score], ["query_id", "query_key", "vec_id", "score"])

    return run


def top_inner_products(
    rows: DataFrame, is_query: Column, k: int = 5, scale: float = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): for every query, the ``k`` other rows with the highest inner product.

    Components are taken as ``floor(scale * x)``, so that scores are exact integers (they must fit 64 bits). Equal
    scores go to the smaller id; a query with fewer than ``k`` other rows gets all of them. Rows without an id or a
    vector, or with a null or non-finite component, take no part, and a null in ``is_query`` means no query. Repeated
    rows count once. Rows equal in id only are separate queries and separate candidates, but never found for one
    another. Shorter vectors are taken to end in zeros. An empty table gives no rows. Other columns are not read.
    """
    spark = rows.sparkSession
    whole = integer_vectors(rows, id_column, vector_column, scale, is_query=F.coalesce(is_query, F.lit(False)))
    whole, width, length, _ = narrow(whole)
    sample = whole.select("vector", F.xxhash64("id", "vector").alias("key")).orderBy("key").limit(PIVOTS).collect()
    pivots = np.zeros((max(len(sample), 1), width))
    for pivot, row in zip(pivots, sample, strict=False):
        pivot[: len(row["vector"])] = row["vector"]
    pivots = _lifted(pivots, length)
    slack = 1e-6 * (1 + length)

    path = scratch_path(spark, "vectors-by-cell")
    kind = whole.schema["vector"].dataType.simpleString()
    whole.mapInArrow(_placer(pivots, width, length), PLACED.format(kind=kind)).write.parquet(path)
    placed = spark.read.parquet(path)
    asks, needs = _parts(placed, pivots, k, slack)
    asks = spark.createDataFrame(asks, "query_cell int, split long, splits long, part int, slices long")
    needs = spark.createDataFrame(needs, "cell int, part int, slices long, low double, high double")

    key = F.xxhash64("id", "vector")
    asked = placed.where("query_cell is not null").select("id", "vector", "query_cell", key.alias("key")).join(asks, "query_cell")
    asked = asked.where(F.pmod("key", "splits") == F.col("split"))
    asked = asked.select("part", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "id", "key", "vector")
    needed = spark.read.parquet(path).join(needs, "cell").where(F.col("distance").between(F.col("low"), F.col("high")))
    needed = needed.select("part", F.pmod(key, "slices").alias("slice"), "id", "cell", "distance", "vector")
    found = asked.groupBy("part", "slice").cogroup(needed.groupBy("part", "slice"))
    found = found.applyInArrow(_searcher(pivots, width, length, k, slack), FOUND)
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
