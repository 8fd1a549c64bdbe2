"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

The search prunes by coordinates. Each task takes a slice of the rows in buckets of falling length. The score that a
row must still reach gives a least cosine with the anchor, and that gives a range for each component of the row's unit
vector. Sorted lists turn the ranges of the anchor's largest components (its focus) into candidate rows; the rows that
lie in all ranges are scored exactly. Where no range excludes much, the whole bucket is scored as one matrix product.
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

BUCKET_ROWS = 1_024
FOCUS = 3
# A range that holds more than this share of a bucket is no help: the bucket is scored as a whole.
NARROW_SHARE = 0.125
LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


class _Bucket:
    """Rows of similar length, with a sorted list for each coordinate that a search has asked for."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = lengths.max()
        self.units = vectors / np.maximum(lengths, 1e-300)[:, None]
        self._sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def between(self, coordinate: int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows in the order of a coordinate, and where each range begins and ends in it."""
        if coordinate not in self._sorted:
            order = np.argsort(self.units[:, coordinate])
            self._sorted[coordinate] = order, self.units[order, coordinate]
        order, values = self._sorted[coordinate]
        return order, np.searchsorted(values, low, "left"), np.searchsorted(values, high, "right")


def _ranges(focus: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that a component may have in a unit vector with at least this cosine to the anchor.

    ``focus`` holds the anchor's own components, and no angle between the two vectors exceeds that of ``cosine``.
    """
    own, apart = np.arccos(np.clip(focus, -1, 1)), np.arccos(np.clip(cosine, -1, 1))[:, None]
    return np.cos(np.minimum(own + apart, np.pi)) - 1e-9, np.cos(np.maximum(own - apart, 0)) + 1e-9


def _candidates(bucket: _Bucket, focus: np.ndarray, values: np.ndarray, cosine: np.ndarray) -> Iterator[np.ndarray | None]:
    """For each search, the rows that lie in the ranges of all its focus coordinates; None if that excludes little."""
    low, high = _ranges(values, cosine)
    begin, end = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
    for coordinate in np.unique(focus):
        at = focus == coordinate
        _, begin[at], end[at] = bucket.between(coordinate, low[at], high[at])
    sizes = end - begin
    least = sizes.argmin(axis=1) if sizes.size else np.empty(0, np.int64)
    for i, f in enumerate(least):
        if sizes[i, f] > NARROW_SHARE * len(bucket.ids):
            yield None
            continue
        order = bucket.between(focus[i, f], low[i, f], high[i, f])[0]
        rows = order[begin[i, f] : end[i, f]]
        inside = bucket.units[rows][:, focus[i]]
        yield rows[((inside >= low[i]) & (inside <= high[i])).all(axis=1)]


def _searcher(width: int, k: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds, in one slice of the rows, the k best of each search whose score lies between its bounds."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        searches = anchors.column("searches").combine_chunks()
        owner = np.repeat(np.arange(len(searches)), searches.value_lengths().to_numpy(zero_copy_only=False))
        wanted = searches.flatten()
        positive, positive_score, low, high = (wanted.field(n) for n in ("positive_id", "positive_score", "low", "high"))
        low, high = low.to_numpy(), high.to_numpy()
        anchor_ids, anchor_labels = column_numbers(anchors, "id"), column_numbers(anchors, "label")
        points = matrix(anchors.column("vector"), width)
        point_lengths = np.maximum(np.linalg.norm(points, axis=1), 1e-300)
        focus = np.argsort(-np.abs(points), axis=1)[:, :FOCUS]
        focus_values = np.take_along_axis(points, focus, axis=1) / point_lengths[:, None]

        ids, labels, vectors = column_numbers(rows, "id"), column_numbers(rows, "label"), matrix(rows.column("vector"), width)
        lengths = np.linalg.norm(vectors, axis=1)
        falling = np.argsort(-lengths)
        best = BestRows(len(owner), k, floor=low)
        for start in range(0, len(ids), BUCKET_ROWS):
            part = falling[start : start + BUCKET_ROWS]
            bucket = _Bucket(ids[part], labels[part], vectors[part], lengths[part])
            cosine = best.least / np.maximum(point_lengths[owner] * bucket.longest, 1e-300)
            open_searches = np.flatnonzero((cosine <= 1 + 1e-9) & (low <= high))
            # a score of 0 or less bounds no angle, as shorter rows may reach it at a wider one
            pruned = open_searches[cosine[open_searches] > 0]
            whole = [open_searches[cosine[open_searches] <= 0]]
            found = _candidates(bucket, focus[owner[pruned]], focus_values[owner[pruned]], cosine[pruned])
            single, candidates = [], []
            for search, candidate in zip(pruned, found, strict=True):
                if candidate is None:
                    whole.append([search])
                elif len(candidate):
                    single.append(np.full(len(candidate), search))
                    candidates.append(candidate)
            if single:
                search, row = np.concatenate(single), np.concatenate(candidates)
                scores = _pair_products(points[owner[search]], bucket.vectors[row])
                fits = (bucket.labels[row] == anchor_labels[owner[search]]) == same_label
                fits &= (bucket.ids[row] != anchor_ids[owner[search]]) & (scores <= high[search])
                best.add(search[fits], scores[fits], bucket.ids[row[fits]])
            whole = np.sort(np.concatenate(whole)).astype(np.int64)
            for begin in range(0, len(whole), 4096):
                search = whole[begin : begin + 4096]
                unique, at = np.unique(owner[search], return_inverse=True)
                scores = products(points[unique], bucket.vectors)
                fits = (anchor_labels[unique][:, None] == bucket.labels) == same_label
                scores[~fits | (anchor_ids[unique][:, None] == bucket.ids)] = best.lowest
                scores = scores[at]
                scores[scores > high[search][:, None]] = best.lowest
                best.add_block(search, scores, bucket.ids)
        taken = pa.array(best.query)
        return pa.table(
            [anchor_ids[owner[best.query]], positive.take(taken), positive_score.take(taken), best.id, best.score],
            ["anchor_id", "positive_id", "positive_score", "found_id", "score"],
        )

    return run


def _pair_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows in pairs."""
    bound = np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max()
    return np.einsum("ij,ij->i", *((a, b) if bound < 2**53 else (a.astype(np.int64), b.astype(np.int64)))).astype(np.int64)


def _search(anchors: DataFrame, rows: DataFrame, width: int, k: int, same_label: bool, anchor_count: int, count: int) -> DataFrame:
    """The best rows of every search, each block of anchors against each slice of the rows."""
    blocks = -(-anchor_count // BLOCK_QUERIES) or 1
    slices = -(-count // max(SLICE_ROWS, anchor_count // blocks)) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    place = F.xxhash64("id", "vector")
    asked = anchors.withColumn("block", F.pmod(place, F.lit(blocks)).cast("int")).withColumn("slice", every(slices))
    held = rows.withColumn("slice", F.pmod(place, F.lit(slices)).cast("int")).withColumn("block", every(blocks))
    found = asked.groupBy("block", "slice").cogroup(held.groupBy("block", "slice"))
    found = found.applyInArrow(_searcher(width, k, same_label), FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: float = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of vectors with components ``floor(scale * x)``; they must fit 64 bits. An anchor's
    positives are the ``positives`` other rows of its label with the highest scores. For each of them come the
    ``negatives`` best rows of another label whose score lies between the two percentages of the positive's score.
    Equal scores go to the smaller id, and where fewer rows fit, all of them come. Rows without an id, label or vector,
    or with a null or non-finite component, take no part, and a null in ``is_anchor`` means no anchor. Repeated rows
    count once. Ids should be unique; rows equal in id only are never found for one another, and anchors that share an
    id share one list. Shorter vectors are taken to end in zeros. An empty table gives no rows. Other columns are not read.
    """
    labelled = rows.where(F.col(label_column).isNotNull())
    more = {"label": F.col(label_column).cast("long"), "is_anchor": F.coalesce(is_anchor, F.lit(False))}
    whole, width, _, count = narrow(integer_vectors(labelled, id_column, vector_column, scale, **more))
    path = scratch_path(rows.sparkSession, "labelled-vectors")
    whole.write.parquet(path)
    held = rows.sparkSession.read.parquet(path).drop("is_anchor")
    anchors = rows.sparkSession.read.parquet(path).where("is_anchor").drop("is_anchor")
    anchor_count = anchors.count()

    nothing = F.lit(None).cast("long")
    everything = F.struct(
        nothing.alias("positive_id"), nothing.alias("positive_score"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high")
    )
    first = _search(anchors.withColumn("searches", F.array(everything)), held, width, positives, True, anchor_count, count)

    search = F.struct(
        F.col("found_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        F.ceil(F.col("score").cast("decimal(38,0)") * low_percent / 100).cast("long").alias("low"),
        F.floor(F.col("score").cast("decimal(38,0)") * high_percent / 100).cast("long").alias("high"),
    )
    wanted = first.select(F.col("anchor_id").alias("id"), search.alias("search")).groupBy("id").agg(F.collect_list("search").alias("searches"))
    found = _search(anchors.join(wanted, "id"), held, width, negatives, False, anchor_count, count)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
