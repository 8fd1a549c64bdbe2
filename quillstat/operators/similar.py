"""The most similar items of every item: an exact, sparse matrix product in blocks.

Items are dealt to blocks, and a task computes all cosines between two blocks. It gets the entries of users who have
items in both, packed for many users at a time, and multiplies only what a user really has. An entry is therefore sent
at most once for each block in which its user has something. Where two blocks have very many entries, their users are
shared out among several tasks, and the partial products are added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstat.operators.splits import dense_index
from quillstat.session import broadcast_if_small, cut_lineage

MAX_BLOCK_ITEMS = 4_096
MIN_BLOCK_ITEMS = 64
# A small table is still cut into so many blocks, to keep all cores busy.
MIN_BLOCKS = 8
ENTRIES_PER_TASK = 20_000_000
# Entries of users that are packed together, about.
ENTRIES_PER_PACK = 200_000
PAIRS_PER_STEP = 1_000_000
ITEMS_PER_BATCH = 256
KEYS = ["low", "high", "shard", "pack"]
# For both blocks: how many entries each user has, and the entries in the order of the users.
SIDES = ["low_entries", "low_place", "low_value", "high_entries", "high_place", "high_value"]
PACKED = ", ".join([f"{c} int" for c in KEYS] + [f"{c} array<{'double' if c.endswith('value') else 'smallint'}>" for c in SIDES])
PRODUCTS = "item int, block int, dots array<double>, common array<int>"
DIGITS = 9


def _packer(blocks: int, shards: int) -> Callable[[pa.Table], pa.Table]:
    """Packs the entries of some users: one row for each pair of blocks in which one of them has items."""

    def pack(table: pa.Table) -> pa.Table:
        number, value = table.column("number").to_numpy(), table.column("value").to_numpy()
        users, user = np.unique(table.column("user").to_numpy(), return_inverse=True)
        order = np.lexsort((number, user, number % blocks))
        number, user, value = number[order], user[order], value[order]
        block, place = number % blocks, (number // blocks).astype(np.int16)
        entries = np.bincount(block * len(users) + user, minlength=blocks * len(users)).reshape(blocks, -1).astype(np.int16)
        cuts = np.searchsorted(block, np.arange(blocks + 1))
        pack = table.column("pack")[0].as_py()
        keys: list[tuple] = []
        sides: list[list[np.ndarray]] = []
        for low in range(blocks):
            for high in range(low, blocks):
                # within a block, a single item has no partner
                both = (entries[low] > 0) & (entries[high] > 0) if low != high else entries[low] > 1
                if both.any():
                    keys.append((low, high, pack % shards, pack))
                    row = []
                    for side in (low, high):
                        own = slice(cuts[side], cuts[side + 1])
                        kept = both[user[own]]
                        row += [entries[side][both], place[own][kept], value[own][kept]]
                    sides.append(row)
        columns = [pa.array([k[i] for k in keys], pa.int32()) for i in range(len(KEYS))]
        for i, name in enumerate(SIDES):
            columns.append(pa.array([row[i] for row in sides], pa.list_(pa.float64() if name.endswith("value") else pa.int16())))
        return pa.Table.from_arrays(columns, [*KEYS, *SIDES])

    return pack


class _PairOfBlocks:
    """Inner products and common users of all items of two blocks."""

    def __init__(self, low: int, high: int, size: int) -> None:
        self.low, self.high, self.size = low, high, size
        self.dots = np.zeros(size * size)
        self.common = np.zeros(size * size, np.int32)

    def add(
        self, entries: np.ndarray, place: np.ndarray, value: np.ndarray, other_entries: np.ndarray, other_place: np.ndarray, other_value: np.ndarray
    ) -> None:
        """Multiply each entry of the low block by all entries that its user has in the high one."""
        other_entries = other_entries.astype(np.int64)
        partners = np.repeat(other_entries, entries)
        begin = np.repeat(np.cumsum(other_entries) - other_entries, entries)
        reach = np.cumsum(partners)
        start = 0
        while start < len(partners):
            done = reach[start] - partners[start]
            stop = max(start + 1, int(np.searchsorted(reach, done + PAIRS_PER_STEP, "right")))
            count = partners[start:stop]
            own = np.repeat(np.arange(start, stop), count)
            other = np.arange(len(own)) - np.repeat(np.cumsum(count) - count - begin[start:stop], count)
            cell = place[own].astype(np.int64) * self.size + other_place[other]
            np.add.at(self.dots, cell, value[own] * other_value[other])
            np.add.at(self.common, cell, np.ones(len(cell), np.int32))
            start = stop

    def rows(self, blocks: int) -> Iterator[pa.RecordBatch]:
        """For each item with common users, its products with the items of the other block."""
        dots, common = self.dots.reshape(self.size, -1), self.common.reshape(self.size, -1)
        views = [(self.low, self.high, dots, common)]
        if self.low != self.high:
            views.append((self.high, self.low, dots.T, common.T))
        for own, other, dots, common in views:
            places = np.flatnonzero(common.any(axis=1))
            for start in range(0, len(places), ITEMS_PER_BATCH):
                some = places[start : start + ITEMS_PER_BATCH]
                offsets = pa.array(np.arange(len(some) + 1, dtype=np.int32) * self.size)
                lists = [pa.ListArray.from_arrays(offsets, pa.array(cells[some].ravel())) for cells in (dots, common)]
                numbers = [pa.array((some * blocks + own).astype(np.int32)), pa.array(np.full(len(some), other, np.int32))]
                yield pa.RecordBatch.from_arrays(numbers + lists, ["item", "block", "dots", "common"])


def _multiplier(size: int, blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads packed entries sorted by pair of blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, key = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                at = tuple(batch.column(c)[row].as_py() for c in ("low", "high", "shard"))
                if at != key:
                    if pair:
                        yield from pair.rows(blocks)
                    key, pair = at, _PairOfBlocks(*at[:2], size)
                pair.add(*(batch.column(c)[row].values.to_numpy() for c in SIDES))
        if pair:
            yield from pair.rows(blocks)

    return run


def _best(k: int, blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The k best items of each row of products; equal similarities go to the smaller number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[np.ndarray]] = [[], [], [], []]
            for item, block, dots, common in zip(*batch.columns, strict=True):
                item, similarity = item.as_py(), np.round(dots.values.to_numpy(), DIGITS)
                other = np.arange(len(similarity)) * blocks + block.as_py()
                similarity[other == item] = 0
                near = np.flatnonzero(similarity > 0)
                if len(near) > k:
                    near = near[similarity[near] >= np.partition(similarity[near], -k)[-k]]
                order = near[np.lexsort((other[near], -similarity[near]))][:k]
                found = np.full(len(order), item), other[order], similarity[order], common.values.to_numpy()[order].astype(np.int64)
                for column, cells in zip(out, found, strict=True):
                    column.append(cells)
            if out[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in out], ["item", "other", "similarity", "n_common"]
                )

    return run


def most_similar(entries: DataFrame, item: str, user: str, value: str, k: int = 10) -> DataFrame:
    """``(item, rank, other, similarity, n_common)``: the ``k`` items with the highest cosine above 0 for each item.

    ``entries`` holds one value for an item and user; both ids are 64-bit integers. The cosine runs over all users of
    either item, rounded to nine decimals; equal ones go to the smaller id. ``n_common`` counts users of both items.
    """
    entries = cut_lineage(entries.select(F.col(item).alias("item"), F.col(user).alias("user"), F.col(value).alias("value")))
    norms = entries.groupBy("item").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm")).where("norm > 0")
    items = cut_lineage(dense_index(norms, ["item"], name="number"))
    count, total = items.count(), entries.count()
    size = max(MIN_BLOCK_ITEMS, min(MAX_BLOCK_ITEMS, -(-count // MIN_BLOCKS)))
    blocks = max(1, -(-count // size))
    shards = max(1, -(-2 * total // (blocks * ENTRIES_PER_TASK)))

    packs = max(shards, -(-total // ENTRIES_PER_PACK))
    numbered = entries.join(broadcast_if_small(items), "item").select(
        "user", "number", (F.col("value") / F.col("norm")).alias("value"), F.pmod(F.xxhash64("user"), F.lit(packs)).cast("int").alias("pack")
    )
    packed = numbered.groupBy("pack").applyInArrow(_packer(blocks, shards), PACKED)
    tasks = min(blocks * (blocks + 1) // 2 * shards, 10_000)
    packed = packed.repartition(tasks, "low", "high", "shard").sortWithinPartitions(*KEYS)
    multiply, choose = _multiplier(size, blocks), _best(k, blocks)
    best_schema = "item long, other long, similarity double, n_common long"
    if shards == 1:
        best = packed.mapInArrow(lambda batches: choose(multiply(batches)), best_schema)
    else:
        def added(column: str, zero: str) -> F.Column:
            start = F.array_repeat(F.lit(0).cast(zero), size)
            return F.aggregate(F.collect_list(column), start, lambda a, b: F.zip_with(a, b, lambda x, y: x + y)).alias(column)

        products = packed.mapInArrow(multiply, PRODUCTS).groupBy("item", "block").agg(added("dots", "double"), added("common", "int"))
        best = products.mapInArrow(choose, best_schema)
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "other")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = items.select("number", "item")
    own, others = ids.toDF("item", item), ids.toDF("other", "other_id")
    named = best.join(broadcast_if_small(own), "item").join(broadcast_if_small(others), "other")
    return named.select(item, "rank", F.col("other_id").alias("other"), "similarity", "n_common")
