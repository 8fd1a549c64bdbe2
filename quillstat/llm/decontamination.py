"""Finds benchmark items inside documents: SimHash windows, a multi-index and an exact check.

A document is looked at through windows as long as the items. Windows that share too few
five-word shingles with the benchmark to reach the wanted similarity are passed over; this loses nothing.
The others get a 64-bit SimHash. If two fingerprints differ in at most ``RADIUS`` bits, one of their
``BLOCKS`` parts differs in at most ``RADIUS // BLOCKS`` bits, so looking up every part among the items' parts
and their near neighbours finds every item within the radius. The weighted shingles of these are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from quillstat.llm.words import Words, run_hashes, slices, words_of

SHINGLE_WORDS = 5
# Fingerprints of texts with a similarity of 0.8 differ in 10 of 64 bits on average, in over 20 almost never.
RADIUS = 20
BLOCKS = 7
# Items held by every task at once (about 2 kB each); a larger benchmark goes through in rounds.
ITEMS_AT_ONCE = 20_000

_SHIFTS = np.linspace(0, 64, BLOCKS + 1).astype(np.int64)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes, the first word of each, and how many each text has.

    A text under five words has one shingle of all its words.
    """
    counts = words.counts
    size = np.minimum(counts, SHINGLE_WORDS)
    n = np.where(counts > 0, counts - size + 1, 0)
    first = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(words.first[:-1], n)
    return run_hashes(words.hashes(), first, first + np.repeat(size, n)), first, n


def _bits(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of the 64 bits of every hash."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def _pack(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


@dataclass
class ItemIndex:
    """Benchmark items, ready to be looked up."""

    ids: list[int | None]
    sizes: np.ndarray  # words of each item
    shingles: list[tuple[np.ndarray, np.ndarray]]  # distinct shingles and their counts
    prints: np.ndarray
    known: np.ndarray  # all shingles of all items, sorted
    parts: list[tuple[np.ndarray, np.ndarray]]  # for each block: where the items of each value start, and the items

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str]) -> ItemIndex:
        words = words_of(pa.array(texts, pa.string()), lower=True)
        hashes, _, n = _shingles(words)
        cuts = np.r_[0, np.cumsum(n)]
        sums = np.add.reduceat(_bits(hashes), cuts[:-1], axis=0)
        prints = _pack(sums)
        parts = []
        for low, high in zip(_SHIFTS[:-1], _SHIFTS[1:], strict=True):
            width = int(high - low)
            value = (prints >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1)
            near = [sum(1 << b for b in flip) for k in range(RADIUS // BLOCKS + 1) for flip in combinations(range(width), k)]
            reach = (value[:, None] ^ np.array(near)).ravel()
            order = np.argsort(reach, kind="stable")
            starts = np.searchsorted(reach[order], np.arange((1 << width) + 1))
            parts.append((starts, (order // len(near)).astype(np.int32)))
        sets = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return cls(ids, words.counts, sets, prints, np.unique(hashes), parts)

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) for all items whose fingerprint differs in at most RADIUS bits."""
        found = []
        for low, high, (starts, items) in zip(_SHIFTS[:-1], _SHIFTS[1:], self.parts, strict=True):
            value = (prints >> np.uint64(low)).astype(np.int64) & ((1 << int(high - low)) - 1)
            n = starts[value + 1] - starts[value]
            window = np.repeat(np.arange(len(prints)), n)
            item = items[np.arange(n.sum()) + np.repeat(starts[value] - (np.cumsum(n) - n), n)]
            near = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            found.append(window[near] * len(self.ids) + item[near])
        both = np.unique(np.concatenate(found))
        return both // len(self.ids), both % len(self.ids)


def _similarity(left: np.ndarray, right: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of shingle counts."""
    values, counts = np.unique(left, return_counts=True)
    common, a, b = np.intersect1d(values, right[0], assume_unique=True, return_indices=True)
    shared = np.minimum(counts[a], right[1][b]).sum() if len(common) else 0
    return float(shared / (counts.sum() + right[1].sum() - shared))


def matches(texts: pa.Array, index: ItemIndex, similarity: float) -> list[tuple[int, int, float, int, int]]:
    """(text, item id, similarity, first word, words) of the best window of every item found in a text."""
    words = words_of(texts, lower=True)
    hashes, first, n = _shingles(words)
    cuts = np.r_[0, np.cumsum(n)]
    spot = np.minimum(np.searchsorted(index.known, hashes), len(index.known) - 1)
    hits = np.r_[0, np.cumsum(index.known[spot] == hashes)]
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    # An item must share so many of a window's shingles, whether it has as many itself or more.
    least_share = 2 * similarity / (1 + similarity)
    for text in np.flatnonzero(np.diff(hits[cuts]) > 0):
        a, b = cuts[text], cuts[text + 1]
        total = int(words.counts[text])
        own, found = hashes[a:b], hits[a : b + 1] - hits[a]
        sums = None
        longer = index.sizes[index.sizes > total]
        for size in np.unique(np.r_[index.sizes[index.sizes <= total], longer[:1] * 0 + total]):
            span = max(int(size) - SHINGLE_WORDS + 1, 1)  # shingles of a window
            if size < SHINGLE_WORDS and size != total:
                continue
            starts = np.flatnonzero(found[span:] - found[:-span] >= least_share * span - 1e-9)
            if not len(starts):
                continue
            if sums is None:
                sums = np.zeros((len(own) + 1, 64), dtype=np.int32)
                np.cumsum(_bits(own), axis=0, out=sums[1:])
            window, item = index.within_radius(_pack(sums[starts + span] - sums[starts]))
            # an item longer than the text may have lost its end: the whole text is its window
            fits = (index.sizes[item] == size) | ((size == total) & (index.sizes[item] > total))
            for w, i in zip(starts[window[fits]].tolist(), item[fits].tolist(), strict=True):
                value = _similarity(own[w : w + span], index.shingles[i])
                if value >= similarity and value > best.get((int(text), i), (0.0,))[0]:
                    best[int(text), i] = (value, w, int(size))
    return [(text, index.ids[i], *rest) for (text, i), rest in sorted(best.items())]


def item_indexes(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[ItemIndex]:
    """The benchmark's items in groups of bounded size; items without a word are left out."""
    rows = benchmark.where(F.col(text_column).rlike(r"[^ \t-\r]")).select(id_column, text_column).toLocalIterator()
    while group := list(islice(rows, ITEMS_AT_ONCE)):
        yield ItemIndex.of([r[0] for r in group], [r[1] for r in group])


FOUND = StructType(
    [
        StructField("item_id", LongType()),
        StructField("similarity", DoubleType()),
        StructField("first_word", LongType()),
        StructField("window_words", LongType()),
    ]
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    similarity: float = 0.8,
) -> DataFrame:
    """One row for every benchmark item in a document: its best window.

    Columns: the document's id, ``item_id``, ``similarity`` (weighted Jaccard of five-word shingles, letter
    case of A-Z ignored), ``first_word`` and ``window_words``. Items under five words only match a
    document of the same words. Null and empty texts match nothing; an item with a null id shows as null. An item
    that is longer than a document is compared with the whole document, so that one cut at its end is found. Rows and items
    that repeat are reported each. An empty benchmark gives no rows.
    """
    narrow = docs.select(F.col(id_column), F.col(text_column).alias("text"))
    schema = StructType([narrow.schema[0], *FOUND.fields])
    out = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(benchmark, item_column, item_text_column):
        held = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in slices(batch, "text"):
                    found = matches(piece.column("text"), held.value, similarity)
                    rows = pa.array([f[0] for f in found], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [
                            piece.column(0).take(rows),
                            *(pa.array([f[k] for f in found], pa.float64() if k == 2 else pa.int64()) for k in range(1, 5)),
                        ],
                        schema.names,
                    )

        out = out.union(narrow.mapInArrow(run, schema))
    return out


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    similarity: float = 0.8,
) -> DataFrame:
    """The documents that hold no benchmark item; columns and texts unchanged.

    Null and empty texts stay. An empty benchmark keeps everything.
    """
    for index in item_indexes(benchmark, item_column, item_text_column):
        held = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in slices(batch, text_column):
                    clean = np.ones(piece.num_rows, dtype=bool)
                    clean[[f[0] for f in matches(piece.column(text_column), held.value, similarity)]] = False
                    yield piece.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
