"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

1. Every text gets a ProbMinHash signature of its five-word shingles, weighted by
   ``1 + ln(count)``. Each shingle sends a Poisson stream of arrivals to random registers;
   a register keeps the shingle that arrives first. A stream stops once its next arrival is later than every
   register, so most shingles are looked at once. Two signatures agree in a register with the
   probability Jaccard similarity of their texts.
2. Exact copies collapse to one text. Bands of six registers put similar texts into common buckets, and texts
   that meet in buckets, directly or through others, form a family.
3. Inside each family all texts are compared exactly, a block against a block at a time. The common shingles of two
   blocks come from sparse counts or a matrix product, so pairs never become rows: a task returns the number of links
   of each text and which texts hang together.
4. Connected texts are one class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstat.llm.components import connected_components
from quillstat.llm.frames import free_name, list_array, per_slice, text_hash
from quillstat.llm.words import key_rows, mix, shingle_sets, slices, words_of
from quillstat.session import cut_lineage

# A pair of texts with a similarity of 0.8 meets in a band with a probability of 0.998, one of 0.5 with 0.28.
REGISTERS = 128
BAND_ROWS = 6
BANDS = REGISTERS // BAND_ROWS
SHINGLE_WORDS = 5
# Texts and bytes that one block of a family holds; larger families are cut into blocks that meet in pairs.
BLOCK = 2_048
BLOCK_BYTES = 16_000_000
# Up to this size, families are compared many at a time.
SMALL_FAMILY = 32
COLUMNS_PER_STEP = 2_048

_STEP = np.uint64(0x9E3779B97F4A7C15)


def prob_min_hash(keys: np.ndarray, counts: np.ndarray, n_texts: int) -> np.ndarray:
    """Signatures (n_texts x REGISTERS) of the weighted shingle sets from ``shingle_sets``; 0 marks no shingle."""
    text, element = key_rows(keys), keys & ~np.uint64(4095)
    pace = 1 / (1 + np.log(counts))
    arrival = np.full(n_texts * REGISTERS, np.inf)
    winner = np.zeros(n_texts * REGISTERS, dtype=np.uint64)
    state, time = element, np.zeros(len(element))
    while len(element):
        state = mix(state + _STEP)
        time = time - np.log((state >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) * pace
        register = text * REGISTERS + (state & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(arrival, register, time)
        first = arrival[register] == time
        winner[register[first]] = element[first]
        alive = time < arrival.reshape(-1, REGISTERS).max(axis=1)[text]
        text, element, pace, state, time = text[alive], element[alive], pace[alive], state[alive], time[alive]
    return winner.reshape(n_texts, REGISTERS)


def _bands(batch: pa.RecordBatch) -> pa.RecordBatch:
    """(node, text) to (node, bands) for the different texts that have a word."""
    batch = batch.take(pa.array(np.unique(batch.column("node").to_numpy(), return_index=True)[1]))
    words = words_of(batch.column("text"))
    some = words.counts > 0
    keys, counts = shingle_sets(words, SHINGLE_WORDS)
    winners = prob_min_hash(keys, counts, words.n_texts)[some][:, : BANDS * BAND_ROWS]
    bands = np.zeros((len(winners), BANDS), dtype=np.uint64)
    for k in range(BAND_ROWS):
        bands = mix(bands * _STEP + winners[:, k::BAND_ROWS])
    bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
    nodes = batch.column("node").filter(pa.array(some))
    return pa.record_batch({"node": nodes, "bands": list_array(bands.view(np.int64).ravel(), np.full(len(bands), BANDS))})


def families(texts: DataFrame) -> DataFrame:
    """(node, family) for every text that shares a bucket with another one.

    ``texts`` holds (node, text). The family is the smallest node that a text reaches through common buckets.
    """
    bands = texts.mapInArrow(per_slice(_bands, "text"), "node long, bands array<long>")
    placed = cut_lineage(bands.select("node", F.explode("bands").alias("bucket")))
    shared = placed.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    met = placed.join(shared.select("bucket", "b"), "bucket").select(F.col("node").alias("a"), "b").where("a <> b")
    return connected_components(met).toDF("node", "family")


def _sets(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of all texts, and the text of each."""
    hashes, owners, done = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for batch in pa.table({"text": texts}).combine_chunks().to_batches():
        for part in slices(batch, "text"):
            keys, _ = shingle_sets(words_of(part.column("text")), SHINGLE_WORDS)
            hashes.append(keys >> np.uint64(12))
            owners.append(done + key_rows(keys))
            done += part.num_rows
    return np.concatenate(hashes), np.concatenate(owners)


def _close(common: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sets of these sizes with so many common members are similar enough."""
    return common >= similarity * (left + right - common)


def _small_links(group: np.ndarray, texts: pa.ChunkedArray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs of texts of one group; the texts of a group follow one another."""
    shingle, owner = _sets(texts)
    sizes = np.bincount(owner, minlength=len(group))
    order = np.lexsort((owner, shingle, group[owner]))
    shingle, owner = shingle[order], owner[order]
    pairs = np.zeros(len(group) * SMALL_FAMILY, np.int64)
    for apart in range(1, SMALL_FAMILY):  # texts with a common shingle lie at most so many places apart
        a, b = owner[:-apart], owner[apart:]
        same = (shingle[:-apart] == shingle[apart:]) & (group[a] == group[b])
        if not same.any():
            break
        pairs += np.bincount(a[same] * SMALL_FAMILY + b[same] - a[same], minlength=len(pairs))
    found = np.flatnonzero(pairs)
    a, b = found // SMALL_FAMILY, found // SMALL_FAMILY + found % SMALL_FAMILY
    near = _close(pairs[found], sizes[a], sizes[b], similarity)
    return a[near], b[near]


def _large_links(side: np.ndarray, texts: pa.ChunkedArray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs of texts: of two blocks if there are two sides, else of one."""
    shingle, owner = _sets(texts)
    sizes = np.bincount(owner, minlength=len(side))
    _, column, count = np.unique(shingle, return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    rows = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
    common = np.zeros((len(rows[0]), len(rows[1])), np.float32)
    starts = np.arange(0, int(column.max(initial=-1)) + 1, COLUMNS_PER_STEP)
    for start, cut in zip(starts, np.split(np.arange(len(column)), np.searchsorted(column, starts[1:])), strict=False):
        held = np.zeros((len(side), COLUMNS_PER_STEP), np.float32)
        held[owner[cut], column[cut] - start] = 1
        common += held[rows[0]] @ held[rows[1]].T
    a, b = np.nonzero(_close(common, sizes[rows[0]][:, None], sizes[rows[1]], similarity))
    a, b = rows[0][a], rows[1][b]
    new = (a < b) | (side[a] != side[b])
    return a[new], b[new]


def _summary(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Each linked text with its number of links and the first text that it hangs together with."""
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        if (root[a] == root[b]).all():
            break
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
    links = np.bincount(np.concatenate([a, b]), minlength=len(nodes))
    linked = links > 0
    return pa.record_batch({"a": nodes[linked], "b": nodes[root[linked]], "links": links[linked]})


def _compare(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows sorted by family and pair of blocks to links; a family may span batches."""

    def compared(rows: pa.Table, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
        group = np.repeat(np.arange(len(sizes)), sizes)
        nodes, side = rows.column("node").to_numpy(), rows.column("own").to_numpy()
        low, high = rows.column("low").to_numpy(), rows.column("high").to_numpy()
        small = (sizes[group] <= SMALL_FAMILY) & (low == high)
        if small.any():
            yield _summary(nodes[small], *_small_links(group[small], rows.column("text").filter(pa.array(small)), similarity))
        for start, size in zip(np.cumsum(sizes) - sizes, sizes, strict=True):
            if not small[start]:
                part = slice(start, start + size)
                if low[start] == high[start] or len(np.unique(side[part])) == 2:
                    links = _large_links(side[part], rows.column("text").slice(start, size), similarity)
                    yield _summary(nodes[part], *links)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("family", "low", "high")], axis=1)
            if last is not None and (keys == last).all():  # still the same family
                rest.append(batch)
                continue
            rows = pa.Table.from_batches([*rest, batch])
            keys = np.stack([rows.column(c).to_numpy() for c in ("family", "low", "high")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            last, rest = keys[-1], rows.slice(cuts[-1] if len(cuts) else 0).to_batches()
            if len(cuts):  # all but the last family are complete
                yield from compared(rows.slice(0, cuts[-1]), np.diff(np.r_[0, cuts]))
        if rest:
            rows = pa.Table.from_batches(rest)
            yield from compared(rows, np.array([rows.num_rows]))

    return run


def similar_texts(texts: DataFrame, similarity: float) -> DataFrame:
    """(a, b, links): text a has so many similar texts in a pair of blocks, and b is one that it hangs together with.

    ``texts`` holds (node, text). All texts of a family are compared, whatever its size.
    """
    members = cut_lineage(families(texts))
    held = cut_lineage(texts.join(members, "node").groupBy("node").agg(F.first("family").alias("family"), F.first("text").alias("text")))
    sizes = held.groupBy("family").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("bytes") / BLOCK_BYTES), F.lit(1)).cast("long")
    met = held.join(sizes.select("family", blocks.alias("blocks")), "family").select(
        "family",
        "node",
        "text",
        F.pmod(F.xxhash64("node"), "blocks").alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"),
    )
    pair = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    keys = ["family", "low", "high"]
    dealt = met.select("family", *pair, "own", "node", "text").repartition(*keys).sortWithinPartitions(*keys, "own")
    return dealt.mapInArrow(_compare(similarity), "a long, b long, links long")


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, text, node): node is a hash of the text, null if the text has no word."""
    worded = F.col(text_column).rlike(r"[^ \t-\r]")
    return docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.when(worded, text_hash(text_column)).alias("node")
    )


def _classes(texts: DataFrame, similarity: float) -> DataFrame:
    """(node, root, least, copies, links) for every different text."""
    worded = texts.where("node IS NOT NULL")
    found = cut_lineage(similar_texts(worded.select("node", "text"), similarity))
    roots = connected_components(found.where("a <> b").select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    # ids per text first, so that a text with very many copies is one row from here on
    by_text = worded.groupBy("node").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    return (
        by_text.join(roots, "node", "left")
        .join(links, "node", "left")
        .select("node", F.coalesce("root", "node").alias("root"), "least", "copies", F.coalesce("links", F.lit(0)).alias("links"))
    )


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = 0.8
) -> DataFrame:
    """One row per document: its id, class_id, n_links and copies.

    ``class_id`` is the smallest id in the document's class: texts linked directly or through
    others by a Jaccard similarity of ``similarity`` or more over five-word shingles. ``n_links``
    counts the other texts that are this similar.
    ``copies`` counts the rows with the same text.
    Texts under five words are one shingle. A null text, or one without words, is a class of its own. Rows with a
    null id get the class of their text; a class of null ids only is null. Repeated rows are copies. An empty table
    gives no rows.
    """
    texts = _texts(docs, id_column, text_column)
    placed = _classes(texts, similarity)
    least = placed.groupBy("root").agg(F.min("least").alias("class_id"))
    placed = placed.join(least, "root").select("node", "class_id", "links", "copies")
    return (
        texts.select("id", "node")
        .join(placed, "node", "left")
        .select(
            F.col("id").alias(id_column),
            F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("copies", F.lit(1)).cast("long").alias("copies"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = 0.8
) -> DataFrame:
    """One document of every class of near copies: the row with the smallest id; columns and texts unchanged.

    Of rows that repeat this id and text one stays. A null id counts as the largest. Documents
    without a word are in no class and all stay.
    """
    placed = _classes(_texts(docs, id_column, text_column), similarity)
    best = F.min(F.struct(F.col("least").isNull(), "least", "node")).alias("best")
    kept, number = free_name(docs, "kept_key"), free_name(docs, "copy_number")
    chosen = placed.groupBy("root").agg(best).select(F.xxhash64("best.least", "best.node").alias(kept))
    worded = F.coalesce(F.col(text_column).rlike(r"[^ \t-\r]"), F.lit(False))
    once = Window.partitionBy(kept).orderBy(F.col(id_column))
    held = (
        docs.where(worded)
        .withColumn(kept, F.xxhash64(F.col(id_column), text_hash(text_column)))
        .join(chosen, kept, "left_semi")
        .withColumn(number, F.row_number().over(once))
        .where(F.col(number) == 1)
        .drop(kept, number)
    )
    return held.unionByName(docs.where(~worded))
