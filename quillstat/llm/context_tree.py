"""Scores texts with a context-tree-weighting model of their bytes, and with a word model.

Texts are read as words in lower case, each followed by a space, and an end sign. A byte is predicted bit by
bit from up to five bytes before it in its word. Every bit has a Krichevsky-Trofimov estimate at each context
depth, and context-tree weighting mixes these depths by how well they predicted the training words. The deepest
context is the whole word: its own frequency, less a part that is left to new words.
Texts are grouped into a few kinds by their letters, which tells languages apart, and words are counted for each kind.
While a text is read, its earlier words may shift these probabilities towards its own topic.

Each block of texts keeps its own vocabulary, so the corpus is counted and scored per distinct word of a block.
Blocks send their vocabularies, cut into hash ranges, to be summed over the corpus, and get the totals back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.llm.frames import list_array
from quillstat.llm.words import LOWER, buffer_of, mix, slices, words_of
from quillstat.session import scratch_path

# Bytes of context; with the byte itself they fit into one 64-bit number.
DEPTH = 5
# Tree nodes of one depth, found by hash: this bounds the model at any corpus size.
SLOTS = 1 << 20
WORD_END, TEXT_END = 0x20, 0x0A

BLOCK_BYTES = 4_000_000
# Vocabulary entries of all blocks that meet in one hash range, about.
RANGE_WORDS = 100_000
KINDS = 6
# Texts are told apart by which letter of each pair is the more frequent; texts alike in this count as one point.
LETTER_PAIRS = ("ea", "en", "ai", "st", "ro", "td", "lu", "ck", "hz", "wy")
SHARE_UNITS = 1 << 20
# The corpus counts as much as this many words of the text itself.
CORPUS_WORDS = 1000.0


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln(gamma(x)) for positive x: Stirling's series after a shift of eight."""
    y = x + 8
    shift = np.ones_like(x)
    for k in range(8):
        shift *= x + k
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(shift)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1)


def grams_of(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For every byte of words laid end to end, each with its WORD_END: the bytes before it and itself as one number.

    The byte is in the lowest eight bits, the nearest one before it in the next eight. Zeros stand before a word.
    """
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = data.astype(np.uint64)
    for back in range(1, DEPTH + 1):
        grams[back:] |= np.where(place[back:] >= back, data[:-back], 0).astype(np.uint64) << np.uint64(8 * back)
    return grams


def nodes_of(grams: np.ndarray, level: int) -> list[np.ndarray]:
    """The tree nodes, from no context to the longest, that predict bit ``level`` of every gram's byte."""
    prefix = np.uint64(1 << level) | ((grams & np.uint64(255)) >> np.uint64(8 - level))
    context = grams >> np.uint64(8)
    return [
        (mix((context & np.uint64(256**depth - 1)) << np.uint64(8) | prefix) % np.uint64(SLOTS)).astype(np.int64) + depth * SLOTS
        for depth in range(DEPTH + 1)
    ]


def _bit(grams: np.ndarray, level: int) -> np.ndarray:
    return (grams >> np.uint64(7 - level) & np.uint64(1)).astype(np.int64)


@dataclass
class ContextTree:
    """What every node predicts, and how much of the prediction it keeps from deeper ones."""

    one: np.ndarray  # probability of a 1, or -1 for nodes never seen
    share: np.ndarray

    @classmethod
    def of(cls, node: np.ndarray, parent: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> ContextTree:
        """The tree from the counts of each seen node; ``parent`` has one byte of context less."""
        one = np.full((DEPTH + 1) * SLOTS, -1, dtype=np.float32)
        share = np.zeros(len(one), dtype=np.float32)
        one[node] = (ones + 0.5) / (zeros + ones + 1)
        deeper = np.zeros(SLOTS)
        for depth in range(DEPTH, -1, -1):
            here = np.flatnonzero(node // SLOTS == depth)
            plain = log_kt(zeros[here].astype(np.float64), ones[here].astype(np.float64))
            if depth == DEPTH:
                both, share[node[here]] = plain, 1
            else:
                both = np.logaddexp(plain, deeper[node[here] % SLOTS]) - np.log(2)
                share[node[here]] = np.exp(plain - np.log(2) - both)
            deeper = np.bincount(parent[here] % SLOTS, weights=both, minlength=SLOTS)
        return cls(one, share)

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of every gram's byte after its context.

        A context never seen in training predicts like the longest one that was.
        """
        out = np.zeros(len(grams))
        for level in range(8):
            left, mixed, last = np.ones(len(grams)), np.zeros(len(grams)), np.full(len(grams), 0.5)
            for node in nodes_of(grams, level):
                own = self.one[node]
                last = np.where(own >= 0, own, last)
                keep = left * self.share[node]
                mixed += keep * last
                left -= keep
            mixed += left * last
            out += np.log10(np.where(_bit(grams, level) == 1, mixed, 1 - mixed))
        return out


def letter_shares(texts: pa.Array) -> np.ndarray:
    """For every text, the square roots of the shares of its letters, in 64 groups; zeros without letters."""
    data, starts = buffer_of(texts)
    data = LOWER[data]
    letters = data >= ord("a")
    group = (data[letters] & 31) + 32 * (data[letters] >= 128).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))[letters]
    counts = np.bincount(64 * owner + group, minlength=64 * len(texts)).reshape(-1, 64)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _letter_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of a partition as at most 2**len(LETTER_PAIRS) points: their number and the sums of their letter shares."""
    n = np.zeros(1 << len(LETTER_PAIRS), dtype=np.int64)
    sums = np.zeros((len(n), 64), dtype=np.int64)
    for batch in batches:
        for piece in slices(batch, "text", BLOCK_BYTES):
            shares = letter_shares(piece.column("text"))
            point = np.zeros(len(shares), dtype=np.int64)
            for a, b in LETTER_PAIRS:
                point = 2 * point + (shares[:, ord(a) & 31] > shares[:, ord(b) & 31])
            n += np.bincount(point, minlength=len(n))
            np.add.at(sums, point, np.rint(shares * SHARE_UNITS).astype(np.int64))  # whole numbers add up in any order
    met = np.flatnonzero(n)
    yield pa.record_batch({"point": met, "n": n[met], "sums": list_array(sums[met].ravel(), np.full(len(met), 64))})


def text_kinds(texts: DataFrame) -> np.ndarray:
    """The centres of up to KINDS kinds of texts (text), as rows of letter shares.

    Found by k-means over points that sum up all texts, so they don't depend on the partitioning.
    """
    points = texts.select("text").mapInArrow(_letter_points, "point long, n long, sums array<long>")
    total = F.array(*(F.sum(F.col("sums")[i]) for i in range(64)))
    found = points.groupBy("point").agg(F.sum("n").alias("n"), total.alias("sums")).toPandas().sort_values("point")
    if found.empty:
        return np.zeros((1, 64))
    n = found["n"].to_numpy()
    points = np.stack(found["sums"]) / SHARE_UNITS / n[:, None]
    centres = points[[n.argmax()]]
    while len(centres) < KINDS:  # the next centre is the point that adds most to the distances from all others
        away = n * ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        centres = np.vstack([centres, points[away.argmax()]])
    for _ in range(20):
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        own = [nearest == k for k in range(KINDS)]
        centres = np.stack([np.average(points[o], axis=0, weights=n[o]) if o.any() else c for o, c in zip(own, centres, strict=True)])
    return centres


def _packed(values: np.ndarray) -> pa.Array:
    """One row that holds the values compressed, since blocks are shuffled."""
    return pa.array([zstandard.compress(values.tobytes(), 3)], pa.binary())


def _unpacked(batch: pa.RecordBatch, column: str, row: int, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(batch.column(column)[row].as_py()), dtype=kind)


def _blocks(centres: np.ndarray):
    """(id, text, training) to one row per block of texts of one kind, with its tokens and vocabulary."""

    def block(piece: pa.RecordBatch, kind: int) -> pa.RecordBatch:
        words = words_of(piece.column("text"), lower=True)
        known, index, tokens = np.unique(words.hashes(), return_index=True, return_inverse=True)
        order = np.argsort(known, kind="stable")  # sorted, whatever np.unique does
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        known, index, tokens = known[order], index[order], place[tokens]
        taught = np.repeat(piece.column("training").to_numpy(zero_copy_only=False), words.counts)
        sizes = words.ends[index] - words.starts[index] + 1
        at = np.arange(sizes.sum()) + np.repeat(words.starts[index] - (np.cumsum(sizes) - sizes), sizes)
        letters = words.data[at]
        letters[np.cumsum(sizes) - 1] = WORD_END
        one = np.array([0, len(piece)], dtype=np.int32)
        return pa.record_batch(
            {
                "kind": np.array([kind], dtype=np.int32),
                "ids": pa.ListArray.from_arrays(pa.array(one), piece.column("id")),
                "training": pa.ListArray.from_arrays(pa.array(one), piece.column("training")),
                "counts": list_array(words.counts.astype(np.int32), [len(piece)]),
                "tokens": _packed(tokens.astype(np.int32)),
                "hashes": list_array(known.view(np.int64), [len(known)]),
                "taught": list_array(np.bincount(tokens[taught], minlength=len(known)).astype(np.int32), [len(known)]),
                "sizes": _packed(sizes.astype(np.int32)),
                "letters": _packed(letters),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", BLOCK_BYTES):
                # the nearest centre, without the part of the distance that is the same for all
                kinds = np.argmin((centres**2).sum(axis=1) - 2 * letter_shares(piece.column("text")) @ centres.T, axis=1)
                for kind in np.unique(kinds):
                    yield block(pa.Table.from_batches([piece.filter(pa.array(kinds == kind))]).combine_chunks().to_batches()[0], kind)

    return run


def _earlier_uses(tokens: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often the text has used each of its tokens before."""
    order = np.lexsort((tokens, owner))
    first = np.r_[True, (np.diff(tokens[order]) != 0) | (np.diff(owner[order]) != 0)]
    starts = np.flatnonzero(first)
    uses = np.empty(len(tokens), dtype=np.int64)
    uses[order] = np.arange(len(tokens)) - np.repeat(starts, np.diff(np.r_[starts, len(tokens)]))
    return uses


def _flat(batch: pa.RecordBatch, column: str, row: int) -> np.ndarray:
    return batch.column(column)[row].values.to_numpy(zero_copy_only=False)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte followed its context in the training texts, summed over a partition."""
    grams, n = np.zeros(0, dtype=np.uint64), np.zeros(0)
    for batch in batches:
        for row in range(batch.num_rows):
            sizes = _unpacked(batch, "sizes", row)
            if len(sizes):
                more = grams_of(_unpacked(batch, "letters", row, np.uint8), sizes)
                k = np.repeat(_flat(batch, "taught", row), sizes)
                grams, spot = np.unique(np.concatenate([grams, more[k > 0]]), return_inverse=True)
                n = np.bincount(spot, weights=np.concatenate([n, k[k > 0]]), minlength=len(grams))
    yield pa.record_batch({"gram": grams.view(np.int64), "n": n.astype(np.int64)})


def _node_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, n) to how often a 0 and a 1 followed at every tree node, summed over a partition."""
    total = np.zeros((DEPTH + 1) * SLOTS * 2, dtype=np.int64)
    parent = np.zeros((DEPTH + 1) * SLOTS, dtype=np.int32)
    for batch in batches:
        grams, n = batch.column("gram").to_numpy().view(np.uint64), batch.column("n").to_numpy()
        for level in range(8):
            above, bit = np.zeros(len(grams), dtype=np.int64), _bit(grams, level)
            for node in nodes_of(grams, level):
                np.add.at(total, 2 * node + bit, n)
                parent[node] = above
                above = node
    zeros, ones = total[::2], total[1::2]
    seen = np.flatnonzero(zeros + ones)
    yield pa.record_batch({"node": seen.astype(np.int32), "parent": parent[seen], "zeros": zeros[seen], "ones": ones[seen]})


def _requests(bits: int):
    """Every block's vocabulary, cut into 2**bits ranges of the hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                hashes = _flat(batch, "hashes", row)
                if not len(hashes):
                    continue
                part = (hashes.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
                starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
                lengths = np.diff(np.r_[starts, len(part)])
                yield pa.record_batch(
                    {
                        "part": part[starts],
                        "block": np.full(len(starts), batch.column("block")[row].as_py()),
                        "kind": np.full(len(starts), batch.column("kind")[row].as_py(), dtype=np.int32),
                        "hashes": list_array(hashes, lengths),
                        "taught": list_array(_flat(batch, "taught", row), lengths),
                    }
                )

    return run


def _totals(table: pa.Table) -> pa.Table:
    """All requests of one hash range: the counts of every word asked for, in the corpus and in texts of the block's kind.

    ``seen``, on one row of each range, tells how many words were met at all, once and twice: KINDS numbers each, then
    the words met once in the whole corpus and all words.
    """
    table = table.combine_chunks()
    hashes, taught = (pa.concat_arrays(table.column(c).chunks) for c in ("hashes", "taught"))
    lengths = hashes.value_lengths().to_numpy()
    words, index = np.unique(hashes.flatten().to_numpy(), return_inverse=True)
    by_kind = KINDS * index + np.repeat(table["kind"].to_numpy(), lengths)
    own = np.bincount(by_kind, weights=taught.flatten().to_numpy(), minlength=KINDS * len(words)).astype(np.int64)
    each = own.reshape(-1, KINDS)
    total = each.sum(axis=1)
    seen = np.r_[(each > 0).sum(axis=0), (each == 1).sum(axis=0), (each == 2).sum(axis=0), (total == 1).sum(), (total > 0).sum()]
    return pa.table(
        {
            "part": table["part"],
            "block": table["block"],
            "totals": list_array(total[index], lengths),
            "own": list_array(own[by_kind], lengths),
            "seen": list_array(seen, np.r_[len(seen), np.zeros(len(lengths) - 1, dtype=np.int64)]),
        }
    )


@dataclass
class WordModel:
    """Word probabilities in texts of each kind.

    Every count gives up a part for words new to the kind. These are spelled by the context tree or, rarely,
    known from other kinds.
    """

    tokens: np.ndarray  # training tokens of each kind
    given_up: np.ndarray  # by each count
    new: np.ndarray  # probability that a token is new to the kind
    spelled: float  # share of new words that no other kind knows
    n_all: int

    @classmethod
    def of(cls, tokens: np.ndarray, seen: np.ndarray) -> WordModel:
        """From the tokens of each kind and the sums of ``seen`` in :func:`_totals`."""
        distinct, once, twice = seen[: 3 * KINDS].reshape(3, KINDS)
        given_up = (once + 1) / (once + 2 * twice + 1)
        distinct = distinct + (tokens > 0)  # the end sign
        new = np.where(tokens > 0, given_up * distinct / np.maximum(tokens, 1), 1.0)
        return cls(tokens, given_up, new, (seen[-2] + 1) / (once.sum() + 1), int(tokens.sum()))

    def log_probability(self, kind: int, by_bytes: np.ndarray, own: np.ndarray, total: np.ndarray) -> np.ndarray:
        """log10 probability of words with these counts in the kind and in all texts; ``by_bytes`` is that of their letters."""
        with np.errstate(divide="ignore"):
            elsewhere = np.log((1 - self.spelled) * total / max(self.n_all, 1))
            known = np.log(np.maximum(own - self.given_up[kind], 0) / max(self.tokens[kind], 1))
        fresh = np.logaddexp(by_bytes * np.log(10) + np.log(self.spelled), elsewhere)
        return np.logaddexp(fresh + np.log(self.new[kind]), known) / np.log(10)


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a compressed table in the shared folder; number lists take far less room there than in a checkpoint."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte, tree_score) for every row.

    Tokens are the words of the text, A-Z in lower case, and one end sign. Both models learn from the rows where
    ``training`` is true. ``base_score`` sums log10((c + 0.1) / (N + 0.1 (V + 1))) over the tokens, with c the token's count, N all and V
    the distinct training tokens; ``n_known`` counts tokens with c > 0. ``score`` is the context-tree model's
    log10 probability of the text: the mean of reading it with and without regard to its earlier words. ``bits_per_byte`` is its code length by the corpus alone, so that junk gains nothing by repeating itself.
    ``tree_score`` is the log10 probability of all bytes by the context tree alone. Null and empty texts are an end sign
    alone. Without training rows every bit has probability 1/2. Repeated rows are scored each.
    """
    spark = docs.sparkSession
    narrow = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("training")
    )
    id_type = narrow.schema["id"].dataType.simpleString()
    schema = (
        f"kind int, ids array<{id_type}>, training array<boolean>, counts array<int>, tokens binary, hashes array<bigint>, "
        "taught array<int>, sizes binary, letters binary"
    )
    cut = narrow.mapInArrow(_blocks(text_kinds(narrow.where("training").select("text"))), schema)
    blocks = _written(cut.withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    ends, tokens, asked_words = np.zeros(KINDS, dtype=np.int64), np.zeros(KINDS, dtype=np.int64), 0
    taught_words = F.aggregate("taught", F.lit(0).cast("long"), lambda a, x: a + x)
    taught_texts = F.size(F.filter("training", lambda x: x))
    for kind, n_texts, n_words, n_hashes in (
        blocks.groupBy("kind").agg(F.sum(taught_texts), F.sum(taught_words), F.sum(F.size("hashes"))).collect()
    ):
        ends[kind], tokens[kind], asked_words = n_texts, n_texts + n_words, asked_words + n_hashes
    n_ends, n_all = int(ends.sum()), int(tokens.sum())

    # grams with the same two nearest bytes meet in one task, so that nearly every node is counted by one task alone
    grams = blocks.select("sizes", "taught", "letters").mapInArrow(_gram_counts, "gram long, n long")
    counted = grams.repartition(F.shiftright("gram", 8).bitwiseAND(0xFFFF)).mapInArrow(
        _node_counts, "node int, parent int, zeros long, ones long"
    )
    # at most (DEPTH + 1) * SLOTS rows
    nodes = counted.groupBy("node").agg(F.min("parent").alias("parent"), F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
    found = nodes.toArrow()
    tree = ContextTree.of(*(found[c].to_numpy() for c in ("node", "parent", "zeros", "ones")))
    del found
    model = spark.sparkContext.broadcast(tree)
    end_by_bytes = tree.log_probability(np.array([TEXT_END], dtype=np.uint64))[0]

    # the number of hash ranges follows the words, so the work for one range stays the same at any size
    bits = max(4, (asked_words // RANGE_WORDS).bit_length())
    asked = blocks.select("block", "kind", "hashes", "taught").mapInArrow(
        _requests(bits), "part long, block long, kind int, hashes array<long>, taught array<int>"
    )
    answers = _written(
        asked.groupBy("part").applyInArrow(
            _totals, "part long, block long, totals array<long>, own array<long>, seen array<long>"
        ),
        "word-totals",
    )
    seen = np.zeros(3 * KINDS + 2, dtype=np.int64)
    for place, n in answers.select(F.posexplode("seen")).groupBy("pos").agg(F.sum("col")).collect():
        seen[place] = n
    word_model = WordModel.of(tokens, seen)
    weight = n_all + 0.1 * (int(seen[-1]) + (n_ends > 0) + 1)
    parts = F.array_sort(F.collect_list(F.struct("part", "totals", "own")))
    answered = answers.groupBy("block").agg(parts.alias("parts")).select(
        "block", *(F.flatten(f"parts.{c}").alias(c) for c in ("totals", "own"))
    )

    def adapted(by_corpus: np.ndarray, uses: np.ndarray, words_before: np.ndarray) -> np.ndarray:
        """log10 probability after words_before words of the text, of which uses were the same."""
        with np.errstate(divide="ignore"):
            both = np.logaddexp(by_corpus * np.log(10) + np.log(CORPUS_WORDS), np.log(uses))
        return (both - np.log(CORPUS_WORDS + words_before)) / np.log(10)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                counts, tokens, sizes = _flat(batch, "counts", row), _unpacked(batch, "tokens", row), _unpacked(batch, "sizes", row)
                n, ids, kind = len(counts), batch.column("ids")[row].values, batch.column("kind")[row].as_py()
                owner = np.repeat(np.arange(n), counts)
                base, known, plain, value, size, bytes_only = (np.zeros(n) for _ in range(6))
                if len(tokens):
                    totals, own = _flat(batch, "totals", row), _flat(batch, "own", row)
                    grams = grams_of(_unpacked(batch, "letters", row, np.uint8), sizes)
                    grams, spot = np.unique(grams, return_inverse=True)
                    by_word = np.add.reduceat(model.value.log_probability(grams)[spot], np.cumsum(sizes) - sizes)
                    base = np.bincount(owner, weights=np.log10((totals + 0.1) / weight)[tokens], minlength=n)
                    known = np.bincount(owner, weights=(totals > 0)[tokens], minlength=n)
                    words_before = np.arange(len(tokens)) - np.repeat(np.cumsum(counts) - counts, counts)
                    by_corpus = word_model.log_probability(kind, by_word, own, totals)[tokens]
                    by_text = adapted(by_corpus, _earlier_uses(tokens, owner), words_before)
                    plain = np.bincount(owner, weights=by_corpus, minlength=n)
                    value = np.bincount(owner, weights=by_text, minlength=n)
                    size = np.bincount(owner, weights=sizes[tokens], minlength=n)
                    bytes_only = np.bincount(owner, weights=by_word[tokens], minlength=n)
                end = word_model.log_probability(kind, end_by_bytes, ends[kind], n_ends)
                plain, value = plain + end, value + adapted(end, 0, counts)
                # both ways of reading count half; the kind is part of the message
                value = np.logaddexp(plain * np.log(10), value * np.log(10)) / np.log(10) - np.log10(2)
                value += np.log10((ends[kind] + 1) / (n_ends + KINDS))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array(counts.astype(np.int64) + 1),
                        pa.array(known.astype(np.int64) + int(n_ends > 0)),
                        pa.array(np.full(n, n_all, dtype=np.int64)),
                        pa.array(base + np.log10((n_ends + 0.1) / weight)),
                        pa.array(value),
                        pa.array(-plain * np.log2(10) / (size + 1)),
                        pa.array(bytes_only + end_by_bytes),
                    ],
                    [id_column, "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte", "tree_score"],
                )

    joined = blocks.select("block", "kind", "ids", "counts", "tokens", "sizes", "letters").join(answered, "block", "left")
    result = (
        f"`{id_column}` {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
        "bits_per_byte double, tree_score double"
    )
    return joined.drop("block").mapInArrow(score, result)
