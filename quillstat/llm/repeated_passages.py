"""Removal of passages that repeat within and across documents, by sliding spans.

Texts are cut into pieces: at punctuation, and where that is rare, at words chosen by their hashes. From every piece a
span runs over as many consecutive pieces as it needs to hold ``SPAN_WORDS`` words. Equal spans are found by a global sort of their hashes, and
all pieces covered by a span that occurred before are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstat.llm.frames import free_name, per_slice, row_key
from quillstat.llm.words import Words, mix, run_hashes, slices, words_of

# A span this long does not repeat by chance, and a passage of 50 words holds several.
SPAN_WORDS = 20
# Commas count, so that a passage pasted into the middle of a sentence loses little at its edges.
PIECE_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?;:,", dtype=np.uint8))
# Away from such ends (CLEAR words on both sides), a piece ends at the word with the smallest hash of any CHOICE
# consecutive words. Only words close by decide, so a passage of 50 words holds a whole span wherever it is pasted:
# the first end inside comes after at most CHOICE - 1 + CHOICE + CLEAR words, the last within CHOICE of the span's size.
CHOICE = 7
CLEAR = 4


def _chosen_words(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which words have the smallest hash of some ``CHOICE`` consecutive words; nothing beyond a text's edge counts."""
    n = len(hashes)
    reach = np.zeros(n, dtype=np.int8)
    for left in (True, False):
        open_ = np.ones(n, dtype=bool)
        for k in range(1, min(CHOICE, n)):
            near, far = (slice(k, n), slice(0, n - k)) if left else (slice(0, n - k), slice(k, n))
            open_[near] &= (hashes[far] >= hashes[near]) | (owner[far] != owner[near])
            reach += open_
        reach += max(CHOICE - n, 0)
    return reach >= CHOICE - 1


def text_pieces(words: Words) -> np.ndarray:
    """Index of the first word of every piece, and the number of words as a last entry.

    A piece ends after a word with one of ``.!?;:,`` among its last four bytes, at a line
    break, at the end of a text and, far from all these, after words chosen by their hashes.
    """
    n = len(words.starts)
    if not n:
        return np.zeros(1, dtype=np.int64)
    ends = np.zeros(n, dtype=bool)
    for k in range(1, 5):
        at = words.ends - k
        ends |= (at >= words.starts) & PIECE_ENDS[words.data[np.maximum(at, 0)]]
    lines = np.cumsum(words.data == 0x0A)
    ends[:-1] |= lines[words.starts[1:]] > lines[words.ends[:-1] - 1]
    ends[words.first[1:][words.counts > 0] - 1] = True
    marks = np.r_[0, np.cumsum(ends)]
    at = np.arange(n)
    clear = marks[np.minimum(at + CLEAR + 1, n)] == marks[np.maximum(at - CLEAR, 0)]
    clear &= at - words.first[words.owner] >= CLEAR
    ends |= clear & _chosen_words(words.hashes(), words.owner)
    return np.r_[0, np.flatnonzero(ends[:-1]) + 1, n]


def span_ends(words: Words, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the span that starts at each piece, the piece after its last, and after that of its text.

    The first is 0 where the rest of the text is too short for a span.
    """
    if len(pieces) < 2:
        return np.zeros((2, 0), dtype=np.int64)
    stop = np.searchsorted(pieces, pieces[:-1] + SPAN_WORDS)
    owner = np.searchsorted(words.first, pieces[:-1], side="right") - 1
    text_stop = np.searchsorted(pieces, words.first[owner + 1])
    return np.where(stop <= text_stop, stop, 0), text_stop


def _spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """(key, text) to spans (span, key, word, known).

    The last span of a text also comes in a version that runs to the end of the text, so that a whole copy leaves no
    tail; its ``word`` is negative (-1 for word 0, -2 for word 1 and so on).

    Of equal spans in one batch only the first is compared with the rest of the corpus. The others are known to
    repeat; they get a span hash of their own, so that a very frequent passage is one row for each batch.
    """
    words = words_of(batch.column("text"))
    pieces = text_pieces(words)
    stops, text_stops = span_ends(words, pieces)
    some = np.flatnonzero(stops)
    last = some[np.r_[text_stops[some][1:] != text_stops[some][:-1], True]] if len(some) else some
    last = last[stops[last] < text_stops[last]]
    starts = pieces[np.r_[some, last]]
    spans = run_hashes(words.hashes(), starts, pieces[np.r_[stops[some], text_stops[last]]])
    owner = np.searchsorted(words.first, starts, side="right") - 1
    keys = batch.column("key").to_numpy()[owner]
    word = (starts - words.first[owner]).astype(np.int32)
    word[len(some) :] = ~word[len(some) :]
    order = np.lexsort((word, keys, spans))
    spans, keys, word = spans[order], keys[order], word[order]
    # a repeated row is the same document, not a copy
    fresh = np.ones(len(spans), dtype=bool)
    fresh[1:] = (spans[1:] != spans[:-1]) | (keys[1:] != keys[:-1]) | (word[1:] != word[:-1])
    spans, keys, word = spans[fresh], keys[fresh], word[fresh]
    known = np.r_[False, spans[1:] == spans[:-1]] if len(spans) else np.zeros(0, dtype=bool)
    own = mix(keys.view(np.uint64) + word.astype(np.uint64))
    return pa.record_batch(
        {"span": np.where(known, own, spans).view(np.int64), "key": keys, "word": word, "known": known}
    )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(key, words): where spans start in a document (key, text) that occurred before, as word numbers of ``_spans``.

    "Before" follows the order of the keys, so the result does not depend on partitioning. Rows with the same key are one
    document: their equal spans rank alike, so none comes before the other.
    """
    spans = docs.mapInArrow(per_slice(_spans, "text"), "span long, key long, word int, known boolean")
    earlier = F.rank().over(Window.partitionBy("span").orderBy("key", "word"))
    again = spans.withColumn("earlier", earlier).where("earlier > 1 OR known")
    return again.groupBy("key").agg(F.collect_set("word").alias("words"))


def _cut(texts: pa.Array, found: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts without the pieces covered by the spans that start at the given words; words removed from each."""
    words = words_of(texts)
    pieces = text_pieces(words)
    stops, text_stops = span_ends(words, pieces)
    found = found.cast(pa.list_(pa.int64()))
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(found).fill_null(0).to_numpy())
    word = found.flatten().to_numpy()
    first_word = words.first[owner] + np.where(word < 0, ~word, word)
    starts = np.searchsorted(pieces, first_word)
    if (pieces[starts] != first_word).any():
        raise ValueError("a text is cut into other pieces than when its spans were found")
    cover = np.zeros(len(pieces) + 1, dtype=np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, np.where(word < 0, text_stops[starts], stops[starts]), -1)
    gone = np.cumsum(cover)[: len(pieces) - 1] > 0
    removed = np.bincount(
        np.searchsorted(words.first, pieces[:-1], side="right") - 1, weights=np.diff(pieces) * gone, minlength=len(texts)
    ).astype(np.int64)
    # a removed piece goes with the white space behind it
    keep = np.zeros(len(words.data) + 1, dtype=np.int32)
    first = words.starts[pieces[:-1][gone]]
    owner = np.searchsorted(words.text_starts, first, side="right") - 1
    after = np.r_[words.starts, len(words.data)][pieces[1:][gone]]
    after = np.minimum(after, words.text_starts[owner + 1] - 1)
    np.add.at(keep, first, 1)
    np.add.at(keep, after, -1)
    kept = np.cumsum(keep[:-1]) == 0
    kept[words.text_starts[1:] - 1] = False
    offsets = np.r_[0, np.cumsum(kept)][words.text_starts].astype(np.int32)
    out = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(words.data[kept]))
    return out, removed


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with repeated passages cut out, and ``removed_words`` (long) as a new last column.

    Every passage stays where it occurs first, in an order of the documents that depends only on their ids and
    texts. Documents without a repeated passage keep their text byte for byte; the others lose whole
    pieces with the white space after them. A whole copy of
    ``SPAN_WORDS`` words or more ends up empty. Null and empty texts stay as they are. Rows equal in
    id and text count as one document and both keep it. If ``removed_words`` is taken, it gets underscores in front.
    """
    key, found, count = (free_name(docs, c) for c in ("span_key", "span_words", "removed_words"))
    keyed = docs.withColumn(key, row_key(id_column, text_column))
    once = keyed.select(F.col(key).alias("key"), F.col(text_column).alias("text"))
    spans = repeated_spans(once).select(F.col("key").alias(key), F.col("words").alias(found))
    joined, names = keyed.join(spans, key, "left").drop(key), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text_column):
                texts, spans_of = piece.column(text_column), piece.column(found)
                hit = spans_of.is_valid()
                removed = np.zeros(piece.num_rows, dtype=np.int64)
                if hit.true_count:
                    cut, gone = _cut(texts.filter(hit), spans_of.filter(hit))
                    texts = pc.replace_with_mask(texts, hit, cut.cast(texts.type))
                    removed[hit.to_numpy(zero_copy_only=False)] = gone
                columns = [texts if c == text_column else piece.column(c) for c in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], [*names, count])

    return joined.mapInArrow(run, docs.withColumn(count, F.lit(0).cast("long")).schema)
