"""Line-first cleaning of documents, and counts that describe their quality.

Every line is judged by itself. Lines that fail are removed, and a document that loses too
many of its words with them is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from quillstat.llm.frames import free_name, per_slice
from quillstat.llm.words import IS_SPACE, Words, run_hashes, window_hashes, words_of

# Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "we use cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "click here",
    "read more",
    "sign up for our newsletter",
    "subscribe to our",
    "share on facebook",
    "follow us on",
)
# A line that is nothing but a link name. A row of links is known by its separators.
NAVIGATION = r"(?i)^\s*(home|menu|next|previous|back to top|skip to content|log in|login|sign in|search)\s*$"

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_ASCII = np.arange(128)
PUNCTUATION = np.r_[(_ASCII > 32) & (_ASCII < 127) & ~np.array([chr(i).isalnum() for i in _ASCII]), np.zeros(128, bool)]
STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
WINDOW = 5


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules."""

    max_punctuation: float = 0.2  # share of punctuation among the characters of a line
    max_furniture: float = 0.25  # share of a line that phrases of page furniture may make up
    max_bars: float = 0.1  # vertical bars for each word of a line that has two or more
    max_echo: float = 0.5  # share of words in a line of ten or more that equal the word before
    max_lost: float = 0.3  # share of words that a document may lose with its failed lines
    min_words: int = 10
    max_repeat_percent: int = 20


def _repeat_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """For every text, the words inside five-word windows that occur twice or more in it."""
    n, owner = len(hashes), words.owner
    windows = window_hashes(hashes, WINDOW)
    inside = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    key = run_hashes(np.stack([windows[inside], owner[inside].astype(np.uint64)], 1).ravel(), inside * 0 + 2 * np.arange(len(inside)), 2 * np.arange(len(inside)) + 2)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = inside[order[np.r_[same, False] | np.r_[False, same]]] if len(order) else inside
    cover = np.zeros(n + 1, dtype=np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + WINDOW, -1)
    return np.bincount(owner, weights=np.cumsum(cover)[:n] > 0, minlength=words.n_texts).astype(np.int64)


def measure(texts: pa.Array, rules: LineRules) -> dict[str, pa.Array]:
    """The counts of :func:`clean_lines` for every text."""
    words = words_of(texts)
    data, n = words.data, words.n_texts
    hashes = words.hashes()
    stops = np.flatnonzero(data == 0x0A)
    starts = np.r_[0, stops[:-1] + 1]
    line_text = np.searchsorted(words.text_starts, starts, side="right") - 1
    first = np.searchsorted(words.starts, np.r_[starts, len(data)])
    line_words = np.diff(first)

    def per_line(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][np.r_[starts, len(data)]])

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_text, weights=values, minlength=n).astype(np.int64)

    characters = per_line(STARTS_CHARACTER[data] & ~IS_SPACE[data])
    worded = line_words > 0
    # equal lines of one text: the same hash of (text, line)
    keys = np.stack([run_hashes(data, starts, stops), line_text.astype(np.uint64)], 1).ravel()
    line_keys = run_hashes(keys, 2 * np.arange(len(starts)), 2 * np.arange(len(starts)) + 2)
    known = np.ones(len(starts), dtype=bool)
    known[np.unique(line_keys, return_index=True)[1]] = False
    again = known & worded

    echo = np.zeros(len(hashes) + 1, dtype=np.int64)
    echo[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) else 0
    echoes = echo[first[1:]] - echo[np.minimum(first[:-1] + 1, first[1:])]
    lines = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.r_[starts, len(data)].astype(np.int64)), pa.py_buffer(data)
    )
    phrases = "(?i)" + "|".join(BOILERPLATE)
    furniture = pc.match_substring_regex(lines, phrases).to_numpy(zero_copy_only=False).copy()
    told = np.flatnonzero(furniture)
    rest = pc.binary_length(pc.replace_substring_regex(lines.take(pa.array(told)), phrases, "")).to_numpy(zero_copy_only=False)
    length = (stops - starts)[told]
    furniture[told] = length - rest > rules.max_furniture * length
    furniture |= pc.match_substring_regex(lines, NAVIGATION).to_numpy(zero_copy_only=False)
    bars = per_line(data == ord("|"))
    furniture |= (bars >= 2) & (bars > rules.max_bars * line_words)
    failed = worded & (
        furniture
        | again
        | (per_line(PUNCTUATION[data]) > rules.max_punctuation * characters)
        | ((line_words >= 10) & (echoes > rules.max_echo * line_words))
    )

    n_words, repeats = words.counts, _repeat_words(words, hashes)
    lost = per_text(line_words * failed)
    base_failed = (n_words < rules.min_words) | (100 * repeats > rules.max_repeat_percent * n_words)
    keep = np.repeat(~failed, np.diff(np.r_[starts, len(data)]))
    # the last kept line of a text has no line feed behind it unless the text had one
    keep[words.text_starts[1:] - 1] = False
    offsets = np.r_[0, np.cumsum(keep)][words.text_starts].astype(np.int32)
    clean = pa.StringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(data[keep]))
    return {
        "n_words": pa.array(n_words),
        "word_chars": pa.array(per_text(characters)),
        "n_symbols": pa.array(per_text(per_line(SYMBOLS[data]))),
        "n_dup_lines": pa.array(per_text(again)),
        "n_repeat_words": pa.array(repeats),
        "base_failed": pa.array(base_failed),
        "lost_share": pa.array(lost / np.maximum(n_words, 1)),
        "kept": pa.array(~base_failed & (lost <= rules.max_lost * n_words)),
        "clean_text": clean,
    }


MEASURES = StructType(
    [StructField(c, LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [StructField("base_failed", BooleanType()), StructField("lost_share", DoubleType())]
    + [StructField("kept", BooleanType()), StructField("clean_text", StringType())]
)


def clean_lines(docs: DataFrame, text_column: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Add the quality measures and the cleaned text of every document.

    A line fails if it is mostly punctuation, repeats one word, repeats an earlier line, or looks
    like navigation or page furniture. New columns (underscores go in front of a name already taken):

    * ``n_words``; ``word_chars``: characters in words; ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words inside five-word windows that the text holds twice or more
    * ``base_failed``: under ``min_words`` words, or over ``max_repeat_percent`` percent repeated words
    * ``lost_share``: share of words in failed lines; ``clean_text``: the text without those lines
    * ``kept``: neither ``base_failed`` nor losing more than ``max_lost``

    A null or empty text has no words, so it is not kept; its clean text is empty.
    """
    names = [free_name(docs, c) for c in MEASURES.names]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = measure(batch.column(text_column), rules)
        return pa.RecordBatch.from_arrays([*batch.columns, *found.values()], [*batch.schema.names, *names])

    schema = StructType([*docs.schema.fields, *(StructField(n, f.dataType) for n, f in zip(names, MEASURES, strict=True))])
    return docs.mapInArrow(per_slice(run, text_column), schema)


def keep_clean_documents(docs: DataFrame, text_column: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Only the kept documents, with failed lines cut from their text; the columns of ``docs``."""
    measured = clean_lines(docs, text_column, rules)
    kept, clean = (measured.columns[len(docs.columns) + MEASURES.names.index(c)] for c in ("kept", "clean_text"))
    return measured.where(F.col(kept)).select(
        *(F.col(clean).alias(c) if c == text_column else F.col(c) for c in docs.columns)
    )
