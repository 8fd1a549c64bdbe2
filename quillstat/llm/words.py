"""Words of many texts at once, as numpy arrays over one Arrow batch.

A word is a run of bytes without ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  All texts of a batch are laid out in
one byte buffer, so that finding words and hashing them costs a few numpy
passes per batch instead of Python work per word.  Callers cut large Arrow
batches with :func:`slices`, which bounds the memory of those passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text and rows handled at once; the working arrays take about 40 times as much.
SLICE_BYTES = 2_000_000
SLICE_ROWS = 4096

_RANDOM = np.random.default_rng(20_240_607)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(max(n, 1), dtype=np.uint64)
    done, factor = 1, base
    while done < n:
        step = min(done, n - done)
        out[done : done + step] = out[:step] * np.uint64(factor)
        done += step
        factor = factor * factor % 2**64
    return out


class _PowerTable:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up[:n], self.down[:n]


_POWERS = _PowerTable()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (a bijection, so unequal values stay unequal)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run ``data[start:end]`` of bytes, or of 64-bit hashes.

    Equal runs give equal hashes wherever they lie: the prefix sums of
    ``code * base**position`` are differenced and shifted back to position 0.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    codes = _BYTE_CODES[data] if data.dtype == np.uint8 else data
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive hashes, in order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)


@dataclass
class Words:
    """The words of ``n_texts`` texts.

    ``data`` holds the bytes of all texts, each followed by one line feed;
    ``text_starts`` has one more entry than there are texts.  Word ``w`` is
    ``data[starts[w]:ends[w]]`` and belongs to text ``owner[w]``;
    ``first[t]:first[t + 1]`` are the words of text ``t``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.text_starts) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), self.counts)

    def hashes(self) -> np.ndarray:
        return run_hashes(self.data, self.starts, self.ends)


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a line feed, and where each text starts.

    A null text counts as empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    source = texts.buffers()[2]
    raw = np.frombuffer(source, dtype=np.uint8)[offsets[0] : offsets[-1]] if source is not None else np.zeros(0, np.uint8)
    sizes = np.diff(offsets)
    data = np.full(len(raw) + n, 0x0A, dtype=np.uint8)
    starts = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(sizes + 1, out=starts[1:])
    keep = np.ones(len(data), dtype=bool)
    keep[starts[1:] - 1] = False
    data[keep] = raw
    return data, starts


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` turns A-Z into a-z first."""
    data, text_starts = buffer_of(texts)
    if lower:
        data = LOWER[data]
    solid = np.zeros(len(data) + 1, dtype=np.int8)
    solid[1:] = ~IS_SPACE[data]
    change = np.diff(solid)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most 4,096 rows with about ``size`` bytes of text (one row at least)."""
    n = batch.num_rows
    if not n:
        return
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths) // size * (n // SLICE_ROWS + 1) + np.arange(n) // SLICE_ROWS
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), n]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(int(a), int(b - a))


def shingle_hashes(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the text of each.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    hashes, owner = words.hashes(), words.owner
    n = len(hashes)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        if k < n:
            out[: n - k] += np.where(owner[k:] == owner[: n - k], hashes[k:], np.uint64(0))
    position = np.arange(n) - words.first[owner]
    whole = (position == 0) | (position <= words.counts[owner] - size)
    return mix(out[whole]), owner[whole]


_ROW_BITS = np.uint64(SLICE_ROWS - 1)


def shingle_sets(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text and how often each occurs.

    A shingle is one sorted 64-bit key: the upper 52 bits of its hash, then the
    number of its text (texts of one slice, so 12 bits hold it).
    """
    hashes, owner = shingle_hashes(words, size)
    return np.unique((hashes & ~_ROW_BITS) | owner.astype(np.uint64), return_counts=True)


def key_rows(keys: np.ndarray) -> np.ndarray:
    """The text number in each key of :func:`shingle_sets`."""
    return (keys & _ROW_BITS).astype(np.int64)
