"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

Every task cuts its texts into pieces and encodes each distinct piece once. One recursive query
handles all new pieces: it joins their token pairs with the merge table, contracts in each piece the leftmost
pair of the lowest rank and repeats until no pair is left. An ordered aggregation turns token ids
back into bytes. Texts are then put together from their pieces with numpy.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.frames import free_name
from quillstat.llm.words import buffer_of, run_hashes, slices

# The pieces that are encoded separately; piece_bounds() finds the same ones.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Pieces kept between batches by one Python worker (about 60 bytes each).
CACHE_PIECES = 1_000_000
# The recursive query keeps every step of a piece, which grows with the square of its length;
# longer pieces go through a heap instead.
LONG_PIECE = 128
QUERY_PIECES = 50_000
SLICE = 2_000_000

ENCODE_AND_DECODE = """
WITH RECURSIVE steps(piece, tokens, step) AS (
    SELECT piece, tokens, 0 FROM seeds
    UNION ALL
    SELECT steps.piece, tokens[:spot - 1] || [merged] || tokens[spot + 2:], step + 1
    FROM steps JOIN (
        SELECT piece, min(merges.merged) AS merged, arg_min(position, merges.merged * 65536::BIGINT + position) AS spot
        FROM (
            SELECT piece, unnest(tokens[:-2]) AS l, unnest(tokens[2:]) AS r, generate_subscripts(tokens[2:], 1) AS position
            FROM steps
        ) AS pairs JOIN merges ON merges.l = pairs.l AND merges.r = pairs.r
        GROUP BY piece
    ) AS best ON best.piece = steps.piece
), final AS (
    SELECT piece, arg_max(tokens, step) AS tokens FROM steps GROUP BY piece
), rows AS (
    SELECT piece, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position FROM final
)
SELECT list(token ORDER BY position) AS ids, unhex(string_agg(hex, '' ORDER BY position)) AS decoded
FROM rows JOIN vocabulary USING (token) GROUP BY piece ORDER BY piece
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: one base64 token and its rank a line."""
    return parse_ranks(Path(path).read_bytes())


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in content.splitlines() if x.strip())}


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one long piece: the same merges, found with a heap in n log n steps."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    alive = [True] * n

    def offer(i: int) -> None:
        if end[i] < n:
            stop = end[end[i]]
            rank = ranks.get(piece[i:stop]) if stop - i <= longest else None
            if rank is not None:
                heapq.heappush(heap, (rank, i, stop))

    heap: list[tuple[int, int, int]] = []
    longest = max(map(len, ranks))
    for i in range(n):
        offer(i)
    while heap:
        _, i, stop = heapq.heappop(heap)
        if not alive[i] or end[i] >= n or end[end[i]] != stop:
            continue  # a part of this pair has been merged since
        alive[end[i]] = False
        end[i] = stop
        if stop < n:
            before[stop] = i
            offer(i)
        if before[i] >= 0:
            offer(before[i])
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


LETTER, NUMBER, OTHER, SPACE, END = range(5)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    points = np.r_[0:0xD800, 0xE000:0x110000].astype(np.uint32)
    text = points.tobytes().decode("utf-32-le")
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    # regex counts some control characters as white space that do not have the Unicode property
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, text):
            table[points[found.start() : found.end()]] = kind
    return table


def piece_bounds(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of every match of SPLIT_PATTERN in texts laid out by ``buffer_of``."""
    at = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of every character
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    kind = character_classes()[points]
    kind[np.searchsorted(at, text_starts[1:] - 1)] = END
    before, after = np.r_[np.uint8(END), kind[:-1]], np.r_[kind[1:], np.uint8(END)]
    start = kind != before
    # a last white space before a word stands alone, or joins the word if it is a plain space
    last = (kind == SPACE) & (after < SPACE)
    start |= last
    plain = np.flatnonzero(last & (points == 0x20))
    start[plain + 1] = False
    quotes = np.flatnonzero((points == 0x27) & start & (after == LETTER))
    for ending in CONTRACTIONS:
        fits = quotes[quotes + len(ending) < len(points)]
        for k, letter in enumerate(ending, 1):
            fits = fits[points[fits + k] == ord(letter)]
        start[fits + 1] = False
        rest = fits + len(ending) + 1
        start[rest[kind[rest] == LETTER]] = True
    start[kind == END] = True
    first = np.flatnonzero(start)
    bounds = np.r_[at[first], len(data)]
    real = kind[first] != END
    return bounds[:-1][real], bounds[1:][real]


class PieceTable:
    """Encoded pieces by their 64-bit hash: an open-addressing table of numpy arrays."""

    def __init__(self) -> None:
        self.bits = 22
        self.keys = np.zeros(1 << self.bits, dtype=np.uint64)
        self.entry = np.full(1 << self.bits, -1, dtype=np.int32)
        self.values = [np.zeros(0, "<u4"), np.zeros(0, "u1")]
        self.starts = [np.zeros(1, np.int64), np.zeros(1, np.int64)]

    def __len__(self) -> int:
        return len(self.starts[0]) - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The entry of every hash, or -1."""
        mask = np.uint64((1 << self.bits) - 1)
        slot = (hashes & mask).astype(np.int64)
        out = self.entry[slot]
        open_ = np.flatnonzero((out >= 0) & (self.keys[slot] != hashes))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & int(mask)
            out[open_] = self.entry[slot[open_]]
            open_ = open_[(out[open_] >= 0) & (self.keys[slot[open_]] != hashes[open_])]
        return out

    def add(self, hashes: np.ndarray, values: list[np.ndarray], lengths: list[np.ndarray]) -> None:
        """Add distinct new hashes with their token ids and decoded bytes."""
        number = np.arange(len(self), len(self) + len(hashes), dtype=np.int32)
        for k in (0, 1):
            self.starts[k] = np.r_[self.starts[k], self.starts[k][-1] + np.cumsum(lengths[k])]
            self.values[k] = np.concatenate([self.values[k], values[k]])
        mask = (1 << self.bits) - 1
        slot, left = (hashes & np.uint64(mask)).astype(np.int64), np.arange(len(hashes))
        while len(left):
            free = left[self.entry[slot[left]] < 0]
            self.entry[slot[free]] = number[free]  # of several in one slot the last stays
            placed = free[self.entry[slot[free]] == number[free]]
            self.keys[slot[placed]] = hashes[placed]
            left = left[self.entry[slot[left]] != number[left]]
            slot[left] = (slot[left] + 1) & mask

    def gather(self, entries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids (k = 0) or decoded bytes (k = 1) of the entries in a row, and the length of each."""
        starts = self.starts[k][entries]
        lengths = self.starts[k][entries + 1] - starts
        shift = starts - (np.cumsum(lengths) - lengths)
        return self.values[k][np.arange(lengths.sum()) + np.repeat(shift, lengths)], lengths


class Codec:
    """Encodes and decodes texts; keeps the pieces it has met between batches of a Python worker."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        left, right, merged = np.array(pairs or np.zeros((0, 3)), dtype=np.int32).T
        merges = pa.table({"l": left, "r": right, "merged": merged})
        vocabulary = pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "hex": [token.hex() for token in ranks]}
        )
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.db.unregister("given")
        self.table = PieceTable()

    def _query(self, raw: np.ndarray, lengths: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids and decoded bytes of pieces laid end to end, and their lengths."""
        offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
        tokens = pa.ListArray.from_arrays(offsets, pa.array(self.byte_ids[raw]))
        self.db.register("seeds", pa.table({"piece": np.arange(len(lengths), dtype=np.int32), "tokens": tokens}))
        found = self.db.sql(ENCODE_AND_DECODE).to_arrow_table()
        self.db.unregister("seeds")
        ids, decoded = (pa.concat_arrays(found.column(c).chunks) for c in ("ids", "decoded"))
        return (
            [ids.flatten().to_numpy().astype("<u4"), np.frombuffer(b"".join(decoded.to_pylist()), "u1")],
            [pc.list_value_length(ids).to_numpy(), pc.binary_length(decoded).to_numpy()],
        )

    def learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new distinct pieces ``data[start:end]``."""
        lengths = ends - starts
        short = np.flatnonzero(lengths <= LONG_PIECE)
        for i in range(0, len(short), QUERY_PIECES):
            part = short[i : i + QUERY_PIECES]
            size = lengths[part]
            shift = starts[part] - (np.cumsum(size) - size)
            self.table.add(hashes[part], *self._query(data[np.arange(size.sum()) + np.repeat(shift, size)], size))
        for i in np.flatnonzero(lengths > LONG_PIECE):
            ids = merge_long(data[starts[i] : ends[i]].tobytes(), self.ranks)
            text = np.frombuffer(b"".join(self.tokens[t] for t in ids), "u1")
            self.table.add(hashes[i : i + 1], [np.array(ids, "<u4"), text], [np.array([len(ids)]), np.array([len(text)])])

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Token ids (binary, little-endian 32-bit), decoded bytes and the number of tokens of every text."""
        data, text_starts = buffer_of(texts)
        starts, ends = piece_bounds(data, text_starts)
        hashes = run_hashes(data, starts, ends)
        if len(self.table) > CACHE_PIECES:
            self.table = PieceTable()
        entries = self.table.find(hashes)
        new = np.flatnonzero(entries < 0)
        if len(new):
            _, first = np.unique(hashes[new], return_index=True)
            first = new[first]
            self.learn(hashes[first], data, starts[first], ends[first])
            entries[new] = self.table.find(hashes[new])
        n, cuts = len(texts), np.searchsorted(starts, text_starts)
        out = []
        for k in (0, 1):
            values, lengths = self.table.gather(entries, k)
            total = np.r_[0, np.cumsum(lengths)][cuts]
            offsets = (total * values.itemsize).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(values)])
            out.append((packed, np.diff(total)))
        return out[0][0], out[1][0], out[0][1]


@lru_cache(maxsize=1)
def codec(content: bytes) -> Codec:
    """One codec for each Python worker."""
    return Codec(parse_ranks(content))


def encode_decode(docs: DataFrame, ranks_path: str, text_column: str = "text") -> DataFrame:
    """Add the BPE tokens of every text, and the text decoded from them.

    New columns: ``n_tokens`` (long), ``token_ids`` (binary: ids as little-endian unsigned 32-bit integers)
    and ``decoded`` (binary). A name already taken gets underscores in front. A null or empty text has no tokens. Texts
    of any length are encoded whole; special tokens are ordinary text.
    """
    names = [free_name(docs, c) for c in ("n_tokens", "token_ids", "decoded")]
    content = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(content.value)
        for batch in batches:
            for piece in slices(batch, text_column, SLICE):
                ids, decoded, counts = coder.encode(piece.column(text_column))
                columns = [*piece.columns, pa.array(counts), ids, decoded]
                yield pa.RecordBatch.from_arrays(columns, [*piece.schema.names, *names])

    schema = docs.select("*", *(F.lit(None).cast(t).alias(c) for c, t in zip(names, ("long", "binary", "binary"), strict=True))).schema
    return docs.mapInArrow(run, schema)
