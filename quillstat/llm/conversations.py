"""Repair of conversation structure: the cheapest edits that make turns alternate between user and assistant.

A dynamic program reads the turns once and keeps, for each point that a conversation can be at, its cheapest edits so
far. Edit sequences are linked nodes, so that they share their beginnings. Where two cost the same, the one that comes
first in ASCII order wins: ancestors at distances of powers of two and hashes of the letters up to a node find the
longest common beginning in logarithmic time, and the letters behind equal hashes are compared before they count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

SPACE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# Where a conversation can be: before all turns, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
BEFORE_USER = (START, SYSTEM, ASSISTANT)
HASH_MODULUS, HASH_BASE = (1 << 61) - 1, 1_000_003
ROWS_PER_BATCH = 512
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}


class Edits:
    """Edit sequences as nodes that point to the sequence they extend; node 0 is the empty one."""

    def __init__(self, modulus: int = HASH_MODULUS) -> None:
        self.modulus = modulus
        self.letter = [""]
        self.hash = [0]
        self.depth = [0]
        self.up: list[list[int]] = [[]]  # the ancestors 1, 2, 4, ... letters back

    def extend(self, node: int, letter: str) -> int:
        up = [node]
        while len(up) <= len(self.up[up[-1]]):
            up.append(self.up[up[-1]][len(up) - 1])
        self.letter.append(letter)
        self.hash.append((self.hash[node] * HASH_BASE + ord(letter)) % self.modulus)
        self.depth.append(self.depth[node] + 1)
        self.up.append(up)
        return len(self.letter) - 1

    def _back(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether the letters of ``a`` come before those of ``b`` in ASCII order."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self._back(a, depth), self._back(b, depth)
        differ = None
        if self.hash[x] != self.hash[y]:
            for step in reversed(range(len(self.up[x]))):
                if step < len(self.up[x]) and self.hash[self.up[x][step]] != self.hash[self.up[y][step]]:
                    x, y = self.up[x][step], self.up[y][step]
            differ = x, y
            x, y = self.up[x][0], self.up[y][0]
        while x != y:  # equal hashes: look at the letters back to the shared node
            if self.letter[x] != self.letter[y]:
                differ = x, y
            x, y = self.up[x][0], self.up[y][0]
        return self.depth[a] < self.depth[b] if differ is None else self.letter[differ[0]] < self.letter[differ[1]]

    def letters(self, node: int) -> str:
        out = []
        while node:
            out.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(out))


class Repair:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.edits = Edits()
        self.best: list[tuple[int, int] | None] = [(0, 0), None, None, None]

    def _cheapest(self, options: list[tuple[int, int, str]]) -> tuple[int, int] | None:
        """The best of (cost, node, letter to add), as (cost, node); without a letter the node stays."""
        chosen = None
        cost = min((o[0] for o in options), default=0)
        for _, node, letter in (o for o in options if o[0] == cost):
            node = self.edits.extend(node, letter) if letter else node
            if chosen is None or self.edits.before(node, chosen):
                chosen = node
        return None if chosen is None else (cost, chosen)

    def _insert(self) -> None:
        """Put in a missing user or assistant turn where that is the cheapest way to a point."""
        for to, origins in ((USER, BEFORE_USER), (ASSISTANT, (USER,))):
            held = [(*self.best[to], "")] if self.best[to] else []
            added = [(self.best[o][0] + INSERT_COST, self.best[o][1], "I") for o in origins if self.best[o]]
            self.best[to] = self._cheapest(held + added)

    def add(self, initial: str, fault: str | None) -> None:
        """Take the next turn, by the first letter of its role and its first fault."""
        self._insert()
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        after: list[tuple[int, int] | None] = []
        for to, origins, letter in ((START, (), ""), (SYSTEM, (START,), "s"), (USER, BEFORE_USER, "u"), (ASSISTANT, (USER,), "a")):
            options = [(self.best[to][0] + DELETE_COST, self.best[to][1], "D")] if self.best[to] else []
            for origin in origins if fault not in (BLANK, DUPLICATE) else ():
                if self.best[origin] and (initial == letter or to != SYSTEM):
                    edit, cost = ("K", 0) if initial == letter else ("R", REROLE_COST)
                    options.append((self.best[origin][0] + cost + extra, self.best[origin][1], edit))
            after.append(self._cheapest(options))
        self.best = after

    def finish(self) -> tuple[int, str]:
        """The cost and the letters of the edits."""
        self._insert()
        cost, node = self._cheapest([(*self.best[at], "") for at in (START, ASSISTANT) if self.best[at]])
        return cost, self.edits.letters(node)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) turns after the edits: K keep, R change the role, D delete, I insert an empty turn."""
    left, out = iter(turns), []
    for edit in edits:
        role, text = next(left) if edit != "I" else ("", "")
        if edit in "IR":
            role = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit != "D":
            out.append((role, text))
    return out


class _Conversation:
    """Collects the turns and faults of one conversation in order."""

    def __init__(self, key: object) -> None:
        self.key = key
        self.turns: list[tuple[str, str]] = []
        self.numbers: list[int] = []
        self.seen: set[bytes] = set()
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal = 0
        self.repair = Repair()

    def add(self, number: int | None, role: str, text: str) -> None:
        if number is not None:
            self.numbers.append(number)
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        content = text.rstrip(SPACE)
        fault = BLANK if not content else DUPLICATE if digest in self.seen else TRUNCATED if content[-1] not in ".!?" else None
        self.seen.add(digest)
        if fault:
            self.faults[fault] += 1
        if self.turns:
            self.illegal += (self.turns[-1][0][:1], role[:1]) not in LEGAL_PAIRS
        self.turns.append((role, text))
        self.repair.add(role[:1], fault)

    def result(self) -> dict:
        cost, audit = self.repair.finish()
        numbers = self.numbers
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        repaired = [{"role": role, "text": text} for role, text in apply_edits(self.turns, audit)]
        return {"id": self.key, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "audit": audit, "repaired": repaired}


def _repairer(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads turns sorted by conversation; one conversation is held at a time."""

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        conversation = None
        for batch in batches:
            for key, number, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conversation is None or conversation.key != key:
                    if conversation:
                        yield conversation.result()
                    conversation = _Conversation(key)
                conversation.add(number, role, text)
        if conversation:
            yield conversation.result()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for result in results(batches):
            held.append(result)
            size += len(result["repaired"])
            if size >= ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    return run


def repair_conversations(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """One row for each conversation: id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired.

    Turns count in the order of their number, nulls first; equal numbers go by role and text, so any partitioning gives
    the same result. A turn's first fault counts: blank (only white space), duplicate (role and text came before) or
    truncated (does not end in ``.``, ``!`` or ``?``). ``illegal`` counts neighbours whose roles may not follow each
    other, ``gaps`` the missing turn numbers. ``audit`` holds the cheapest edits that leave an optional system turn and
    then pairs of user and assistant, or nothing: K keeps a turn, R changes its role (2), D deletes it (3, a must for
    blank and duplicate turns), I inserts an empty turn (2); a truncated turn that stays adds 1. Equal costs go to the
    first audit in ASCII order. ``repaired`` holds the (role, text) turns after that.

    Roles count by their first letter. A null role or text is one space, and null ids form one conversation. An empty
    table gives no rows; other columns are not read. A result row holds a whole conversation, so each must fit a task.
    """
    kind = turns.schema[id_column].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    schema = f"id {kind}, {counts}, audit string, repaired array<struct<role: string, text: string>>"
    ordered = turns.select(
        F.col(id_column).alias("id"),
        F.col(turn_column).cast("long").alias("turn"),
        *(F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role_column, "role"), (text_column, "text"))),
    )
    ordered = ordered.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")
    fields = turns.sparkSession.createDataFrame([], schema).schema
    return ordered.mapInArrow(_repairer(to_arrow_schema(fields)), schema)
