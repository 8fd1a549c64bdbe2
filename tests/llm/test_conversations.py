"""Conversation repair against a search over all edits. All chat turns are made up for the tests."""

import random
import re

import pytest

from quillstat.llm.conversations import Edits, Repair, apply_edits, repair_conversations

SHAPE = re.compile(r"(s?(ua)+)?\Z")
SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest(turns):
    """The least (cost, audit) over all edits, from whole strings; at most two inserts in a row can help."""
    best = {("", ""): 0}  # (audit, initials) -> cost; only the least audit of each cost and of each ending matters

    def closure(states):
        out = dict(states)
        for _ in range(2):
            for (audit, roles), cost in list(out.items()):
                for role in "ua":
                    key = audit + "I", roles + role
                    if re.fullmatch(r"(s?(ua)*u?)?", key[1]) and cost + 2 < out.get(key, 1000):
                        out[key] = cost + 2
        return out

    for initial, fault in turns:
        extra, after = fault == "truncated", {}
        for (audit, roles), cost in closure(best).items():
            options = [("D", roles, 3)]
            if fault not in ("blank", "duplicate"):
                options += [("K", roles + initial, extra)] + [("R", roles + r, 2 + extra) for r in "ua"]
            for letter, now, more in options:
                if re.fullmatch(r"(s?(ua)*u?)?", now) and len(now) == len(roles) + (letter != "D"):
                    after[audit + letter, now] = min(cost + more, after.get((audit + letter, now), 1000))
        best = after
    return min((cost, audit) for (audit, roles), cost in closure(best).items() if SHAPE.match(roles))


@pytest.mark.parametrize("seed", range(4))
def test_edits_equal_full_search(seed):
    rng = random.Random(seed)
    for _ in range(40):
        faults = [None, None, None, "truncated", "blank", "duplicate"]
        turns = [(rng.choice(["u", "u", "a", "a", "s", " ", ""]), rng.choice(faults)) for _ in range(rng.randrange(6))]
        repair = Repair()
        for turn in turns:
            repair.add(*turn)
        assert repair.finish() == cheapest(turns), turns


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 3])
def test_order_of_edits_survives_hash_collisions(modulus):
    rng = random.Random(7)
    edits = Edits(modulus)
    nodes = [0]
    for _ in range(400):
        nodes.append(edits.extend(rng.choice(nodes[-30:]), rng.choice("DK")))
    for _ in range(4000):
        a, b = rng.choice(nodes), rng.choice(nodes)
        assert edits.before(a, b) == (edits.letters(a) < edits.letters(b))


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hi.", "x"),
        (2, 5, "user", "One.", None), (2, 7, "user", "One.", None), (2, 8, "assistant", "cut of", None), (2, 8, "assistant", " \n", None),
        (None, None, None, None, None), (None, 3, "user", "Ok.", None), (None, 3, "user", "Ok.", None),
    ]
    got = {r["id"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert (got[1]["audit"], got[1]["cost"], got[1]["illegal"], got[1]["gaps"]) == ("KKK", 0, 0, 0)
    two = got[2]
    assert (two["gaps"], two["blank"], two["duplicate"], two["truncated"], two["illegal"]) == (1, 1, 1, 1, 2)
    assert two["audit"] == "KDDK" and two["cost"] == 7
    assert [tuple(t) for t in two["repaired"]] == [("user", "One."), ("assistant", "cut of")]
    assert (got[None]["blank"], got[None]["duplicate"], got[None]["audit"], got[None]["cost"]) == (1, 1, "DKDI", 8)
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversation():
    repair = Repair()
    for i in range(20_000):
        repair.add("ua"[i % 7 % 2], None)
    cost, audit = repair.finish()
    assert cost > 0 and len(audit) >= 20_000
    roles = "".join(r[0] for r, _ in apply_edits([("ua"[i % 7 % 2], "") for i in range(20_000)], audit))
    assert SHAPE.match(roles)
