"""Conversation repair against a plain search that keeps every edit sequence as text; turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from filingflow.llm import conversation_repair as cr
from filingflow.llm.conversation_repair import Turn, conversation_audit, repair, repair_conversations

PATTERN = re.compile(r"(s?(ua)+)?")


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str, str]:
    """(cost, edits, role initials) of the best repair of (role initial, fault) pairs, from all of them."""

    @cache
    def rest(at: int, before: str) -> tuple[int, str, str]:
        # ``before`` is what matters of the roles so far: the last one, or nothing.
        ways = [(0, "", "")] if before in ("", "a") else []
        legal = {"": "su", "s": "u", "u": "a", "a": "u"}[before]
        if at < len(turns):
            initial, fault = turns[at]
            cost, edits, roles = rest(at + 1, before)
            ways = [(cost + 2, "D" + edits, roles)]
            if fault not in ("blank", "duplicate"):
                for role in legal:
                    if role != "s" or initial == "s":
                        cost, edits, roles = rest(at + 1, role)
                        price = (initial != role) + 5 * (fault == "truncated")
                        ways.append((cost + price, "KR"[initial != role] + edits, role + roles))
        if before != "i" and len(turns) < 8:
            for role in legal.replace("s", ""):
                if (at, before) not in busy:
                    busy.add((at, before))
                    cost, edits, roles = rest(at, role)
                    busy.discard((at, before))
                    ways.append((cost + 5, "I" + edits, role + roles))
        return min(ways) if ways else (10**6, "", "")

    busy: set = set()
    return rest(0, "")


def runs(count: int, longest: int):
    dice = random.Random(5)
    for _ in range(count):
        length = dice.randint(0, longest)
        yield [(dice.choice("uuaaasx"), dice.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(length)]


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    names = {"u": "user", "a": "assistant", "s": "system", "x": "other"}
    for turns in runs(400, 30):
        rows = [Turn(i, names[role], b"", fault, 1) for i, (role, fault) in enumerate(turns)]
        found = list(repair(rows))
        cost, edits, roles = cheapest(turns)
        assert "".join(e for e, _, _ in found) == edits
        kept = "".join(role[0] for _, _, role in found if role)
        assert kept == roles and PATTERN.fullmatch(kept)


def test_parts_give_the_same_edits_as_the_whole():
    dice = random.Random(7)
    for turns in runs(300, 40):
        rows = [Turn(i, {"u": "user", "a": "assistant"}.get(r, "system"), b"", f, 1) for i, (r, f) in enumerate(turns)]
        cuts = sorted(dice.choices(range(len(rows) + 1), k=3))
        parts = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)], strict=True)]
        states = cr.join_parts([cr.summary(p) for p in parts])
        found = []
        for i, (part, (first, last)) in enumerate(zip(parts, states, strict=True)):
            found += list(repair(part, first, None if i == len(parts) - 1 else last))
        assert found == list(repair(rows))


def test_decided_turns_leave_the_search():
    held = []
    read = (Turn(i, ("user", "assistant")[i % 2], b"", None, 1) for i in range(5000))

    def watched():
        for turn in read:
            held.append(turn.turn)
            yield turn

    behind = [held[-1] - turn.turn for _, turn, _ in repair(watched())]
    assert max(behind) < 10


def table(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string, `a.b` int")


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi?"), (1, 1, "assistant", "Yes."), (1, 3, "user", "Hi?"), (1, 3, "user", "Hi?"), (1, 9, "assistant", "No"),
        (2, None, None, None), (2, None, "user", "a."), (2, 5, "assistant", "b."),
        (None, 0, "user", "alone."),
        (3, 0, "user", "x" * 200_000 + "."), (3, 0, "user", "x" * 200_000 + "."), (3, 1, "assistant", "ok!"),
    ]
    found = conversation_audit(repair_conversations(table(spark, [(*r, "p", 1) for r in rows])))
    rows = {r["conv_id"]: r for r in found.collect()}
    assert (rows[1]["audit"], rows[1]["duplicate"], rows[1]["truncated"], rows[1]["gaps"], rows[1]["cost"]) == ("KKDDD", 2, 1, 6, 6)
    assert (rows[2]["audit"], rows[2]["blank"], rows[2]["gaps"]) == ("DKK", 1, 0)
    assert (rows[None]["audit"], rows[None]["repaired_sha256"]) == ("D", hashlib.sha256(b"").hexdigest())
    text = f"user:{'x' * 200_000}.\nassistant:ok!"
    assert (rows[3]["audit"], rows[3]["repaired_sha256"]) == ("KDK", hashlib.sha256(text.encode()).hexdigest())
    assert repair_conversations(table(spark, [])).collect() == []


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_a_long_conversation_is_repaired_in_pieces(spark, partitions):
    dice = random.Random(3)
    names = ["user", "assistant", "assistant", "system"]
    turns = [(dice.randint(1, 3) // 3, i, dice.choice(names), f"{i}" + dice.choice([".", ".", ""])) for i in range(3000)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        edits = repair_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
        found = {r["conv_id"]: r["audit"] for r in conversation_audit(edits).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for conversation in (0, 1):
        rows = [(role[0], None if text[-1] == "." else "truncated") for c, _, role, text in turns if c == conversation]
        fast = [Turn(i, {"u": "user", "a": "assistant"}.get(r, "system"), b"", f, 1) for i, (r, f) in enumerate(rows)]
        assert found[conversation] == "".join(e for e, _, _ in repair(fast))
