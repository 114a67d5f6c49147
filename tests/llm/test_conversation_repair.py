"""Repair of conversations against an exhaustive search.  All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from dockpulse.llm import conversation_repair as repair

RANDOM = random.Random(11)
SCHEMA = "conv_id long, turn long, role string, text string, cost string, key long"
TEXTS = ["Well.", "Why?", "no end", "", " \n", None, "So.", "One. \t", "é!", "x.\u2028"]


def conversation(length: int) -> list[tuple]:
    return [(RANDOM.choice([None, *range(length + 2)]), RANDOM.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
             RANDOM.choice(TEXTS) if RANDOM.random() < 0.4 else f"Turn {RANDOM.random()}.") for _ in range(length)]


CONVERSATIONS = {
    **{number: conversation(RANDOM.randint(1, 7)) for number in range(150)},
    200: [(turn, "user", f"Again {turn}.") for turn in range(40)],
    201: conversation(75),
    202: [(1, "user", "Same.")] * 70,
    203: [(turn, ("user", "assistant")[turn % 2], f"Turn {turn}.") for turn in range(100)],
    204: [(turn, "assistant", "Same.") for turn in range(50)],
    None: [(0, "system", "Rules."), (2, "user", "Hello."), (3, "assistant", "Hello!")],
}


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Uniform-cost search over whole conversations; paths of equal cost come in ASCII order."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, state = heapq.heappop(queue)
        if at == len(rows) and state in ("", "a"):
            return cost, edits
        if (at, state) in done:
            continue
        done.add((at, state))
        added = "a" if state == "u" else "u"
        heapq.heappush(queue, (cost + 2, edits + "I", at, added))
        if at < len(rows):
            role, fault = rows[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, state))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(queue, (cost + 2 + extra, edits + "R", at + 1, added))
                if (state, role[:1]) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}:
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, role[:1]))


def expected(rows: list[tuple]) -> tuple:
    filled = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    filled.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], hashlib.md5(row[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in filled:
        words = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = {turn for turn, _, _ in filled if turn is not None}
    cost, audit = cheapest([(role, fault) for (_, role, _), fault in zip(filled, faults)])
    result, left = [], iter(filled)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)[1:]
        if letter in "IR":
            role = "assistant" if result and result[-1].startswith("u") else "user"
        if letter != "D":
            result.append(f"{role}:{text}")
    pairs = sum((a[1][:1] or " ") + (b[1][:1] or " ") not in ("su", "ua", "au") for a, b in zip(filled, filled[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
            pairs, cost, audit, hashlib.sha256("\n".join(result).encode()).hexdigest())


def test_repairs_equal_an_exhaustive_search(spark):
    rows = [(number, *turn, "x", 1) for number, turns in CONVERSATIONS.items() for turn in turns]
    RANDOM.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    plan = repair.plan_repairs(turns).cache()
    found = {row.conv_id: tuple(row)[1:] for row in plan.collect()}
    digests = dict(repair.digest_conversations(repair.repair_conversations(turns, plan)).collect())
    nothing = hashlib.sha256().hexdigest()
    for number, own in CONVERSATIONS.items():
        assert (*found[number], digests.get(number, nothing)) == expected(own), number
    assert len(found) == len(CONVERSATIONS)


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    plan = repair.plan_repairs(nothing)
    assert plan.count() == 0 and repair.repair_conversations(nothing, plan).count() == 0


def test_a_damaged_pair():
    assert repair.join_stretches([repair._ways("uu", "--")]) == (2, "KR")
    assert repair.join_stretches([repair._ways("u", "-")]) == (2, "KI")
    assert repair.cheapest_edits("s", "b", "", "s") is None


@pytest.mark.parametrize("cut", [1, 2, 5])
def test_joined_stretches_equal_one_search(cut):
    for _ in range(100):
        roles, faults = ("".join(RANDOM.choices(letters, k=9)) for letters in ("suuaax", "bdt-----"))
        parts = [repair._ways(roles[at:at + cut], faults[at:at + cut]) for at in range(0, 9, cut)]
        assert repair.join_stretches(parts) == repair.join_stretches([repair._ways(roles, faults)])
