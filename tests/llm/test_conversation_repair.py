import hashlib
import heapq
import random
import re

import pytest

from tests.llm.texts import clashing
from tweetlake.llm import conversation_repair
from tweetlake.llm.conversation_repair import conversation_digests, repair_conversations

SOUND = re.compile("(s?(ua)+)?")
FULL = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """The least (cost, edits) that gives a sound conversation, trying all of them from the cheapest on."""
    seen, faults = set(), []
    for role, text in turns:
        visible = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else
                      "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, roles, kept = heapq.heappop(queue)
        if i == len(turns) and SOUND.fullmatch(roles):
            return faults, cost, edits, list(kept)
        if (i, roles[-2:], len(roles) % 2) in done:  # what may follow depends on no more than this
            continue
        done.add((i, roles[-2:], len(roles) % 2))

        def go(price, edit, used, turn=None):
            after = roles + (turn[0][:1] or "?" if turn else "")
            if re.fullmatch("s?(ua)*u?", after):
                heapq.heappush(queue, (cost + price, edits + edit, i + used, after, (*kept, turn) if turn else kept))

        for role in FULL.values():
            go(5, "I", 0, (role, ""))
        if i < len(turns):
            go(2, "D", 1)
            if faults[i] in ("", "truncated"):
                stays = 5 if faults[i] else 0
                go(stays, "K", 1, turns[i])
                for role in FULL.values():
                    go(stays + 1, "R", 1, (role, turns[i][1]))


def made_up_turns(rng, n):
    """Turns made up for the tests, most of them in a sound order."""
    roles = ["user", "assistant"] * n if rng.random() < 0.5 else ["system"] + ["user", "assistant"] * n
    return [(rng.choice(["user", "assistant", "system", "tool", ""]) if rng.random() < 0.2 else role,
             rng.choice(["", " \n", "cut off", "Again.", "Again."]) if rng.random() < 0.3 else f"Turn {rng.random()}.")
            for role in roles[:n]]


@pytest.mark.parametrize("block", [conversation_repair.BLOCK, 4])
def test_equals_trying_all_repairs(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rng = random.Random(block)
    conversations = {i: made_up_turns(rng, rng.randint(1, 12)) for i in range(300)} | {300: made_up_turns(rng, 90)}
    rows = [(i, 2 * at, role, text) for i, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    summary, turns = repair_conversations(clashing(spark, rows, "conv_id long, turn long, role string, text string").repartition(3))
    found = {r["conv_id"]: r for r in summary.collect()}
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(turns).collect()}
    repaired = {}
    for r in turns.sort("place", "step").collect():
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert set(found) == set(conversations)
    for i, given in conversations.items():
        faults, cost, edits, kept = plain_repair(given)
        initials = [role[:1] for role, _ in given]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert tuple(found[i]) == (i, len(given) - 1, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
                                   illegal, cost, edits), given
        assert repaired.get(i, []) == kept
        if kept:
            assert digests[i] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()


def test_odd_rows(spark):
    rows = [(None, 1, "user", "Hello."), (None, None, None, None), (1, None, "assistant", "Late."), (1, 7, "user", "é" * 100_000),
            (1, 7, "user", "é" * 100_000), (2, None, None, "x."), (3, 5, "user", "One."), (3, 3, "system", "Zero.")]
    summary, turns = repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert {r["conv_id"]: tuple(r)[1:] for r in summary.collect()} == {
        None: (0, 1, 0, 0, 1, 4, "DD"), 1: (0, 0, 1, 1, 1, 6, "DDD"), 2: (0, 0, 0, 0, 0, 2, "D"), 3: (1, 0, 0, 0, 0, 2, "RR")}
    assert [tuple(r)[3:] for r in turns.sort("place").collect()] == [("user", "Zero."), ("assistant", "One.")]
    assert conversation_digests(turns).count() == 1


def test_one_long_conversation_of_equal_turns(spark):
    rows = [(1, None, "user", "Same.") for _ in range(3000)]
    summary, turns = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert summary.first()["audit"] == "D" * 3000 and summary.first()["cost"] == 6000
    assert turns.count() == 0


def test_empty_table(spark):
    summary, turns = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert summary.count() == turns.count() == conversation_digests(turns).count() == 0
