"""Conversation repair against a search over all edits. The turns are made up for the tests."""

from __future__ import annotations

import heapq
import random

from faretrail.llm import conversations


def _cheapest(turns):
    """Least cost, then first edits, over (role initial, fault) turns; fault 2 must go."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        wanted = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", at, wanted))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last))
            if fault < 2:
                heapq.heappush(heap, (cost + fault + 2, edits + "R", at + 1, wanted))
                if role == wanted or (role == "s" and not last):
                    heapq.heappush(heap, (cost + fault, edits + "K", at + 1, role))


def test_edits_are_the_first_of_the_cheapest():
    draw = random.Random(8)
    for n in [*range(10)] * 60 + [63, 64, 65, 129, 300]:
        letters = "".join(chr(ord("A") + draw.randrange(16)) for _ in range(n))
        turns = [("?sua"[role], min(fault, 2)) for role, fault in map(conversations._role_and_fault, letters)]
        assert conversations.cheapest_edits(letters) == _cheapest(turns)


def test_faults_are_counted_and_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Good day."),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 2, "assistant", " \t"), (2, 3, "user", "Two."), (2, 4, "assistant", "cut off"),
        (3, None, None, None), (4, 5, "tool", "Result."), (4, None, "user", "Which?"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, audit string").repartition(3)
    ordered = conversations.in_order(turns)
    found = conversations.examine(ordered)
    got = {r["conv_id"]: (r["gaps"], r["truncated"], r["blank"], r["duplicate"], r["illegal"], r["cost"], r["audit"]) for r in found.collect()}
    assert got == {1: (1, 0, 0, 0, 0, 0, "KKK"), 2: (0, 1, 1, 1, 1, 9, "KIKDDK"), 3: (0, 0, 1, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 1, 2, "KR")}
    repaired = sorted(map(tuple, conversations.repaired_turns(ordered, found).collect()))
    assert repaired == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Good day."),
                        (2, 0, "user", "One."), (2, 1, "assistant", ""), (2, 2, "user", "Two."), (2, 3, "assistant", "cut off"), (4, 0, "user", "Which?"), (4, 1, "assistant", "Result.")]
    assert {r["conv_id"] for r in conversations.repaired_digests(ordered, found).collect()} == {1, 2, 4}
    assert conversations.examine(conversations.in_order(turns.where("false"))).count() == 0
