"""Repaired conversations against a search through all edits."""

from __future__ import annotations

import heapq
import itertools
import re

import pytest

from txnwatch.llm import conversation_repair as cr

LEGAL = re.compile(r"(s?(ua)+)?\Z")


def cheapest_by_search(turns):
    """Cheapest edits by trying them in order of cost, then of ASCII; made for short tests.

    ``turns`` holds (initial, must go, truncated).
    """
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, done, roles = heapq.heappop(queue)
        if done == len(turns) and LEGAL.match(roles):
            return cost, edits
        if (done, roles) in seen or len(roles) > len(turns) + 3:
            continue
        seen.add((done, roles))
        options = [(5, "I", done, roles + r) for r in "ua"]
        if done < len(turns):
            initial, must_go, cut = turns[done]
            options.append((2, "D", done + 1, roles))
            if not must_go:
                options.append((5 * cut, "K", done + 1, roles + initial))
                options += [(1 + 5 * cut, "R", done + 1, roles + r) for r in "ua"]
        for extra, edit, at, now in options:
            heapq.heappush(queue, (cost + extra, edits + edit, at, now))


KINDS = [("s", False, False), ("u", False, False), ("a", False, False), ("x", False, False), ("u", True, False), ("u", False, True), ("a", False, True)]


def code(kind):
    initial, must_go, cut = kind
    return cr.MUST_GO if must_go else cr.INITIALS.get(initial, cr.OTHER) + cr.CUT * cut


@pytest.mark.parametrize("length", range(5))
def test_cheapest_edits_equal_a_search(length):
    for turns in itertools.product(KINDS, repeat=length):
        assert cr.cheapest_edits(bytes(map(code, turns))) == cheapest_by_search(turns), turns


def test_cheapest_edits_of_longer_conversations():
    import random

    pick = random.Random(3)
    for _ in range(300):
        turns = pick.choices(KINDS, k=pick.randrange(5, 10))
        assert cr.cheapest_edits(bytes(map(code, turns))) == cheapest_by_search(turns), turns


def test_very_long_conversation():
    codes = bytes([cr.USER, cr.ASSISTANT] * 100_000 + [cr.USER])
    cost, edits = cr.cheapest_edits(codes)
    assert (cost, len(edits), edits.count("K")) == (2, 200_001, 200_000)


def test_odd_turns(spark):
    """Made-up turns: nulls, repeats, gaps, equal numbers, and columns with clashing names."""
    rows = [
        (1, 0, "user", "Hi.", 1), (1, 1, "assistant", "Hello!", 1), (1, 1, "assistant", "Hello!", 1), (1, 5, "user", "and", 1),
        (2, None, None, None, 2), (2, 3, "user", " \n", 2),
        (None, 1, "tool", "Yes.", 3), (None, 2, "assistant", "No.", 3),
        (3, 0, "system", "Be kind.", 4), (3, 1, "assistant", "Ok.", 4),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, id long")
    every = spark.createDataFrame([(1,), (2,), (3,), (None,), (9,), (9,)], "conv_id long")
    got = {r.id: r for r in cr.repair_conversations(turns, conversations=every).collect()}
    assert set(got) == {1, 2, 3, None, 9}
    assert tuple(got[1])[1:8] == (3, 0, 1, 1, 1, 4, "KKDD")
    assert [tuple(t) for t in got[1].repaired] == [("user", "Hi."), ("assistant", "Hello!")]
    assert tuple(got[2])[1:] == (0, 2, 0, 0, 1, 4, "DD", [])
    assert tuple(got[None])[1:8] == (0, 0, 0, 0, 1, 1, "RK")
    assert (got[3].cost, got[3].audit) == (1, "RK")
    assert tuple(got[9])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert cr.repair_conversations(turns.limit(0)).count() == 0
