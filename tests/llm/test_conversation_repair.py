"""Conversation repair against a plain recursive alignment.  All turns are made up, and many are broken on purpose."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from roadflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def plain_repair(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """The cheapest edits by trying all, for turns given as an initial and a fault."""

    def align(target: str) -> tuple[int, str]:
        @lru_cache(None)
        def rest(i: int, j: int) -> tuple[int, str]:
            if i == len(turns) and j == len(target):
                return 0, ""
            ways = []
            if i < len(turns):
                ways.append((2, "D", rest(i + 1, j)))
            if j < len(target) and target[j] != "s":
                ways.append((5, "I", rest(i, j + 1)))
            if i < len(turns) and j < len(target) and turns[i][1] not in (1, 2):
                cut = 5 * (turns[i][1] == 3)
                if turns[i][0] == target[j]:
                    ways.append((cut, "K", rest(i + 1, j + 1)))
                elif target[j] != "s":
                    ways.append((1 + cut, "R", rest(i + 1, j + 1)))
            return min(((cost + after, letter + letters) for cost, letter, (after, letters) in ways), default=(10**9, ""))

        return rest(0, 0)

    return min(align("s" * (n % 2) + "ua" * (n // 2)) for n in [0, *range(2, 2 * len(turns) + 6)])


def code(initial: str, fault: int) -> int:
    return ("usa".find(initial) % 4) << 2 | fault


def test_cheapest_edits_equal_a_plain_search():
    rng = random.Random(7)
    for _ in range(1500):
        weights = [rng.choice([6, 1]), 1, rng.choice([0, 1]), rng.choice([1, 3])]
        turns = [(rng.choice("uuaas-"), rng.choices(range(4), weights)[0]) for _ in range(rng.randint(0, 8))]
        assert repair._cheapest(bytes(code(*t) for t in turns)) == plain_repair(turns)


def test_long_conversation_is_repaired_in_bands():
    clean = [code("ua"[i % 2], 0) for i in range(3000)]
    clean[500] = code("u", 2)
    clean.insert(1001, code("-", 1))
    assert repair._cheapest(bytes(clean)) == (6, "K" * 499 + "DD" + "K" * 500 + "D" + "K" * 1999)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x"),
        (1, 1, "user", "Hello?", "x"),
        (1, 2, "assistant", "Hi!", "x"),
        (1, 2, "assistant", "Hi!", "x"),
        (2, None, "user", "First.", "x"),
        (2, 7, "tool", "Second.\n", "x"),
        (2, 4, "user", " \t\n", "x"),
        (3, 0, None, None, "x"),
        (4, 1, "user", "cut off, " * 20_000, "x"),
        (4, 2, "assistant", "Done.", "x"),
        (None, 0, "user", "Who?", "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_report_of_odd_conversations(turns):
    got = {r.conv_id: tuple(r)[1:8] for r in repair.repair_report(turns).collect()}
    assert got == {
        1: (0, 0, 1, 0, 1, 0 + 2, "KKKD"),
        2: (2, 1, 0, 0, 2, 3, "KDR"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 1, 0, 4, "DD"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }


def test_repaired_turns_and_their_digests(turns):
    repairs = repair.find_repairs(turns)
    rows = sorted(tuple(r) for r in repair.repaired_turns(turns, repairs).collect())
    assert rows == [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "First."),
        (2, 1, "assistant", "Second.\n"),
    ]
    digests = {r.conv_id: r.repaired_sha256 for r in repair.repaired_digests(turns, repairs).collect()}
    whole = lambda conv: "\n".join(f"{role}:{text}" for i, _, role, text in rows if i == conv).encode()
    assert digests == {i: hashlib.sha256(whole(i)).hexdigest() for i in (1, 2, 3, 4, None)}


def test_no_turns(turns):
    assert repair.repair_report(turns.limit(0)).count() == 0
