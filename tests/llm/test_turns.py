"""Conversation repair against every possible list of edits. All turns are made up for the tests."""

import itertools
import random
import re
import time

from healthlake.llm import turns as T

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(coded):
    """The cheapest edits found by trying all: per turn one of K, R to u, R to a, D, with up to one new turn before each and at the end."""
    best = (1 << 40, "")
    options = [[("D", "", 2)] if fault == "D" else [("D", "", 2), ("K", role, 5 * bool(fault)), ("R", "u", 1 + 5 * bool(fault)), ("R", "a", 1 + 5 * bool(fault))] for role, fault in coded]
    new = [("", "", 0), ("I", "u", 5), ("I", "a", 5)]
    slots = [new]
    for option in options:
        slots += [option, new]
    for chosen in itertools.product(*slots):
        if all(len(role) == 1 for edit, role, _ in chosen if edit in tuple("KRI")) and SOUND.fullmatch("".join(role for _, role, _ in chosen)):
            best = min(best, (sum(cost for _, _, cost in chosen), "".join(edit for edit, _, _ in chosen)))
    return best


def some_turns(rng, n):
    return tuple((rng.choice("suaux"), rng.choice(["", "", "", "T", "D"])) for _ in range(n))


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(5)
    for n in (0, 1, 2, 3, 4):
        for _ in range(40 if n < 4 else 15):
            coded = some_turns(rng, n)
            assert T.cheapest_edits(coded) == every_repair(coded), coded


def test_pieces_change_nothing(monkeypatch):
    rng = random.Random(6)
    for _ in range(60):
        coded = some_turns(rng, rng.randrange(1, 14))
        whole = T.cheapest_edits(coded)
        with monkeypatch.context() as patch:
            patch.setattr(T, "PIECE_TURNS", 3)
            assert T.cheapest_edits(coded) == whole, coded


def test_a_long_conversation_takes_time_in_proportion():
    start = time.time()
    cost, audit = T.cheapest_edits(some_turns(random.Random(7), 5000))
    assert cost > 0 and len(audit) >= 5000 and time.time() - start < 30


def test_repair_of_odd_turns(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 4, "user", "Bye"), (1, None, "system", "Be kind. "),
        (2, None, None, None), (2, None, "user", " \n"), (None, 3, "assistant", "Alone."), (None, 3, "user", "Question?"),
        (3, 7, "user", "a b c. " * 100_000),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS cost", "2 AS turns")
    found = {r["conv_id"]: r for r in T.repair_conversations(frame).collect()}
    one = found[1]
    assert [one[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [2, 0, 1, 1, 1, 4, "KKKDD"]
    assert [t["role"] for t in one["turns"]] == ["system", "user", "assistant"]
    assert (found[2]["gaps"], found[2]["blank"], found[2]["audit"], found[2]["turns"]) == (0, 2, "DD", [])
    assert (found[None]["audit"], found[None]["cost"]) == ("RR", 2)
    assert found[3]["audit"] == "D"
    assert T.repair_conversations(frame.limit(0)).count() == 0
