"""Repairs conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Every conversation is aligned
with the strings of that grammar, one for each length it could have: a turn is
kept, given another role, deleted, or an empty turn is put before it, and the
alignment with the lowest cost wins.  As for an edit distance, a table holds the
cost of what remains from every turn and every place in the string on.  Only
cells that could still match the best cost so far are filled in.

A long conversation is aligned in pieces, last piece first; a piece knows what
the rest costs from each state in which it can leave the grammar.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: Turns aligned in one table; the work on a conversation grows with this times its length.
PIECE_TURNS = 16
_NEVER = 1 << 40

#: States of the grammar: nothing yet, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What a finished conversation may cost beyond its last turn.
_END = {START: (0, ""), SYSTEM: (_NEVER, ""), USER: (_NEVER, ""), ASSISTANT: (0, "")}


def _targets(state: int, longest: int) -> list[tuple[str, int]]:
    """Every string of up to ``longest`` roles that can follow a state, and the state it leads to."""
    found = [("", state)]
    for opening in ("", "s") if state == START else ("",):
        first = USER if state == USER else ASSISTANT
        for length in range(1, longest - len(opening) + 1):
            roles = "".join("au"[(i + (first != USER)) % 2] for i in range(length))
            found.append((opening + roles, USER if roles[-1] == "u" else ASSISTANT))
        if opening and longest:
            found.append((opening, SYSTEM))
    return found


def _deficit(extra: int) -> int:
    """The least that it costs to have so many turns more than places, or fewer."""
    return extra * DELETE_COST if extra > 0 else -extra * INSERT_COST


def _align(turns: tuple[tuple[str, str], ...], target: str, most: int) -> tuple[int, str] | None:
    """Cost and edits that turn ``turns`` into ``target``, or None above the cost ``most``.

    Of equally cheap edits the first in ASCII order.
    """
    n, m = len(turns), len(target)
    rest = [[_NEVER] * (m + 2) for _ in range(n + 2)]
    edits = [[""] * (m + 1) for _ in range(n + 1)]
    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            if _deficit(i - j) + _deficit((n - i) - (m - j)) > most:
                continue  # outside the band
            if i == n and j == m:
                rest[i][j] = 0
                continue
            moves = [(rest[i][j + 1] + INSERT_COST, INSERT)] if j < m and target[j] != "s" else []
            if i < n:
                role, fault = turns[i]
                moves.append((rest[i + 1][j] + DELETE_COST, DELETE))
                if fault != DELETE and j < m:
                    kept = rest[i + 1][j + 1] + (TRUNCATED_COST if fault else 0)
                    if role == target[j]:
                        moves.append((kept, KEEP))
                    elif target[j] != "s":
                        moves.append((kept + REROLE_COST, REROLE))
            if moves:
                rest[i][j], edits[i][j] = min(moves)
    if rest[0][0] > most:
        return None
    i, j, audit = 0, 0, []
    while i < n or j < m:
        edit = edits[i][j]
        audit.append(edit)
        i, j = i + (edit != INSERT), j + (edit != DELETE)
    return rest[0][0], "".join(audit)


def _cheapest(piece: tuple[tuple[str, str], ...], state: int, after: dict[int, tuple[int, str]]) -> tuple[int, str]:
    """The cheapest repair of a piece that begins in ``state``, and of all that follows."""
    best = (_NEVER, "")
    stay = sum(fault != DELETE for _, fault in piece)
    # the likeliest lengths first, so that later tables have narrow bands; two empty turns in a row never pay
    for target, end in sorted(_targets(state, 2 * len(piece) + 1), key=lambda t: abs(len(t[0]) - stay)):
        left, audit = after[end]
        if left < _NEVER and (found := _align(piece, target, best[0] - left)):
            best = min(best, (found[0] + left, found[1] + audit))
    return best


def cheapest_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones the first in ASCII order.

    A turn is its role's initial and its fault: ``D`` if it must go, ``T`` if
    it is cut off, else empty.
    """
    after = _END
    for start in range((max(len(turns), 1) - 1) // PIECE_TURNS * PIECE_TURNS, -1, -PIECE_TURNS):
        piece = turns[start:start + PIECE_TURNS]
        after = {state: _cheapest(piece, state, after) for state in ((START,) if start == 0 else range(4))}
    return after[START]


#: Short conversations repeat the same few patterns.
_known_edits = lru_cache(maxsize=1 << 16)(cheapest_edits)

_SPACE = " \t\n\v\f\r"
_FAULTS = ("blank", "duplicate", "truncated")
_SOUND_PAIRS = ("su", "ua", "au")


def repair(turns: list[tuple[str, str]]) -> dict:
    """Faults, cost, audit and repaired turns of one conversation, a list of (role, text)."""
    seen, coded, count = set(), [], dict.fromkeys(_FAULTS, 0)
    for role, text in turns:
        last = text.rstrip(_SPACE)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else ""
        seen.add((role, text))
        if fault:
            count[fault] += 1
        coded.append((role[:1], "T" if fault == "truncated" else DELETE if fault else ""))
    cost, audit = (_known_edits if len(coded) <= PIECE_TURNS else cheapest_edits)(tuple(coded))
    repaired, left, before = [], iter(turns), "a"
    for edit in audit:
        role, text = next(left) if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES["a" if before == "u" else "u"]
        before = role[:1]
        repaired.append({"role": role, "text": text})
    illegal = sum(a + b not in _SOUND_PAIRS for (a, _), (b, _) in zip(coded, coded[1:]))
    return count | {"illegal": illegal, "cost": cost, "audit": audit, "turns": repaired}


REPAIR = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<role: string, text: string>>"


def _repaired(chats: pa.Array) -> pa.Array:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    kind = pa.struct([*[(c, pa.int64()) for c in (*_FAULTS, "illegal", "cost")], ("audit", pa.string()), ("turns", pa.list_(turn))])
    return pa.array([repair([(t["role"], t["text"]) for t in chat]) for chat in chats.to_pylist()], kind)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair.

    ``turns`` has conv_id, turn, role and text.  Returned are conv_id; gaps,
    the turn numbers missing between the first and the last; how many turns are
    blank, a duplicate of an earlier one, or truncated, the first that applies;
    illegal, the neighbours whose roles can't follow each other; and cost,
    audit and turns of the repair.  The audit has one letter per edit: K keeps
    a turn, R gives it another role, D deletes it and I puts an empty one in.

    Turns are ordered by turn, null first, then role and text.  Null roles and
    texts count as empty, rows without a conv_id as one conversation, and
    repeated rows as duplicates.  An empty table gives no rows.  A conversation
    is one value, so it has to fit into a task.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    chats = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.array_sort(F.collect_list(F.struct("turn", empty("role"), empty("text")))).alias("turns"),
    )
    return chats.select("conv_id", "gaps", F.arrow_udf(_repaired, REPAIR)("turns").alias("repair")).select("conv_id", "gaps", "repair.*")
