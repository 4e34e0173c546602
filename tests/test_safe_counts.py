"""Published counts: what linear algebra can work out from the shown numbers."""

from __future__ import annotations

import random

import numpy as np

from healthlake.plans import safe_counts as P
from healthlake.plans.inputs import modelled

CELLS = [(e, i) for e in (*P.EDUCATION, None) for i in (*P.INCOME, None)]


def _sums():
    """One equation per row and column, totals included: its cells add up to its total."""
    lines = [[c for c in CELLS if c[0] == e] for e in (*P.EDUCATION, None)] + [[c for c in CELLS if c[1] == i] for i in (*P.INCOME, None)]
    equations = np.zeros((len(lines), len(CELLS)))
    for n, line in enumerate(lines):
        total = line[-1]
        for cell in line:
            equations[n, CELLS.index(cell)] = -1 if cell == total else 1
    return equations


SUMS = _sums()


def _worked_out(hidden):
    """Hidden cells whose number follows from the shown ones."""
    if not hidden:
        return set()
    unknown = [n for n, c in enumerate(CELLS) if c in hidden]
    part = SUMS[:, unknown]
    rank = np.linalg.matrix_rank(part)
    return {CELLS[n] for k, n in enumerate(unknown) if np.linalg.matrix_rank(np.vstack([part, np.eye(len(unknown))[k]])) == rank}


def _check(counts):
    hidden = P.hidden_cells(counts)
    small = {c for c, n in counts.items() if 1 <= n <= P.SMALL}
    assert small <= hidden and not small & _worked_out(hidden)
    for cell in hidden - small:
        assert small & _worked_out(hidden - {cell})


def test_small_numbers_stay_hidden_and_nothing_else_is(spark, odd, sf001):
    for folder in (odd, sf001):
        published = {}
        for r in P.publish_safe_counts(spark, folder).collect():
            published.setdefault(r["_STATE"], {})[r["EDUCA"], r["INCOME2"]] = r["ROW_COUNT"]
        people = modelled(spark, folder, P.INCOME_ANSWERS).where("EDUCA BETWEEN 1 AND 6 AND INCOME2 BETWEEN 1 AND 8").toPandas()
        assert set(published) == set(people["_STATE"])
        for state, rows in list(people.groupby("_STATE"))[::7]:
            counts = {c: int(((rows["EDUCA"] == c[0]) | (c[0] is None)).mul((rows["INCOME2"] == c[1]) | (c[1] is None)).sum()) for c in CELLS}
            hidden = P.hidden_cells(counts)
            assert published[state] == {c: None if c in hidden else n for c, n in counts.items()}
            _check(counts)


def test_made_up_tables():
    rng = random.Random(2)
    for likely in (0.02, 0.1, 0.5):
        for _ in range(4):
            counts = dict.fromkeys(CELLS, 0)
            for e in P.EDUCATION:
                for i in P.INCOME:
                    n = rng.randrange(12) if rng.random() < likely else rng.randrange(20, 900)
                    for cell in ((e, i), (e, None), (None, i), (None, None)):
                        counts[cell] += n
            _check(counts)
    assert P.hidden_cells(dict.fromkeys(CELLS, 0)) == set()
