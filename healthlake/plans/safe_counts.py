"""Counts that can be published without giving away small groups."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.plans.inputs import modelled

EDUCATION, INCOME = range(1, 7), range(1, 9)
#: Groups of 1 to this many people are hidden.
SMALL = 9
INCOME_ANSWERS = S.Entity("income", ("EDUCA", "INCOME2"))
Cell = tuple[int | None, int | None]


def _worked_out(hidden: set[Cell]) -> set[Cell]:
    """The hidden cells whose number follows from the shown ones.

    Every row and every column, those of the totals too, adds up.  So these
    are the bridges of the graph whose nodes are the rows and columns and whose
    edges are the hidden cells.
    """
    lines: dict[tuple[str, int | None], list] = {}
    for row, column in hidden:
        lines.setdefault(("row", row), []).append(((row, column), ("column", column)))
        lines.setdefault(("column", column), []).append(((row, column), ("row", row)))
    order, bridges = {}, set()

    def visit(line, by: Cell | None) -> int:
        """The earliest line that can be reached from here other than by ``by``."""
        order[line] = earliest = len(order)
        for cell, other in lines[line]:
            if cell == by:
                continue
            if other in order:
                earliest = min(earliest, order[other])
                continue
            reached = visit(other, cell)
            if reached > order[line]:
                bridges.add(cell)
            earliest = min(earliest, reached)
        return earliest

    for line in lines:
        if line not in order:
            visit(line, None)
    return bridges


def hidden_cells(counts: dict[Cell, int]) -> set[Cell]:
    """The cells of a table with totals to hide, so that no small number can be worked out.

    Starts with everything hidden and shows all cells that it can, totals and
    large numbers first.
    """
    small = {cell for cell, n in counts.items() if 1 <= n <= SMALL}
    hidden = set(counts) if small else set()
    for cell in sorted(hidden - small, key=lambda c: (-(c[0] is None) - (c[1] is None), -counts[c], str(c))):
        if not small & _worked_out(hidden - {cell}):
            hidden.remove(cell)
    return hidden


def _publish(cells: pd.DataFrame) -> pd.DataFrame:
    """A state's counts with all totals, the hidden ones empty."""
    known = {(int(e), int(i)): int(n) for e, i, n in zip(cells["EDUCA"], cells["INCOME2"], cells["n"])}
    counts: dict[Cell, int] = {(e, i): 0 for e in (*EDUCATION, None) for i in (*INCOME, None)}
    for (e, i), n in known.items():
        for cell in ((e, i), (e, None), (None, i), (None, None)):
            counts[cell] += n
    hidden = hidden_cells(counts)
    rows = [(int(cells["_STATE"].iloc[0]), e, i, None if (e, i) in hidden else n) for (e, i), n in counts.items()]
    return pd.DataFrame(rows, columns=["_STATE", "EDUCA", "INCOME2", "ROW_COUNT"]).astype("Int64")


def publish_safe_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How income spreads over education levels in every state, with totals, small groups protected.

    What is decided per state are its 63 numbers, however many people they count.
    """
    people = modelled(spark, source_dir, INCOME_ANSWERS)
    answered = people.where(F.col("EDUCA").isin(*EDUCATION) & F.col("INCOME2").isin(*INCOME))
    cells = answered.groupBy("_STATE", "EDUCA", "INCOME2").agg(F.count(F.lit(1)).alias("n"))
    return cells.groupBy("_STATE").applyInPandas(_publish, "_STATE long, EDUCA long, INCOME2 long, ROW_COUNT long")
