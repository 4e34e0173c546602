"""Modelling: cut the stacked extracts into typed respondent entities.

``staged`` is any DataFrame with the canonical extract columns (see
:func:`healthlake.sources.extracts.read_extracts`).  An entity keeps its
columns rounded to whole 64-bit codes and drops exact repeats across all
years.  Repeats are removed by a full-row ``distinct``, never by keeping one
row per key: a respondent whose answers differ between two copies keeps both
rows, so the key check reports the conflict instead of hiding it.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.functions import whole
from healthlake.sources.extracts import state_range


def for_states(staged: DataFrame, states: Iterable[int] | None) -> DataFrame:
    """Keep the rows of some states, before any rounding.

    The range predicate on the raw double reaches the parquet scan; the exact
    test on the rounded code is applied by :func:`project_entity`.
    """
    if states is None:
        return staged
    return staged.filter(state_range(list(states)))


def project_entity(
    staged: DataFrame, entity: S.Entity, states: Iterable[int] | None = None,
    keep_year: bool = False,
) -> DataFrame:
    """The entity's columns as whole bigint codes, one row per input row."""
    states = None if states is None else list(states)
    df = for_states(staged, states)
    cols = [whole(c).alias(c) for c in entity.columns]
    if keep_year:
        cols.insert(0, F.col("YEAR"))
    df = df.select(*cols)
    if states is not None:
        df = df.filter(F.col("_STATE").isin(*states))
    return df


def model_entity(
    staged: DataFrame, entity: S.Entity, states: Iterable[int] | None = None
) -> DataFrame:
    """Split, round and de-duplicate one entity over every year in ``staged``.

    Rows equal in every entity column are kept once, whichever year they came
    from.  ``distinct`` is planned as a partial aggregate before the shuffle,
    so a large group of identical copies collapses map-side.
    """
    return project_entity(staged, entity, states).distinct()
