"""Join queries on one or two years of uncleansed answers, showing a few pairs.

These join rows on a shared answer or on the state, so a join value can pair
thousands of rows with thousands of rows.  Only twelve joined rows are ever
shown, so each side first keeps its first twelve rows per join value
(:func:`healthlake.operators.relational.bounded_pair_join`): the result is
the same as joining everything, and the work stays linear in the input.
Rows are ordered by sequence numbers (and then the shown column) so the
twelve are the same on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.operators.relational import bounded_pair_join
from healthlake.plans.inputs import year_rows, year_rows_sql

SHOWN = 12


def _rows(spark, source_dir, year, entity):
    return year_rows(spark, source_dir, year, entity, states=[S.HOME_STATE])


def _pairs(x: DataFrame, y: DataFrame, on, how: str, shown: str,
           x_tie: tuple[str, ...] = (), y_tie: tuple[str, ...] = ()) -> DataFrame:
    """The first pairs by (x.SEQNO, y.SEQNO, ties), showing column ``shown`` (``x.`` or ``y.``)."""
    x_order = ("SEQNO",) + x_tie
    y_order = ("SEQNO",) + y_tie
    order = [F.col(f"x.{c}").asc_nulls_first() for c in x_order] + [
        F.col(f"y.{c}").asc_nulls_first() for c in y_order
    ]
    joined = bounded_pair_join(x, y, on, how, SHOWN, x_order, y_order, order)
    side, column = shown.split(".")
    return joined.select(F.col(f"{side}.{column}").alias(column))


def same_health_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """2011 and 2012 respondents of state 48 with equal general health: the
    twelve smallest 2011 sequence numbers among the pairs, repeats included."""
    x = _rows(spark, source_dir, 2011, S.HEALTH_STATUS)
    y = _rows(spark, source_dir, 2012, S.HEALTH_STATUS)
    return _pairs(x, y, [("GENHLTH", "GENHLTH")], "inner", "x.SEQNO")


def same_health_in_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve 2011 sequence numbers of state-48 pairs with equal general health."""
    x = _rows(spark, source_dir, 2011, S.HEALTH_STATUS)
    y = _rows(spark, source_dir, 2012, S.HEALTH_STATUS)
    return _pairs(x, y, [("GENHLTH", "GENHLTH")], "inner", "x.SEQNO")


def care_with_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """2011 state-48 health-care rows left-joined to health-status rows on the
    respondent: twelve health-care sequence numbers.

    Every left row has at least one joined row, so the first twelve left rows
    hold the first twelve pairs; only their respondents are looked up.
    """
    x = _rows(spark, source_dir, 2011, S.HEALTH_CARE).orderBy(F.col("SEQNO").asc_nulls_first()).limit(SHOWN)
    respondents = F.broadcast(x.select(*S.KEY).distinct())
    y = _rows(spark, source_dir, 2011, S.HEALTH_STATUS).select(*S.KEY).join(respondents, list(S.KEY), "left_semi")
    return x.join(y, list(S.KEY), "left").orderBy(F.col("SEQNO").asc_nulls_first()).limit(SHOWN).select("SEQNO")


def demographic_tobacco_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """2011 state-48 demographic rows right-joined to tobacco rows on the state:
    the tobacco sequence numbers of the first twelve pairs by demographic
    sequence number."""
    x = _rows(spark, source_dir, 2011, S.DEMOGRAPHIC)
    y = _rows(spark, source_dir, 2011, S.TOBACCO_USE)
    return _pairs(x, y, [("_STATE", "_STATE")], "right", "y.SEQNO")


def tobacco_health_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """2011 state-48 tobacco rows joined to health-status rows on the state:
    twelve tobacco sequence numbers."""
    x = _rows(spark, source_dir, 2011, S.TOBACCO_USE)
    y = _rows(spark, source_dir, 2011, S.HEALTH_STATUS)
    return _pairs(x, y, [("_STATE", "_STATE")], "inner", "x.SEQNO")


def same_children_employment(spark: SparkSession, source_dir: str) -> DataFrame:
    """2011 and 2012 state-48 respondents with as many children: the 2012
    employment answers of twelve pairs."""
    x = _rows(spark, source_dir, 2011, S.DEMOGRAPHIC)
    y = _rows(spark, source_dir, 2012, S.DEMOGRAPHIC)
    return _pairs(x, y, [("CHILDREN", "CHILDREN")], "inner", "y.EMPLOY", y_tie=("EMPLOY",))


# -- the same results as a plain SQL join over the extract tables -------------------
def _pairs_sql(x_year: int, x_entity: S.Entity, y_year: int, y_entity: S.Entity, on: str, how: str,
               shown: str, order: str) -> str:
    x = year_rows_sql(x_year, x_entity, [S.HOME_STATE])
    y = year_rows_sql(y_year, y_entity, [S.HOME_STATE])
    return f"SELECT {shown} FROM ({x}) x {how} JOIN ({y}) y ON {on} ORDER BY {order} LIMIT {SHOWN}"


_BY_SEQNO = "x.SEQNO NULLS FIRST, y.SEQNO NULLS FIRST"
SAME_HEALTH_ORDERED_SQL = _pairs_sql(
    2011, S.HEALTH_STATUS, 2012, S.HEALTH_STATUS, "x.GENHLTH = y.GENHLTH", "INNER", "x.SEQNO", _BY_SEQNO)
SAME_HEALTH_IN_STATE_SQL = SAME_HEALTH_ORDERED_SQL
CARE_WITH_HEALTH_SQL = _pairs_sql(
    2011, S.HEALTH_CARE, 2011, S.HEALTH_STATUS, "x._STATE = y._STATE AND x.SEQNO = y.SEQNO", "LEFT",
    "x.SEQNO", _BY_SEQNO)
DEMOGRAPHIC_TOBACCO_PAIRS_SQL = _pairs_sql(
    2011, S.DEMOGRAPHIC, 2011, S.TOBACCO_USE, "x._STATE = y._STATE", "RIGHT", "y.SEQNO", _BY_SEQNO)
TOBACCO_HEALTH_PAIRS_SQL = _pairs_sql(
    2011, S.TOBACCO_USE, 2011, S.HEALTH_STATUS, "x._STATE = y._STATE", "INNER", "x.SEQNO", _BY_SEQNO)
SAME_CHILDREN_EMPLOYMENT_SQL = _pairs_sql(
    2011, S.DEMOGRAPHIC, 2012, S.DEMOGRAPHIC, "x.CHILDREN = y.CHILDREN", "INNER", "y.EMPLOY",
    _BY_SEQNO + ", y.EMPLOY NULLS FIRST")
