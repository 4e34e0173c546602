"""Analyses of smoking against health and demographic answers.

Each analysis pairs a cleansed entity with cleansed tobacco answers on the
respondent key and summarises the smoking-frequency code ``SMOKDAY2`` per
value of one answer.  Every pairing of a key repeated on both sides counts,
and the cleansed codes are used as numbers: the 0 that stands for "no
answer" and the unsure / refused codes stay in the averages.

The pair statistics come from :mod:`healthlake.operators.relational`, which
reduces each side to one row per key before the join.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.functions import not_in_codes
from healthlake.operators.relational import pair_average, pair_moments, pair_stddev
from healthlake.plans.inputs import cleansed, cleansed_sql

MEASURE = "SMOKDAY2"
AVERAGE = "AVERAGE_SMOKDAY2"


# -- library functions over cleansed entities ---------------------------------
def average_smoking_by(
    answers: DataFrame, tobacco: DataFrame, group: str, exclude: Sequence[int] = (),
) -> DataFrame:
    """Mean SMOKDAY2 over key-equal pairs per value of ``group``; rows whose
    ``group`` value is in ``exclude`` are left out, 0 stays."""
    if exclude:
        answers = answers.filter(not_in_codes(group, exclude))
    return pair_average(answers, tobacco, [group], MEASURE, AVERAGE)


def smoking_spread_by(
    answers: DataFrame, tobacco: DataFrame, group: str, exclude: Sequence[int] = (),
) -> DataFrame:
    """Sample standard deviation of SMOKDAY2 over pairs per value of ``group``."""
    if exclude:
        answers = answers.filter(not_in_codes(group, exclude))
    return pair_stddev(answers, tobacco, [group], MEASURE, "STANDARD_DEVIATION_SMOKDAY2")


def _home(spark: SparkSession, source_dir: str, entity: S.Entity) -> DataFrame:
    return cleansed(spark, source_dir, entity, states=[S.HOME_STATE])


# -- jobs ---------------------------------------------------------------------
def smoking_by_general_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean smoking-frequency code per general-health rating in state 48.

    Unsure (7) and refused (9) ratings are left out; 0 (no answer) stays.
    One row per rating, ascending.
    """
    out = average_smoking_by(
        _home(spark, source_dir, S.HEALTH_STATUS), _home(spark, source_dir, S.TOBACCO_USE),
        "GENHLTH", S.UNSURE_OR_REFUSED,
    )
    return out.orderBy("GENHLTH")


def smoking_by_physical_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean smoking code for the twelve lowest counts of physically unhealthy
    days in state 48 (77 unsure, 88 none and 99 refused left out)."""
    out = average_smoking_by(
        _home(spark, source_dir, S.HEALTH_STATUS), _home(spark, source_dir, S.TOBACCO_USE),
        "PHYSHLTH", S.DAYS_NOT_COUNTED,
    )
    return out.orderBy("PHYSHLTH").limit(12)


def smoking_by_mental_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean smoking code for the twelve lowest counts of mentally unhealthy
    days in state 48 (77, 88 and 99 left out)."""
    out = average_smoking_by(
        _home(spark, source_dir, S.HEALTH_STATUS), _home(spark, source_dir, S.TOBACCO_USE),
        "MENTHLTH", S.DAYS_NOT_COUNTED,
    )
    return out.orderBy("MENTHLTH").limit(12)


def smoking_by_education(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean smoking code per education level in state 48, without the refused level 9."""
    out = average_smoking_by(
        _home(spark, source_dir, S.DEMOGRAPHIC), _home(spark, source_dir, S.TOBACCO_USE),
        "EDUCA", (S.EDUCATION_REFUSED,),
    )
    return out.orderBy("EDUCA")


def smoking_spread_by_education(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread (sample standard deviation) of the smoking code per education
    level in state 48, without refused (9) and missing (0) levels, from the
    smallest spread up; a one-pair level has no spread and comes first."""
    out = smoking_spread_by(
        _home(spark, source_dir, S.DEMOGRAPHIC), _home(spark, source_dir, S.TOBACCO_USE),
        "EDUCA", (S.EDUCATION_REFUSED, 0),
    )
    return out.orderBy(F.col("STANDARD_DEVIATION_SMOKDAY2").asc_nulls_first())


def smoking_by_children(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean smoking code per number of children in state 48, ordered by that
    mean (88 none and 99 refused left out; 0 stays)."""
    out = average_smoking_by(
        _home(spark, source_dir, S.DEMOGRAPHIC), _home(spark, source_dir, S.TOBACCO_USE),
        "CHILDREN", S.CHILDREN_NOT_COUNTED,
    )
    return out.orderBy(AVERAGE)


def smoking_by_general_health_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean smoking code and pair count per general-health rating, every state at once."""
    health = cleansed(spark, source_dir, S.HEALTH_STATUS).filter(
        not_in_codes("GENHLTH", S.UNSURE_OR_REFUSED)
    )
    tobacco = cleansed(spark, source_dir, S.TOBACCO_USE)
    out = pair_average(health, tobacco, ["_STATE", "GENHLTH"], MEASURE, AVERAGE, with_pairs=True)
    return out.select("_STATE", "GENHLTH", "PAIRS", AVERAGE)


def smoking_by_sex(demographic: DataFrame, tobacco: DataFrame, sexes=(1, 2)) -> DataFrame:
    """Per state and sex: tobacco rows whose respondent has a demographic row
    of that sex (each tobacco row once per sex), and their mean SMOKDAY2."""
    cohorts = demographic.filter(F.col("SEX").isin(*sexes)).select("_STATE", "SEQNO", "SEX").distinct()
    moments = pair_moments(cohorts, tobacco, ["_STATE", "SEX"], MEASURE)
    return moments.select(
        "_STATE", "SEX", F.col("PAIRS").alias("ROWS"),
        (F.col("TOTAL").cast("double") / F.col("PAIRS").cast("double")).alias(AVERAGE),
    )


def smoking_by_sex_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean smoking code among men (SEX 1) and women (SEX 2), every state at once."""
    return smoking_by_sex(
        cleansed(spark, source_dir, S.DEMOGRAPHIC), cleansed(spark, source_dir, S.TOBACCO_USE)
    )


# -- the same results as brute-force SQL over the extract tables ------------------
def _pairs_sql(answers: S.Entity, group: str, keep: str, states=(S.HOME_STATE,), agg: str = "avg",
               alias: str = AVERAGE) -> str:
    return f"""
WITH a AS ({cleansed_sql(answers, states)}),
     t AS ({cleansed_sql(S.TOBACCO_USE, states)})
SELECT a.{group}, {agg}(t.SMOKDAY2) AS {alias}
FROM a JOIN t ON a._STATE = t._STATE AND a.SEQNO = t.SEQNO
WHERE {keep}
GROUP BY a.{group}"""


SMOKING_BY_GENERAL_HEALTH_SQL = _pairs_sql(S.HEALTH_STATUS, "GENHLTH", "a.GENHLTH NOT IN (7, 9)") + "\nORDER BY 1"
SMOKING_BY_PHYSICAL_HEALTH_SQL = (
    _pairs_sql(S.HEALTH_STATUS, "PHYSHLTH", "a.PHYSHLTH NOT IN (77, 88, 99)") + "\nORDER BY 1 LIMIT 12"
)
SMOKING_BY_MENTAL_HEALTH_SQL = (
    _pairs_sql(S.HEALTH_STATUS, "MENTHLTH", "a.MENTHLTH NOT IN (77, 88, 99)") + "\nORDER BY 1 LIMIT 12"
)
SMOKING_BY_EDUCATION_SQL = _pairs_sql(S.DEMOGRAPHIC, "EDUCA", "TRUE") + "\nHAVING a.EDUCA <> 9 ORDER BY 1"
SMOKING_SPREAD_BY_EDUCATION_SQL = (
    _pairs_sql(S.DEMOGRAPHIC, "EDUCA", "TRUE", agg="stddev_samp", alias="STANDARD_DEVIATION_SMOKDAY2")
    + "\nHAVING a.EDUCA NOT IN (9, 0) ORDER BY 2 NULLS FIRST"
)
SMOKING_BY_CHILDREN_SQL = _pairs_sql(S.DEMOGRAPHIC, "CHILDREN", "a.CHILDREN NOT IN (88, 99)") + "\nORDER BY 2"

SMOKING_BY_GENERAL_HEALTH_BY_STATE_SQL = f"""
WITH a AS ({cleansed_sql(S.HEALTH_STATUS)}),
     t AS ({cleansed_sql(S.TOBACCO_USE)})
SELECT a._STATE, a.GENHLTH, count(*) AS PAIRS, avg(t.SMOKDAY2) AS AVERAGE_SMOKDAY2
FROM a JOIN t ON a._STATE = t._STATE AND a.SEQNO = t.SEQNO
WHERE a.GENHLTH NOT IN (7, 9)
GROUP BY a._STATE, a.GENHLTH"""

SMOKING_BY_SEX_BY_STATE_SQL = f"""
WITH d AS ({cleansed_sql(S.DEMOGRAPHIC)}),
     t AS ({cleansed_sql(S.TOBACCO_USE)})
SELECT t._STATE, s.SEX, count(*) AS "ROWS", avg(t.SMOKDAY2) AS AVERAGE_SMOKDAY2
FROM t JOIN (SELECT DISTINCT _STATE, SEQNO, SEX FROM d WHERE SEX IN (1, 2)) s
  ON t._STATE = s._STATE AND t.SEQNO = s.SEQNO
GROUP BY t._STATE, s.SEX"""

