"""Stored views over the cleansed tables, for charts and reporting tools.

Each view is Spark SQL stored in the lake's catalog database, so it always
reflects the tables' current contents.  A job (re)builds the cleansed tables
the view reads from the given extracts, publishes the view (replacing any
earlier definition) and returns it.

The averaging views reduce the tobacco table to one row per respondent
(row count and SMOKDAY2 sum) before the join, which gives the average over
all key-equal pairs without enumerating them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.plans.inputs import cleansed_sql, staged
from healthlake.plans.workflow import write_entities
from healthlake.sources.lake import Lake

_SMOKING_PER_RESPONDENT = """
smoking AS (
  SELECT _STATE, SEQNO, count(*) AS n, sum(SMOKDAY2) AS total
  FROM {{db}}.tobacco_use WHERE _STATE = {state} GROUP BY _STATE, SEQNO
)"""


def average_smoking_view_sql(table: str, group: str, keep: str, state: int = S.HOME_STATE) -> str:
    """Mean SMOKDAY2 over key-equal pairs per ``group`` of ``table``, rows filtered by ``keep``."""
    return f"""
WITH answers AS (
  SELECT _STATE, SEQNO, {group} FROM {{db}}.{table} WHERE _STATE = {state} AND {keep}
),{_SMOKING_PER_RESPONDENT.format(state=state)}
SELECT a.{group}, CAST(sum(s.total) AS DOUBLE) / sum(s.n) AS AVERAGE_SMOKDAY2
FROM answers a JOIN smoking s ON a._STATE = s._STATE AND a.SEQNO = s.SEQNO
GROUP BY a.{group}
ORDER BY a.{group}"""


def smoking_by_sex_view_sql(sex: int, column: str, state: int = S.HOME_STATE) -> str:
    """Mean SMOKDAY2 of tobacco rows whose respondent has a demographic row of ``sex``."""
    return f"""
SELECT avg(SMOKDAY2) AS {column}
FROM {{db}}.tobacco_use
WHERE _STATE = {state}
  AND (_STATE, SEQNO) IN (SELECT _STATE, SEQNO FROM {{db}}.demographic WHERE _STATE = {state} AND SEX = {sex})"""


def income_pairs_view_sql(marital: int, answer: str, keep: str, order: str,
                          state: int = S.HOME_STATE) -> str:
    """Income band beside a health answer, one row per key-equal pair, for one marital status."""
    return f"""
SELECT e.INCOME2, l.{answer}
FROM {{db}}.demographic e
JOIN {{db}}.health_status l ON e._STATE = l._STATE AND e.SEQNO = l.SEQNO
WHERE e._STATE = {state} AND l._STATE = {state}
  AND e.INCOME2 NOT IN (77, 99) AND {keep}
  AND (e._STATE, e.SEQNO) IN (
    SELECT _STATE, SEQNO FROM {{db}}.demographic WHERE _STATE = {state} AND MARITAL = {marital})
ORDER BY {order}"""


VIEWS: dict[str, tuple[str, tuple[S.Entity, ...]]] = {
    "v_smoking_general_health": (
        average_smoking_view_sql("health_status", "GENHLTH", "GENHLTH NOT IN (7, 9)"),
        (S.HEALTH_STATUS, S.TOBACCO_USE),
    ),
    "v_smoking_physical_health": (
        average_smoking_view_sql("health_status", "PHYSHLTH", "PHYSHLTH NOT IN (77, 88, 99)"),
        (S.HEALTH_STATUS, S.TOBACCO_USE),
    ),
    "v_smoking_mental_health": (
        average_smoking_view_sql("health_status", "MENTHLTH", "MENTHLTH NOT IN (77, 88, 99)"),
        (S.HEALTH_STATUS, S.TOBACCO_USE),
    ),
    "v_smoking_education": (
        average_smoking_view_sql("demographic", "EDUCA", "EDUCA <> 9"),
        (S.DEMOGRAPHIC, S.TOBACCO_USE),
    ),
    "v_smoking_men": (smoking_by_sex_view_sql(1, "AVERAGE_SMOKDAY2_MEN"), (S.DEMOGRAPHIC, S.TOBACCO_USE)),
    "v_smoking_women": (smoking_by_sex_view_sql(2, "AVERAGE_SMOKDAY2_WOMEN"), (S.DEMOGRAPHIC, S.TOBACCO_USE)),
    "v_income_health_married": (
        income_pairs_view_sql(1, "GENHLTH", "l.GENHLTH NOT IN (7, 9)", "e.INCOME2"),
        (S.DEMOGRAPHIC, S.HEALTH_STATUS),
    ),
    "v_income_mental_divorced": (
        income_pairs_view_sql(2, "MENTHLTH", "l.MENTHLTH NOT IN (77, 88, 99)", "l.GENHLTH"),
        (S.DEMOGRAPHIC, S.HEALTH_STATUS),
    ),
}


def publish_views(lake: Lake, names=None) -> dict[str, DataFrame]:
    """(Re)publish stored views over the tables already in ``lake``."""
    return {name: lake.publish_view(name, VIEWS[name][0]) for name in (names or VIEWS)}


def publish_stored(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all views over the stored entity tables and return their figures.

    Tables that are there already are used as they are; only missing ones are
    built.  One row per row of each view: VIEW_NAME, GROUP_CODE (its first
    column, null for views without groups) and RESULT (its last column).
    """
    lake = Lake.for_source(spark, source_dir)
    needed = dict.fromkeys(e for _, entities in VIEWS.values() for e in entities)
    missing = [e for e in needed if not lake.holds(e.name)]
    if missing:
        write_entities(lake, staged(spark, source_dir), missing)
    for entity in needed:
        lake.attach(entity.name, entity.schema())
    figures = []
    for name, view in publish_views(lake).items():
        group = F.col(view.columns[0]) if len(view.columns) > 1 else F.lit(None)
        figures.append(view.select(
            F.lit(name).alias("VIEW_NAME"), group.cast("long").alias("GROUP_CODE"), F.col(view.columns[-1]).cast("double").alias("RESULT")
        ))
    return reduce(DataFrame.unionByName, figures)


def publish(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Rebuild the cleansed tables view ``name`` reads, then publish and return it."""
    sql, entities = VIEWS[name]
    lake = Lake.for_source(spark, source_dir)
    write_entities(lake, staged(spark, source_dir), entities)
    return lake.publish_view(name, sql)


def v_smoking_general_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """View: mean smoking code per general-health rating, state 48 (7 and 9 left out)."""
    return publish(spark, source_dir, "v_smoking_general_health")


def v_smoking_physical_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """View: mean smoking code for every count of physically unhealthy days, state 48."""
    return publish(spark, source_dir, "v_smoking_physical_health")


def v_smoking_mental_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """View: mean smoking code for every count of mentally unhealthy days, state 48."""
    return publish(spark, source_dir, "v_smoking_mental_health")


def v_smoking_education(spark: SparkSession, source_dir: str) -> DataFrame:
    """View: mean smoking code per education level, state 48, refused level left out."""
    return publish(spark, source_dir, "v_smoking_education")


def v_smoking_men(spark: SparkSession, source_dir: str) -> DataFrame:
    """View: mean smoking code among men of state 48 (one row, null if there are none)."""
    return publish(spark, source_dir, "v_smoking_men")


def v_smoking_women(spark: SparkSession, source_dir: str) -> DataFrame:
    """View: mean smoking code among women of state 48 (one row, null if there are none)."""
    return publish(spark, source_dir, "v_smoking_women")


def v_income_health_married(spark: SparkSession, source_dir: str) -> DataFrame:
    """View: income band beside general health for married respondents of state 48."""
    return publish(spark, source_dir, "v_income_health_married")


def v_income_mental_divorced(spark: SparkSession, source_dir: str) -> DataFrame:
    """View: income band beside poor-mental-health days for divorced respondents of state 48,
    in order of their general-health rating."""
    return publish(spark, source_dir, "v_income_mental_divorced")


# -- each view's rows as brute-force SQL over the extract tables ---------------------
def _average_sql(entity: S.Entity, group: str, keep: str) -> str:
    return f"""
WITH a AS ({cleansed_sql(entity, [S.HOME_STATE])}),
     t AS ({cleansed_sql(S.TOBACCO_USE, [S.HOME_STATE])})
SELECT a.{group}, avg(t.SMOKDAY2) AS AVERAGE_SMOKDAY2
FROM a JOIN t ON a._STATE = t._STATE AND a.SEQNO = t.SEQNO
WHERE {keep} GROUP BY a.{group} ORDER BY 1"""


def _by_sex_sql(sex: int, column: str) -> str:
    return f"""
WITH d AS ({cleansed_sql(S.DEMOGRAPHIC, [S.HOME_STATE])}),
     t AS ({cleansed_sql(S.TOBACCO_USE, [S.HOME_STATE])})
SELECT avg(t.SMOKDAY2) AS {column} FROM t
WHERE EXISTS (SELECT 1 FROM d WHERE d._STATE = t._STATE AND d.SEQNO = t.SEQNO AND d.SEX = {sex})"""


def _income_sql(marital: int, answer: str, keep: str, order: str) -> str:
    return f"""
WITH e AS ({cleansed_sql(S.DEMOGRAPHIC, [S.HOME_STATE])}),
     l AS ({cleansed_sql(S.HEALTH_STATUS, [S.HOME_STATE])})
SELECT e.INCOME2, l.{answer}
FROM e JOIN l ON e._STATE = l._STATE AND e.SEQNO = l.SEQNO
WHERE e.INCOME2 NOT IN (77, 99) AND {keep}
  AND EXISTS (SELECT 1 FROM e m WHERE m._STATE = e._STATE AND m.SEQNO = e.SEQNO AND m.MARITAL = {marital})
ORDER BY {order}"""


V_SMOKING_GENERAL_HEALTH_SQL = _average_sql(S.HEALTH_STATUS, "GENHLTH", "a.GENHLTH NOT IN (7, 9)")
V_SMOKING_PHYSICAL_HEALTH_SQL = _average_sql(S.HEALTH_STATUS, "PHYSHLTH", "a.PHYSHLTH NOT IN (77, 88, 99)")
V_SMOKING_MENTAL_HEALTH_SQL = _average_sql(S.HEALTH_STATUS, "MENTHLTH", "a.MENTHLTH NOT IN (77, 88, 99)")
V_SMOKING_EDUCATION_SQL = _average_sql(S.DEMOGRAPHIC, "EDUCA", "a.EDUCA <> 9")
V_SMOKING_MEN_SQL = _by_sex_sql(1, "AVERAGE_SMOKDAY2_MEN")
V_SMOKING_WOMEN_SQL = _by_sex_sql(2, "AVERAGE_SMOKDAY2_WOMEN")
V_INCOME_HEALTH_MARRIED_SQL = _income_sql(1, "GENHLTH", "l.GENHLTH NOT IN (7, 9)", "e.INCOME2")
V_INCOME_MENTAL_DIVORCED_SQL = _income_sql(2, "MENTHLTH", "l.MENTHLTH NOT IN (77, 88, 99)", "l.GENHLTH")

_PUBLISHED = {
    "v_smoking_general_health": (V_SMOKING_GENERAL_HEALTH_SQL, "GENHLTH", "AVERAGE_SMOKDAY2"),
    "v_smoking_physical_health": (V_SMOKING_PHYSICAL_HEALTH_SQL, "PHYSHLTH", "AVERAGE_SMOKDAY2"),
    "v_smoking_mental_health": (V_SMOKING_MENTAL_HEALTH_SQL, "MENTHLTH", "AVERAGE_SMOKDAY2"),
    "v_smoking_education": (V_SMOKING_EDUCATION_SQL, "EDUCA", "AVERAGE_SMOKDAY2"),
    "v_smoking_men": (V_SMOKING_MEN_SQL, "NULL", "AVERAGE_SMOKDAY2_MEN"),
    "v_smoking_women": (V_SMOKING_WOMEN_SQL, "NULL", "AVERAGE_SMOKDAY2_WOMEN"),
    "v_income_health_married": (V_INCOME_HEALTH_MARRIED_SQL, "INCOME2", "GENHLTH"),
    "v_income_mental_divorced": (V_INCOME_MENTAL_DIVORCED_SQL, "INCOME2", "MENTHLTH"),
}
PUBLISH_STORED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS VIEW_NAME, CAST({group} AS BIGINT) AS GROUP_CODE, CAST({result} AS DOUBLE) AS RESULT FROM ({sql})"
    for name, (sql, group, result) in _PUBLISHED.items()
)
