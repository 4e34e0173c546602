"""Lazy inputs shared by the jobs: staged, modelled and cleansed entities.

These build plans only; nothing runs until a job acts.  The jobs that report
on a few states pass them down, so the state filter reaches every extract scan.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from healthlake import schema as S
from healthlake.operators.cleanse import cleanse
from healthlake.operators.model import model_entity, project_entity
from healthlake.sources.extracts import extract_format, extract_path, read_extract, read_extracts


def staged(
    spark: SparkSession, source_dir: str, years: Iterable[int] = S.MODEL_YEARS,
    columns: Sequence[str] = S.EXTRACT_COLUMNS,
) -> DataFrame:
    """The yearly extracts of ``years`` stacked by name, with ``YEAR``."""
    return read_extracts(spark, source_dir, years, columns=columns)


def modelled(
    spark: SparkSession, source_dir: str, entity: S.Entity,
    states: Iterable[int] | None = None, years: Iterable[int] = S.MODEL_YEARS,
) -> DataFrame:
    """An entity over ``years``: split, rounded and de-duplicated."""
    return model_entity(staged(spark, source_dir, years, entity.columns), entity, states)


def cleansed(
    spark: SparkSession, source_dir: str, entity: S.Entity,
    states: Iterable[int] | None = None, years: Iterable[int] = S.MODEL_YEARS,
    metric_height: bool = False,
) -> DataFrame:
    """An entity over ``years``, modelled and then cleansed."""
    return cleanse(modelled(spark, source_dir, entity, states, years), entity, metric_height)


def year_rows(
    spark: SparkSession, source_dir: str, year: int, entity: S.Entity,
    states: Iterable[int] | None = None,
) -> DataFrame:
    """One year's rows of an entity as whole codes, repeated rows kept."""
    rows = read_extract(spark, extract_path(source_dir, year, extract_format(spark)), year, columns=entity.columns)
    return project_entity(rows, entity, states)


# -- the same inputs as plain SQL, for checking jobs against a SQL engine -------
# These build DuckDB SQL over views named after the tables (survey_2011, ...).
# They join, round and de-duplicate in the most direct way, so a job's
# result can be compared with a brute-force evaluation of its definition.

#: Survey years whose extract names a column differently (SQL side only).
SQL_YEAR_RENAMES = {2013: "EMPLOY1 AS EMPLOY"}


def staged_sql(years=S.MODEL_YEARS) -> str:
    """Extract years stacked by column name, with YEAR."""
    parts = []
    for y in years:
        star = f"* RENAME ({SQL_YEAR_RENAMES[y]})" if y in SQL_YEAR_RENAMES else "*"
        parts.append(f"SELECT {y} AS YEAR, {star} FROM survey_{y}")
    return "\nUNION ALL BY NAME\n".join(parts)


def _round_sql(c: str) -> str:
    return f"CAST(round({c}) AS BIGINT) AS {c}"


def _state_in_sql(states) -> str:
    return f"CAST(round(_STATE) AS BIGINT) IN ({', '.join(str(s) for s in states)})"


def year_rows_sql(year: int, entity: S.Entity, states=None) -> str:
    """One year's rows of an entity as whole codes, repeats kept."""
    cols = ", ".join(_round_sql(c) for c in entity.columns)
    where = f" WHERE {_state_in_sql(states)}" if states is not None else ""
    return f"SELECT {cols} FROM ({staged_sql([year])}){where}"


def modelled_sql(entity: S.Entity, states=None, years=S.MODEL_YEARS) -> str:
    """An entity over ``years``: rounded, exact repeats once."""
    where = f" WHERE {_state_in_sql(states)}" if states is not None else ""
    cols = ", ".join(_round_sql(c) for c in entity.columns)
    return f"SELECT DISTINCT {cols} FROM ({staged_sql(years)}){where}"


def cleanse_sql(entity: S.Entity, source: str, metric_height=False, nulls_only=False) -> str:
    """The cleansing rules of ``entity`` applied to the rows of ``source``."""
    cols = []
    for c in entity.columns:
        if c in S.KEY:
            cols.append(c)
        elif nulls_only or entity.name != S.DEMOGRAPHIC.name:
            cols.append(f"coalesce({c}, 0) AS {c}")
        elif c == "CHILDREN":
            cols.append("CASE WHEN CHILDREN > 20 AND CHILDREN NOT IN (88, 99) THEN 0 "
                        "ELSE coalesce(CHILDREN, 0) END AS CHILDREN")
        elif c == "WEIGHT2":
            cols.append("CASE WHEN WEIGHT2 IN (7777, 9000, 9999) THEN 0 "
                        "WHEN WEIGHT2 BETWEEN 9001 AND 9998 THEN (WEIGHT2 - 9000) * 11 // 5 "
                        "ELSE coalesce(WEIGHT2, 0) END AS WEIGHT2")
        elif c == "HEIGHT3":
            metric = ("WHEN HEIGHT3 BETWEEN 9001 AND 9998 THEN (HEIGHT3 - 9000) * 100 // 254 "
                      if metric_height else "")
            cols.append("CASE WHEN HEIGHT3 BETWEEN 200 AND 711 THEN (HEIGHT3 // 100) * 12 + HEIGHT3 % 100 "
                        f"{metric}ELSE coalesce(HEIGHT3, 0) END AS HEIGHT3")
        else:
            cols.append(f"coalesce({c}, 0) AS {c}")
    return f"SELECT {', '.join(cols)} FROM ({source})"


def cleansed_sql(entity: S.Entity, states=None, years=S.MODEL_YEARS, metric_height=False,
                 nulls_only=False) -> str:
    """An entity over ``years``, modelled and cleansed."""
    return cleanse_sql(entity, modelled_sql(entity, states, years), metric_height, nulls_only)
