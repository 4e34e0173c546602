"""First looks at the raw yearly extracts.

Each job filters one extract and returns the first rows in an order.  The
order is completed with the remaining columns so that ties are broken the
same way on every run; ``orderBy(...).limit(n)`` is planned as a distributed
top-n (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.sources.extracts import extract_format, extract_path, read_extract


def _extract(spark: SparkSession, source_dir: str, year: int) -> DataFrame:
    return read_extract(spark, extract_path(source_dir, year, extract_format(spark)))


def first_rows(df: DataFrame, by: str, n: int) -> DataFrame:
    """The first ``n`` rows by ``by`` ascending, ties broken by every other column."""
    order: list[Column] = [F.col(by).asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in df.columns if c != by]
    return df.orderBy(*order).limit(n)


def explore_state(spark: SparkSession, source_dir: str, state: int = S.HOME_STATE) -> DataFrame:
    """Twenty 2011 interviews from one state, earliest interview months first."""
    df = _extract(spark, source_dir, 2011).filter(F.col("_STATE") == state)
    return first_rows(df, "IMONTH", 20)


def explore_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty 2012 interviews that needed five or more call attempts, earliest months first."""
    df = _extract(spark, source_dir, 2012).filter(F.col("NATTMPTS") >= 5)
    return first_rows(df, "IMONTH", 20)


def explore_hiv_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every 2013 interview in state 1 whose respondent reports an HIV test."""
    df = _extract(spark, source_dir, 2013)
    return df.filter((F.col("HIVTST6") == 1) & (F.col("_STATE") == 1)).select("_STATE", "SEQNO", "HIVTST6")


def explore_flu_shot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty 2014 respondents who had a flu shot, from the earliest file months."""
    df = _extract(spark, source_dir, 2014).filter(F.col("FLUSHOT6") == 1)
    return first_rows(df.select("FMONTH", "SEQNO", "FLUSHOT6"), "FMONTH", 20).select("SEQNO", "FLUSHOT6")


def explore_seatbelt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty 2015 interviews whose respondent always wears a seat belt, earliest file months first."""
    df = _extract(spark, source_dir, 2015).filter(F.col("SEATBELT") == 1)
    return first_rows(df, "FMONTH", 20)


# -- the same results as SQL over the extract tables --------------------------------
def _first_rows_sql(year: int, where: str, by: str, columns=S.EXTRACT_COLUMNS, n: int = 20) -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in (by,) + tuple(c for c in columns if c != by))
    return f"SELECT {', '.join(columns)} FROM survey_{year} WHERE {where} ORDER BY {order} LIMIT {n}"


EXPLORE_STATE_SQL = _first_rows_sql(2011, f"_STATE = {S.HOME_STATE}", "IMONTH")
EXPLORE_ATTEMPTS_SQL = _first_rows_sql(2012, "NATTMPTS >= 5", "IMONTH")
EXPLORE_HIV_TEST_SQL = "SELECT _STATE, SEQNO, HIVTST6 FROM survey_2013 WHERE HIVTST6 = 1 AND _STATE = 1"
EXPLORE_FLU_SHOT_SQL = (
    "SELECT SEQNO, FLUSHOT6 FROM (" + _first_rows_sql(2014, "FLUSHOT6 = 1", "FMONTH", ("FMONTH", "SEQNO", "FLUSHOT6")) + ")"
)
EXPLORE_SEATBELT_SQL = _first_rows_sql(2015, "SEATBELT = 1", "FMONTH")
