"""Fieldwork monitoring: late interviews, break-offs and unit mix per state.

These reports help a survey team judge the extracts before modelling them:
how late interviews run after the month their file belongs to (late ones
spill into the next calendar year), how many interviews break off part way
and how much they leave unanswered, and how often weights and heights arrive
in metric codes that cleansing has to convert.  Each reads the extracts
directly and aggregates per state with partial aggregation before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.functions import whole
from healthlake.plans.inputs import modelled, modelled_sql, staged_sql
from healthlake.plans.states import distinct_interviews

#: Disposition codes of a completed and of a partial (broken-off) interview.
COMPLETE, PARTIAL = 1100, 1200


def interview_lag_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interviews per state, survey year and months between the file month and
    the interview month (0 = on time; a January interview of a December file
    counts 1), over each year's distinct rows."""
    rows = distinct_interviews(spark, source_dir)
    lag = ((F.col("IYEAR") - F.col("YEAR")) * 12 + F.col("IMONTH") - F.col("FMONTH")).cast("long")
    return rows.groupBy(whole("_STATE").alias("_STATE"), "YEAR", lag.alias("LAG_MONTHS")).agg(
        F.count(F.lit(1)).alias("INTERVIEWS")
    )


def completion_rate_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete and partial interviews per state and survey year, the partial
    share, and the share of entity answers left blank in partial interviews."""
    rows = distinct_interviews(spark, source_dir)
    partial = F.col("DISPCODE") == PARTIAL
    blanks = sum(F.col(c).isNull().cast("int") for c in S.ENTITY_ANSWERS)
    out = rows.groupBy(whole("_STATE").alias("_STATE"), "YEAR").agg(
        F.count_if(F.col("DISPCODE") == COMPLETE).alias("COMPLETE"),
        F.count_if(partial).alias("PARTIAL"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(partial, blanks)).alias("_blank_partial"),
    )
    return out.select(
        "_STATE", "YEAR", "COMPLETE", "PARTIAL",
        (F.col("PARTIAL") / F.col("_rows")).alias("PARTIAL_SHARE"),
        (F.col("_blank_partial") / (F.col("PARTIAL") * len(S.ENTITY_ANSWERS))).alias("PARTIAL_BLANK_SHARE"),
    )


def metric_unit_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state, over modelled 2011-2013 demographic rows: weights and heights
    given, how many of them in metric codes (9000 + kg / cm), and the shares."""
    demo = modelled(spark, source_dir, S.DEMOGRAPHIC)

    def given(c):
        return F.col(c).isNotNull() & ~F.col(c).isin(7777, 9999)

    def metric(c):
        return F.col(c).between(S.METRIC_LOW, S.METRIC_HIGH)

    out = demo.groupBy("_STATE").agg(
        F.count_if(given("WEIGHT2")).alias("WEIGHTS"),
        F.count_if(metric("WEIGHT2")).alias("METRIC_WEIGHTS"),
        F.count_if(given("HEIGHT3")).alias("HEIGHTS"),
        F.count_if(metric("HEIGHT3")).alias("METRIC_HEIGHTS"),
    )
    return out.select(
        "_STATE", "WEIGHTS", "METRIC_WEIGHTS",
        F.when(F.col("WEIGHTS") > 0, F.col("METRIC_WEIGHTS") / F.col("WEIGHTS")).alias("METRIC_WEIGHT_SHARE"),
        "HEIGHTS", "METRIC_HEIGHTS",
        F.when(F.col("HEIGHTS") > 0, F.col("METRIC_HEIGHTS") / F.col("HEIGHTS")).alias("METRIC_HEIGHT_SHARE"),
    )


# -- the same results as SQL over the extract tables --------------------------------
_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({staged_sql(S.STAGED_YEARS)})"

INTERVIEW_LAG_BY_STATE_YEAR_SQL = f"""
SELECT CAST(round(_STATE) AS BIGINT) AS _STATE, CAST(YEAR AS BIGINT) AS YEAR,
       CAST((IYEAR - YEAR) * 12 + IMONTH - FMONTH AS BIGINT) AS LAG_MONTHS, count(*) AS INTERVIEWS
FROM ({_DISTINCT_SQL})
GROUP BY 1, 2, 3"""

_BLANKS_SQL = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in S.ENTITY_ANSWERS)

COMPLETION_RATE_BY_STATE_YEAR_SQL = f"""
SELECT CAST(round(_STATE) AS BIGINT) AS _STATE, CAST(YEAR AS BIGINT) AS YEAR,
       count(*) FILTER (WHERE DISPCODE = {COMPLETE}) AS COMPLETE,
       count(*) FILTER (WHERE DISPCODE = {PARTIAL}) AS PARTIAL,
       count(*) FILTER (WHERE DISPCODE = {PARTIAL}) / count(*) AS PARTIAL_SHARE,
       sum(CASE WHEN DISPCODE = {PARTIAL} THEN {_BLANKS_SQL} END)
         / (count(*) FILTER (WHERE DISPCODE = {PARTIAL}) * {len(S.ENTITY_ANSWERS)}) AS PARTIAL_BLANK_SHARE
FROM ({_DISTINCT_SQL})
GROUP BY 1, 2"""

METRIC_UNIT_SHARE_BY_STATE_SQL = f"""
WITH d AS ({modelled_sql(S.DEMOGRAPHIC)}),
     c AS (SELECT _STATE,
                  count(*) FILTER (WHERE WEIGHT2 IS NOT NULL AND WEIGHT2 NOT IN (7777, 9999)) AS WEIGHTS,
                  count(*) FILTER (WHERE WEIGHT2 BETWEEN 9001 AND 9998) AS METRIC_WEIGHTS,
                  count(*) FILTER (WHERE HEIGHT3 IS NOT NULL AND HEIGHT3 NOT IN (7777, 9999)) AS HEIGHTS,
                  count(*) FILTER (WHERE HEIGHT3 BETWEEN 9001 AND 9998) AS METRIC_HEIGHTS
           FROM d GROUP BY _STATE)
SELECT _STATE, WEIGHTS, METRIC_WEIGHTS,
       CASE WHEN WEIGHTS > 0 THEN METRIC_WEIGHTS / WEIGHTS END AS METRIC_WEIGHT_SHARE,
       HEIGHTS, METRIC_HEIGHTS,
       CASE WHEN HEIGHTS > 0 THEN METRIC_HEIGHTS / HEIGHTS END AS METRIC_HEIGHT_SHARE
FROM c"""
