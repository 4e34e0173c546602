"""State-level reports: summaries, side-by-side comparisons, trends, estimates.

Grouping by state is the skewed axis of this data (a few states hold a large
share of the interviews).  Every aggregate here is planned as a partial
aggregate before the shuffle, so a large state is combined map-side and never
lands whole in one task; distinct counts are split into a per-(state,
respondent) step first.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.functions import whole
from healthlake.operators.quality import value_counts
from healthlake.operators.relational import pair_counts, pair_sums
from healthlake.plans.inputs import cleansed, cleansed_sql, staged_sql
from healthlake.sources.extracts import read_extracts
from healthlake.sources.lake import Lake

COMPARED_STATES = (S.HOME_STATE, S.PEER_STATE)


# -- per-state summary tables and their stacked view ------------------------------
def state_summary(rows: DataFrame, averages: dict[str, str]) -> DataFrame:
    """One row per state present: STATE (the mean state code) and the named means."""
    return rows.groupBy("_STATE").agg(
        F.avg("_STATE").alias("STATE"),
        *[F.avg(src).alias(name) for name, src in averages.items()],
    ).drop("_STATE")


def publish_state_summaries(
    spark: SparkSession, source_dir: str, report: str, entity: S.Entity,
    averages: dict[str, str], states: Sequence[int] = COMPARED_STATES,
) -> DataFrame:
    """Store one summary table per state, then a view stacking them.

    Each state's summary reads only that state's rows (the filter reaches
    the extract scans).  Returns the view ``v_<report>``.
    """
    lake = Lake.for_source(spark, source_dir)
    names = [f"{report}_{state}" for state in states]

    def store(state: int, name: str) -> None:
        summary = state_summary(cleansed(spark, source_dir, entity, states=[state]), averages)
        lake.write_table(summary, name, partition_by=())

    # The per-state tables are independent: write them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        for future in [pool.submit(store, s, n) for s, n in zip(states, names)]:
            future.result()
    body = "\nUNION ALL\n".join(f"SELECT * FROM {{db}}.`{n}`" for n in names)
    return lake.publish_view(f"v_{report}", body)


def state_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """States 48 and 25 side by side: mean education, income and employment codes."""
    return publish_state_summaries(
        spark, source_dir, "state_demographics", S.DEMOGRAPHIC,
        {"EDUCATION": "EDUCA", "INCOME": "INCOME2", "EMPLOYMENT": "EMPLOY"},
    )


def state_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """States 48 and 25 side by side: mean general, physical and mental health codes."""
    return publish_state_summaries(
        spark, source_dir, "state_health", S.HEALTH_STATUS,
        {c: c for c in S.HEALTH_STATUS.answers},
    )


def state_tobacco(spark: SparkSession, source_dir: str) -> DataFrame:
    """States 48 and 25 side by side: mean tobacco answer codes."""
    return publish_state_summaries(
        spark, source_dir, "state_tobacco", S.TOBACCO_USE,
        {c: c for c in S.TOBACCO_USE.answers},
    )


# -- side-by-side comparisons of two states ----------------------------------------
def _for_state(col: str, state: int):
    return F.when(F.col("_STATE") == state, F.col(col))


def income_by_education(spark: SparkSession, source_dir: str,
                        states: Sequence[int] = COMPARED_STATES) -> DataFrame:
    """Mean income code per education level in two states, side by side; a
    level present in only one state gives no row."""
    a, b = states
    demo = cleansed(spark, source_dir, S.DEMOGRAPHIC, states=states)
    out = demo.groupBy("EDUCA").agg(
        F.avg(_for_state("INCOME2", a)).alias(f"AVERAGE_INCOME2_{a}"),
        F.avg(_for_state("INCOME2", b)).alias(f"AVERAGE_INCOME2_{b}"),
        F.count(_for_state("INCOME2", a)).alias("_na"),
        F.count(_for_state("INCOME2", b)).alias("_nb"),
    )
    return out.filter((F.col("_na") > 0) & (F.col("_nb") > 0)).drop("_na", "_nb")


def health_by_sex(spark: SparkSession, source_dir: str,
                  states: Sequence[int] = COMPARED_STATES) -> DataFrame:
    """Mean general, physical and mental health codes per sex in two states,
    over demographic / health-status pairs of each respondent."""
    a, b = states
    measures = list(S.HEALTH_STATUS.answers)
    sums = pair_sums(
        cleansed(spark, source_dir, S.DEMOGRAPHIC, states=states),
        cleansed(spark, source_dir, S.HEALTH_STATUS, states=states),
        ["_STATE", "SEX"], measures,
    )
    aggs, present = [], []
    for state in (a, b):
        pairs = F.sum(_for_state("PAIRS", state))
        present.append(F.col(f"_pairs_{state}") > 0)
        aggs.append(pairs.alias(f"_pairs_{state}"))
        for m in measures:
            aggs.append((F.sum(_for_state(f"SUM_{m}", state)).cast("double") / pairs.cast("double")).alias(f"{m}_{state}"))
    out = sums.groupBy("SEX").agg(*aggs).filter(present[0] & present[1])
    return out.select("SEX", *[f"{m}_{s}" for s in (a, b) for m in measures])


def smoking_by_income(spark: SparkSession, source_dir: str,
                      states: Sequence[int] = COMPARED_STATES) -> DataFrame:
    """How ever-smoked answers spread over income bands in two states: pair
    counts per (INCOME2, SMOKE100) present in both."""
    a, b = states
    counts = pair_counts(
        cleansed(spark, source_dir, S.DEMOGRAPHIC, states=states),
        cleansed(spark, source_dir, S.TOBACCO_USE, states=states),
        ["_STATE", "INCOME2"], ["SMOKE100"],
    )
    out = counts.groupBy("INCOME2", "SMOKE100").agg(
        F.sum(_for_state("PAIRS", a)).alias(f"PAIRS_{a}"),
        F.sum(_for_state("PAIRS", b)).alias(f"PAIRS_{b}"),
    )
    return out.filter(F.col(f"PAIRS_{a}").isNotNull() & F.col(f"PAIRS_{b}").isNotNull())


# -- every state at once -------------------------------------------------------------
def all_state_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state's respondents and mean demographic, health and tobacco codes."""
    demo = cleansed(spark, source_dir, S.DEMOGRAPHIC).groupBy("_STATE").agg(
        F.count_distinct("SEQNO").alias("RESPONDENTS"),
        F.avg("EDUCA").alias("EDUCA"),
        F.avg("INCOME2").alias("INCOME2"),
    )
    health = cleansed(spark, source_dir, S.HEALTH_STATUS).groupBy("_STATE").agg(
        F.avg("GENHLTH").alias("GENHLTH"), F.avg("MENTHLTH").alias("MENTHLTH")
    )
    tobacco = cleansed(spark, source_dir, S.TOBACCO_USE).groupBy("_STATE").agg(
        F.avg("SMOKE100").alias("SMOKE100"), F.avg("SMOKDAY2").alias("SMOKDAY2")
    )
    out = demo.join(health, "_STATE", "left").join(tobacco, "_STATE", "left")
    return out.select("_STATE", "RESPONDENTS", "EDUCA", "INCOME2", "GENHLTH", "MENTHLTH", "SMOKE100", "SMOKDAY2")


def distinct_interviews(spark: SparkSession, source_dir: str, years=S.STAGED_YEARS) -> DataFrame:
    """All extract rows with YEAR, each distinct row of a year once."""
    return read_extracts(spark, source_dir, years).distinct()


def _mean_within(col: str, low: int, high: int):
    return F.avg(F.when(F.col(col).between(low, high), F.col(col)))


def state_year_health_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Self-rated health per state and survey year over all five extracts:
    respondents, and mean ratings and unhealthy days without no-answer codes."""
    rows = distinct_interviews(spark, source_dir)
    return rows.groupBy(whole("_STATE").alias("_STATE"), "YEAR").agg(
        F.count_distinct("SEQNO").alias("RESPONDENTS"),
        _mean_within("GENHLTH", 1, 5).alias("AVERAGE_GENHLTH"),
        _mean_within("PHYSHLTH", 1, 30).alias("AVERAGE_PHYSHLTH"),
        _mean_within("MENTHLTH", 1, 30).alias("AVERAGE_MENTHLTH"),
    )


def answer_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each raw answer code occurs per year, state and question,
    over each year's distinct rows; a null answer is counted as its own value."""
    rows = distinct_interviews(spark, source_dir).select(
        "YEAR", whole("_STATE").alias("_STATE"), *S.ENTITY_ANSWERS
    )
    counts = value_counts(rows, S.ENTITY_ANSWERS, group=("YEAR", "_STATE"))
    return counts.select("YEAR", "_STATE", "COLUMN_NAME", "VALUE", "ROW_COUNT")


#: Relative standard deviation asked of the distinct-count sketch.
RESPONDENT_SKETCH_RSD = 0.01
#: Rank accuracy of the quantile sketch (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_respondents_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct respondents per state and survey year, from a
    HyperLogLog++ sketch merged across tasks (about 1% relative error)."""
    rows = read_extracts(spark, source_dir, S.STAGED_YEARS)
    return rows.groupBy(whole("_STATE").alias("_STATE"), "YEAR").agg(
        F.approx_count_distinct("SEQNO", rsd=RESPONDENT_SKETCH_RSD).cast("double").alias("APPROX_RESPONDENTS")
    )


def approx_weight_height_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated quartiles of cleansed weight (pounds, above 0) and height
    (inches, 1 to 199) per state, from mergeable quantile sketches."""
    demo = cleansed(spark, source_dir, S.DEMOGRAPHIC)
    weight = F.when(F.col("WEIGHT2") > 0, F.col("WEIGHT2").cast("double"))
    height = F.when(F.col("HEIGHT3").between(1, 199), F.col("HEIGHT3").cast("double"))
    quartiles = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    out = demo.groupBy("_STATE").agg(
        F.percentile_approx(weight, quartiles, QUANTILE_ACCURACY).alias("_w"),
        F.percentile_approx(height, quartiles, QUANTILE_ACCURACY).alias("_h"),
        F.count(weight).alias("_nw"),
        F.count(height).alias("_nh"),
    )
    return out.filter((F.col("_nw") > 0) | (F.col("_nh") > 0)).select(
        "_STATE",
        *[F.col("_w")[i].alias(n) for i, n in enumerate(("WEIGHT_Q1", "WEIGHT_MEDIAN", "WEIGHT_Q3"))],
        *[F.col("_h")[i].alias(n) for i, n in enumerate(("HEIGHT_Q1", "HEIGHT_MEDIAN", "HEIGHT_Q3"))],
    )



# -- the same results as brute-force SQL over the extract tables ---------------------
def _summary_sql(entity: S.Entity, averages: dict[str, str]) -> str:
    cols = ", ".join(f"avg({src}) AS {name}" for name, src in averages.items())
    states = ", ".join(str(s) for s in COMPARED_STATES)
    return (f"SELECT avg(_STATE) AS STATE, {cols} FROM ({cleansed_sql(entity, COMPARED_STATES)}) "
            f"WHERE _STATE IN ({states}) GROUP BY _STATE")


STATE_DEMOGRAPHICS_SQL = _summary_sql(
    S.DEMOGRAPHIC, {"EDUCATION": "EDUCA", "INCOME": "INCOME2", "EMPLOYMENT": "EMPLOY"})
STATE_HEALTH_SQL = _summary_sql(S.HEALTH_STATUS, {c: c for c in S.HEALTH_STATUS.answers})
STATE_TOBACCO_SQL = _summary_sql(S.TOBACCO_USE, {c: c for c in S.TOBACCO_USE.answers})

INCOME_BY_EDUCATION_SQL = f"""
WITH d AS ({cleansed_sql(S.DEMOGRAPHIC, COMPARED_STATES)}),
     a AS (SELECT EDUCA, avg(INCOME2) AS m FROM d WHERE _STATE = {S.HOME_STATE} GROUP BY EDUCA),
     b AS (SELECT EDUCA, avg(INCOME2) AS m FROM d WHERE _STATE = {S.PEER_STATE} GROUP BY EDUCA)
SELECT a.EDUCA, a.m AS AVERAGE_INCOME2_{S.HOME_STATE}, b.m AS AVERAGE_INCOME2_{S.PEER_STATE}
FROM a JOIN b ON a.EDUCA = b.EDUCA"""

HEALTH_BY_SEX_SQL = f"""
WITH d AS ({cleansed_sql(S.DEMOGRAPHIC, COMPARED_STATES)}),
     h AS ({cleansed_sql(S.HEALTH_STATUS, COMPARED_STATES)}),
     p AS (SELECT d._STATE, d.SEX, avg(h.GENHLTH) AS g, avg(h.PHYSHLTH) AS ph, avg(h.MENTHLTH) AS mh
           FROM d JOIN h ON d._STATE = h._STATE AND d.SEQNO = h.SEQNO GROUP BY d._STATE, d.SEX)
SELECT a.SEX, a.g AS GENHLTH_{S.HOME_STATE}, a.ph AS PHYSHLTH_{S.HOME_STATE}, a.mh AS MENTHLTH_{S.HOME_STATE},
       b.g AS GENHLTH_{S.PEER_STATE}, b.ph AS PHYSHLTH_{S.PEER_STATE}, b.mh AS MENTHLTH_{S.PEER_STATE}
FROM (SELECT * FROM p WHERE _STATE = {S.HOME_STATE}) a
JOIN (SELECT * FROM p WHERE _STATE = {S.PEER_STATE}) b ON a.SEX = b.SEX"""

SMOKING_BY_INCOME_SQL = f"""
WITH d AS ({cleansed_sql(S.DEMOGRAPHIC, COMPARED_STATES)}),
     t AS ({cleansed_sql(S.TOBACCO_USE, COMPARED_STATES)}),
     p AS (SELECT d._STATE, d.INCOME2, t.SMOKE100, count(*) AS n
           FROM d JOIN t ON d._STATE = t._STATE AND d.SEQNO = t.SEQNO GROUP BY d._STATE, d.INCOME2, t.SMOKE100)
SELECT a.INCOME2, a.SMOKE100, a.n AS PAIRS_{S.HOME_STATE}, b.n AS PAIRS_{S.PEER_STATE}
FROM (SELECT * FROM p WHERE _STATE = {S.HOME_STATE}) a
JOIN (SELECT * FROM p WHERE _STATE = {S.PEER_STATE}) b ON a.INCOME2 = b.INCOME2 AND a.SMOKE100 = b.SMOKE100"""

ALL_STATE_PROFILES_SQL = f"""
WITH d AS (SELECT _STATE, count(DISTINCT SEQNO) AS RESPONDENTS, avg(EDUCA) AS EDUCA, avg(INCOME2) AS INCOME2
           FROM ({cleansed_sql(S.DEMOGRAPHIC)}) GROUP BY _STATE),
     h AS (SELECT _STATE, avg(GENHLTH) AS GENHLTH, avg(MENTHLTH) AS MENTHLTH
           FROM ({cleansed_sql(S.HEALTH_STATUS)}) GROUP BY _STATE),
     t AS (SELECT _STATE, avg(SMOKE100) AS SMOKE100, avg(SMOKDAY2) AS SMOKDAY2
           FROM ({cleansed_sql(S.TOBACCO_USE)}) GROUP BY _STATE)
SELECT d._STATE, d.RESPONDENTS, d.EDUCA, d.INCOME2, h.GENHLTH, h.MENTHLTH, t.SMOKE100, t.SMOKDAY2
FROM d LEFT JOIN h ON d._STATE = h._STATE LEFT JOIN t ON d._STATE = t._STATE"""

_DISTINCT_INTERVIEWS_SQL = f"SELECT DISTINCT * FROM ({staged_sql(S.STAGED_YEARS)})"

STATE_YEAR_HEALTH_TRENDS_SQL = f"""
SELECT CAST(round(_STATE) AS BIGINT) AS _STATE, CAST(YEAR AS BIGINT) AS YEAR,
       count(DISTINCT SEQNO) AS RESPONDENTS,
       avg(CASE WHEN GENHLTH BETWEEN 1 AND 5 THEN GENHLTH END) AS AVERAGE_GENHLTH,
       avg(CASE WHEN PHYSHLTH BETWEEN 1 AND 30 THEN PHYSHLTH END) AS AVERAGE_PHYSHLTH,
       avg(CASE WHEN MENTHLTH BETWEEN 1 AND 30 THEN MENTHLTH END) AS AVERAGE_MENTHLTH
FROM ({_DISTINCT_INTERVIEWS_SQL})
GROUP BY 1, 2"""

_ANSWER_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT YEAR, _STATE, '{c}' AS COLUMN_NAME, {c} AS VALUE FROM answers" for c in S.ENTITY_ANSWERS
)

ANSWER_FREQUENCIES_SQL = f"""
WITH answers AS ({_DISTINCT_INTERVIEWS_SQL})
SELECT CAST(YEAR AS BIGINT) AS YEAR, CAST(round(_STATE) AS BIGINT) AS _STATE, COLUMN_NAME,
       VALUE, count(*) AS ROW_COUNT
FROM ({_ANSWER_ROWS_SQL})
GROUP BY 1, 2, 3, 4"""
