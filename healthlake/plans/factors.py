"""Factors behind health and smoking, measured so that groups can be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.functions import whole
from healthlake.operators.relational import mean_of, pair_sums
from healthlake.plans.inputs import cleansed, cleansed_sql, staged, staged_sql

#: Answers that are no answer, per question; other one-digit questions use 7 and 9.
NO_ANSWER = {
    "INCOME2": S.INCOME_NOT_COUNTED, "PHYSHLTH": S.DAYS_NOT_COUNTED, "MENTHLTH": S.DAYS_NOT_COUNTED,
    "MARITAL": (9,), "EDUCA": (S.EDUCATION_REFUSED,), "EMPLOY": (9,),
}
FACTORS = ("SMOKE100", "USENOW3", "SEATBELT", "FLUSHOT6", "MARITAL", "EDUCA", "EMPLOY", "INCOME2")
OUTCOMES = S.HEALTH_STATUS.answers


def answer_code(c: str) -> Column:
    """A question's code, or null where it says that there is no answer."""
    return F.when(~whole(c).isin(*NO_ANSWER.get(c, S.UNSURE_OR_REFUSED)), whole(c))


def association(counts: DataFrame, group: list[str], a: str, b: str, n: str) -> DataFrame:
    """Cramér's V of the codes ``a`` and ``b`` per group, from their cell counts ``n``.

    Returns ``group``, ROW_COUNT and STRENGTH.  With fewer than two codes on
    either side there is nothing to measure, and STRENGTH is null.
    """
    total_of = lambda *keys: F.sum(n).over(Window.partitionBy(*group, *keys)).cast("double")
    cells = counts.withColumn("_part", F.col(n).cast("double") * F.col(n) / (total_of(a) * total_of(b)))
    sums = cells.groupBy(*group).agg(
        F.sum(n).alias("ROW_COUNT"), F.sum("_part").alias("_parts"),
        F.least(F.count_distinct(a), F.count_distinct(b)).alias("_codes"),
    )
    # chi-square over n is the sum of n_ij^2 / (n_i * n_j), less 1; rounding may take it just past its bounds
    strength = F.sqrt(F.greatest(F.col("_parts") - 1, F.lit(0.0)) / (F.col("_codes") - 1))
    return sums.select(*group, "ROW_COUNT", F.when(F.col("_codes") > 1, F.least(strength, F.lit(1.0))).alias("STRENGTH"))


def risk_factor_associations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly each factor goes with each health answer, per survey year.

    Interviews that repeat exactly count once.  They are counted per factor
    code and the three health answers together before any pair is formed, so
    what follows the first count grows with the number of codes only.  Every
    year, factor and outcome has a row, also when nobody was asked.
    """
    rows = staged(spark, source_dir, S.STAGED_YEARS).distinct()
    answers = rows.select("YEAR", *[answer_code(c).alias(c) for c in FACTORS + OUTCOMES])
    by_factor = answers.unpivot(["YEAR", *OUTCOMES], list(FACTORS), "FACTOR", "FACTOR_CODE").where("FACTOR_CODE IS NOT NULL")
    counted = by_factor.groupBy("YEAR", "FACTOR", "FACTOR_CODE", *OUTCOMES).agg(F.count(F.lit(1)).alias("n"))
    pairs = counted.unpivot(["YEAR", "FACTOR", "FACTOR_CODE", "n"], list(OUTCOMES), "OUTCOME", "OUTCOME_CODE").where("OUTCOME_CODE IS NOT NULL")
    cells = pairs.groupBy("YEAR", "FACTOR", "OUTCOME", "FACTOR_CODE", "OUTCOME_CODE").agg(F.sum("n").alias("n"))
    found = association(cells, ["YEAR", "FACTOR", "OUTCOME"], "FACTOR_CODE", "OUTCOME_CODE", "n")
    each = lambda values: F.explode(F.array(*[F.lit(v) for v in values]))
    grid = (
        spark.range(1).select(each(S.STAGED_YEARS).alias("YEAR"))
        .withColumn("FACTOR", each(FACTORS)).withColumn("OUTCOME", each(OUTCOMES))
    )
    return grid.join(found, ["YEAR", "FACTOR", "OUTCOME"], "left").select(
        F.col("YEAR").cast("long").alias("YEAR"), "FACTOR", "OUTCOME", F.coalesce("ROW_COUNT", F.lit(0)).cast("long").alias("ROW_COUNT"), "STRENGTH"
    )


def adjusted_smoking_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of ever-smokers per state, as counted and as if all states had the same people.

    The adjusted share weighs a state's shares per sex and education by how
    common that group is in all states together.  Groups that a state lacks
    are left out of its weights.
    """
    people = cleansed(spark, source_dir, S.DEMOGRAPHIC).where("SEX IN (1, 2) AND EDUCA BETWEEN 1 AND 6")
    smoked = cleansed(spark, source_dir, S.TOBACCO_USE).where("SMOKE100 IN (1, 2)").select(*S.KEY, (F.col("SMOKE100") == 1).cast("long").alias("YES"))
    groups = pair_sums(people, smoked, ["_STATE", "SEX", "EDUCA"], ["YES"])
    weighed = groups.withColumn("weight", F.sum("PAIRS").over(Window.partitionBy("SEX", "EDUCA")))
    return weighed.groupBy("_STATE").agg(
        F.sum("PAIRS").alias("PAIRS"),
        mean_of(F.sum("PAIRS"), F.sum("SUM_YES")).alias("CRUDE_SHARE"),
        (F.sum(F.col("weight") * F.col("SUM_YES") / F.col("PAIRS")) / F.sum("weight")).alias("ADJUSTED_SHARE"),
    )


# -- the same results as brute-force SQL over the extract tables ------------------
def _association_sql(factor: str, outcome: str) -> str:
    keep = " AND ".join(
        f"{c} IS NOT NULL AND {c} NOT IN ({', '.join(map(str, NO_ANSWER.get(c, S.UNSURE_OR_REFUSED)))})" for c in (factor, outcome)
    )
    return f"""
SELECT y.YEAR, '{factor}' AS FACTOR, '{outcome}' AS OUTCOME, CAST(coalesce(max(c.n), 0) AS BIGINT) AS ROW_COUNT,
       CASE WHEN max(c.r) > 1 AND max(c.c) > 1
            THEN sqrt(sum((c.o - c.e) * (c.o - c.e) / c.e) / (max(c.n) * (least(max(c.r), max(c.c)) - 1))) END AS STRENGTH
FROM years y LEFT JOIN (
  WITH kept AS (SELECT YEAR, {factor} AS f, {outcome} AS h FROM people WHERE {keep}),
       fs AS (SELECT YEAR, f, count(*) AS nf FROM kept GROUP BY ALL),
       hs AS (SELECT YEAR, h, count(*) AS nh FROM kept GROUP BY ALL),
       cells AS (SELECT YEAR, f, h, count(*) AS o FROM kept GROUP BY ALL),
       sizes AS (SELECT YEAR, count(*) AS n, count(DISTINCT f) AS r, count(DISTINCT h) AS c FROM kept GROUP BY ALL)
  SELECT fs.YEAR, n, r, c, coalesce(o, 0) AS o, CAST(nf AS DOUBLE) * nh / n AS e
  FROM fs JOIN hs ON fs.YEAR = hs.YEAR JOIN sizes ON sizes.YEAR = fs.YEAR
  LEFT JOIN cells ON cells.YEAR = fs.YEAR AND cells.f = fs.f AND cells.h = hs.h
) c ON c.YEAR = y.YEAR
GROUP BY y.YEAR"""


RISK_FACTOR_ASSOCIATIONS_SQL = (
    f"WITH people AS (SELECT DISTINCT * FROM ({staged_sql(S.STAGED_YEARS)})),\n"
    f"years AS (SELECT CAST(unnest({list(S.STAGED_YEARS)}) AS BIGINT) AS YEAR)\n"
    + "\nUNION ALL\n".join(_association_sql(f, o) for f in FACTORS for o in OUTCOMES)
)

ADJUSTED_SMOKING_BY_STATE_SQL = f"""
WITH kept AS (
  SELECT d._STATE, SEX, EDUCA, SMOKE100 = 1 AS yes
  FROM ({cleansed_sql(S.DEMOGRAPHIC)}) d JOIN ({cleansed_sql(S.TOBACCO_USE)}) t ON d._STATE = t._STATE AND d.SEQNO = t.SEQNO
  WHERE SEX IN (1, 2) AND EDUCA BETWEEN 1 AND 6 AND SMOKE100 IN (1, 2)
), weights AS (SELECT SEX, EDUCA, count(*) / (SELECT count(*) FROM kept) AS w FROM kept GROUP BY ALL),
shares AS (SELECT _STATE, SEX, EDUCA, avg(yes::INT) AS share FROM kept GROUP BY ALL),
adjusted AS (SELECT _STATE, sum(w * share) / sum(w) AS a FROM shares JOIN weights USING (SEX, EDUCA) GROUP BY _STATE)
SELECT _STATE, count(*) AS PAIRS, avg(yes::INT) AS CRUDE_SHARE, any_value(a) AS ADJUSTED_SHARE
FROM kept JOIN adjusted USING (_STATE) GROUP BY _STATE"""
