"""Answers that go with poor health when they come together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake.functions import whole
from healthlake.plans.factors import FACTORS, NO_ANSWER, answer_code
from healthlake import schema as S
from healthlake.plans.inputs import staged_sql
from healthlake.plans.states import distinct_interviews

#: Combinations that at least this many in a hundred respondents have are listed.
LEAST_PERCENT = 1


def risk_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How common each set of answers is, and the share of those in poor health who gave them all.

    Respondents with the same eight answers are counted first.  Then each
    question in turn is either kept or left out, and the counts are added up
    again, so the work depends on how many codes there are and not on how many
    respondents.
    """
    general = whole("GENHLTH")
    kept = distinct_interviews(spark, source_dir).where(general.between(1, 5))
    counted = kept.groupBy(*[answer_code(c).alias(c) for c in FACTORS]).agg(
        F.count(F.lit(1)).alias("ROW_COUNT"), F.sum((general >= 4).cast("long")).alias("POOR"),
    )
    sums = [F.sum(c).alias(c) for c in ("ROW_COUNT", "POOR")]
    for question in FACTORS:
        with_and_without = F.explode(F.array_distinct(F.array(question, F.lit(None).cast("long"))))
        others = [c for c in FACTORS if c != question]
        counted = counted.select(*others, "ROW_COUNT", "POOR", with_and_without.alias(question)).groupBy(*FACTORS).agg(*sums)
    everyone = F.broadcast(counted.where(" AND ".join(f"{c} IS NULL" for c in FACTORS)).select(F.col("ROW_COUNT").alias("everyone")))
    common = counted.join(everyone, F.col("ROW_COUNT") * 100 >= F.col("everyone") * LEAST_PERCENT)
    return common.select(*FACTORS, "ROW_COUNT", (F.col("POOR") / F.col("ROW_COUNT")).alias("POOR_SHARE"))


def _code_sql(c: str) -> str:
    left_out = ", ".join(map(str, NO_ANSWER.get(c, S.UNSURE_OR_REFUSED)))
    return f"CASE WHEN {c} NOT IN ({left_out}) THEN CAST({c} AS BIGINT) END AS {c}"


RISK_COMBINATIONS_SQL = f"""
WITH kept AS (
  SELECT {', '.join(map(_code_sql, FACTORS))}, GENHLTH >= 4 AS poor
  FROM (SELECT DISTINCT * FROM ({staged_sql(S.STAGED_YEARS)})) WHERE GENHLTH BETWEEN 1 AND 5
)
SELECT {', '.join(FACTORS)}, count(*) AS ROW_COUNT, avg(poor::INT) AS POOR_SHARE FROM kept GROUP BY CUBE ({', '.join(FACTORS)})
HAVING count(*) * 100 >= (SELECT count(*) FROM kept) AND {' AND '.join(f'(grouping({c}) = 1 OR {c} IS NOT NULL)' for c in FACTORS)}"""
