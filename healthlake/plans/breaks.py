"""The month in which a state's health answers shifted most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.functions import whole
from healthlake.plans.inputs import staged_sql
from healthlake.plans.states import distinct_interviews

#: Values that are an answer, per question.
COUNTED = {"GENHLTH": (1, 5), "PHYSHLTH": (1, 30), "MENTHLTH": (1, 30)}
_GROUP = ("_STATE", "ANSWER")


def strongest_break(months: DataFrame) -> DataFrame:
    """The split of each group's months that leaves the least spread within its two parts.

    ``months`` has the group, MONTH, and n, s and q: the number of values, their
    sum and the sum of their squares.  These add up, so every split follows
    from running totals.  They are whole numbers and stay exact until the last
    division: equally good months are told from better ones.
    """
    group = Window.partitionBy(*_GROUP)
    before = group.orderBy("MONTH").rowsBetween(Window.unboundedPreceding, -1)
    totals = {f"{c}{part}": F.sum(c).over(w).cast("decimal(38,0)") for c in "nsq" for part, w in (("0", group), ("1", before))}
    split = months.withColumns(totals).where("n1 > 0").withColumns({f"{c}2": F.col(f"{c}0") - F.col(f"{c}1") for c in "nsq"})
    real = lambda c: F.col(c).cast("double")
    shift = (F.col("s1").cast("decimal(19,0)") * F.col("n0").cast("decimal(18,0)") - F.col("s0").cast("decimal(19,0)") * F.col("n1").cast("decimal(18,0)")).cast("double")
    spread = lambda i: (F.col(f"q{i}").cast("decimal(19,0)") * F.col(f"n{i}").cast("decimal(18,0)") - F.col(f"s{i}").cast("decimal(18,0)") * F.col(f"s{i}").cast("decimal(18,0)")).cast("double") / real(f"n{i}")
    judged = split.select(
        *_GROUP, "MONTH", real("n0").alias("rows"), (shift * shift / real("n0") / real("n1") / real("n2")).alias("gain"), (spread(1) + spread(2)).alias("left"),
        (real("s1") / real("n1")).alias("AVERAGE_BEFORE"), (real("s2") / real("n2")).alias("AVERAGE_AFTER"),
    )
    best = judged.withColumn("most", F.max("gain").over(group)).where(F.col("gain") >= F.col("most") * (1 - 1e-12))
    first = best.groupBy(*_GROUP).agg(F.min_by(F.struct("*"), "MONTH").alias("b")).select("b.*")
    strength = F.when(F.col("left") > 0, F.col("gain") * (F.col("rows") - 2) / F.col("left"))
    return first.select(*_GROUP, F.col("MONTH").alias("BREAK_MONTH"), "AVERAGE_BEFORE", "AVERAGE_AFTER", strength.alias("STRENGTH"))


def find_answer_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest break in each state's general, physical and mental health answers, by interview month."""
    month = whole(F.col("IYEAR") * 100 + F.col("IMONTH")).alias("MONTH")
    counted = [F.when(whole(c).between(*limits), whole(c)).alias(c) for c, limits in COUNTED.items()]
    rows = distinct_interviews(spark, source_dir).select(whole("_STATE").alias("_STATE"), month, *counted)
    sums = rows.groupBy("_STATE", "MONTH").agg(*[
        F.struct(F.count(c).alias("n"), F.sum(c).alias("s"), F.sum(F.col(c) * F.col(c)).alias("q")).alias(c) for c in COUNTED
    ])
    return strongest_break(sums.unpivot(["_STATE", "MONTH"], list(COUNTED), "ANSWER", "v").select("_STATE", "MONTH", "ANSWER", "v.*").where("n > 0"))


_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST(_STATE AS BIGINT) AS _STATE, '{c}' AS ANSWER, CAST(IYEAR * 100 + IMONTH AS BIGINT) AS MONTH, {c} AS v FROM interviews WHERE {c} BETWEEN {low} AND {high}"
    for c, (low, high) in COUNTED.items()
)
FIND_ANSWER_BREAKS_SQL = f"""
WITH interviews AS (SELECT DISTINCT * FROM ({staged_sql(S.STAGED_YEARS)})), answers AS ({_VALUES_SQL}),
cuts AS (SELECT DISTINCT _STATE, ANSWER, MONTH AS cut FROM answers),
parts AS (
  SELECT c._STATE, c.ANSWER, cut, MONTH >= cut AS later, count(*) AS n, avg(v) AS mean, var_pop(v) * count(*) AS spread
  FROM cuts c JOIN answers a ON a._STATE = c._STATE AND a.ANSWER = c.ANSWER GROUP BY ALL
),
splits AS (
  SELECT b._STATE, b.ANSWER, b.cut, b.mean AS m1, a.mean AS m2, b.n + a.n AS n, b.spread + a.spread AS s1
  FROM parts b JOIN parts a ON a._STATE = b._STATE AND a.ANSWER = b.ANSWER AND a.cut = b.cut AND a.later AND NOT b.later
),
best AS (SELECT * FROM splits QUALIFY row_number() OVER (PARTITION BY _STATE, ANSWER ORDER BY round(s1, 7), cut) = 1)
SELECT _STATE, ANSWER, cut AS BREAK_MONTH, m1 AS AVERAGE_BEFORE, m2 AS AVERAGE_AFTER,
       CASE WHEN s1 > 1e-9 THEN ((SELECT var_pop(v) * count(*) FROM answers a WHERE a._STATE = best._STATE AND a.ANSWER = best.ANSWER) - s1) * (n - 2) / s1 END AS STRENGTH
FROM best"""
