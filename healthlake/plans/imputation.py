"""Filling income answers that were refused from the respondents who are most alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.plans.inputs import cleansed
from healthlake.sources.lake import Lake

#: Answers that a donor should share, the most telling first.
ALIKE = ("EDUCA", "EMPLOY", "_STATE", "MARITAL", "SEX")
#: Parts in which a group is numbered at least, so that a large one isn't sorted in one task.
SLOTS = 64
#: Rows that one task numbers or joins.
TASK_ROWS = 500_000


def numbered(rows: DataFrame, group: str, order: list[str], tasks: int) -> DataFrame:
    """``rows`` with their 0-based PLACE within their group, and the group's SIZE.

    Rows are dealt into slots by hash and numbered there; a slot goes on where
    the one before it ends.  The same rows in any order get the same numbers.
    The number of ``tasks`` is given, because rows this much alike shrink so
    well that Spark would put too many of them into one.
    """
    dealt = rows.withColumn("SLOT", F.pmod(F.xxhash64(*order), F.lit(max(SLOTS, tasks)))).repartition(tasks, group, "SLOT")
    whole = Window.partitionBy(group)
    slots = dealt.groupBy(group, "SLOT").agg(F.count(F.lit(1)).alias("n")).select(
        group, "SLOT", (F.sum("n").over(whole.orderBy("SLOT")) - F.col("n")).alias("EARLIER"), F.sum("n").over(whole).alias("SIZE"),
    )
    place = F.row_number().over(Window.partitionBy(group, "SLOT").orderBy(*order)) - 1
    return dealt.withColumn("PLACE", place).join(slots, [group, "SLOT"]).withColumn("PLACE", F.col("PLACE") + F.col("EARLIER")).drop("SLOT", "EARLIER")


def fill_from_donors(people: DataFrame) -> DataFrame:
    """Every row with FILLED_INCOME2, and for filled ones how many answers the donor shares and who it is.

    A row to fill belongs to the class of all donors that share as many of the
    leading answers as any donor does; there are as many classes as the codes of
    these answers allow.  Rows and donors of a class are numbered
    and the donors taken in turn, so none serves more often than it must.
    """
    tasks = people.count() // TASK_ROWS + 1
    answered = F.col("INCOME2").between(1, 8)
    donors, gaps = people.where(answered), people.where(~answered)
    known = donors.select(*ALIKE).distinct()
    for n in range(1, len(ALIKE) + 1):
        gaps = gaps.join(known.select(*ALIKE[:n]).distinct().withColumn(f"SHARED_{n}", F.lit(n)), list(ALIKE[:n]), "left")
    shared = F.coalesce(*[F.col(f"SHARED_{n}") for n in range(len(ALIKE), 0, -1)], F.lit(0))
    answers = F.array(*ALIKE)
    gaps = numbered(gaps.withColumn("CLASS", F.slice(answers, F.lit(1), shared)).select(*people.columns, "CLASS"), "CLASS", people.columns, tasks)
    classes = F.explode(F.array(*[F.slice(answers, 1, n) for n in range(len(ALIKE) + 1)])).alias("CLASS")
    possible = donors.select("INCOME2", *S.KEY, classes).join(F.broadcast(gaps.select("CLASS").distinct()), "CLASS", "left_semi")
    possible = possible.repartition(tasks, "CLASS", *S.KEY).groupBy("CLASS", *S.KEY).agg(F.min("INCOME2").alias("FILLED_INCOME2"))
    taken = numbered(possible, "CLASS", list(S.KEY), tasks).select(
        "CLASS", F.col("PLACE").alias("TURN"), "FILLED_INCOME2", F.size("CLASS").cast("long").alias("MATCHED"),
        F.col("_STATE").alias("DONOR_STATE"), F.col("SEQNO").alias("DONOR_SEQNO"),
    )
    donors_in_class = taken.groupBy("CLASS").agg(F.count(F.lit(1)).alias("DONORS"))
    turns = gaps.join(donors_in_class, "CLASS", "left").withColumn("TURN", F.col("PLACE") % F.col("DONORS"))
    filled = ["FILLED_INCOME2", "MATCHED", "DONOR_STATE", "DONOR_SEQNO"]
    given = donors.select(*S.KEY, "INCOME2", F.col("INCOME2").alias("FILLED_INCOME2"), *[F.lit(None).cast("long").alias(c) for c in filled[1:]])
    turns, taken = (side.repartition(tasks, "CLASS", "TURN") for side in (turns, taken))
    return given.unionByName(turns.join(taken, ["CLASS", "TURN"], "left").select(*S.KEY, "INCOME2", *filled))


def fill_refused_income(spark: SparkSession, source_dir: str) -> DataFrame:
    """All cleansed respondents of 2011-2013, with refused, unsure and missing incomes filled from donors."""
    lake = Lake.for_source(spark, source_dir)
    lake.write_table(cleansed(spark, source_dir, S.DEMOGRAPHIC), "incomes_to_fill", S.DEMOGRAPHIC.schema())
    return fill_from_donors(lake.read_table("incomes_to_fill", S.DEMOGRAPHIC.columns))
