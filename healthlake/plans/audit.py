"""What cleansing did to the answers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.operators.cleanse import cleanse
from healthlake.plans.inputs import cleanse_sql, modelled_sql, staged
from healthlake.plans.workflow import write_clean, write_model
from healthlake.sources.lake import Lake


def changed_answers(modelled_rows: DataFrame, entity: S.Entity) -> DataFrame:
    """ENTITY, COLUMN_NAME, BEFORE, AFTER and ROW_COUNT of every value that cleansing changes.

    Cleansing works on one row at a time, so each row carries its own values
    from before along.
    """
    both = cleanse(modelled_rows.withColumns({f"_before_{c}": F.col(c) for c in entity.answers}), entity)
    change = lambda c: F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(f"_before_{c}").alias("BEFORE"), F.col(c).alias("AFTER"))
    each = both.select(F.inline(F.array(*[change(c) for c in entity.answers]))).where("NOT BEFORE <=> AFTER")
    return each.groupBy("COLUMN_NAME", "BEFORE", "AFTER").agg(F.count(F.lit(1)).alias("ROW_COUNT")).select(F.lit(entity.name).alias("ENTITY"), "*")


def audit_cleansing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which answer became which, and how often, over all four answer entities.

    Builds the modelled and the cleansed tables and dumps both as JSON text,
    nulls shown, in a folder of this run under the lake's ``audit`` folder.
    """
    lake = Lake.for_source(spark, source_dir)
    run_id, changes = lake.start_run(), []
    for entity in S.ANSWER_ENTITIES:
        rows = write_model(lake, staged(spark, source_dir, columns=entity.columns), entity)
        write_clean(lake, rows, entity, run_id=run_id)
        changes.append(changed_answers(rows, entity))
    return reduce(DataFrame.unionByName, changes)


def _changes_sql(entity: S.Entity, column: str) -> str:
    before = f"SELECT *, {column} AS value_before FROM ({modelled_sql(entity)})"
    after = cleanse_sql(entity, before).replace("SELECT ", "SELECT value_before, ", 1)
    return (
        f"SELECT '{entity.name}' AS ENTITY, '{column}' AS COLUMN_NAME, value_before AS BEFORE, CAST({column} AS BIGINT) AS AFTER, count(*) AS ROW_COUNT "
        f"FROM ({after}) WHERE value_before IS DISTINCT FROM {column} GROUP BY ALL"
    )


AUDIT_CLEANSING_SQL = "\nUNION ALL\n".join(_changes_sql(e, c) for e in S.ANSWER_ENTITIES for c in e.answers)
