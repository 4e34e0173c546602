"""Entity tables that grow by a survey year at a time.

The tables have the names and columns of the entity model, plus ``LOADED``,
the survey year whose load brought a row; it is also a partition.  Loading a
year replaces what its last load brought, and nothing else.  So a load can be
repeated, also after it stopped part way, and never reads earlier extracts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthlake import schema as S
from healthlake.operators.cleanse import cleanse
from healthlake.operators.model import model_entity, project_entity
from healthlake.operators.quality import entity_key_check
from healthlake.plans.inputs import cleansed_sql, modelled_sql, staged
from healthlake.sources.lake import Lake

LOADED = "LOADED"
PARTITIONS = (LOADED, "_STATE")
NEW_YEARS = (2014, 2015)
_ZONE_SIZE, _ZONES = 100_000, 10_000


def growing_lake(spark: SparkSession, source_dir: str) -> Lake:
    """A namespace beside the lake of ``source_dir``, whose tables stay as they are."""
    lake = Lake.for_source(spark, source_dir)
    return Lake.for_source(spark, source_dir, f"{lake.root}/by_year", f"{lake.database}_by_year")


def _schema(entity: S.Entity) -> T.StructType:
    return T.StructType([*entity.schema(), T.StructField(LOADED, T.LongType())])


def _model_name(entity: S.Entity) -> str:
    return f"model_{entity.name}" if entity.answers else entity.name


def _for_each_entity(step: Callable[[S.Entity], None]) -> None:
    """Runs a step for all entities as concurrent Spark jobs; they don't depend on each other."""
    with ThreadPoolExecutor(max_workers=len(S.ENTITIES)) as pool:
        list(pool.map(step, S.ENTITIES))


def start_tables(lake: Lake, source_dir: str) -> None:
    """Write the modelled and the cleansed tables of the first years."""
    first = F.lit(max(S.MODEL_YEARS)).cast("long")

    def start(entity: S.Entity) -> None:
        rows = model_entity(staged(lake.spark, source_dir, columns=entity.columns), entity)
        lake.write_table(rows.withColumn(LOADED, first), _model_name(entity), _schema(entity), PARTITIONS)
        if entity.answers:
            stored = lake.read_table(_model_name(entity))
            lake.write_table(cleanse(stored, entity), entity.name, _schema(entity), PARTITIONS, balance=False)

    _for_each_entity(start)


def _zone() -> Column:
    """One of at most ``_ZONES`` groups of near sequence numbers."""
    return F.pmod(F.floor(F.coalesce("SEQNO", F.lit(0)) / _ZONE_SIZE), F.lit(_ZONES))


def add_year(lake: Lake, source_dir: str, year: int) -> None:
    """Bring the stored tables up to date with one more survey year.

    Rows that another load brought already are left out: those equal before
    cleansing, as in a build of all years at once.  Equal rows have sequence
    numbers of the same zone, so only earlier rows of the year's zones are
    compared.
    """
    numbers = project_entity(staged(lake.spark, source_dir, [year], S.MEMBER.columns), S.MEMBER)
    zones = [z for z, in numbers.select(_zone()).distinct().collect()]

    def add(entity: S.Entity) -> None:
        model, arriving = _model_name(entity), f"arriving_{entity.name}"
        for name in {model, entity.name}:
            lake.attach(name, _schema(entity), PARTITIONS)
        earlier = lake.read_table(model).where((F.col(LOADED) != year) & _zone().isin(*zones)).select(*entity.columns)
        new = project_entity(staged(lake.spark, source_dir, [year], entity.columns), entity).subtract(earlier)
        lake.write_table(new, arriving, entity.schema())
        new = lake.read_table(arriving, entity.columns)
        lake.replace_load(new, model, LOADED, year)
        if entity.answers:
            lake.replace_load(cleanse(new, entity), entity.name, LOADED, year)

    _for_each_entity(add)


def add_survey_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start with 2011-2013, add 2014 and 2015 one by one, and report the tables' sizes."""
    lake = growing_lake(spark, source_dir)
    start_tables(lake, source_dir)
    for year in NEW_YEARS:
        add_year(lake, source_dir, year)
    return table_sizes(lake)


def table_sizes(lake: Lake) -> DataFrame:
    """ENTITY, ROW_COUNT and KEY_COUNT of the five tables."""
    checks = [entity_key_check(lake.read_table(e.name, e.columns), e.name) for e in S.ENTITIES]
    return reduce(DataFrame.unionByName, checks).select("ENTITY", "ROW_COUNT", F.col("DISTINCT_KEYS").alias("KEY_COUNT"))


def _sizes_sql(entity: S.Entity) -> str:
    rows = cleansed_sql(entity, years=S.STAGED_YEARS) if entity.answers else modelled_sql(entity, years=S.STAGED_YEARS)
    return f"SELECT '{entity.name}' AS ENTITY, count(*) AS ROW_COUNT, count(DISTINCT (_STATE, SEQNO)) AS KEY_COUNT FROM ({rows})"


ADD_SURVEY_YEARS_SQL = "\nUNION ALL\n".join(_sizes_sql(e) for e in S.ENTITIES)
