"""One row per respondent, although some were recorded in several versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.operators.cleanse import cleanse
from healthlake.operators.model import model_entity
from healthlake.operators.quality import entity_key_check
from healthlake.plans.inputs import cleanse_sql, modelled_sql, staged
from healthlake.sources.lake import Lake

#: A respondent with all answers of the four entities.
RESPONDENT = S.Entity("respondent", S.ENTITY_ANSWERS)
_COLUMNS = S.KEY + S.ENTITY_ANSWERS


def cleanse_all(rows: DataFrame) -> DataFrame:
    """The cleansing rules of every entity, applied to rows that hold all answers."""
    for entity in S.ANSWER_ENTITIES:
        rows = cleanse(rows, entity)
    return rows


def resolve_respondents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return ``respondent``: all cleansed answers, once per respondent.

    Of several versions the smallest in column order is taken, null before any
    code, so that the same rows always give the same table; its answers are
    never mixed with another's.  The other versions are kept as recorded in
    ``respondent_set_aside``.  Fails if the written key is not unique.
    """
    lake = Lake.for_source(spark, source_dir)
    versions = model_entity(staged(spark, source_dir, columns=RESPONDENT.columns), RESPONDENT)
    lake.write_table(versions, "respondent_versions", RESPONDENT.schema())
    versions = lake.read_entity("respondent_versions", RESPONDENT)
    answers = F.struct(*S.ENTITY_ANSWERS)
    taken = versions.groupBy(*S.KEY).agg(F.min(answers).alias("taken"), F.count(F.lit(1)).alias("VERSIONS"))
    lake.write_table(cleanse_all(taken.select(*S.KEY, "taken.*", "VERSIONS")), "respondent")
    several = taken.where("VERSIONS > 1").select(*S.KEY, "taken")
    set_aside = versions.join(several, list(S.KEY)).where(~answers.eqNullSafe(F.col("taken"))).select(*_COLUMNS)
    lake.write_table(set_aside, "respondent_set_aside")
    stored = lake.read_table("respondent", _COLUMNS + ("VERSIONS",))
    lake.write_table(entity_key_check(stored, "respondent"), "key_check_respondent", partition_by=())
    if not lake.read_table("key_check_respondent").first()["IS_KEY"]:
        raise ValueError("a respondent has several rows in the respondent table, or none of its key")
    return stored


def _resolved_sql() -> str:
    versions = modelled_sql(RESPONDENT)
    order = ", ".join(f"{c} NULLS FIRST" for c in S.ENTITY_ANSWERS)
    clean = (
        f"SELECT *, row_number() OVER (PARTITION BY _STATE, SEQNO ORDER BY {order}) AS place, "
        f"count(*) OVER (PARTITION BY _STATE, SEQNO) AS VERSIONS FROM ({versions})"
    )
    kept = f"SELECT * FROM ({clean}) WHERE place = 1"
    parts = [f"({cleanse_sql(e, kept)}) {e.name}" for e in S.ANSWER_ENTITIES]
    joined = parts[0] + "".join(f" JOIN {p} USING (_STATE, SEQNO)" for p in parts[1:])
    return f"SELECT {', '.join(_COLUMNS)}, VERSIONS FROM {joined} JOIN ({kept.replace('*', '_STATE, SEQNO, VERSIONS', 1)}) USING (_STATE, SEQNO)"


RESOLVE_RESPONDENTS_SQL = _resolved_sql()
