"""Data-quality jobs over the raw extracts and the modelled entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.functions import whole
from healthlake.operators import quality as Q
from healthlake.plans.inputs import cleansed, cleansed_sql, modelled, modelled_sql, staged_sql
from healthlake.sources.extracts import read_codebook, read_extracts, read_raw_extract


def _raw(spark: SparkSession, source_dir: str, years) -> dict[int, DataFrame]:
    return {y: read_raw_extract(spark, source_dir, y) for y in years}


def staging_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Can SEQNO, _PSU or (_STATE, SEQNO) serve as each raw extract's primary key?"""
    return Q.staging_key_checks(_raw(spark, source_dir, S.STAGED_YEARS))


def model_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Is (_STATE, SEQNO) a primary key of each modelled entity?  Conflicting
    answer rows for one respondent make the check fail rather than vanish."""
    return Q.model_key_checks({e.name: modelled(spark, source_dir, e) for e in S.ENTITIES})


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Do health-status, health-care and tobacco rows refer to a demographic
    respondent?  Counts matched pairs and orphan rows per child table."""
    parent = cleansed(spark, source_dir, S.DEMOGRAPHIC)
    children = {e.name: cleansed(spark, source_dir, e) for e in S.ANSWER_ENTITIES[1:]}
    return Q.foreign_key_check(parent, children)


def null_key_probe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose probe answer is blank: such a column can never join them."""
    return Q.null_key_probe(_raw(spark, source_dir, (2011, 2012)))


def key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Respondents present in each entity, and member respondents an entity lacks."""
    member = modelled(spark, source_dir, S.MEMBER)
    return Q.key_coverage(member, {e.name: modelled(spark, source_dir, e) for e in S.ENTITIES})


def null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per answer column before and after cleansing, with both row counts."""
    before = {e.name: modelled(spark, source_dir, e) for e in S.ANSWER_ENTITIES}
    after = {e.name: cleansed(spark, source_dir, e) for e in S.ANSWER_ENTITIES}
    return Q.null_audit(before, after)


def domain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw answer values that the codebook does not allow for that question and year."""
    return Q.domain_violations(_raw(spark, source_dir, S.STAGED_YEARS), read_codebook(spark, source_dir))


def conflicting_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Respondents with more than one different answer row in an entity."""
    return Q.conflicting_duplicates({e.name: modelled(spark, source_dir, e) for e in S.ANSWER_ENTITIES})


def respondent_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The survey years and states in which every sequence number occurs.

    A number held by several states shows why a respondent's key must include
    the state.  Both lists are bounded by the years and state codes there are.
    """
    rows = read_extracts(spark, source_dir, S.STAGED_YEARS, columns=S.KEY)
    seen = rows.groupBy(whole("SEQNO").alias("SEQNO")).agg(
        F.sort_array(F.collect_set("YEAR")).alias("YEARS"), F.sort_array(F.collect_set(whole("_STATE"))).alias("STATES")
    )
    return seen.select("SEQNO", "YEARS", "STATES", F.size("STATES").cast("long").alias("RESPONDENTS"))


# -- the same results as SQL over the extract tables --------------------------------
def _staging_key_sql(year: int) -> str:
    rows = []
    for label, cols in Q.STAGING_KEY_CANDIDATES.items():
        present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        rows.append(
            f"SELECT CAST({year} AS BIGINT) AS YEAR, '{label}' AS CANDIDATE, "
            f"(SELECT count(*) FROM survey_{year}) AS ROW_COUNT, "
            f"(SELECT count(*) FROM survey_{year} WHERE {present}) AS NON_NULL, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM survey_{year} WHERE {present})) "
            f"AS DISTINCT_COUNT"
        )
    return "\nUNION ALL\n".join(rows)


STAGING_KEY_CHECKS_SQL = (
    "SELECT *, NON_NULL = ROW_COUNT AND DISTINCT_COUNT = ROW_COUNT AS IS_KEY FROM ("
    + "\nUNION ALL\n".join(_staging_key_sql(y) for y in S.STAGED_YEARS)
    + ")"
)


def _model_key_sql(entity: S.Entity) -> str:
    src = modelled_sql(entity)
    return (
        f"SELECT '{entity.name}' AS ENTITY, (SELECT count(*) FROM ({src})) AS ROW_COUNT, "
        f"(SELECT count(*) FROM (SELECT DISTINCT _STATE, SEQNO FROM ({src}) "
        f"WHERE _STATE IS NOT NULL AND SEQNO IS NOT NULL)) AS DISTINCT_KEYS, "
        f"(SELECT count(*) FROM ({src}) WHERE _STATE IS NULL OR SEQNO IS NULL) AS NULL_KEYS"
    )


MODEL_KEY_CHECKS_SQL = (
    "SELECT *, ROW_COUNT = DISTINCT_KEYS AND NULL_KEYS = 0 AS IS_KEY FROM ("
    + "\nUNION ALL\n".join(_model_key_sql(e) for e in S.ENTITIES)
    + ")"
)


def _foreign_key_sql(child: S.Entity) -> str:
    parent = cleansed_sql(S.DEMOGRAPHIC)
    src = cleansed_sql(child)
    return (
        f"SELECT '{child.name}' AS CHILD, (SELECT count(*) FROM ({src})) AS CHILD_ROWS, "
        f"(SELECT count(*) FROM ({src}) c JOIN ({parent}) p ON c._STATE = p._STATE AND c.SEQNO = p.SEQNO) "
        f"AS MATCHED_PAIRS, "
        f"(SELECT count(*) FROM ({src}) c WHERE NOT EXISTS (SELECT 1 FROM ({parent}) p "
        f"WHERE c._STATE = p._STATE AND c.SEQNO = p.SEQNO)) AS ORPHAN_ROWS"
    )


FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(_foreign_key_sql(e) for e in S.ANSWER_ENTITIES[1:])

NULL_KEY_PROBE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({y} AS BIGINT) AS YEAR, '{c}' AS COLUMN_NAME, count(*) AS NULL_ROWS "
    f"FROM survey_{y} WHERE {c} IS NULL"
    for y, c in Q.NULL_PROBES
)


def _coverage_sql(entity: S.Entity) -> str:
    src = modelled_sql(entity)
    member = modelled_sql(S.MEMBER)
    return (
        f"SELECT '{entity.name}' AS ENTITY, "
        f"(SELECT count(*) FROM (SELECT DISTINCT _STATE, SEQNO FROM ({src}))) AS KEY_COUNT, "
        f"(SELECT count(*) FROM ({member}) m WHERE NOT EXISTS (SELECT 1 FROM ({src}) e "
        f"WHERE e._STATE = m._STATE AND e.SEQNO = m.SEQNO)) AS MISSING_KEYS"
    )


KEY_COVERAGE_SQL = "\nUNION ALL\n".join(_coverage_sql(e) for e in S.ENTITIES)


def _null_audit_sql(entity: S.Entity, column: str) -> str:
    before, after = modelled_sql(entity), cleansed_sql(entity)
    return (
        f"SELECT '{entity.name}' AS ENTITY, '{column}' AS COLUMN_NAME, "
        f"(SELECT count(*) FROM ({before}) WHERE {column} IS NULL) AS NULLS_BEFORE, "
        f"(SELECT count(*) FROM ({after}) WHERE {column} IS NULL) AS NULLS_AFTER, "
        f"(SELECT count(*) FROM ({before})) AS ROWS_BEFORE, "
        f"(SELECT count(*) FROM ({after})) AS ROWS_AFTER"
    )


NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    _null_audit_sql(e, c) for e in S.ANSWER_ENTITIES for c in e.answers
)

DOMAIN_CHECK_SQL = """
WITH answers AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT {y} AS YEAR, name AS COLUMN_NAME, code AS VALUE "
    f"FROM (UNPIVOT survey_{y} ON COLUMNS(*) INTO NAME name VALUE code)"
    for y in S.STAGED_YEARS
) + """
)
SELECT CAST(a.YEAR AS BIGINT) AS YEAR, a.COLUMN_NAME, a.VALUE, count(*) AS ROW_COUNT
FROM answers a
WHERE a.VALUE IS NOT NULL
  AND a.COLUMN_NAME IN (SELECT variable FROM codebook)
  AND NOT EXISTS (
    SELECT 1 FROM codebook c
    WHERE c.variable = a.COLUMN_NAME AND a.YEAR BETWEEN c.first_year AND c.last_year
      AND a.VALUE BETWEEN c.code_low AND c.code_high)
GROUP BY a.YEAR, a.COLUMN_NAME, a.VALUE"""

CONFLICTING_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e.name}' AS ENTITY, _STATE, SEQNO, count(*) AS VERSIONS "
    f"FROM ({modelled_sql(e)}) GROUP BY _STATE, SEQNO HAVING count(*) > 1"
    for e in S.ANSWER_ENTITIES
)

RESPONDENT_HISTORY_SQL = f"""
SELECT CAST(round(SEQNO) AS BIGINT) AS SEQNO, list_sort(list(DISTINCT CAST(YEAR AS BIGINT))) AS YEARS,
       list_sort(list(DISTINCT CAST(round(_STATE) AS BIGINT))) AS STATES, count(DISTINCT round(_STATE)) AS RESPONDENTS
FROM ({staged_sql(S.STAGED_YEARS)}) GROUP BY 1"""
