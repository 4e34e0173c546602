"""Data-quality checks: keys, references, nulls, codebook domains, conflicts.

Every check returns a small report DataFrame built from one aggregation pass
per input table; nothing is counted on the Spark driver.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthlake import schema as S

#: Key candidates tried on the raw extracts, with the columns they consist of.
STAGING_KEY_CANDIDATES = {"SEQNO": ("SEQNO",), "_PSU": ("_PSU",), "_STATE,SEQNO": ("_STATE", "SEQNO")}

#: Probe questions once used as join columns between two years, by year.
NULL_PROBES = ((2011, "ASTHNOW"), (2012, "PREGNANT"), (2011, "LASTSMK2"))


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _all_present(cols: Sequence[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def candidate_key_check(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """ROW_COUNT, NON_NULL and DISTINCT_COUNT of one candidate key over ``df``."""
    return df.agg(
        F.count(F.lit(1)).alias("ROW_COUNT"),
        F.count_if(_all_present(cols)).alias("NON_NULL"),
        F.count_distinct(*[F.col(c) for c in cols]).alias("DISTINCT_COUNT"),
    ).select(F.lit(label).alias("CANDIDATE"), "*")


def staging_key_checks(extracts: Mapping[int, DataFrame]) -> DataFrame:
    """Can SEQNO, _PSU or (_STATE, SEQNO) serve as each raw extract's primary key?

    A candidate is a key when it is never null and every row has its own
    value.  ``extracts`` maps a survey year to its raw table.
    """
    frames = []
    for year, df in extracts.items():
        for label, cols in STAGING_KEY_CANDIDATES.items():
            frames.append(
                candidate_key_check(df.select(*cols), label, cols).select(
                    F.lit(int(year)).cast("long").alias("YEAR"), "*"
                )
            )
    out = _union(frames)
    return out.withColumn(
        "IS_KEY",
        (F.col("NON_NULL") == F.col("ROW_COUNT")) & (F.col("DISTINCT_COUNT") == F.col("ROW_COUNT")),
    ).select("YEAR", "CANDIDATE", "ROW_COUNT", "NON_NULL", "DISTINCT_COUNT", "IS_KEY")


def entity_key_check(df: DataFrame, entity_name: str, key: Sequence[str] = S.KEY) -> DataFrame:
    """Is ``key`` a primary key of an entity table?  Conflicting rows make it fail."""
    return df.agg(
        F.count(F.lit(1)).alias("ROW_COUNT"),
        F.count_distinct(*[F.col(c) for c in key]).alias("DISTINCT_KEYS"),
        F.count_if(~_all_present(key)).alias("NULL_KEYS"),
    ).select(
        F.lit(entity_name).alias("ENTITY"),
        "ROW_COUNT",
        "DISTINCT_KEYS",
        "NULL_KEYS",
        ((F.col("ROW_COUNT") == F.col("DISTINCT_KEYS")) & (F.col("NULL_KEYS") == 0)).alias("IS_KEY"),
    )


def model_key_checks(entities: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`entity_key_check` for several entity tables, one row each."""
    return _union([entity_key_check(df, name) for name, df in entities.items()])


def foreign_key_check(parent: DataFrame, children: Mapping[str, DataFrame],
                      key: Sequence[str] = S.KEY) -> DataFrame:
    """Do child rows refer to parent rows?  Counts matched pairs and orphans.

    Both sides are reduced to one row per key with its row count before the
    join, so a key repeated on both sides adds a product, not a cross product.
    """
    key = list(key)
    parent_keys = parent.groupBy(*key).agg(F.count(F.lit(1)).alias("_n_parent"))
    frames = []
    for name, child in children.items():
        child_keys = child.groupBy(*key).agg(F.count(F.lit(1)).alias("_n_child"))
        joined = child_keys.join(parent_keys, key, "left")
        frames.append(
            joined.agg(
                F.sum("_n_child").alias("CHILD_ROWS"),
                F.sum(F.col("_n_child") * F.coalesce(F.col("_n_parent"), F.lit(0))).alias("MATCHED_PAIRS"),
                F.sum(F.when(F.col("_n_parent").isNull(), F.col("_n_child")).otherwise(0)).alias("ORPHAN_ROWS"),
            ).select(
                F.lit(name).alias("CHILD"),
                F.coalesce(F.col("CHILD_ROWS"), F.lit(0)).cast("long").alias("CHILD_ROWS"),
                F.coalesce(F.col("MATCHED_PAIRS"), F.lit(0)).cast("long").alias("MATCHED_PAIRS"),
                F.coalesce(F.col("ORPHAN_ROWS"), F.lit(0)).cast("long").alias("ORPHAN_ROWS"),
            )
        )
    return _union(frames)


def null_counts(df: DataFrame, entity_name: str, columns: Sequence[str]) -> DataFrame:
    """Rows and null values per column, one pass: ENTITY, COLUMN_NAME, NULLS, ROWS."""
    wide = df.agg(
        F.count(F.lit(1)).alias("ROWS"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    return wide.unpivot("ROWS", list(columns), "COLUMN_NAME", "NULLS").select(
        F.lit(entity_name).alias("ENTITY"), "COLUMN_NAME", "NULLS", "ROWS"
    )


def null_audit(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls per answer column before and after cleansing, with both row counts."""
    rows = []
    for name in before:
        entity = S.ENTITY_BY_NAME[name]
        b = null_counts(before[name], name, entity.answers)
        a = null_counts(after[name], name, entity.answers)
        rows.append(
            b.alias("b").join(a.alias("a"), ["ENTITY", "COLUMN_NAME"]).select(
                "ENTITY",
                "COLUMN_NAME",
                F.col("b.NULLS").alias("NULLS_BEFORE"),
                F.col("a.NULLS").alias("NULLS_AFTER"),
                F.col("b.ROWS").alias("ROWS_BEFORE"),
                F.col("a.ROWS").alias("ROWS_AFTER"),
            )
        )
    return _union(rows)


def value_counts(df: DataFrame, columns: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Rows per (group..., COLUMN_NAME, VALUE) for the given double columns; null is a value."""
    long = df.select(*group, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(group), list(columns), "COLUMN_NAME", "VALUE"
    )
    return long.groupBy(*group, "COLUMN_NAME", "VALUE").agg(F.count(F.lit(1)).alias("ROW_COUNT"))


def domain_violations(
    extracts: Mapping[int, DataFrame], codebook: DataFrame
) -> DataFrame:
    """Raw values the codebook does not allow for their question and year.

    Each extract is unpivoted and counted per (column, value) first, so the
    check against the codebook sees one row per distinct code.  Columns match
    the codebook by the name the year's table uses.  Which of the extracts'
    columns the codebook knows is read to the Spark driver: at most as many
    names as there are columns.
    """
    names = sorted({c for raw in extracts.values() for c in raw.columns})
    known = codebook.where(F.col("variable").isin(names)).select("variable").distinct()
    variables = {r[0] for r in known.collect()}
    rules = (
        codebook.select(
            F.col("variable").alias("_var"),
            F.col("first_year").alias("_first"),
            F.col("last_year").alias("_last"),
            F.col("code_low").alias("_low"),
            F.col("code_high").alias("_high"),
        )
    )
    frames = []
    for year, raw in extracts.items():
        cols = [c for c in raw.columns if c in variables]
        if not cols:
            continue
        counted = (
            value_counts(raw, cols)
            .filter(F.col("VALUE").isNotNull())
            .withColumn("YEAR", F.lit(int(year)).cast("long"))
        )
        allowed = (
            (F.col("COLUMN_NAME") == F.col("_var"))
            & (F.col("YEAR") >= F.col("_first"))
            & (F.col("YEAR") <= F.col("_last"))
            & (F.col("VALUE") >= F.col("_low"))
            & (F.col("VALUE") <= F.col("_high"))
        )
        frames.append(counted.join(rules, allowed, "left_anti"))
    return _union(frames).select("YEAR", "COLUMN_NAME", "VALUE", "ROW_COUNT")


def conflicting_duplicates(entities: Mapping[str, DataFrame], key: Sequence[str] = S.KEY) -> DataFrame:
    """Keys that still have several different rows in a de-duplicated entity."""
    frames = [
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("VERSIONS"))
        .filter(F.col("VERSIONS") > 1)
        .select(F.lit(name).alias("ENTITY"), *key, "VERSIONS")
        for name, df in entities.items()
    ]
    return _union(frames)


def key_coverage(member: DataFrame, entities: Mapping[str, DataFrame],
                 key: Sequence[str] = S.KEY) -> DataFrame:
    """Respondents per entity, and member respondents an entity lacks."""
    key = list(key)
    members = member.select(*key).distinct().withColumn("_in_member", F.lit(True))
    frames = []
    for name, df in entities.items():
        keys = df.select(*key).distinct().withColumn("_in_entity", F.lit(True))
        both = members.join(keys, key, "full_outer")
        frames.append(
            both.agg(
                F.count_if(F.col("_in_entity").isNotNull()).alias("KEY_COUNT"),
                F.count_if(F.col("_in_member").isNotNull() & F.col("_in_entity").isNull()).alias("MISSING_KEYS"),
            ).select(F.lit(name).alias("ENTITY"), "KEY_COUNT", "MISSING_KEYS")
        )
    return _union(frames)


def null_key_probe(extracts: Mapping[int, DataFrame], probes=NULL_PROBES) -> DataFrame:
    """Raw rows whose probe column is null (such rows can never match in a join)."""
    frames = []
    for year in sorted({y for y, _ in probes}):
        cols = [c for y, c in probes if y == year]
        wide = extracts[year].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(
            wide.unpivot([], cols, "COLUMN_NAME", "NULL_ROWS").select(
                F.lit(int(year)).cast("long").alias("YEAR"), "COLUMN_NAME", "NULL_ROWS"
            )
        )
    return _union(frames)
