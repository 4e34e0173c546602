"""Modelling pipeline: stage, split, stack, cast, de-duplicate, cleanse, write.

Tables written to the lake (see :class:`healthlake.sources.lake.Lake`):

``staging``                  all extract years stacked, partitioned by ``YEAR``
``member``                   every respondent once, by ``_STATE``
``demographic`` ...          the cleansed entity tables, by ``_STATE``
``key_checks``               the key check of every table ``build_model`` wrote
``model_<entity>``           split, rounded and de-duplicated (the model jobs)
``key_check_<table>``        the key check taken after such a job's write
``demographic_trial``        a small trial cleanse

An entity table is built in one pass: its columns are read from each
extract, rounded, de-duplicated (the one shuffle) and cleansed on the way to
the writer.  Jobs that also keep the modelled table write it first and
cleanse from the stored copy, so the de-duplication is not recomputed.
Every rerun replaces tables instead of appending to them; rebuilding one
state replaces that state's partition only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.operators.cleanse import cleanse, fill_answers
from healthlake.operators.model import model_entity
from healthlake.operators.quality import entity_key_check
from healthlake.plans.inputs import cleanse_sql, cleansed_sql, modelled_sql, staged, staged_sql
from healthlake.sources.extracts import read_extracts
from healthlake.sources.lake import Lake


# -- steps --------------------------------------------------------------------
def write_model(lake: Lake, staged_rows: DataFrame, entity: S.Entity,
                states: Iterable[int] | None = None) -> DataFrame:
    """Write ``model_<entity>`` (or the ``member`` table) and re-check its key."""
    name = "member" if entity is S.MEMBER else f"model_{entity.name}"
    rows = model_entity(staged_rows, entity, states)
    if states is None:
        lake.write_table(rows, name, entity.schema())
    else:
        lake.replace_partitions(rows, name, entity.schema(), states)
    stored = lake.read_entity(name, entity)
    if states is None:
        lake.write_table(entity_key_check(stored, name), f"key_check_{name}", partition_by=())
    return stored


def write_clean(lake: Lake, modelled_rows: DataFrame, entity: S.Entity, table: str | None = None,
                states: Iterable[int] | None = None, metric_height: bool = False,
                nulls_only: bool = False, dump: bool = True, run_id: str | None = None) -> DataFrame:
    """Cleanse modelled rows into ``table`` (default: the entity's name).

    With ``dump`` the rows are also written as JSON text before and after
    cleansing, nulls shown, for audit.
    """
    name = table or entity.name
    clean = fill_answers(modelled_rows, entity) if nulls_only else cleanse(modelled_rows, entity, metric_height)
    if states is None:
        # The modelled rows are stored by state, so they are written where they are read.
        lake.write_table(clean, name, entity.schema(), balance=False)
    else:
        lake.replace_partitions(clean, name, entity.schema(), states)
    stored = lake.read_entity(name, entity)
    if dump:
        lake.dump_rows(modelled_rows, f"{name}/before", run_id, "gzip")
        lake.dump_rows(stored, f"{name}/after", run_id, "gzip")
    if states is None:
        lake.write_table(entity_key_check(stored, name), f"key_check_{name}", partition_by=())
    return stored


def write_entity(lake: Lake, staged_rows: DataFrame, entity: S.Entity,
                 states: Iterable[int] | None = None) -> None:
    """Model and cleanse one entity straight into its table (one shuffle)."""
    rows = model_entity(staged_rows, entity, states)
    if entity.answers:
        rows = cleanse(rows, entity)
    if states is None:
        lake.write_table(rows, entity.name, entity.schema())
    else:
        lake.replace_partitions(rows, entity.name, entity.schema(), states)


def write_entities(lake: Lake, staged_rows: DataFrame, entities: Sequence[S.Entity],
                   states: Iterable[int] | None = None) -> None:
    """Write several entity tables (or one state of each).

    The tables do not depend on each other, so they are submitted as
    concurrent Spark jobs; the scheduler interleaves their tasks, which keeps
    executors busy while one job is in its last, narrow stages.  An error in
    any of them is raised here.
    """
    states = None if states is None else list(states)
    with ThreadPoolExecutor(max_workers=len(entities)) as pool:
        futures = [pool.submit(write_entity, lake, staged_rows, e, states) for e in entities]
        for future in futures:
            future.result()


def build_entities(lake: Lake, staged_rows: DataFrame, states: Iterable[int] | None = None) -> None:
    """Write ``member`` and the four cleansed entity tables (or one state of each)."""
    write_entities(lake, staged_rows, S.ENTITIES, states)


def check_keys(lake: Lake, entities=S.ENTITIES) -> DataFrame:
    """Key check of every stored entity table, kept as the ``key_checks`` table."""
    report = reduce(
        DataFrame.unionByName,
        [entity_key_check(lake.read_entity(e.name, e), e.name) for e in entities],
    )
    lake.write_table(report, "key_checks", partition_by=())
    return lake.read_table("key_checks")


# -- jobs ---------------------------------------------------------------------
def _modelled_table(spark: SparkSession, source_dir: str, entity: S.Entity) -> DataFrame:
    lake = Lake.for_source(spark, source_dir)
    return write_model(lake, staged(spark, source_dir, columns=entity.columns), entity)


def model_member(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every respondent of 2011-2013 once: the parent list of all entity tables."""
    return _modelled_table(spark, source_dir, S.MEMBER)


def model_demographic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demographic answers of 2011-2013, cast to whole codes, exact repeats dropped."""
    return _modelled_table(spark, source_dir, S.DEMOGRAPHIC)


def model_health_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Health-status answers of 2011-2013, cast to whole codes, exact repeats dropped."""
    return _modelled_table(spark, source_dir, S.HEALTH_STATUS)


def model_health_care(spark: SparkSession, source_dir: str) -> DataFrame:
    """Health-care answers of 2011-2013 (each year read once), cast, exact repeats dropped."""
    return _modelled_table(spark, source_dir, S.HEALTH_CARE)


def model_tobacco_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tobacco answers of 2011-2013, cast to whole codes, exact repeats dropped."""
    return _modelled_table(spark, source_dir, S.TOBACCO_USE)


def _clean_table(spark: SparkSession, source_dir: str, entity: S.Entity, **kw) -> DataFrame:
    lake = Lake.for_source(spark, source_dir)
    modelled_rows = write_model(lake, staged(spark, source_dir, columns=entity.columns), entity)
    return write_clean(lake, modelled_rows, entity, **kw)


def clean_demographic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed demographic table: nulls filled, child counts, weights and heights normalised."""
    return _clean_table(spark, source_dir, S.DEMOGRAPHIC)


def clean_health_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed health-status table: missing answers become 0."""
    return _clean_table(spark, source_dir, S.HEALTH_STATUS)


def clean_health_care(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed health-care table: missing answers become 0."""
    return _clean_table(spark, source_dir, S.HEALTH_CARE)


def clean_tobacco_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed tobacco table: missing answers become 0."""
    return _clean_table(spark, source_dir, S.TOBACCO_USE)


def clean_demographic_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earlier demographic cleanse: fill missing answers with 0 only, no range or unit rules."""
    return _clean_table(spark, source_dir, S.DEMOGRAPHIC, table="demographic_nulls_only",
                        nulls_only=True, dump=False)


def clean_demographic_metric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demographic cleanse with the opt-in rule that also turns centimetre heights into inches."""
    return _clean_table(spark, source_dir, S.DEMOGRAPHIC, table="demographic_metric",
                        metric_height=True, dump=False)


def build_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the five respondent tables of 2011-2013 and report their sizes.

    Writes ``member`` and the four cleansed entity tables (each from every
    model year read once), partitioned by state and typed, with a key check
    after every write.  A rerun replaces every table.
    """
    lake = Lake.for_source(spark, source_dir)
    build_entities(lake, staged(spark, source_dir))
    report = check_keys(lake)
    return report.select("ENTITY", "ROW_COUNT", F.col("DISTINCT_KEYS").alias("KEY_COUNT"))


def rebuild_state(spark: SparkSession, source_dir: str, state: int = S.PEER_STATE) -> DataFrame:
    """Rebuild one state's rows in every entity table; other states stay untouched.

    The state filter reaches the extract scans, and only the state's partition
    of each table is overwritten, also when the extracts no longer hold the
    state.  A stopped run can simply be rerun.  Returns the state's rebuilt
    demographic rows.
    """
    lake = Lake.for_source(spark, source_dir)
    build_entities(lake, staged(spark, source_dir), states=[state])
    return lake.read_entity(S.DEMOGRAPHIC.name, S.DEMOGRAPHIC).filter(F.col("_STATE") == state)


def trial_cleanse(spark: SparkSession, source_dir: str, rows: int = 50) -> DataFrame:
    """Cleanse a few demographic rows into a separate trial table first.

    Takes the first ``rows`` modelled rows in key order, dumps them before
    and after cleansing and replaces the ``demographic_trial`` table, so
    reruns never add rows.
    """
    lake = Lake.for_source(spark, source_dir)
    modelled_rows = model_entity(staged(spark, source_dir, columns=S.DEMOGRAPHIC.columns), S.DEMOGRAPHIC)
    sample = modelled_rows.orderBy(*[F.col(c).asc_nulls_first() for c in S.DEMOGRAPHIC.columns]).limit(rows)
    lake.write_table(sample, "model_demographic_trial", S.DEMOGRAPHIC.schema(), partition_by=())
    stored = lake.read_table("model_demographic_trial", S.DEMOGRAPHIC.columns)
    return write_clean(lake, stored, S.DEMOGRAPHIC, table="demographic_trial", run_id="trial")


def stage_extracts(lake: Lake, source_dir: str, fmt: str | None = None) -> DataFrame:
    """Replace the lake's staging table with the extracts in ``source_dir``.

    Each extract file is read under its own header, every survey column is
    declared double, ``YEAR`` comes from the file's name, and the table is
    written partitioned by year.
    """
    rows = read_extracts(lake.spark, source_dir, S.STAGED_YEARS, fmt)
    # Each scan holds one year, so rows are written where they are read.
    lake.write_table(rows, "staging", S.extract_schema(with_year=True), partition_by=("YEAR",), balance=False)
    return lake.read_table("staging", ("YEAR",) + S.EXTRACT_COLUMNS)


def stage_survey_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stack the five yearly extracts by name into one staging table."""
    return stage_extracts(Lake.for_source(spark, source_dir), source_dir)


def run_workflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-to-end run in dependency order: stage all years, then split, stack,
    cast, de-duplicate and cleanse every entity from the staged 2011-2013
    partitions, check every entity table's key, write the audit dumps and
    publish the stored views over the tables just built.

    The dumps show every cleansed table as JSON text, in a folder of this run.
    Returns one row per written table: STEP, TABLE_NAME, ROW_COUNT.
    """
    from healthlake.plans.views import publish_views  # the views build on this module

    lake = Lake.for_source(spark, source_dir)
    staging = stage_survey_years(spark, source_dir)
    build_entities(lake, staging.filter(F.col("YEAR").isin(*S.MODEL_YEARS)))
    check_keys(lake)
    run_id = lake.start_run()
    for entity in S.ANSWER_ENTITIES:
        lake.dump_rows(lake.read_entity(entity.name, entity), entity.name, run_id, "gzip")
    publish_views(lake)
    steps = [("stage", "staging")] + [("model and cleanse", e.name) for e in S.ENTITIES] + [("check", "key_checks")]
    frames = [
        lake.read_table(table).agg(F.count(F.lit(1)).alias("ROW_COUNT")).select(
            F.lit(step).alias("STEP"), F.lit(table).alias("TABLE_NAME"), "ROW_COUNT"
        )
        for step, table in steps
    ]
    return reduce(DataFrame.unionByName, frames)


# -- the same results as SQL over the extract tables --------------------------------
def _extract_columns_sql() -> str:
    return ", ".join(S.EXTRACT_COLUMNS)


STAGE_SURVEY_YEARS_SQL = (
    f"SELECT CAST(YEAR AS BIGINT) AS YEAR, {_extract_columns_sql()} "
    f"FROM ({staged_sql(S.STAGED_YEARS)})"
)
MODEL_MEMBER_SQL = modelled_sql(S.MEMBER)
MODEL_DEMOGRAPHIC_SQL = modelled_sql(S.DEMOGRAPHIC)
MODEL_HEALTH_STATUS_SQL = modelled_sql(S.HEALTH_STATUS)
MODEL_HEALTH_CARE_SQL = modelled_sql(S.HEALTH_CARE)
MODEL_TOBACCO_USE_SQL = modelled_sql(S.TOBACCO_USE)
CLEAN_DEMOGRAPHIC_SQL = cleansed_sql(S.DEMOGRAPHIC)
CLEAN_HEALTH_STATUS_SQL = cleansed_sql(S.HEALTH_STATUS)
CLEAN_HEALTH_CARE_SQL = cleansed_sql(S.HEALTH_CARE)
CLEAN_TOBACCO_USE_SQL = cleansed_sql(S.TOBACCO_USE)
CLEAN_DEMOGRAPHIC_NULLS_SQL = cleansed_sql(S.DEMOGRAPHIC, nulls_only=True)
CLEAN_DEMOGRAPHIC_METRIC_SQL = cleansed_sql(S.DEMOGRAPHIC, metric_height=True)
REBUILD_STATE_SQL = f"SELECT * FROM ({CLEAN_DEMOGRAPHIC_SQL}) WHERE _STATE = {S.PEER_STATE}"
TRIAL_CLEANSE_SQL = cleanse_sql(
    S.DEMOGRAPHIC,
    f"SELECT * FROM ({MODEL_DEMOGRAPHIC_SQL}) ORDER BY "
    + ", ".join(f"{c} NULLS FIRST" for c in S.DEMOGRAPHIC.columns) + " LIMIT 50",
)


def _sizes_sql(entity: S.Entity, source: str) -> str:
    return (
        f"SELECT '{entity.name}' AS ENTITY, (SELECT count(*) FROM ({source})) AS ROW_COUNT, "
        f"(SELECT count(*) FROM (SELECT DISTINCT _STATE, SEQNO FROM ({source}))) AS KEY_COUNT"
    )


BUILD_MODEL_SQL = "\nUNION ALL\n".join(
    [_sizes_sql(S.MEMBER, MODEL_MEMBER_SQL)] + [_sizes_sql(e, cleansed_sql(e)) for e in S.ANSWER_ENTITIES]
)
