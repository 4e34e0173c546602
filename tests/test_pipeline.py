"""Writing the lake: typed tables, reruns, one-state rebuilds, trial runs, views."""

from __future__ import annotations

import glob
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.plans import views, workflow
from healthlake.plans.inputs import staged
from healthlake.sources.extracts import FORMAT_SETTING
from healthlake.sources.lake import Lake


@pytest.fixture()
def source(sf001):
    """A private copy of the smallest extracts, so each test has its own lake."""
    folder = tempfile.mkdtemp(prefix="extracts-")
    for f in glob.glob(os.path.join(sf001, "survey_*.parquet")) + [os.path.join(sf001, "codebook.parquet")]:
        shutil.copy(f, folder)
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_build_model_is_typed_partitioned_and_idempotent(spark, source):
    first = _rows(workflow.build_model(spark, source))
    second = _rows(workflow.build_model(spark, source))
    assert first == second
    lake = Lake.for_source(spark, source)
    for entity in S.ENTITIES:
        df = lake.read_entity(entity.name, entity)
        assert df.schema == entity.schema() or all(t == "bigint" for _, t in df.dtypes)
        assert os.path.isdir(os.path.join(lake.path(entity.name), "_STATE=48"))
    sizes = {r.ENTITY: r for r in workflow.build_model(spark, source).collect()}
    assert sizes["member"].KEY_COUNT == sizes["health_care"].KEY_COUNT
    checks = {r.ENTITY: r for r in lake.read_table("key_checks").collect()}
    assert checks["demographic"].ROW_COUNT == sizes["demographic"].ROW_COUNT
    assert checks["member"].IS_KEY


def test_rebuild_state_replaces_only_that_state(spark, source):
    workflow.build_model(spark, source)
    lake = Lake.for_source(spark, source)
    before = {e.name: lake.read_entity(e.name, e).filter(F.col("_STATE") != 25).collect() for e in S.ENTITIES}
    total = {e.name: lake.read_table(e.name).count() for e in S.ENTITIES}
    # Collect each run before the next one replaces the partition's files.
    rebuilt = _rows(workflow.rebuild_state(spark, source, 25))
    assert rebuilt == _rows(workflow.rebuild_state(spark, source, 25))
    assert rebuilt and all(r[1] == 25 for r in rebuilt)
    for e in S.ENTITIES:
        after = lake.read_entity(e.name, e)
        assert sorted(after.filter(F.col("_STATE") != 25).collect()) == sorted(before[e.name])
        assert after.count() == total[e.name]
    clean = workflow.clean_demographic(spark, source).filter(F.col("_STATE") == 25)
    assert rebuilt == _rows(clean)


def test_rebuild_state_starts_from_an_empty_lake(spark, source):
    rebuilt = _rows(workflow.rebuild_state(spark, source, 25))
    lake = Lake.for_source(spark, source)
    for e in S.ENTITIES:
        assert lake.read_entity(e.name, e).select("_STATE").distinct().collect() == [(25,)]
    assert rebuilt == _rows(workflow.clean_demographic(spark, source).filter("_STATE = 25")) != []


def _forget_tables(lake):
    """Leaves only the files, as the next session finds them when no catalog outlives a session."""
    for entity in S.ENTITIES:
        lake.drop(entity.name)


def test_rebuild_state_in_a_later_session_keeps_other_states(spark, source):
    workflow.build_model(spark, source)
    lake = Lake.for_source(spark, source)
    before = {e.name: _rows(lake.read_entity(e.name, e)) for e in S.ENTITIES}
    _forget_tables(lake)
    workflow.rebuild_state(spark, source, 25)
    for e in S.ENTITIES:
        stored = lake.read_entity(e.name, e)
        assert dict(stored.dtypes)["_STATE"] == "bigint"
        assert _rows(stored) == before[e.name]
    _forget_tables(lake)
    assert dict(lake.read_table("member").dtypes)["_STATE"] == "bigint"


def test_rebuild_removes_a_state_that_left_the_extracts(spark, source):
    workflow.build_model(spark, source)
    lake = Lake.for_source(spark, source)
    others = {e.name: _rows(lake.read_entity(e.name, e).filter("_STATE <> 25")) for e in S.ENTITIES}
    corrected = tempfile.mkdtemp(prefix="corrected-")
    for year in S.MODEL_YEARS:
        name = f"survey_{year}.parquet"
        spark.read.parquet(os.path.join(source, name)).filter("_STATE <> 25").write.parquet(os.path.join(corrected, name))
    workflow.build_entities(lake, staged(spark, corrected), states=[25])
    for e in S.ENTITIES:
        assert _rows(lake.read_entity(e.name, e)) == others[e.name]


def test_csv_extracts_build_the_same_model(spark, source):
    expected = _rows(workflow.build_model(spark, source))
    tables = {e.name: _rows(Lake.for_source(spark, source).read_entity(e.name, e)) for e in S.ENTITIES}
    folder = tempfile.mkdtemp(prefix="csv-extracts-")
    for year in S.MODEL_YEARS:
        spark.read.parquet(os.path.join(source, f"survey_{year}.parquet")).write.option("header", True).csv(os.path.join(folder, f"survey_{year}.csv"))
    spark.conf.set(FORMAT_SETTING, "csv")
    try:
        assert _rows(workflow.build_model(spark, folder)) == expected
    finally:
        spark.conf.unset(FORMAT_SETTING)
    lake = Lake.for_source(spark, folder)
    assert {e.name: _rows(lake.read_entity(e.name, e)) for e in S.ENTITIES} == tables


def test_views_reflect_current_table_contents(spark, source):
    men = views.v_smoking_men(spark, source).collect()[0][0]
    assert men is not None
    lake = Lake.for_source(spark, source)
    # Rewrite the tobacco table with every SMOKDAY2 set to 3; the stored view must follow.
    changed = lake.read_entity("tobacco_use", S.TOBACCO_USE).withColumn("SMOKDAY2", F.lit(3).cast("long"))
    lake.write_table(changed, "tobacco_use_next", S.TOBACCO_USE.schema())
    lake.write_table(lake.read_entity("tobacco_use_next", S.TOBACCO_USE), "tobacco_use", S.TOBACCO_USE.schema())
    assert spark.table(f"{lake.database}.v_smoking_men").collect()[0][0] == 3.0


def test_stage_survey_years_is_partitioned_by_year_without_a_shuffle(spark, source, monkeypatch):
    monkeypatch.setattr("healthlake.sources.lake._balanced", None)  # would fail if it were called
    assert "Exchange" not in staged(spark, source, S.STAGED_YEARS)._jdf.queryExecution().executedPlan().toString()
    rows = workflow.stage_survey_years(spark, source)
    lake = Lake.for_source(spark, source)
    folders = sorted(f for f in os.listdir(lake.path("staging")) if f.startswith("YEAR="))
    assert folders == [f"YEAR={y}" for y in S.STAGED_YEARS]
    counts = {r.YEAR: r["count"] for r in rows.groupBy("YEAR").count().collect()}
    for y in S.STAGED_YEARS:
        assert counts[y] == spark.read.parquet(os.path.join(source, f"survey_{y}.parquet")).count()


def test_run_workflow_writes_every_step(spark, source):
    steps = {r.TABLE_NAME: r.ROW_COUNT for r in workflow.run_workflow(spark, source).collect()}
    assert set(steps) >= {"staging", "member", "demographic", "tobacco_use", "key_checks"}
    lake = Lake.for_source(spark, source)
    assert all(lake.is_view(name) for name in views.VIEWS)
    assert spark.table(f"{lake.database}.v_smoking_men").count() == 1
    assert len(glob.glob(os.path.join(lake.root, "audit", "2*", "demographic"))) == 1
    built = {r.ENTITY: r.ROW_COUNT for r in workflow.build_model(spark, source).collect()}
    assert all(steps[name] == rows for name, rows in built.items())


def test_drop_removes_catalog_entry_but_keeps_files(spark, source):
    workflow.model_member(spark, source)
    lake = Lake.for_source(spark, source)
    rows = lake.read_table("member").count()
    lake.drop("member")
    assert not lake.exists("member")
    assert os.path.isdir(lake.path("member"))
    assert lake.read_table("member").count() == rows  # attached again from its folder


def test_command_line_runs_a_job(spark, sf001, capsys):
    from healthlake.__main__ import find_job, main

    assert find_job("build_model") is workflow.build_model
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    main(["smoking_by_general_health", sf001, "--show", "3"])
    assert "AVERAGE_SMOKDAY2" in capsys.readouterr().out


def test_lakes_of_different_sources_never_share_tables(spark, sf001):
    from healthlake.sources.lake import _source_tag

    assert _source_tag("s3a://bucket/survey/") == _source_tag("s3a://bucket/survey")
    assert _source_tag("s3a://bucket/survey") != _source_tag("s3a://bucket/other")
    assert Lake.for_source(spark, sf001).database != Lake.for_source(spark, sf001 + "-copy").database


def test_all_views_publish_over_a_built_lake(spark, source):
    workflow.build_model(spark, source)
    lake = Lake.for_source(spark, source)
    published = views.publish_views(lake)
    assert set(published) == set(views.VIEWS)
    assert published["v_smoking_men"].count() == 1
    assert published["v_smoking_general_health"].columns == ["GENHLTH", "AVERAGE_SMOKDAY2"]


def test_audit_dumps_go_to_per_run_folders(spark, source):
    from healthlake.sources.lake import run_stamp

    lake = Lake.for_source(spark, source)
    stamp = run_stamp()
    assert len(stamp) == 19 and stamp.count("_") == 5
    rows = spark.createDataFrame([(1, None)], "SEQNO long, SEX long")
    out = lake.dump_rows(rows, "demographic/before", stamp)
    assert out.endswith(f"/audit/{stamp}/demographic/before")
    lines = [json.loads(line) for f in glob.glob(os.path.join(out, "*.json")) for line in open(f)]
    assert lines == [{"SEQNO": 1, "SEX": None}]


def test_lake_root_setting_moves_the_lake(spark, sf001):
    from healthlake.sources.lake import ROOT_SETTING, shared_root

    folder = tempfile.mkdtemp(prefix="lakes-")
    spark.conf.set(ROOT_SETTING, folder)
    try:
        assert shared_root(spark) == folder
        assert Lake.for_source(spark, sf001).root.startswith(folder + "/healthlake/")
    finally:
        spark.conf.unset(ROOT_SETTING)
    assert shared_root(spark) != folder
