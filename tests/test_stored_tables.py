"""Jobs that work on stored tables: growth by a year, views, resolved respondents, audits."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest

from healthlake import schema as S
from healthlake.plans import audit, growth, respondents, views, workflow
from healthlake.plans.inputs import cleansed, modelled
from healthlake.sources import lake as stored
from healthlake.sources.lake import Lake


@pytest.fixture()
def source(sf001):
    """A private copy of the smallest extracts, so each test has its own lake."""
    folder = tempfile.mkdtemp(prefix="extracts-")
    for f in glob.glob(os.path.join(sf001, "survey_*.parquet")):
        shutil.copy(f, folder)
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_years_can_be_added_in_any_order_and_again(spark, source):
    lake = growth.growing_lake(spark, source)
    growth.start_tables(lake, source)
    for year in S.MODEL_YEARS:  # adding a year must not need them
        os.rename(f"{source}/survey_{year}.parquet", f"{source}/earlier_{year}.parquet")
    for year in (2015, 2014, 2015):
        growth.add_year(lake, source, year)
    for year in S.MODEL_YEARS:
        os.rename(f"{source}/earlier_{year}.parquet", f"{source}/survey_{year}.parquet")
    for entity in S.ENTITIES:
        build = cleansed if entity.answers else modelled
        assert _rows(lake.read_table(entity.name, entity.columns)) == _rows(build(spark, source, entity, years=S.STAGED_YEARS))


def test_a_load_that_stopped_part_way_is_made_good_by_the_next(spark, source):
    lake, entity = growth.growing_lake(spark, source), S.TOBACCO_USE
    growth.start_tables(lake, source)
    growth.add_year(lake, source, 2014)
    whole = _rows(lake.read_table(entity.name, entity.columns))
    nothing = lake.read_table("arriving_tobacco_use", entity.columns).limit(0)
    lake.replace_load(nothing, entity.name, growth.LOADED, 2014)  # the modelled table is up to date, the cleansed one isn't
    assert len(lake.read_table(entity.name).collect()) < len(whole)
    growth.add_year(lake, source, 2014)
    assert _rows(lake.read_table(entity.name, entity.columns)) == whole


def test_publishing_uses_the_stored_tables_as_they_are(spark, source):
    workflow.build_model(spark, source)
    lake = Lake.for_source(spark, source)
    files = sorted(lake.read_table("tobacco_use").inputFiles())
    lake.drop("tobacco_use")  # as in a later session: only the files are left
    first = _rows(views.publish_stored(spark, source).fillna(-1))
    assert sorted(lake.read_table("tobacco_use").inputFiles()) == files
    assert first == _rows(views.publish_stored(spark, source).fillna(-1))
    nobody = spark.createDataFrame([], S.TOBACCO_USE.schema())
    lake.replace_partitions(nobody, "tobacco_use", S.TOBACCO_USE.schema(), [48])
    assert spark.table(lake.qualified("v_smoking_education")).count() == 0
    assert {r.VIEW_NAME for r in views.publish_stored(spark, source).collect()} >= {"v_smoking_men", "v_income_health_married"}


def test_versions_not_taken_are_set_aside(spark, source):
    taken = respondents.resolve_respondents(spark, source)
    lake = Lake.for_source(spark, source)
    versions = taken.groupBy().sum("VERSIONS").first()[0]
    aside = lake.read_table("respondent_set_aside")
    assert aside.count() == versions - taken.count() > 0
    assert aside.join(taken.where("VERSIONS > 1"), list(S.KEY), "left_anti").count() == 0


def test_every_audit_keeps_its_own_dumps(spark, source, monkeypatch):
    """The second audit starts within the same second as the first."""
    stamps = iter(["2024_01_01_00_00_00", "2024_01_01_00_00_00", "2024_01_01_00_00_01"])
    monkeypatch.setattr(stored, "run_stamp", lambda: next(stamps))
    lake = Lake.for_source(spark, source)
    for stamp in ("2024_01_01_00_00_00", "2024_01_01_00_00_01"):
        audit.audit_cleansing(spark, source)
        before = spark.read.text(f"{lake.root}/audit/{stamp}/tobacco_use/before")
        assert before.where("value LIKE '%:null%'").count() > 0
    folders = os.listdir(f"{lake.root}/audit".removeprefix("file:"))
    assert {"2024_01_01_00_00_00", "2024_01_01_00_00_01"} == set(folders)


@pytest.mark.parametrize("job, folder", [(audit.audit_cleansing, "tobacco_use/before"), (workflow.run_workflow, "tobacco_use")])
def test_dumps_of_whole_tables_are_compressed(spark, source, job, folder):
    job(spark, source)
    root = f"{Lake.for_source(spark, source).root}/audit".removeprefix("file:")
    (run,) = os.listdir(root)
    parts = [f for f in os.listdir(f"{root}/{run}/{folder}") if f.startswith("part-")]
    assert parts and all(f.endswith(".json.gz") for f in parts)


def test_arriving_rows_are_dealt_out_by_state_once(spark, source):
    """The modelled and the cleansed table both take them as they are stored."""
    growth.add_survey_years(spark, source)
    arriving = growth.growing_lake(spark, source).path("arriving_demographic").removeprefix("file:")
    assert any(f.startswith("_STATE=") for f in os.listdir(arriving))
