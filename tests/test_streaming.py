"""Streaming jobs over files that arrive in several drops, with reruns in between."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.plans.inputs import cleansed
from healthlake.plans.workflow import stage_survey_years
from healthlake.sources.extracts import read_extracts
from healthlake.streaming.jobs import stream_stage_extracts, stream_state_tobacco, tobacco_state_averages


def _drop(source, landing, years):
    for y in years:
        shutil.copy(os.path.join(source, f"survey_{y}.parquet"), landing)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_staging_stream_appends_each_file_once_across_restarts(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    _drop(sf001, landing, (2011, 2012))
    first = stream_stage_extracts(spark, landing)
    assert sorted(r.YEAR for r in first.select("YEAR").distinct().collect()) == [2011, 2012]
    _drop(sf001, landing, (2013, 2014, 2015))
    stream_stage_extracts(spark, landing, files_per_batch=2)
    final = _rows(stream_stage_extracts(spark, landing))  # nothing new: no change
    assert final == _rows(stage_survey_years(spark, sf001))


def test_tobacco_stream_equals_batch_figures_and_drops_late_repeats(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    _drop(sf001, landing, (2013,))
    stream_stage_tobacco = stream_state_tobacco(spark, landing)
    assert stream_stage_tobacco.count() > 0
    _drop(sf001, landing, (2011, 2012))
    stream_state_tobacco(spark, landing)
    # A late file that repeats rows already seen must not change the result.
    shutil.copy(os.path.join(sf001, "survey_2011.parquet"), os.path.join(landing, "survey_2011_resent.parquet"))
    assert read_extracts(spark, landing, [2011]).count() == 2 * read_extracts(spark, sf001, [2011]).count()
    got = stream_state_tobacco(spark, landing)
    batch = tobacco_state_averages(cleansed(spark, sf001, S.TOBACCO_USE))
    expected = {r._STATE: tuple(r) for r in batch.collect()}
    actual = {r._STATE: tuple(r) for r in got.collect()}
    assert set(actual) == set(expected)
    for state, row in expected.items():
        assert actual[state][:2] == row[:2]
        assert all(abs(a - b) < 1e-12 for a, b in zip(actual[state][2:], row[2:]))
    assert got.filter(F.col("ROWS") <= 0).count() == 0


def test_batch_and_stream_find_the_same_files_in_every_layout(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    _drop(sf001, landing, (2012, 2013))
    first = spark.read.parquet(os.path.join(sf001, "survey_2011.parquet"))
    first.repartition(3).write.parquet(os.path.join(landing, "survey_2011.parquet"))  # a folder of part files
    first.limit(40).write.parquet(os.path.join(landing, "survey_2011_b.parquet"))
    for year in (2014, 2015):  # two deliveries of one year
        rows = spark.read.parquet(os.path.join(sf001, f"survey_{year}.parquet"))
        rows.filter("_STATE <= 30").coalesce(1).write.parquet(os.path.join(landing, f"survey_{year}.parquet"))
        rows.filter("_STATE > 30").coalesce(1).write.parquet(os.path.join(landing, f"survey_{year}_b.parquet"))
    staged_rows = _rows(stage_survey_years(spark, landing))
    assert len(staged_rows) == len(_rows(stage_survey_years(spark, sf001))) + 40
    assert _rows(stream_stage_extracts(spark, landing)) == staged_rows
    averages = {r._STATE: r.ROWS for r in stream_state_tobacco(spark, landing).collect()}
    assert averages == {r._STATE: r.ROWS for r in tobacco_state_averages(cleansed(spark, landing, S.TOBACCO_USE)).collect()}


def test_staged_rows_are_not_sorted_before_they_are_written(spark, sf001):
    """Sorting the rows of a few well compressed files by year would spill them."""
    stream_stage_extracts(spark, sf001)
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > len(S.STAGED_YEARS)
