"""Physical plans: no Python evaluation, no cartesian products, filters at the scan."""

from __future__ import annotations

import pytest

from healthlake.plans import analyses, checks, pairs, states

PLANNED = [
    analyses.smoking_by_general_health,
    analyses.smoking_spread_by_education,
    analyses.smoking_by_sex_by_state,
    pairs.demographic_tobacco_pairs,
    pairs.same_health_ordered,
    pairs.care_with_health,
    checks.foreign_key_check,
    checks.domain_check,
    checks.key_coverage,
    states.health_by_sex,
    states.all_state_profiles,
    states.answer_frequencies,
    states.approx_weight_height_quantiles,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_plan_has_no_python_or_cartesian_nodes(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, f"{job.__name__} plans {node}"


def test_pair_join_keeps_a_partial_group_limit_before_the_shuffle(spark, sf001):
    plan = _plan(pairs.demographic_tobacco_pairs(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_home_state_reports_push_the_state_range_into_every_scan(spark, sf001):
    plan = _plan(analyses.smoking_by_general_health(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 6
    assert all("GreaterThanOrEqual(_STATE,47.5)" in s and "LessThan(_STATE,48.5)" in s for s in scans)


def test_scans_read_only_the_needed_columns(spark, sf001):
    plan = _plan(analyses.smoking_by_general_health(spark, sf001))
    for line in plan.splitlines():
        if "FileScan parquet" in line:
            schema = line.split("ReadSchema: struct<")[1]
            assert schema.count(":") <= 6
