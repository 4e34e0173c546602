"""Every job with a fixed result against its brute-force SQL, evaluated by DuckDB.

The SQL joins, rounds and de-duplicates in the plainest way (every pair of
a many-to-many join is enumerated), so it checks the pre-aggregated and
bounded plans the jobs use.  Both run over the same Parquet tables.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from healthlake import schema as S
from healthlake.plans.inputs import cleansed
from healthlake.plans import analyses, audit, breaks, checks, combinations, explore, factors, fieldwork, growth, labels, pairs, respondents, states, views, workflow
from healthlake.streaming import jobs as streaming

JOBS = [
    (growth.add_survey_years, growth.ADD_SURVEY_YEARS_SQL),
    (respondents.resolve_respondents, respondents.RESOLVE_RESPONDENTS_SQL),
    (audit.audit_cleansing, audit.AUDIT_CLEANSING_SQL),
    (labels.label_answers, labels.LABEL_ANSWERS_SQL),
    (factors.adjusted_smoking_by_state, factors.ADJUSTED_SMOKING_BY_STATE_SQL),
    (factors.risk_factor_associations, factors.RISK_FACTOR_ASSOCIATIONS_SQL),
    (views.publish_stored, views.PUBLISH_STORED_SQL),
    (combinations.risk_combinations, combinations.RISK_COMBINATIONS_SQL),
    (breaks.find_answer_breaks, breaks.FIND_ANSWER_BREAKS_SQL),
    (checks.respondent_history, checks.RESPONDENT_HISTORY_SQL),
    (workflow.stage_survey_years, workflow.STAGE_SURVEY_YEARS_SQL),
    (workflow.model_member, workflow.MODEL_MEMBER_SQL),
    (workflow.model_demographic, workflow.MODEL_DEMOGRAPHIC_SQL),
    (workflow.model_health_status, workflow.MODEL_HEALTH_STATUS_SQL),
    (workflow.model_health_care, workflow.MODEL_HEALTH_CARE_SQL),
    (workflow.model_tobacco_use, workflow.MODEL_TOBACCO_USE_SQL),
    (workflow.clean_demographic, workflow.CLEAN_DEMOGRAPHIC_SQL),
    (workflow.clean_health_status, workflow.CLEAN_HEALTH_STATUS_SQL),
    (workflow.clean_health_care, workflow.CLEAN_HEALTH_CARE_SQL),
    (workflow.clean_tobacco_use, workflow.CLEAN_TOBACCO_USE_SQL),
    (workflow.clean_demographic_nulls, workflow.CLEAN_DEMOGRAPHIC_NULLS_SQL),
    (workflow.clean_demographic_metric, workflow.CLEAN_DEMOGRAPHIC_METRIC_SQL),
    (workflow.build_model, workflow.BUILD_MODEL_SQL),
    (workflow.rebuild_state, workflow.REBUILD_STATE_SQL),
    (workflow.trial_cleanse, workflow.TRIAL_CLEANSE_SQL),
    (checks.staging_key_checks, checks.STAGING_KEY_CHECKS_SQL),
    (checks.model_key_checks, checks.MODEL_KEY_CHECKS_SQL),
    (checks.foreign_key_check, checks.FOREIGN_KEY_CHECK_SQL),
    (checks.null_key_probe, checks.NULL_KEY_PROBE_SQL),
    (checks.key_coverage, checks.KEY_COVERAGE_SQL),
    (checks.null_audit, checks.NULL_AUDIT_SQL),
    (checks.domain_check, checks.DOMAIN_CHECK_SQL),
    (checks.conflicting_duplicates, checks.CONFLICTING_DUPLICATES_SQL),
    (explore.explore_state, explore.EXPLORE_STATE_SQL),
    (explore.explore_attempts, explore.EXPLORE_ATTEMPTS_SQL),
    (explore.explore_hiv_test, explore.EXPLORE_HIV_TEST_SQL),
    (explore.explore_flu_shot, explore.EXPLORE_FLU_SHOT_SQL),
    (explore.explore_seatbelt, explore.EXPLORE_SEATBELT_SQL),
    (pairs.same_health_ordered, pairs.SAME_HEALTH_ORDERED_SQL),
    (pairs.care_with_health, pairs.CARE_WITH_HEALTH_SQL),
    (pairs.demographic_tobacco_pairs, pairs.DEMOGRAPHIC_TOBACCO_PAIRS_SQL),
    (pairs.tobacco_health_pairs, pairs.TOBACCO_HEALTH_PAIRS_SQL),
    (pairs.same_health_in_state, pairs.SAME_HEALTH_IN_STATE_SQL),
    (pairs.same_children_employment, pairs.SAME_CHILDREN_EMPLOYMENT_SQL),
    (analyses.smoking_by_general_health, analyses.SMOKING_BY_GENERAL_HEALTH_SQL),
    (analyses.smoking_by_physical_health, analyses.SMOKING_BY_PHYSICAL_HEALTH_SQL),
    (analyses.smoking_by_mental_health, analyses.SMOKING_BY_MENTAL_HEALTH_SQL),
    (analyses.smoking_by_education, analyses.SMOKING_BY_EDUCATION_SQL),
    (analyses.smoking_spread_by_education, analyses.SMOKING_SPREAD_BY_EDUCATION_SQL),
    (analyses.smoking_by_children, analyses.SMOKING_BY_CHILDREN_SQL),
    (analyses.smoking_by_general_health_by_state, analyses.SMOKING_BY_GENERAL_HEALTH_BY_STATE_SQL),
    (analyses.smoking_by_sex_by_state, analyses.SMOKING_BY_SEX_BY_STATE_SQL),
    (views.v_smoking_general_health, views.V_SMOKING_GENERAL_HEALTH_SQL),
    (views.v_smoking_physical_health, views.V_SMOKING_PHYSICAL_HEALTH_SQL),
    (views.v_smoking_mental_health, views.V_SMOKING_MENTAL_HEALTH_SQL),
    (views.v_smoking_education, views.V_SMOKING_EDUCATION_SQL),
    (views.v_smoking_men, views.V_SMOKING_MEN_SQL),
    (views.v_smoking_women, views.V_SMOKING_WOMEN_SQL),
    (views.v_income_health_married, views.V_INCOME_HEALTH_MARRIED_SQL),
    (views.v_income_mental_divorced, views.V_INCOME_MENTAL_DIVORCED_SQL),
    (states.state_demographics, states.STATE_DEMOGRAPHICS_SQL),
    (states.state_health, states.STATE_HEALTH_SQL),
    (states.state_tobacco, states.STATE_TOBACCO_SQL),
    (states.income_by_education, states.INCOME_BY_EDUCATION_SQL),
    (states.health_by_sex, states.HEALTH_BY_SEX_SQL),
    (states.smoking_by_income, states.SMOKING_BY_INCOME_SQL),
    (states.all_state_profiles, states.ALL_STATE_PROFILES_SQL),
    (states.state_year_health_trends, states.STATE_YEAR_HEALTH_TRENDS_SQL),
    (states.answer_frequencies, states.ANSWER_FREQUENCIES_SQL),
    (fieldwork.interview_lag_by_state_year, fieldwork.INTERVIEW_LAG_BY_STATE_YEAR_SQL),
    (fieldwork.completion_rate_by_state_year, fieldwork.COMPLETION_RATE_BY_STATE_YEAR_SQL),
    (fieldwork.metric_unit_share_by_state, fieldwork.METRIC_UNIT_SHARE_BY_STATE_SQL),
    (streaming.stream_stage_extracts, streaming.STREAM_STAGE_EXTRACTS_SQL),
    (streaming.stream_state_tobacco, streaming.STREAM_STATE_TOBACCO_SQL),
]

#: Jobs whose rows come back in a defined order, which is checked as well.
ORDERED = {
    "smoking_by_general_health", "smoking_by_physical_health", "smoking_by_mental_health",
    "smoking_by_education", "same_health_ordered", "explore_state", "explore_attempts",
    "explore_seatbelt", "v_smoking_general_health", "v_smoking_physical_health",
    "v_smoking_mental_health", "v_smoking_education",
}


def _duckdb_over(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def _norm(row):
    return tuple(None if isinstance(v, float) and math.isnan(v) else (round(v, 9) if isinstance(v, float) else v)
                 for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from conftest import data_root

    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def _columns(con, sql):
    """Names and types of a query's result columns."""
    cursor = con.execute(f"SELECT * FROM ({sql}) LIMIT 0")
    description = cursor.description
    cursor.fetchall()
    return description


def _same_rows(con, got, sql) -> tuple[int, int]:
    """Rows only in the job's result and rows only in the SQL result (as multisets,
    doubles compared to nine decimals), computed inside DuckDB."""
    con.register("job_rows", got)
    con.execute(f"CREATE OR REPLACE TEMP VIEW sql_rows AS {sql}")
    types = _columns(con, "SELECT * FROM sql_rows")
    cols = ", ".join(
        f'round("{name}", 9) AS "{name}"' if str(kind) == "DOUBLE" else f'"{name}"' for name, kind, *_ in types
    )
    only_job = con.execute(
        f"SELECT count(*) FROM (SELECT {cols} FROM job_rows EXCEPT ALL SELECT {cols} FROM sql_rows)"
    ).fetchall()[0][0]
    only_sql = con.execute(
        f"SELECT count(*) FROM (SELECT {cols} FROM sql_rows EXCEPT ALL SELECT {cols} FROM job_rows)"
    ).fetchall()[0][0]
    return only_job, only_sql


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, folder, job, sql):
    con = _duckdb_over(folder)
    expected_columns = [d[0] for d in _columns(con, sql)]
    df = job(spark, folder)
    assert df.columns == expected_columns
    if job.__name__ in ORDERED:
        expected = [_norm(r) for r in con.execute(sql).fetchall()]
        assert [_norm(r) for r in df.collect()] == expected
    else:
        assert _same_rows(con, df.toArrow(), sql) == (0, 0)


def test_comparison_detects_a_changed_row(spark, sf001):
    con = _duckdb_over(sf001)
    got = analyses.smoking_by_general_health_by_state(spark, sf001).toArrow()
    sql = analyses.SMOKING_BY_GENERAL_HEALTH_BY_STATE_SQL
    assert _same_rows(con, got, sql) == (0, 0)
    shifted = f"SELECT _STATE, GENHLTH, PAIRS + (GENHLTH = 1)::BIGINT AS PAIRS, AVERAGE_SMOKDAY2 FROM ({sql})"
    only_job, only_sql = _same_rows(con, got, shifted)
    assert only_job > 0 and only_job == only_sql


@pytest.mark.parametrize("job, column", [
    (analyses.smoking_by_children, "AVERAGE_SMOKDAY2"),
    (analyses.smoking_spread_by_education, "STANDARD_DEVIATION_SMOKDAY2"),
    (views.v_income_health_married, "INCOME2"),
], ids=lambda x: getattr(x, "__name__", x))
def test_rows_come_in_order_of_the_sort_value(spark, sf01, job, column):
    values = [r[column] for r in job(spark, sf01).collect()]
    assert len(set(values)) > 2
    assert values == sorted(values, key=lambda v: (v is not None, v))


def test_divorced_view_is_ordered_by_the_general_health_it_hides(spark, sf01):
    people = cleansed(spark, sf01, S.DEMOGRAPHIC, [48]).filter("INCOME2 NOT IN (77, 99)")
    divorced = cleansed(spark, sf01, S.DEMOGRAPHIC, [48]).filter("MARITAL = 2").select(*S.KEY).distinct()
    health = cleansed(spark, sf01, S.HEALTH_STATUS, [48]).filter("MENTHLTH NOT IN (77, 88, 99)")
    pairs_seen = people.join(divorced, list(S.KEY), "left_semi").join(health, list(S.KEY)).select("GENHLTH", "INCOME2", "MENTHLTH")
    by_rating: dict = {}
    for rating, *row in pairs_seen.collect():
        by_rating.setdefault(rating, []).append(tuple(row))
    assert len(by_rating) > 2
    rows = [tuple(r) for r in views.v_income_mental_divorced(spark, sf01).collect()]
    for rating in sorted(by_rating):
        part, rows = rows[:len(by_rating[rating])], rows[len(by_rating[rating]):]
        assert sorted(part) == sorted(by_rating[rating])
    assert not rows
