"""Sketch-based estimates against exact figures, and the risk model's quality."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.plans import risk, states
from healthlake.plans.inputs import cleansed
from healthlake.sources.extracts import read_extracts
from healthlake.sources.lake import Lake


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from conftest import data_root

    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def test_approx_respondents_within_five_percent(spark, folder):
    exact = (
        read_extracts(spark, folder)
        .groupBy(F.round("_STATE").cast("long").alias("_STATE"), "YEAR")
        .agg(F.count_distinct("SEQNO").alias("n"))
    )
    est = states.approx_respondents_by_state_year(spark, folder)
    joined = exact.join(est, ["_STATE", "YEAR"], "full_outer").collect()
    assert joined and all(r.n is not None and r.APPROX_RESPONDENTS is not None for r in joined)
    assert all(abs(r.APPROX_RESPONDENTS - r.n) <= 0.05 * r.n for r in joined)


def test_quartiles_within_one_percent_of_rank(spark, folder):
    demo = cleansed(spark, folder, S.DEMOGRAPHIC)
    est = {r._STATE: r for r in states.approx_weight_height_quantiles(spark, folder).collect()}
    weights, heights = {}, {}
    for r in demo.select("_STATE", "WEIGHT2", "HEIGHT3").collect():
        if r.WEIGHT2 > 0:
            weights.setdefault(r._STATE, []).append(r.WEIGHT2)
        if 1 <= r.HEIGHT3 <= 199:
            heights.setdefault(r._STATE, []).append(r.HEIGHT3)
    assert set(est) == set(weights) | set(heights)

    def rank_ok(values, q, value):
        if not values:
            return value is None
        values = sorted(values)
        n = len(values)
        lo = sum(v < value for v in values)
        hi = sum(v <= value for v in values)
        target = q * n
        # Some occurrence of the value has a rank within 1% of n of the target.
        return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n

    for state, row in est.items():
        for q, w, h in ((0.25, row.WEIGHT_Q1, row.HEIGHT_Q1), (0.5, row.WEIGHT_MEDIAN, row.HEIGHT_MEDIAN),
                        (0.75, row.WEIGHT_Q3, row.HEIGHT_Q3)):
            assert rank_ok(weights.get(state, []), q, w)
            assert rank_ok(heights.get(state, []), q, h)


def test_risk_model_scores_later_years_with_useful_accuracy(spark, sf001):
    scored = risk.smoking_risk_model(spark, sf001).cache()
    assert scored.columns == ["_STATE", "SEQNO", "YEAR", "SMOKE100", "PROBABILITY"]
    assert scored.filter(~F.col("YEAR").isin(2014, 2015)).count() == 0
    assert scored.filter(~F.col("SMOKE100").isin(1, 2)).count() == 0
    assert scored.filter((F.col("PROBABILITY") < 0) | (F.col("PROBABILITY") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="PROBABILITY", labelCol="label").evaluate(
        scored.withColumn("label", (F.col("SMOKE100") == 1).cast("double"))
    )
    assert auc >= 0.58


def test_risk_probability_ignores_tobacco_answers(spark, sf001):
    from pyspark.ml import PipelineModel
    from healthlake.sources.lake import Lake

    risk.smoking_risk_model(spark, sf001).count()
    model = PipelineModel.load(Lake.for_source(spark, sf001).path("models/smoking_risk"))
    rows = risk.scoring_rows(read_extracts(spark, sf001, risk.SCORE_YEARS))
    altered = rows.withColumns({c: F.lit(9).cast("long") for c in S.TOBACCO_USE.answers})
    a = risk.score(model, rows).select("SEQNO", "YEAR", "PROBABILITY")
    b = risk.score(model, altered).select("SEQNO", "YEAR", "PROBABILITY")
    assert a.exceptAll(b).count() == 0


def test_the_model_is_fitted_on_stored_training_rows(spark, sf001):
    """Each pass of the fit would else join the extracts again."""
    lake = Lake.for_source(spark, sf001)
    risk.fit(spark, sf001, lake)
    assert lake.read_table("smoking_risk_training").where("SMOKE100 IN (1, 2)").count() > 0
