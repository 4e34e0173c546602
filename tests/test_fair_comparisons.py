"""Weights and error margins of the state comparisons, against plain definitions."""

from __future__ import annotations

import numpy as np
import pytest

from healthlake import schema as S
from healthlake.plans import margins, weights
from healthlake.plans.inputs import cleansed
from healthlake.sources.lake import Lake


def _shares(frame, column, weight):
    sums = frame.groupby(column)[weight].sum()
    return sums / sums.sum()


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_weighted_states_have_the_shares_of_all(spark, folder):
    got = weights.weight_respondents(spark, folder).toPandas()
    people = cleansed(spark, folder, S.DEMOGRAPHIC).where("SEX IN (1, 2) AND EDUCA BETWEEN 1 AND 6 AND MARITAL BETWEEN 1 AND 6")
    assert sorted(map(tuple, got[["_STATE", "SEQNO", "SEX", "EDUCA", "MARITAL"]].to_numpy().tolist())) == sorted(
        map(tuple, people.select("_STATE", "SEQNO", "SEX", "EDUCA", "MARITAL").collect()))
    met = 0
    for state, rows in got.groupby("_STATE"):
        if rows["WEIGHT"].isna().any():
            assert rows["WEIGHT"].isna().all()
            continue
        met += 1
        assert abs(rows["WEIGHT"].mean() - 1) < 1e-6 and (rows["WEIGHT"] > 0).all()
        for answer in weights.BALANCED:
            target = got[answer].value_counts()[rows[answer].unique()]
            assert (abs(_shares(rows, answer, "WEIGHT") - (target / target.sum()).sort_index()) < 1e-6).all(), (state, answer)
        logs = rows.drop_duplicates(list(weights.BALANCED))
        factors = np.concatenate([(logs[[a]].to_numpy() == np.unique(rows[a])).astype(float) for a in weights.BALANCED], axis=1)
        value = np.log(logs["WEIGHT"].to_numpy())
        assert np.abs(factors @ np.linalg.lstsq(factors, value, rcond=None)[0] - value).max() < 1e-6
    unmet = Lake.for_source(spark, folder).read_table("states_without_weights").collect()
    assert met and len(unmet) == got["_STATE"].nunique() - met


def test_weights_exist_only_where_positive_ones_do():
    """Two answers with two codes each, as common as each other everywhere."""
    even = np.full((3, 2), 50.0)
    three = np.array([[1, 1], [1, 2], [2, 1]])
    assert weights.balancing_weights(three, np.array([5.0, 5, 5]), even) is None  # the first cell would have to weigh nothing
    uneven = np.array([[60.0, 60], [60, 40], [40, 60]])
    found = weights.balancing_weights(three, np.array([5.0, 5, 5]), uneven)
    assert found == pytest.approx([0.6, 1.2, 1.2])
    opposite = three[1:]
    assert weights.balancing_weights(opposite, np.array([1.0, 9]), np.array([[60.0, 60], [40, 40]])) == pytest.approx([6, 4 / 9])
    assert weights.balancing_weights(opposite, np.array([1.0, 9]), np.array([[60.0, 40], [40, 60]])) is None  # none at all


def test_margins_agree_with_plain_resampling(spark, folder):
    got = {(r["_STATE"], r["ANSWER"]): r for r in margins.report_error_margins(spark, folder).collect()}
    rng = np.random.default_rng(1)
    health = cleansed(spark, folder, S.HEALTH_STATUS).toPandas()
    assert len(got) == 10 * health["_STATE"].nunique()
    for state in (48, 25, int(health["_STATE"].value_counts().index[-1])):
        rows = health[health["_STATE"] == state]
        by_person = [g["PHYSHLTH"].to_numpy() for _, g in rows.groupby("SEQNO")]
        drawn = [np.concatenate([by_person[i] for i in rng.integers(len(by_person), size=len(by_person))]).mean() for _ in range(2000)]
        found = got[state, "PHYSHLTH"]
        assert found["AVERAGE"] == pytest.approx(rows["PHYSHLTH"].mean())
        assert np.mean(drawn < np.float64(found["LOWER"])) <= 0.05 and np.mean(drawn <= np.float64(found["LOWER"])) >= 0.005
        assert np.mean(drawn > np.float64(found["UPPER"])) <= 0.05 and np.mean(drawn >= np.float64(found["UPPER"])) >= 0.005
