"""The demographic cleanser against a plain-Python statement of its rules.

The generated rows are made up for the test.
"""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from healthlake import schema as S
from healthlake.operators.cleanse import clean_demographic

CODES = st.one_of(
    st.none(),
    st.integers(0, 30),
    st.sampled_from([77, 85, 88, 99, 199, 200, 505, 599, 711, 712, 7777, 8999, 9000, 9001, 9085,
                     9170, 9998, 9999]),
    st.integers(-5, 12000),
)
ROW = st.tuples(st.integers(1, 10**9), st.integers(1, 72), *[CODES] * 8)


def expected(row, metric=False):
    """The rules, one value at a time."""
    seqno, state, sex, marital, educa, employ, children, income, weight, height = row
    fill = [0 if v is None else v for v in (sex, marital, educa, employ, children, income, weight, height)]
    sex, marital, educa, employ, children, income, weight, height = fill
    if children > 20 and children not in (88, 99):
        children = 0
    if weight in (7777, 9000, 9999):
        weight = 0
    elif 9001 <= weight <= 9998:
        weight = (weight - 9000) * 11 // 5
    if 200 <= height <= 711:
        height = (height // 100) * 12 + height % 100
    elif metric and 9001 <= height <= 9998:
        height = math.floor((height - 9000) * 100 / 254)
    return (seqno, state, sex, marital, educa, employ, children, income, weight, height)


@settings(max_examples=20, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_cleanser_matches_rules_and_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, S.DEMOGRAPHIC.schema())
    once = clean_demographic(df)
    got = sorted(tuple(r) for r in once.collect())
    assert got == sorted(expected(r) for r in rows)
    assert sorted(tuple(r) for r in clean_demographic(once).collect()) == got
    metric = sorted(tuple(r) for r in clean_demographic(df, metric_height=True).collect())
    assert metric == sorted(expected(r, metric=True) for r in rows)
