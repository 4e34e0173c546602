"""Cleansing rules on hand-built rows, including every boundary of each rule.

Every respondent row here is made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.functions import height_in_inches, weight_in_pounds, whole
from healthlake.operators.cleanse import clean_demographic, cleanse, fill_answers


def _apply(spark, values, expr, dtype="long"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_children_boundaries(spark):
    values = [None, 0, 1, 20, 21, 28, 36, 47, 85, 88, 99]
    df = spark.createDataFrame([(1, 48, v) for v in values], "SEQNO long, _STATE long, CHILDREN long")
    for c in S.DEMOGRAPHIC.answers:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("long"))
    got = [r.CHILDREN for r in clean_demographic(df).select("CHILDREN").collect()]
    assert got == [0, 0, 1, 20, 0, 0, 0, 0, 0, 88, 99]


def test_weight_boundaries(spark):
    values = [150, 7777, 8999, 9000, 9001, 9004, 9085, 9998, 9999]
    assert _apply(spark, values, weight_in_pounds) == [150, 0, 8999, 0, 2, 8, 187, 2195, 0]


def test_weight_matches_truncated_kilogram_product_for_every_metric_code(spark):
    df = spark.range(9001, 9999).select(F.col("id").alias("x"))
    got = {r.x: r.y for r in df.select("x", weight_in_pounds("x").alias("y")).collect()}
    # kg * 2.2 truncated, computed exactly in integers (kg * 22 // 10).
    assert all(got[w] == (w - 9000) * 22 // 10 for w in got)


def test_height_boundaries(spark):
    values = [199, 200, 504, 505, 510, 599, 711, 712, 7777, 9170, 9999]
    assert _apply(spark, values, height_in_inches) == [199, 24, 64, 65, 70, 159, 95, 712, 7777, 9170, 9999]


def test_metric_height_rule(spark):
    values = [9170, 9001, 9998, 505, 7777, 9999]
    assert _apply(spark, values, lambda c: height_in_inches(c, metric=True)) == [66, 0, 392, 65, 7777, 9999]


def test_whole_rounds_halves_away_from_zero(spark):
    values = [2.4, 2.5, 2.7, -2.5, 48.0, None]
    assert _apply(spark, values, whole, "double") == [2, 3, 3, -3, 48, None]


def test_whole_equals_rounding_near_halves(spark):
    near = [0.49999999999999994, 0.5, 1.4999999999999998, 1.5, 2.5000000000000004, 201100000001.5, 0.0, None]
    df = spark.createDataFrame([(s * v if v is not None else None,) for v in near for s in (1, -1)], "x double")
    assert all(a == b for a, b in df.select(whole("x"), F.round("x").cast("long")).collect())


@pytest.mark.parametrize(
    "answers_in, answers_out",
    [
        # Sample rows: answers in entity column order.
        ((2, None, None, None, None, None, None, None), (2, 0, 0, 0, 0, 0, 0, 0)),
        ((2, None, 4, 7, 99, 4, 120, 505), (2, 0, 4, 7, 99, 4, 120, 65)),
        ((1, 1, 1, 1, 2, 2, 9085, 510), (1, 1, 1, 1, 2, 2, 187, 70)),
        ((1, 1, 1, 8, 88, 3, 150, 504), (1, 1, 1, 8, 88, 3, 150, 64)),
    ],
)
def test_demographic_sample_rows(spark, answers_in, answers_out):
    df = spark.createDataFrame([(2013000048, 25) + answers_in], S.DEMOGRAPHIC.schema())
    row = clean_demographic(df).collect()[0]
    assert tuple(row[c] for c in S.DEMOGRAPHIC.answers) == answers_out


def test_cleansing_keeps_rows_and_keys_and_is_idempotent(spark):
    rows = [(1, 48, None, 3, None), (1, 48, 2, None, 88), (2, 25, None, None, None)]
    df = spark.createDataFrame(rows, S.HEALTH_STATUS.schema())
    once = fill_answers(df, S.HEALTH_STATUS)
    twice = cleanse(once, S.HEALTH_STATUS)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted((r.SEQNO, r._STATE) for r in once.collect()) == [(1, 48), (1, 48), (2, 25)]
    assert all(v is not None for r in once.collect() for v in r)


def test_demographic_cleanse_is_idempotent_on_real_rows(spark, sf001):
    from healthlake.plans.inputs import cleansed

    once = cleansed(spark, sf001, S.DEMOGRAPHIC)
    twice = clean_demographic(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
