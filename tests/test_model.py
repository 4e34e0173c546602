"""Reading extracts by name and modelling entities on hand-built rows.

Every interview row here is made up for the test.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.operators.model import model_entity
from healthlake.sources.extracts import conform_extract, read_extract, read_extracts, state_range


def _extract(spark, rows, columns):
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))


def test_columns_line_up_by_name_and_renamed_column_fills_canonical(spark):
    a = _extract(spark, [(48.0, 7.0, 3.0)], ["_STATE", "SEQNO", "EMPLOY"])
    b = _extract(spark, [(5.0, 25.0, 9.0)], ["EMPLOY1", "_STATE", "SEQNO"])
    stacked = conform_extract(a, 2012).unionByName(conform_extract(b, 2013))
    got = sorted((r.YEAR, r._STATE, r.SEQNO, r.EMPLOY) for r in stacked.collect())
    assert got == [(2012, 48.0, 7.0, 3.0), (2013, 25.0, 9.0, 5.0)]
    assert stacked.columns == ["YEAR"] + list(S.EXTRACT_COLUMNS)
    assert all(t == "double" for c, t in stacked.dtypes if c != "YEAR")


def test_csv_extracts_with_other_column_orders_and_a_blank_column(spark):
    folder = tempfile.mkdtemp(prefix="extracts-")
    with open(os.path.join(folder, "survey_2011.csv"), "w") as f:
        f.write("SEQNO,_STATE,SEATBELT,GENHLTH\n201100000001.0,48.0,,2.0\n201100000002.0,25.0,,\n")
    with open(os.path.join(folder, "survey_2012.csv"), "w") as f:
        f.write("_STATE,GENHLTH,SEQNO\n1.0,5.0,201200000001.0\n")
    df = read_extracts(spark, folder, (2011, 2012), fmt="csv")
    rows = sorted((r.YEAR, r.SEQNO, r._STATE, r.GENHLTH, r.SEATBELT) for r in df.collect())
    assert rows == [
        (2011, 201100000001.0, 48.0, 2.0, None),
        (2011, 201100000002.0, 25.0, None, None),
        (2012, 201200000001.0, 1.0, 5.0, None),
    ]
    assert dict(df.dtypes)["SEATBELT"] == "double"


def test_model_drops_exact_repeats_across_years_and_keeps_conflicts(spark):
    cols = ["_STATE", "SEQNO", "GENHLTH", "PHYSHLTH", "MENTHLTH"]
    rows = [
        (48.0, 1.0, 2.0, 88.0, None),   # twice in 2011 and once in 2012: one row
        (48.0, 1.0, 2.0, 88.0, None),
        (48.0, 2.0, 3.0, 1.0, 1.0),     # a conflicting pair: both stay
        (48.0, 2.0, 4.0, 1.0, 1.0),
        (25.0, 1.0, 5.0, 2.0, 2.0),     # same SEQNO in another state: another respondent
    ]
    staged = conform_extract(_extract(spark, rows[:4], cols), 2011).unionByName(
        conform_extract(_extract(spark, [rows[0], rows[4]], cols), 2012)
    )
    model = model_entity(staged, S.HEALTH_STATUS)
    got = sorted(tuple(r) for r in model.collect())
    assert got == [(1, 25, 5, 2, 2), (1, 48, 2, 88, None), (2, 48, 3, 1, 1), (2, 48, 4, 1, 1)]
    members = sorted(tuple(r) for r in model_entity(staged, S.MEMBER).collect())
    assert members == [(25, 1), (48, 1), (48, 2)]


def test_state_range_matches_rounded_state_exactly(spark):
    values = [47.4, 47.5, 47.9, 48.0, 48.49, 48.5, -0.4, 0.4, -0.5, 0.5, None]
    df = spark.createDataFrame([(v,) for v in values], "_STATE double")
    for states in ([48], [0], [48, 0]):
        exact = df.filter(F.round("_STATE").cast("long").isin(*states))
        pushed = df.filter(state_range(states))
        assert sorted(r[0] for r in exact.collect()) == sorted(r[0] for r in pushed.collect())


def test_state_filter_reaches_the_parquet_scan(spark, sf001):
    df = model_entity(read_extracts(spark, sf001, S.MODEL_YEARS), S.HEALTH_STATUS, states=[48])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(_STATE), GreaterThanOrEqual(_STATE,47.5), LessThan(_STATE,48.5)]" in plan


def test_read_extract_keeps_doubles_unchanged(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/survey_2013.parquet")
    conformed = read_extract(spark, f"{sf001}/survey_2013.parquet")
    back = conformed.withColumnRenamed("EMPLOY", "EMPLOY1").select(*raw.columns)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
