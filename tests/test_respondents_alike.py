"""Filled incomes and copied interviews against plain searches over all rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from healthlake import schema as S
from healthlake.plans import imputation
from healthlake.plans.inputs import cleansed


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _check_filled(people, filled):
    donors = [p for p in people if 1 <= p["INCOME2"] <= 8]
    first = lambda row, n: tuple(row[c] for c in imputation.ALIKE[:n])
    keys, incomes = defaultdict(set), defaultdict(set)
    for d in donors:
        for n in range(6):
            keys[first(d, n)].add((d["_STATE"], d["SEQNO"]))
            incomes[first(d, n), d["_STATE"], d["SEQNO"]].add(d["INCOME2"])
    wanted = Counter()
    for p in people:
        most = max((n for n in range(6) if first(p, n) in keys), default=None)
        wanted[p["_STATE"], p["SEQNO"], p["INCOME2"], None if 1 <= p["INCOME2"] <= 8 else most] += 1
    assert wanted == Counter((f["_STATE"], f["SEQNO"], f["INCOME2"], f["MATCHED"]) for f in filled)
    by_key, served = defaultdict(list), Counter()
    for p in people:
        by_key[p["_STATE"], p["SEQNO"], p["INCOME2"]].append(p)
    for f in filled:
        if f["MATCHED"] is None:
            assert f["DONOR_SEQNO"] is None and f["FILLED_INCOME2"] == (f["INCOME2"] if 1 <= f["INCOME2"] <= 8 else None)
            continue
        donor = f["DONOR_STATE"], f["DONOR_SEQNO"]
        classes = {first(p, f["MATCHED"]) for p in by_key[f["_STATE"], f["SEQNO"], f["INCOME2"]]}
        fitting = [c for c in classes if f["FILLED_INCOME2"] in incomes.get((c, *donor), ())]
        assert fitting
        if len(classes) == 1:
            served[fitting[0], donor] += 1
    to_fill = Counter(first(p, n) for p in people if not 1 <= p["INCOME2"] <= 8 for n in range(6))
    assert all(n <= math.ceil(to_fill[c] / len(keys[c])) for (c, _), n in served.items())


def test_incomes_come_from_the_most_similar_donors(spark, folder):
    people = cleansed(spark, folder, S.DEMOGRAPHIC).collect()
    filled = imputation.fill_refused_income(spark, folder).collect()
    _check_filled(people, filled)
    shuffled = imputation.fill_from_donors(spark.createDataFrame(people[::-1], S.DEMOGRAPHIC.schema()))
    assert sorted(map(str, shuffled.collect())) == sorted(map(str, filled))


def test_without_donors_nothing_is_filled(spark, folder):
    nobody = cleansed(spark, folder, S.DEMOGRAPHIC).where("INCOME2 NOT BETWEEN 1 AND 8")
    assert {tuple(r)[3:] for r in imputation.fill_from_donors(nobody).collect()} == {(None,) * 4}


def test_donors_are_numbered_in_tasks_of_a_given_size(spark, sf001, monkeypatch):
    people = cleansed(spark, sf001, S.DEMOGRAPHIC)
    monkeypatch.setattr(imputation, "TASK_ROWS", 200)
    filled = imputation.fill_from_donors(people)
    _check_filled(people.collect(), filled.collect())
    numbered = imputation.numbered(people, "_STATE", people.columns, 7)
    assert {r["n"] for r in numbered.groupBy("_STATE").agg((F.max("PLACE") + 1 - F.max("SIZE")).alias("n")).collect()} == {0}
