"""Pair statistics and bounded pair joins against brute-force Python on small rows.

The rows are random or hand-built, made up for the test.
"""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from healthlake.operators.relational import (
    bounded_pair_join,
    pair_average,
    pair_counts,
    pair_stddev,
    pair_sums,
    top_per_key,
)


def _random_sides(seed, n_left=60, n_right=50):
    rnd = random.Random(seed)
    # Few keys so that keys repeat on both sides; some keys only on one side.
    left = [(rnd.choice([1, 2]), rnd.randint(1, 12), rnd.choice([0, 1, 2, 3, 7, 9])) for _ in range(n_left)]
    right = [(rnd.choice([1, 2]), rnd.randint(3, 15), rnd.choice([0, 1, 2, 3, 7, 9])) for _ in range(n_right)]
    return left, right


def _brute_pairs(left, right):
    return [(l, r) for l in left for r in right if l[0] == r[0] and l[1] == r[1]]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pair_average_and_stddev_equal_brute_force(spark, seed):
    left, right = _random_sides(seed)
    ldf = spark.createDataFrame(left, "_STATE long, SEQNO long, G long")
    rdf = spark.createDataFrame(right, "_STATE long, SEQNO long, M long")
    pairs = _brute_pairs(left, right)
    groups = {}
    for l, r in pairs:
        groups.setdefault(l[2], []).append(r[2])
    avg = {r.G: r.A for r in pair_average(ldf, rdf, ["G"], "M", "A").collect()}
    assert set(avg) == set(groups)
    for g, values in groups.items():
        assert avg[g] == pytest.approx(sum(values) / len(values), rel=1e-12)
    sd = {r.G: r.D for r in pair_stddev(ldf, rdf, ["G"], "M", "D").collect()}
    for g, values in groups.items():
        if len(values) < 2:
            assert sd[g] is None
        else:
            assert sd[g] == pytest.approx(statistics.stdev(values), rel=1e-9, abs=1e-12)


def test_pair_sums_and_counts_equal_brute_force(spark):
    left, right = _random_sides(7)
    ldf = spark.createDataFrame(left, "_STATE long, SEQNO long, G long")
    rdf = spark.createDataFrame(right, "_STATE long, SEQNO long, M long")
    pairs = _brute_pairs(left, right)
    sums = {(r._STATE, r.G): (r.PAIRS, r.SUM_M) for r in pair_sums(ldf, rdf, ["_STATE", "G"], ["M"]).collect()}
    expected = {}
    for l, r in pairs:
        n, s = expected.get((l[0], l[2]), (0, 0))
        expected[(l[0], l[2])] = (n + 1, s + r[2])
    assert sums == expected
    counts = {(r.G, r.M): r.PAIRS for r in pair_counts(ldf, rdf, ["G"], ["M"]).collect()}
    expected_counts = {}
    for l, r in pairs:
        expected_counts[(l[2], r[2])] = expected_counts.get((l[2], r[2]), 0) + 1
    assert counts == expected_counts


def test_top_per_key_keeps_first_rows_per_key(spark):
    rows = [(k, v) for k in (1, 2, None) for v in range(20)]
    df = spark.createDataFrame(rows, "k long, v long")
    def key(t):
        return (t[0] is None, t[0] or 0, t[1])

    got = sorted((tuple(r) for r in top_per_key(df, ["k"], [F.col("v")], 3).collect()), key=key)
    assert got == sorted(((k, v) for k in (1, 2, None) for v in range(3)), key=key)


@pytest.mark.parametrize("how", ["inner", "left", "right"])
@pytest.mark.parametrize("seed", [11, 12])
def test_bounded_pair_join_equals_full_join_prefix(spark, how, seed):
    rnd = random.Random(seed)
    # Join values repeat heavily (many-to-many) and include nulls, which never match.
    x = [(rnd.randint(1, 40), rnd.choice([1, 2, 3, None])) for _ in range(80)]
    y = [(rnd.randint(1, 40), rnd.choice([1, 2, 4, None])) for _ in range(70)]
    xdf = spark.createDataFrame(x, "SEQNO long, G long")
    ydf = spark.createDataFrame(y, "SEQNO long, G long")
    order = [F.col("x.SEQNO").asc_nulls_first(), F.col("y.SEQNO").asc_nulls_first()]
    got = bounded_pair_join(xdf, ydf, [("G", "G")], how, 12, ("SEQNO",), ("SEQNO",), order)
    got = [(r[0], r[1]) for r in got.select("x.SEQNO", "y.SEQNO").collect()]

    full = []
    matched_x, matched_y = set(), set()
    for i, a in enumerate(x):
        for j, b in enumerate(y):
            if a[1] is not None and a[1] == b[1]:
                full.append((a[0], b[0]))
                matched_x.add(i)
                matched_y.add(j)
    if how == "left":
        full += [(a[0], None) for i, a in enumerate(x) if i not in matched_x]
    if how == "right":
        full += [(None, b[0]) for j, b in enumerate(y) if j not in matched_y]

    def key(p):
        return tuple((v is not None, v if v is not None else 0) for v in p)

    assert got == sorted(full, key=key)[:12]


def test_exact_stddev_is_stable_for_large_constant_groups(spark):
    rows = [(i, 1, 3) for i in range(5000)]
    left = spark.createDataFrame([(i, 1, 1) for i in range(5000)], "SEQNO long, _STATE long, G long")
    right = spark.createDataFrame(rows, "SEQNO long, _STATE long, M long")
    (row,) = pair_stddev(left, right, ["G"], "M", "D").collect()
    assert row.D == 0.0 and not math.isnan(row.D)


def test_hot_key_costs_a_product_not_a_cross_product(spark):
    import time

    n = 3000
    # One respondent key repeated n times on each side: n * n = 9,000,000 pairs.
    left = spark.range(n).select(F.lit(48).alias("_STATE"), F.lit(1).alias("SEQNO"),
                                 (F.col("id") % 3).alias("G"))
    right = spark.range(n).select(F.lit(48).alias("_STATE"), F.lit(1).alias("SEQNO"),
                                  (F.col("id") % 5).alias("M"))
    start = time.perf_counter()
    rows = {r.G: (r.PAIRS, r.A) for r in pair_average(left, right, ["G"], "M", "A", with_pairs=True).collect()}
    elapsed = time.perf_counter() - start
    mean_m = sum(i % 5 for i in range(n)) / n
    assert {g: p for g, (p, _) in rows.items()} == {g: (n // 3) * n for g in range(3)}
    assert all(a == pytest.approx(mean_m) for _, a in rows.values())
    assert elapsed < 60
