import collections
import itertools
import math
import random
import re

import numpy as np

from healthlake.llm import rules

WORD = r"[^\x20\x09-\x0D]+"


def test_counts_equal_plain_ones(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["a", "b", "c d", " ", "\n", "# ", "x|", " é", "\t"]) for _ in range(rng.randint(0, 60))) for _ in range(300)] + [None]
    rows = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in rules.text_statistics(rows).collect()}
    for i, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))


def test_distances_ignore_outliers(spark):
    rng = np.random.default_rng(6)
    core = rng.multivariate_normal([1, 2, 3, 4], np.diag([1, 2, 0.5, 1]) + 0.3, 900)
    far = rng.normal(30, 1, (100, 4))
    names = list("pqrs")
    rows = spark.createDataFrame([("g", *map(float, x)) for x in np.vstack([core, far])], "peers string, p double, q double, r double, s double")
    found = np.array([tuple(r) for r in rules.robust_distances(rows, ["peers"], dict.fromkeys(names, 0.05)).select(*names, "distance").collect()])
    is_far = found[:, 0] > 20
    assert found[is_far, 4].min() > 200 and np.quantile(found[~is_far, 4], 0.99) < 25
    plain = np.cov(core.T)
    gap = core - core.mean(0)
    expected = np.median(np.einsum("ij,jk,ik->i", gap, np.linalg.inv(plain), gap))
    assert 0.6 < np.median(found[~is_far, 4]) / expected < 1.4


def _smallest_core(points, spread):
    """Centre and widened covariance of the three quarters of the points with the least determinant, of all such choices."""
    def moments(chosen):
        return chosen.mean(0), np.cov(chosen.T, bias=True) + np.eye(points.shape[1]) * spread ** 2

    cores = (points[list(rows)] for rows in itertools.combinations(range(len(points)), math.ceil(len(points) * rules.CORE_SHARE)))
    centre, covariance = min(map(moments, cores), key=lambda m: np.linalg.det(m[1]))
    middle = sorted(_plain_distances(points, centre, covariance))[math.ceil(len(points) / 2) - 1]
    return centre, covariance * max(middle / rules.NORMAL_MEDIAN, 1)


def _plain_distances(points, centre, covariance):
    return np.einsum("ij,jk,ik->i", points - centre, np.linalg.inv(covariance), points - centre)


def test_distances_equal_those_of_the_best_of_all_cores(spark):
    rng = np.random.default_rng(3)
    groups = {"large": np.vstack([rng.normal(0, 1, (9, 2)), rng.normal(40, 1, (3, 2))]), None: np.vstack([rng.normal(1, 1, (3, 2)), [[-50.0, 60.0]]])}
    rows = spark.createDataFrame([(g, *map(float, x)) for g, points in groups.items() for x in points], "g string, p double, q double")
    found = {(r.p, r.q): r.distance for r in rules.robust_distances(rows, ["g"], {"p": 0.3, "q": 0.3}, prior=8).collect()}
    overall = _smallest_core(np.vstack(list(groups.values())), 0.3)
    for points in groups.values():
        own = len(points) / (len(points) + 8)
        blended = [own * a + (1 - own) * b for a, b in zip(_smallest_core(points, 0.3), overall)]
        np.testing.assert_allclose([found[tuple(x)] for x in points], _plain_distances(points, *blended), rtol=1e-6)


def test_every_source_is_judged_among_its_own(spark):
    # made-up texts: tables of symbols are usual in one source and odd in the other
    rng = np.random.default_rng(4)
    prose = lambda: " ".join(f"w{n}" for n in rng.integers(0, 5000, 80))
    table = lambda: " ".join(f"w{n}|#$%" for n in rng.integers(0, 5000, 80))
    rows = [(i, table() if i % 7 == 0 else prose(), "en", "tables" if i and i % 7 == 0 else "prose") for i in range(2000)]
    judged = {r.doc_id: r.kept for r in rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert sorted(i for i, kept in judged.items() if not kept) == [0]


def test_odd_rows(spark, odd_documents, no_documents):
    rows = rules.judge_quality(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(not r.kept for r in rows if r.base_failed)
    assert {r.doc_id for r in rows if r.n_words == 0} == {3, 4, 5, None}
    assert rules.judge_quality(no_documents).count() == 0
