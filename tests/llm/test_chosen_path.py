"""The chosen-path join against a comparison of all pairs."""

import random

import numpy as np
import pytest

from healthlake.llm import chosen_path as C


def shingles(text):
    """Distinct runs of four words, as tuples."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate({i: " " for i in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def by_all_pairs(rows):
    """(doc_id, number of shingles, smallest linked doc_id) of every row."""
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {}
    for g, (doc_id, _) in zip(group, rows):
        ids[g] = min((d for d in (ids.get(g), doc_id) if d is not None), default=None)
    return sorted(((d, len(s), ids[g]) for g, s, (d, _) in zip(group, sets, rows)), key=str)


def found(frame):
    return sorted((tuple(r) for r in C.similar_documents(frame).collect()), key=str)


def test_odd_rows(odd_documents, no_documents):
    assert found(odd_documents) == by_all_pairs([(r["doc_id"], r["text"]) for r in odd_documents.collect()])
    assert found(no_documents) == []


@pytest.fixture(scope="module")
def edited():
    """Texts with a shared passage, each with copies in which more and more words are replaced."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    shared, rows = rng.choices(words, k=40), []
    for _ in range(60):
        text = rng.choices(words, k=rng.randrange(5, 90)) + shared * rng.randrange(2)
        for edits in range(6):
            copy = list(text)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((rng.randrange(10 ** 9), " ".join(copy)))
    return rows


@pytest.mark.parametrize("limits", [{}, {"NODE": 3, "PART_BYTES": 2000}, {"NODE": 3, "LEVELS": 2}], ids=["one-level", "small-nodes-and-parts", "families-of-whole-nodes"])
def test_every_link_is_found(spark, edited, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(C, name, value)
    assert found(spark.createDataFrame(edited, "doc_id long, text string")) == by_all_pairs(edited)


def test_connecting_groups_equals_all_pairs():
    rng = np.random.default_rng(4)
    for _ in range(50):
        n = int(rng.integers(1, 40))
        groups, value = np.sort(rng.integers(0, 5, n)), rng.integers(0, 60, n)
        parent = C.connect(groups, lambda a, b: abs(value[a] - value[b]) <= 3)
        plain = np.arange(n)
        for i in range(n):
            for j in range(i):
                if groups[i] == groups[j] and abs(value[i] - value[j]) <= 3:
                    plain[plain == max(plain[i], plain[j])] = min(plain[i], plain[j])
        assert (parent == plain).all()


def test_the_bitmap_keeps_every_wanted_row(spark):
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    kept = {r["id"] for r in C._maybe_in(rows, rows.where("id % 100 = 7"), "hash").collect()}
    assert set(range(7, 20_000, 100)) <= kept and len(kept) < 220
