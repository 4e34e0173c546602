"""Merkle manifests against trees built level by level in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from healthlake.llm import merkle

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[c] for c in COLUMNS)])


def tree(leaves):
    """The root, and each leaf's siblings from the leaf up."""
    paths, level, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = i - i % 3
            path += level[run:i] + level[i + 1:run + 3]
        level, at = [h(*level[i:i + 3]) for i in range(0, len(level), 3)], [i // 3 for i in at]
    return level[0], paths


def plain_manifest(rows):
    """(doc_id, leaf, subroot, root, siblings) of every row."""
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    order = lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r))
    groups = [sorted((r for r in rows if r["source"] == s), key=order) for s in sources]
    trees = [tree([leaf_of(r) for r in g]) for g in groups]
    root, upper = tree([subroot for subroot, _ in trees])
    return sorted(
        (str(r["doc_id"]), leaf_of(r), subroot, root, "".join(path + above))
        for g, (subroot, paths), above in zip(groups, trees, upper) for r, path in zip(g, paths)
    )


def leaves(documents, asked="true"):
    digest = merkle.row_digest(*map(F.col, COLUMNS))
    return documents.select("source", "doc_id", digest.alias("leaf"), F.struct("doc_id").alias("row"), F.expr(asked).alias("asked"))


def proven(frame):
    steps = lambda r: "".join(s["before"] + s["after"] for s in r["proof"])
    found = frame.withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert all(r["folded"] == r["root"] for r in found)
    return sorted((str(r["row"]["doc_id"]), r["leaf"], r["subroot"], r["root"], steps(r)) for r in found)


def test_odd_rows_have_the_proofs_of_a_plain_tree(odd_documents):
    rows = [r.asDict() for r in odd_documents.collect()]
    assert proven(merkle.prove(leaves(odd_documents))) == plain_manifest(rows)


@pytest.fixture()
def two_sources(spark):
    """One source with several blocks of leaves, a small one, and one with a single row."""
    source = F.expr("CASE WHEN id = 77 THEN 'é' WHEN id % 50 = 3 THEN NULL ELSE 'a' END")
    return spark.range(1700).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("en").alias("lang"), source.alias("source"), F.lit(9).cast("long").alias("n_chars"))


def test_sources_larger_than_a_block(two_sources):
    expected = plain_manifest([r.asDict() for r in two_sources.collect()])
    assert proven(merkle.prove(leaves(two_sources))) == expected
    few = proven(merkle.prove(leaves(two_sources, "doc_id % 211 = 5")))
    assert few == [r for r in expected if int(r[0]) % 211 == 5]


def test_changed_rows_do_not_verify(two_sources):
    changed = merkle.prove(leaves(two_sources)).select(merkle.folded(F.sha2("leaf", 256), F.col("proof")) == F.col("root"))
    assert changed.distinct().collect() == [(False,)]


def test_single_and_missing_rows(spark, no_documents):
    assert merkle.prove(leaves(no_documents)).collect() == []
    (only,) = merkle.prove(leaves(spark.createDataFrame([(1, "a", "en", "s", 1)], no_documents.schema))).collect()
    assert only["leaf"] == only["subroot"] == only["root"] and only["proof"] == []


def test_fewest_missing_nodes():
    """Leaves 0, 1 and 4 of nine: 2, 3 and 5 are fetched, and of the next level only the third node."""
    import numpy as np

    assert [m.tolist() for m in merkle.missing_nodes(np.array([0, 1, 4]), 9)] == [[2, 3, 5], [2]]
