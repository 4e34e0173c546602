import numpy as np
import xxhash

from healthlake.llm import simhash
from healthlake.llm.components import connected_components


def _plain_groups(prints, groups):
    parent = list(range(len(prints)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if groups[i] == groups[j] and int(prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = top(i), top(j)
                parent[max(a, b)] = min(a, b)
    return [top(i) for i in range(len(prints))]


def _near_prints(rng, n, copies):
    base = rng.integers(0, 2**63, n, dtype=np.uint64)
    flipped = [base]
    for k in range(copies):
        for _ in range(1 + k % 4):
            base = base ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64))
        flipped.append(base)
    return np.unique(np.concatenate(flipped))


def test_bit_sliced_groups_equal_plain_ones():
    rng = np.random.default_rng(3)
    for n, copies, kinds in ((30, 9, 4), (1, 200, 1), (90, 3, 1), (1, 0, 1)):
        prints = rng.permutation(_near_prints(rng, n, copies))
        groups = np.sort(rng.integers(0, kinds, len(prints)))
        assert simhash.near_in_groups(prints, groups).tolist() == _plain_groups(prints, groups)


def test_links_join_exactly_the_near_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 16)  # so that groups are cut into slices
    prints = _near_prints(np.random.default_rng(4), 20, 30)
    rows = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    roots = {r.node: r.root for r in connected_components(simhash.fingerprint_links(rows)).collect()}
    plain = _plain_groups(prints, np.zeros(len(prints)))
    found = [roots.get(int(p), int(p)) for p in prints.view(np.int64)]
    assert len(set(found)) == len(set(plain)) == len(set(zip(found, plain)))


def test_fingerprint_by_definition():
    for text in ("", " \n", "One", "one TWO", "a b c d e a b c d e É É É", "x " * 40_000):
        words = "".join(c.lower() if c < "\x80" else c for c in text).split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint_of(text.encode()) == expected


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 200)] + [(500, 500)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 200)}


def test_odd_rows(spark, odd_documents, no_documents):
    groups = simhash.near_duplicates(odd_documents).collect()
    assert len(groups) == odd_documents.count()
    assert {r.component_id for r in groups if r.print == 0} == {3}  # null, empty and blank texts
    kept = simhash.one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 6, 6, 7, 8]
    assert simhash.near_duplicates(no_documents).count() == 0 and simhash.one_of_each(no_documents).count() == 0
