import pytest

from healthlake.llm import mixing


def _documents(spark, sizes):
    return spark.createDataFrame(
        [(i, "w " * n, "en", source, 0) for i, (source, n) in enumerate(sizes)], "doc_id long, text string, lang string, source string, n_chars long"
    )


def _shares(total, caps, weights):
    """Targets by the plain definition: cap what is above, share the excess again by weight."""
    targets, open_sources = dict.fromkeys(caps, 0.0), set(caps)
    left = total
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if level * weights[s] > caps[s]}
        if not above:
            return targets | {s: level * weights[s] for s in open_sources}
        for s in above:
            targets[s] = caps[s]
            left -= caps[s]
        open_sources -= above
    return targets


def test_targets_and_taken_words(spark):
    sizes = [("a", 40)] * 3 + [("b", 7)] * 300 + [("c", 90)] * 9 + [(None, 11)] * 50 + [("d", 0)] * 3 + [("B", 500)]
    rows = mixing.mix(mixing.sized(_documents(spark, sizes))).collect()
    assert len(rows) == len(sizes)
    total = sum(n for _, n in sizes)
    of = {s: sum(n for t, n in sizes if t == s) for s, _ in sizes}
    order = sorted((s for s in of if s is not None)) + [None]
    expected = _shares(1.5 * total, {s: 2.0 * n for s, n in of.items()}, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)})
    for source in of:
        mine = [r for r in rows if r.source == source]
        assert {r.source_size for r in mine} == {of[source]}
        assert mine[0].target == pytest.approx(expected[source])
        # repeated keys can't occur here, so the budget is met to the word
        assert sum(r.taken for r in mine) == int(mine[0].target + 1e-9)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    assert sorted(rows, key=str) == sorted(mixing.mix(mixing.sized(_documents(spark, sizes))).collect(), key=str)


def test_mixed_corpus_holds_the_words_taken(spark):
    documents = _documents(spark, [("a", 5 + i % 7) for i in range(60)] + [("b", 30)] * 20)
    taken = {r.doc_id: r.taken for r in mixing.mix(mixing.sized(documents)).collect()}
    words = dict.fromkeys(taken, 0)
    for row in mixing.mixed_documents(documents).collect():
        words[row.doc_id] += len(row.text.split())
    assert words == taken


def test_odd_rows(spark, odd_documents, no_documents):
    assert mixing.mix(mixing.sized(odd_documents)).count() == odd_documents.count()
    assert mixing.mixed_documents(odd_documents).columns == odd_documents.columns
    assert mixing.mixed_documents(odd_documents).where("text is null or trim(text) = ''").count() == 0
    assert mixing.mix(mixing.sized(no_documents)).count() == 0
    assert mixing.mixed_documents(no_documents).count() == 0
