import numpy as np

from healthlake.llm import decontaminate
from healthlake.llm.fm_index import FmIndex, suffix_array


def test_index_finds_what_a_scan_finds():
    random = np.random.default_rng(0)
    for _ in range(60):
        text = random.integers(0, random.integers(1, 9), random.integers(1, 300))
        phrases = random.integers(0, 5, (40, 3))
        phrases[:20, 0] = -1
        expected = {
            (i, at) for i, row in enumerate(phrases.tolist()) for phrase in [[x for x in row if x >= 0]]
            for at in range(len(text) - len(phrase) + 1) if text[at:at + len(phrase)].tolist() == phrase
        }
        phrase, position = FmIndex(text).find(phrases)
        assert len(phrase) == len(expected) and set(zip(phrase.tolist(), position.tolist())) == expected


def test_suffixes_are_sorted():
    text = np.append(np.random.default_rng(1).integers(1, 3, 500), 0)
    assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def _benchmark(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "item_id long, text string")


def test_windows_short_items_and_spans(spark, monkeypatch):
    item = " ".join(f"w{i}" for i in range(14))
    benchmark = _benchmark(spark, item, "just Three words", None, "", "...")
    documents = spark.createDataFrame([
        (1, f"Before it, {item.upper()} after."), (2, " ".join(item.split()[:9])), (3, "JUST-three;words just three"), (4, f"{item} x {item}"), (5, None),
    ], "doc_id long, text string")
    expected = {1: (17, [(2, 16)], ["0"]), 2: (9, [], []), 3: (5, [(0, 3)], ["1"]), 4: (29, [(0, 14), (15, 29)], ["0"]), 5: (0, [], [])}
    for block in (1 << 20, 1):  # all items in one block, and each in its own
        monkeypatch.setattr(decontaminate.benchmark_blocks, "__defaults__", (block,))
        found = decontaminate.find_contamination(documents, benchmark).collect()
        assert {r.doc_id: (r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in found} == expected
        clean = {r.doc_id: r.text for r in decontaminate.decontaminated(documents, benchmark).collect()}
        assert clean == {1: "Before it,  after.", 2: " ".join(item.split()[:9]), 3: " just three", 4: " x ", 5: None}


def test_odd_rows(spark, odd_documents, no_documents):
    benchmark = _benchmark(spark, "the lazy dog near the old river bank the quick brown fox")
    assert decontaminate.find_contamination(odd_documents, benchmark).where("size(spans) > 0").count() == 4
    assert decontaminate.decontaminated(odd_documents, benchmark).columns == odd_documents.columns
    assert decontaminate.find_contamination(no_documents, benchmark).count() == 0
    assert decontaminate.find_contamination(odd_documents, benchmark.limit(0)).where("size(spans) > 0").count() == 0
