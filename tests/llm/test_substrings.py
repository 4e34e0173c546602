import random

import numpy as np

from healthlake.llm import substrings
from healthlake.llm.common import row_key

PASSAGE = "Rain fell on the quiet harbour all night long. Nobody came. The boats were tied up and waited for a better morning!"


def test_later_passages_go_and_short_repeats_stay(spark):
    rows = spark.createDataFrame([
        (1, f"First é text of all. {PASSAGE} Its own end here."), (2, f"Another beginning 😀 here. {PASSAGE.upper()}\nAnd one more ending."),
        (3, "Nobody came. The rest of this is new and clean. First é text of all."), (4, f"{PASSAGE} {PASSAGE}"), (5, None),
    ], "doc_id long, text string")
    found = {r.doc.doc_id: r.new for r in substrings.without_repeats(rows).collect()}
    assert found[1].text == f"First é text of all. {PASSAGE} Its own end here." and not found[1].removed
    assert found[2].text == "Another beginning 😀 here. \nAnd one more ending."
    assert [tuple(s) for s in found[2].removed] == [(26, 26 + len(PASSAGE))]
    assert found[3].text.startswith("Nobody came.") and not found[3].removed
    assert found[4].text.strip() == "" and found[5].text is None


def test_odd_rows(spark, odd_documents, no_documents):
    clean = substrings.deduplicated(odd_documents)
    assert clean.columns == odd_documents.columns and clean.count() == odd_documents.count()
    assert sorted(len(r.text.strip()) > 0 for r in clean.where("doc_id = 1").collect()) == [False, True]  # one row written twice
    assert clean.where("doc_id = 2").first().text.strip() == ""
    assert substrings.deduplicated(no_documents).count() == 0


def _cut_words(spark, original, later):
    docs = spark.createDataFrame([(1, original), (2, later)], "doc_id long, text string")
    rows = {r.doc["doc_id"]: r.new["text"] for r in substrings.without_repeats(docs).collect()}
    assert rows[1] == original
    return len(later.split()) - len(rows[2].split())


def test_shouted_passages_without_a_longer_sentence_are_found(spark):
    shouted = " ".join(f"WORD{i}!!" for i in range(80))  # made up: every word is a sentence
    assert _cut_words(spark, f"One text begins here. {shouted}", f"Another one starts otherwise. {shouted}") >= 60


def test_rows_that_differ_in_where_a_value_stands_have_different_keys(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, None, "a")], "doc_id long, text string, lang string")
    assert rows.select(row_key(rows).alias("k")).distinct().count() == 2


def test_short_repeated_lines_go_whole_and_only_whole(spark):
    line, rng = "Click here to accept all cookies of this site.", random.Random(4)
    words = [a + b for a in ("lo", "ma", "ti", "ser", "von", "ka") for b in ("ra", "ne", "tu", "lim", "do", "sa")]
    own = [" ".join(rng.choices(words, k=15)) for _ in range(8)]
    rows = [
        (1, f"{own[0]}\n{line}\n{own[1]}"), (2, f"{own[2]}\n{line}\n{own[3]}"), (3, f"Menu\n{line}\nOk\n{own[4]}"),
        (4, f"{own[5]}\n{line} {own[6]}"), (5, f"{own[7]}\nClick here to accept all cookies of this page."),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc.doc_id: r.new.text for r in substrings.without_repeats(docs).collect()}
    assert found == dict(rows) | {2: f"{own[2]}\n\n{own[3]}", 3: f"Menu\n\nOk\n{own[4]}"}


def test_every_short_line_is_covered_by_its_units():
    rng = random.Random(5)
    lines = [" ".join(f"w{rng.randrange(10**6)}" + rng.choice(["", "", "", "."]) for _ in range(rng.randint(3, 30))) for _ in range(500)]
    alone = substrings.units_of([line.encode() for line in lines])[1]
    _, number, _, _, words, opens, closes = substrings.units_of(["\n".join(lines).encode()])
    assert words.sum() == sum(len(x.split()) for x in lines) and opens.sum() == closes.sum() == 500
    assert number.tolist() == alone.tolist()  # a line is cut alike wherever it stands


def test_passages_of_fifty_words_without_punctuation_are_found():
    rng, missed = random.Random(6), 0
    prose = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    for _ in range(500):
        passage = prose(50)
        first, second = (substrings.units_of([f"{prose(40)} {passage} {prose(40)}".encode()]) for _ in range(2))
        names = ("start", "end", "words", "opens", "closes")
        repeats = [{"pos": i} | {n: int(c[i]) for n, c in zip(names, second[2:])} for i in np.flatnonzero(np.isin(second[1], first[1])).tolist()]
        missed += not substrings.passages(repeats)
    assert missed <= 25


def test_of_a_table_loaded_twice_one_copy_stays(spark):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(40))) for i in range(20)] + [(20, None), (21, "")]
    docs = spark.createDataFrame(rows * 3, "doc_id long, text string")
    texts = sorted((r.doc.doc_id, r.new.text or "") for r in substrings.without_repeats(docs).collect())
    assert texts == sorted([(i, text or "") for i, text in rows] + [(i, "") for i, _ in rows] * 2)
