"""Quality and toxicity models on made-up texts."""

import random

from pyspark.sql import functions as F

from healthlake.llm import quality, toxicity

WORDS = [a + b for a in ("lo", "ma", "ti", "ser", "von", "ka") for b in ("ra", "ne", "tu", "lim", "do", "sa")]
RUDE = ["grobnik", "grobtal", "grobsen"]


def _sentence(rng, *more):
    words = rng.choices(WORDS, k=8) + list(more)
    rng.shuffle(words)
    return " ".join(words).capitalize() + "."


def test_quality_on_held_out_texts():
    rng = random.Random(1)
    good = [" ".join(_sentence(rng) for _ in range(6)).encode() for _ in range(300)]
    bad = [text.replace(b" ", b"## ").upper() for text in good[:150]]
    texts, labels = good[150:] + bad, [1] * 150 + [0] * 150
    order = rng.sample(range(300), 300)
    train, held = order[:200], order[200:]
    model = quality.fit([texts[i] for i in train], [labels[i] for i in train])
    right = [(score >= 0.5) == labels[i] for i, score in zip(held, model.scores([texts[i] for i in held]))]
    assert sum(right) >= 98
    # a text's score doesn't depend on the texts beside it
    assert abs(model.scores([texts[0]])[0] - model.scores(texts)[0]) < 1e-9


def test_toxicity_is_found_and_located():
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(800):
        sentences = [_sentence(rng) for _ in range(rng.randint(1, 9))]
        if i % 8 == 0:
            sentences[rng.randrange(len(sentences))] = _sentence(rng, rng.choice(RUDE))
        texts.append(("É! " + " ".join(sentences)).encode())
        labels.append(int(i % 8 == 0))
    model = toxicity.fit(texts[:600], labels[:600])
    judged = model.judge(texts[600:])
    assert sum((r["score"] >= 0.3) == y for r, y in zip(judged, labels[600:])) >= 195
    located = [(t.decode(), s) for t, r in zip(texts[600:], judged) for s in r["sentences"]]
    assert located and sum("grob" in t[s["start"]:s["end"]].lower() for t, s in located) >= 0.9 * len(located)
    assert all(t[s["start"]:s["end"]].strip().endswith(".") for t, s in located)


def test_large_texts_and_repeated_rows_take_no_room_in_the_sample(spark):
    small = [(i, f"text {i}") for i in range(40)]
    huge = [(i, "x" * 5000) for i in range(40, 60)]
    often = [(60, "often " * 10)] * 200
    docs = spark.createDataFrame([*small, *huge, *often, (61, None), (61, "one of two"), (62, "y" * 900)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(63)], "doc_id long, quality int")
    texts, found = quality.labelled_sample(docs, labels, "quality", 100, 2000)
    expected = dict(small) | {60: "often " * 10, 61: "one of two", 62: "y" * 900}
    assert list(zip(texts, found)) == [(text.encode(), i % 2) for i, text in sorted(expected.items())]


def test_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1, 0), (6, 0, 1), (6, 1, 1), (None, 1, 1), (8, None, None)], "doc_id long, quality int, toxic int")
    broadcast = spark.sparkContext.broadcast
    for some in (labels, labels.limit(0)):
        scorer, judge = broadcast(quality.train_quality(odd_documents, some)), broadcast(toxicity.train_toxicity(odd_documents, some))
        scores = odd_documents.select(quality.quality_score(F.col("text"), scorer).alias("q"), toxicity.toxicity(F.col("text"), judge)["score"].alias("t")).collect()
        assert len(scores) == odd_documents.count() and all(0 <= x <= 1 for r in scores for x in r)
    assert quality.good_documents(no_documents, labels).count() == 0
    assert quality.good_documents(odd_documents, labels, 0.0).columns == odd_documents.columns
