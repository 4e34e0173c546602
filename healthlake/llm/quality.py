"""Supervised text quality by subword embeddings.

Words and their character n-grams are hashed into a table of learned vectors;
a text is the average of its vectors, and a softmax over two classes gives the
score.  The model is fitted with plain stochastic gradient descent on a
bounded sample of labelled texts and applied to every text whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from healthlake.llm.word_hashes import hashed, pieces

BUCKET_BITS = 17
DIMENSIONS = 8
EPOCHS = 12
LEARNING_RATE = 0.5
#: Bounds of the labelled sample: texts, and their bytes together.
TRAIN_TEXTS = 2500
TRAIN_BYTES = 24 << 20
#: Texts over this share of the sample's bytes come last, so that they take no room from others.
LARGE = 1 / 16

#: White space becomes a space; case and punctuation stay, as they tell much about quality.
_BLANKS = bytes(32 if c == 32 or 9 <= c <= 13 else c for c in range(256))
_REPEATED = 0  # the feature of a word that repeats the one before it


def features(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and n-grams in a buffer of texts, and their places."""
    threes, at3, fours, at4, words, at_word = hashed(buffer)
    shift = np.uint32(32 - BUCKET_BITS)
    again = at_word[1:][words[1:] == words[:-1]]
    buckets = np.concatenate((threes >> shift, fours >> shift, (words * np.uint32(3266489917)) >> shift, np.full(len(again), _REPEATED, np.uint32)))
    return buckets, np.concatenate((at3, at4, at_word, again))


@dataclass
class QualityModel:
    """What scoring needs: the logit that each bucket adds to the average, and the bias."""

    weight: np.ndarray
    bias: float

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        found = []
        for buffer, starts in pieces(texts, _BLANKS):
            buckets, places = features(buffer)
            text = np.searchsorted(starts, places, "right") - 1 if len(starts) > 1 else np.zeros(len(places), np.int64)
            total = np.bincount(text, self.weight[buckets], len(starts))
            found.append(total / np.maximum(np.bincount(text, minlength=len(starts)), 1) + self.bias)
        return 1 / (1 + np.exp(-np.concatenate(found))) if found else np.empty(0)


def fit(texts: list[bytes | None], labels: list[int], seed: int = 7) -> QualityModel:
    """Learns vectors and softmax weights, one text at a time.

    Without texts of both classes every score is the share of label 1, or one
    half without any.
    """
    labels = np.array(labels, np.int64)
    share = float(labels.mean()) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log((share + 0.01) / (1.01 - share))))
    rng = np.random.default_rng(seed)
    counted = []
    for text in texts:
        for buffer, _ in pieces([text], _BLANKS):
            buckets, counts = np.unique(features(buffer)[0], return_counts=True)
            counted.append((buckets, (counts / max(counts.sum(), 1)).astype(np.float32)))
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.log([1 - share, share])
    steps, step = EPOCHS * len(counted), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(counted)):
            rate = LEARNING_RATE * (1 - step / steps)
            buckets, shares = counted[i]
            mean = shares @ vectors[buckets]
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            # a rare feature's share is small, so the step for the vectors is scaled by the text's variety
            vectors[buckets] -= (rate * len(buckets) * 0.05) * np.outer(shares, output @ error).astype(np.float32)
            output -= (rate * np.outer(mean, error)).astype(np.float32)
            bias -= 0.1 * rate * error
            step += 1
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, texts: int, size: int) -> tuple[list[bytes], list[int]]:
    """A bounded random sample of labelled texts: at most ``texts`` of them and ``size`` bytes.

    Ids are drawn by hash, so reruns agree.  Rows without id or label are left
    out, and of an id with several labels the largest counts.  An id gives one
    text, also when it has several rows.  Whole texts are taken until the byte
    limit: first those of up to ``LARGE`` of it, then larger ones by size.
    """
    drawn = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    )
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body")).join(F.broadcast(drawn), "doc_id")
    size_of, text_hash = F.length("body"), F.xxhash64("body")
    rank = F.greatest(size_of, F.lit(int(size * LARGE)))
    # of an id's texts one that isn't empty, and not large if it can be
    one = F.min(F.struct((size_of == 0).alias("empty"), rank.alias("rank"), text_hash.alias("text_hash"), size_of.cast("long").alias("size")))
    chosen = found.groupBy("doc_id").agg(one.alias("one")).select("doc_id", "one.*")
    running = F.sum("size").over(Window.orderBy("rank", F.xxhash64("doc_id"), "doc_id"))
    fitting = chosen.withColumn("running", running).where(F.col("running") <= size).select("doc_id", "text_hash")
    texts_of = found.withColumn("text_hash", text_hash).join(F.broadcast(fitting), ["doc_id", "text_hash"])
    rows = texts_of.groupBy("doc_id", "y").agg(F.min("body").alias("body")).orderBy("doc_id").select("body", "y").toArrow()
    return rows["body"].to_pylist(), rows["y"].to_pylist()


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from labels (doc_id, quality) and the texts that they belong to."""
    return fit(*labelled_sample(docs, labels, "quality", TRAIN_TEXTS, TRAIN_BYTES))


def quality_score(text: Column, model) -> Column:
    """Score of every text, 0 to 1; ``model`` is a broadcast model.  Null and empty texts get the bias alone."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.value.scores(texts.cast(pa.binary()).to_pylist()), pa.float64())

    return score(text)


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Those of ``docs`` whose quality score is at least ``least``, columns unchanged."""
    model = docs.sparkSession.sparkContext.broadcast(train_quality(docs, labels))
    return docs.where(quality_score(F.col("text"), model) >= least)
