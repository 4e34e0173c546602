"""Toxic documents by multiple-instance learning.

Labels say whether a document is toxic, not where.  Each sentence gets a
probability from its hashed words and their parts, and a document is toxic unless all its
sentences are clean (noisy-or).  Fitting that to document labels teaches the
model which sentences offend, and it can point them out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthlake.llm.quality import labelled_sample
from healthlake.llm.word_hashes import SPACE, hashed, pieces

BUCKET_BITS = 20
EPOCHS = 10
LEARNING_RATE = 0.3
START_BIAS = -6.0
#: Bounds of the labelled sample: texts, and their bytes together.
TRAIN_TEXTS = 4500
TRAIN_BYTES = 24 << 20
#: Words found in a smaller share of the sampled texts, or in only one, are not learned: they'd only tell texts apart.
MIN_SHARE = 1 / 560
#: Gradients squared that every weight starts with: the larger, the slower rare features move.
PAST = 3.0
#: How far each touched weight is pulled back to zero at a step.
SHRINKAGE = 3e-4
#: A sentence at least this likely to offend is pointed out.
OFFENDING = 0.3

_END = 10
#: Lower-cases A-Z, ends a sentence at . ! ? and line breaks, and drops other ASCII punctuation.
_SENTENCES = bytes(
    _END if chr(c) in ".!?\n\r" else c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else SPACE
    for c in range(256)
)
_RESULT = "struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>"


def features_by_sentence(buffer: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of words and their 4-grams, and for each the index of its sentence in the third array.

    That array holds where the sentences that have words start; a text's start
    begins a sentence too.
    """
    _, _, fours, at_four, words, at_word = hashed(np.where(buffer == _END, np.uint8(SPACE), buffer))
    buckets = np.concatenate((words * np.uint32(3266489917), fours)) >> np.uint32(32 - BUCKET_BITS)
    begins = np.unique(np.concatenate((starts, np.flatnonzero(buffer == _END) + 1)))
    used, sentence = np.unique(np.searchsorted(begins, np.concatenate((at_word, at_four)) + 1, "right") - 1, return_inverse=True)
    return buckets, sentence, begins[used]


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class ToxicityModel:
    weight: np.ndarray
    bias: float

    def judge(self, texts: list[bytes | None]) -> list[dict]:
        """Score and offending sentences (character offsets) of every text."""
        results: list[dict] = []
        for buffer, starts in pieces(texts, _SENTENCES):
            buckets, sentence, begins = features_by_sentence(buffer, starts)
            logit = np.bincount(sentence, self.weight[buckets], len(begins)) + self.bias
            text = np.searchsorted(starts, begins, "right") - 1
            score = -np.expm1(-np.bincount(text, _softplus(logit), len(starts)))
            new = [{"score": float(s), "sentences": []} for s in score]
            chance = _chance(logit)
            offending = np.flatnonzero(chance >= OFFENDING)
            if len(offending):
                # a sentence goes up to and with its end mark, or to the end of its text, less the spaces around texts
                first = np.maximum(begins[offending], starts[text[offending]] + 1)
                ends = np.append(np.flatnonzero(buffer == _END), len(buffer))
                last = np.minimum(ends[np.searchsorted(ends, first)] + 1, np.append(starts[1:], len(buffer))[text[offending]] - 1)
                # UTF-8 bytes that begin a character; the table leaves those above 127 as they are
                characters = np.concatenate(([0], np.cumsum((buffer & 0xC0) != 0x80)))
                zero = characters[starts[text[offending]] + 1]
                for which, start, end, k in zip(text[offending], characters[first] - zero, characters[last] - zero, offending):
                    new[which]["sentences"].append({"start": int(start), "end": int(end), "score": float(chance[k])})
            results += new
        return results


def _common(unique: np.ndarray, at: np.ndarray, sentence: np.ndarray, n: int, spread: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """One example without the features that too few texts have."""
    common = spread[unique] >= least
    kept = common[at]
    return unique[common], (np.cumsum(common, dtype=np.int32) - 1)[at[kept]], sentence[kept], n


def fit(texts: list[bytes | None], labels: list[int], seed: int = 7) -> ToxicityModel:
    """Learns weights by gradient descent on the noisy-or likelihood of the labels.

    Step sizes shrink with a weight's past gradients, so that common words
    settle early.  Without toxic examples every score stays near zero.
    """
    rng = np.random.default_rng(seed)
    weight, past = np.zeros(1 << BUCKET_BITS, np.float32), np.full(1 << BUCKET_BITS, PAST, np.float32)
    bias, bias_past = START_BIAS, 1.0
    examples, spread = [], np.zeros(1 << BUCKET_BITS, np.int32)
    for text in texts:
        for buffer, starts in pieces([text], _SENTENCES):
            buckets, sentence, begins = features_by_sentence(buffer, starts)
            unique, at = np.unique(buckets, return_inverse=True)
            spread[unique] += 1
            examples.append((unique, at.astype(np.int32), sentence.astype(np.int32), len(begins)))
    least = max(2, len(texts) * MIN_SHARE)
    examples = [_common(*example, spread, least) for example in examples]
    for _ in range(EPOCHS if any(labels) else 0):
        for i in rng.permutation(len(examples)):
            unique, at, sentence, n = examples[i]
            if not n:
                continue
            logit = np.bincount(sentence, weight[unique][at], n) + bias
            total = _softplus(logit).sum()
            outer = -1 / np.expm1(max(total, 1e-6)) if labels[i] else 1.0
            slope = outer * _chance(logit)
            gradient = np.bincount(at, slope[sentence], len(unique)).astype(np.float32)
            past[unique] += gradient**2
            moved = weight[unique] - LEARNING_RATE * gradient / np.sqrt(past[unique])
            weight[unique] = np.sign(moved) * np.maximum(np.abs(moved) - SHRINKAGE, 0)
            step = float(slope.sum())
            bias_past += step * step
            bias -= 0.1 * LEARNING_RATE * step / bias_past**0.5
    return ToxicityModel(weight, float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from labels (doc_id, toxic) and the texts that they belong to."""
    return fit(*labelled_sample(docs, labels, "toxic", TRAIN_TEXTS, TRAIN_BYTES))


def toxicity(text: Column, model) -> Column:
    """Struct column of a text's score and its offending sentences; ``model`` is a broadcast model.

    Texts without words score 0 and have no sentences.
    """

    @F.arrow_udf(_RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        sentence = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.array(model.value.judge(texts.cast(pa.binary()).to_pylist()), pa.struct([("score", pa.float64()), ("sentences", pa.list_(sentence))]))

    return judge(text)
