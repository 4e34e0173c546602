"""Benchmark decontamination.

Documents are searched for the ten-word windows of benchmark items.  Each task
builds an FM-index over its shard of documents and searches it for all windows
together.  Only words that occur in the benchmark can be part of a match, so
the index covers the runs of such words that are long enough for a window; all
other text separates them.
"""

from __future__ import annotations

import re
from itertools import repeat
from typing import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthlake.llm.fm_index import FmIndex

WINDOW = 10
#: Bytes of text under one index, and of benchmark text held by a task at a time.
SHARD_BYTES = 8 << 20
BLOCK_BYTES = 16 << 20

#: Lower-cases A-Z and turns ASCII other than letters and digits into spaces, byte for byte.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_FOUND = "struct<n_words: bigint, spans: array<struct<first: int, end: int>>, items: array<string>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


class Phrases:
    """The windows of some benchmark items, as numbers of their words."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for at in range(max(len(numbers) - window, 0) + 1 if numbers else 0):
                windows.setdefault(tuple(numbers[at:at + window]), set()).add(item)
        self.items = [sorted(found) for found in windows.values()]
        self.lengths = np.fromiter(map(len, windows), np.int64, len(windows))
        self.rows = np.full((len(windows), window), -1, np.int64)
        for row, numbers in enumerate(windows):
            self.rows[row, window - len(numbers):] = numbers

    def search(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences (phrase, position) in a shard given as word numbers, 0 for other words."""
        if not len(self.rows) or not len(numbers):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        edge = np.flatnonzero(np.diff(np.concatenate(([False], numbers > 0, [False])).astype(np.int8)))
        first, end = edge[::2], edge[1::2]
        long = end - first >= self.lengths.min()
        first, end = first[long], end[long]
        if not len(first):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        size = end - first + 1  # with the word after it, as separator
        origin = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        text = np.append(numbers, 0)[origin]
        phrase, position = FmIndex(text).find(self.rows)
        return phrase, origin[position]


def _search_shard(texts: list[bytes | None], phrases: Phrases) -> list[dict]:
    split = [words_of(x) for x in texts]
    counts = np.array([len(x) for x in split])
    ends = np.cumsum(counts + 1)  # one separator after each document
    starts = ends - counts - 1
    numbers = np.zeros(int(ends[-1]), np.int32)
    for start, words in zip(starts.tolist(), split):
        numbers[start:start + len(words)] = np.fromiter(map(phrases.vocabulary.get, words, repeat(0)), np.int32, len(words))
    del split
    phrase, position = phrases.search(numbers)
    change = np.bincount(position, minlength=len(numbers) + 1) - np.bincount(position + phrases.lengths[phrase], minlength=len(numbers) + 1) if len(phrase) else np.zeros(1, np.int64)
    edge = np.flatnonzero(np.diff(np.concatenate(([False], np.cumsum(change) > 0, [False])).astype(np.int8)))
    found = [{"n_words": int(n), "spans": [], "items": set()} for n in counts]
    for first, end in edge.reshape(-1, 2).tolist():
        document = int(np.searchsorted(ends, first, "right"))
        found[document]["spans"].append({"first": first - int(starts[document]), "end": end - int(starts[document])})
    pairs = np.unique(np.searchsorted(ends, position, "right") * (len(phrases.items) + 1) + phrase)
    for document, which in zip((pairs // (len(phrases.items) + 1)).tolist(), (pairs % (len(phrases.items) + 1)).tolist()):
        found[document]["items"].update(phrases.items[which])
    return found


def _merged(spans: list[dict]) -> list[dict]:
    merged: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["first"], s["end"])):
        if merged and span["first"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(dict(span))
    return merged


def _searcher(phrases):
    """A function that adds what one block of phrases finds to what earlier blocks found."""

    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows, before, at = texts.cast(pa.binary()).to_pylist(), earlier.to_pylist(), 0
        found: list[dict] = []
        while at < len(rows):
            end, size = at, 0
            while end < len(rows) and (end == at or size + len(rows[end] or b"") <= SHARD_BYTES):
                size += len(rows[end] or b"")
                end += 1
            found += _search_shard(rows[at:end], phrases.value)
            at = end
        for now, old in zip(found, before):
            if old:
                now["spans"] = _merged(now["spans"] + old["spans"])
                now["items"].update(old["items"])
            now["items"] = sorted(now["items"])
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))]))

    return search


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterable[Phrases]:
    """The phrases of the benchmark in blocks of bounded size; one at least."""
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    block, size, any_block = [], 0, False
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield Phrases(block)
            block, size, any_block = [], 0, True
        block.append((item, text.encode()))
        size += len(text)
    if block or not any_block:
        yield Phrases(block)


def benchmark_hits(text: Column, benchmark: DataFrame) -> Column:
    """Struct column: n_words, spans of hit words (first, end) and the items found.

    Every block of the benchmark is searched for in the same pass over the
    texts; a task holds the phrases of all blocks only if they fit one block.
    """
    context = benchmark.sparkSession.sparkContext
    found = F.lit(None).cast(_FOUND)
    for phrases in benchmark_blocks(benchmark):
        found = _searcher(context.broadcast(phrases))(text, found)
    return found


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, spans and items of every document.

    Null and empty texts have no words; a benchmark item without words is
    never found; repeated rows each get the same result.
    """
    return docs.select("doc_id", benchmark_hits(F.col("text"), benchmark).alias("found")).select("doc_id", "found.*")


def _cut(text: str, spans: list[dict]) -> str:
    """``text`` without the words in the spans and what stands between them."""
    raw = text.encode()
    words = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_WORDS))]
    kept, at = [], 0
    for span in spans:
        kept.append(raw[at:words[span["first"]][0]])
        at = words[span["end"] - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text; other texts stay as they are."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([_cut(t, f["spans"]) if f["spans"] else t for t, f in zip(texts.to_pylist(), found.to_pylist())], pa.string())

    clean = cut(F.col("text"), benchmark_hits(F.col("text"), benchmark))
    return docs.select(*[clean.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])
