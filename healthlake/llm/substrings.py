"""Removal of passages that repeat across documents.

Texts are cut into units: lines, their sentences, and in long sentences pieces
that end behind certain words, chosen by hash.  The normalised units are
hashed.  As the cuts depend on nothing but the words beside them, a passage is
cut alike wherever it stands, even when it was pasted into a sentence.  Of each
hash the occurrence in the document with the smallest id counts as the
original.  A passage goes when it is a run of units that are all repeats and
together are long enough, or a whole line; shorter repeats inside a line, such
as a greeting or a stock phrase, stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthlake.llm.common import row_key, saved
from healthlake.llm.word_hashes import SPACE, hashed, pieces

#: Runs of repeated units with fewer words stay, but for the whole lines in them.
MIN_WORDS = 10
#: Units and lines with fewer words are no evidence; they go only in the middle of a repeated passage.
MIN_UNIT = 3
#: One word in so many ends a unit.
CUT_EVERY = 8
#: Units end after so many words at the latest, so that one word over and over makes many equal units.
LONGEST = 32

_AS_IS = bytes(range(256))
_END = 10
#: Lower-cases A-Z, marks the ends of sentences and lines, and drops other ASCII punctuation.
_NORMAL = np.array([
    _END if chr(c) in ".!?\n" else c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else SPACE for c in range(256)
], np.uint8)
_BLANK = np.array([c == 32 or 9 <= c <= 13 for c in range(256)])

_CLEANED = T.StructType().add("text", "string").add("removed", T.ArrayType(T.StructType().add("start", "integer").add("end", "integer")))


def _unit_ends(words: np.ndarray, sentence: np.ndarray, line: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words end a unit, given each word's hash and the numbers of its sentence, line and text.

    Lines are cut into units of ``MIN_UNIT`` words or more, so that the units
    of a repeated line cover all of it.
    """
    n = len(words)
    begins = np.flatnonzero(np.concatenate(([True], sentence[1:] != sentence[:-1])))
    lines = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1])))
    of_line = np.searchsorted(lines, np.arange(n), "right") - 1
    line_end = np.append(lines[1:], n)[of_line]
    length = np.diff(np.append(lines, n))
    # a sentence of a word or two, as in shouted text, joins its neighbour in the line; lines of a word or two join each other
    at, before = begins[1:], begins[:-1]
    new_line = line[at] != line[at - 1]
    longer = np.maximum(length[of_line[at]], length[of_line[at - 1]]) >= MIN_UNIT
    inside = (at - before >= MIN_UNIT) & (line_end[at] - at >= MIN_UNIT)
    apart = np.where(new_line, longer | (text[at] != text[at - 1]), inside)
    fixed = np.concatenate(([0], at[apart], [n]))
    # long sentences are cut behind hash-chosen words, away from the fixed ends; of neighbouring cuts the last counts
    mixed = (words ^ (words >> np.uint32(15))) * np.uint32(2654435761)
    cut = np.flatnonzero((mixed >> np.uint32(8)) % np.uint32(CUT_EVERY) == 0) + 1
    after = np.searchsorted(fixed, cut, "left")
    cut = cut[(fixed[after] - cut >= MIN_UNIT) & (cut - fixed[np.maximum(after - 1, 0)] >= MIN_UNIT)]
    cut = cut[np.diff(np.append(cut, n + MIN_UNIT)) >= MIN_UNIT]
    ends = np.zeros(n, bool)
    ends[fixed[1:] - 1] = True
    ends[cut - 1] = True
    return ends


def units_of(texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
    """Units of UTF-8 texts as columns: text, hash, start, end, words, opens, closes; offsets in bytes.

    A unit begins and ends at white space, so that it holds whole words with
    their punctuation.  ``opens`` and ``closes`` tell whether it begins and
    ends a line that is long enough to count.
    """
    found, before = [], 0
    for buffer, starts in pieces(texts, _AS_IS):
        normal = _NORMAL[buffer]
        *_, words, places = hashed(np.where(normal == _END, np.uint8(SPACE), normal))
        if len(words):
            sentence, line = (
                np.searchsorted(np.unique(np.concatenate((starts, np.flatnonzero(b == _END) + 1))), places + 1, "right") for b in (normal, buffer)
            )
            text = np.searchsorted(starts, places, "right") - 1
            ends_unit = _unit_ends(words, sentence, line, text)
            first = np.flatnonzero(np.concatenate(([True], ends_unit[:-1])))
            place = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
            place %= LONGEST
            first = np.flatnonzero(place == 0)
            count = np.diff(np.append(first, len(words)))
            word = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ (place.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
            word = (word ^ (word >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            number = np.add.reduceat(word ^ (word >> np.uint64(32)), first).view(np.int64)
            blank = np.flatnonzero(_BLANK[buffer])
            start = blank[np.searchsorted(blank, places[first], "right") - 1] + 1
            last = first + count - 1
            end = blank[np.searchsorted(blank, places[last] + 1)]
            new_line = np.concatenate(([True], line[1:] != line[:-1], [True]))
            one_line = line[first] == line[last]  # units of several lines hold lines of a word or two
            text = text[first]
            own = starts[text] + 1  # each text stands behind a space
            kept = count >= MIN_UNIT
            found.append([c[kept] for c in (text + before, number, start - own, end - own, count, new_line[first] & one_line, new_line[last + 1] & one_line)])
        before += len(starts)
    return tuple(np.concatenate(c) for c in zip(*found)) if found else tuple(np.empty(0, np.int64) for _ in range(7))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _unit_hashes(texts: pa.Array) -> pa.Array:
    text, number, *_ = units_of(texts.cast(pa.binary()).to_pylist())
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), pa.array(number, pa.int64()))


def _whole_lines(run: list[dict]) -> list[list[dict]]:
    """The parts of a run of units that are whole lines."""
    lines, line = [], []
    for unit in run:
        line = [unit] if unit["opens"] else [*line, unit] if line else []
        if line and unit["closes"]:
            lines.append(line)
            line = []
    return lines


def passages(repeats: list[dict], min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """Byte spans of the runs of repeated units with enough words, and of the whole lines in shorter runs."""
    runs: list[list[dict]] = []
    for unit in sorted(repeats, key=lambda u: u["pos"]):
        if runs and unit["pos"] == runs[-1][-1]["pos"] + 1:
            runs[-1].append(unit)
        else:
            runs.append([unit])
    spans: list[tuple[int, int]] = []
    for run in runs:
        for part in [run] if sum(u["words"] for u in run) >= min_words else _whole_lines(run):
            start = part[0]["start"]  # words joined by punctuation may belong to two units
            spans.append((max(start, spans[-1][1]) if spans else start, part[-1]["end"]))
    return spans


def _cut(text: bytes, spans: list[tuple[int, int]]) -> dict:
    """The text without the spans, and the spans in characters of the original."""
    kept, removed, at, characters = [], [], 0, 0
    for start, end in spans:
        kept.append(text[at:start])
        first = characters + len(kept[-1].decode())
        characters = first + len(text[start:end].decode())
        removed.append({"start": first, "end": characters})
        at = end
    return {"text": b"".join([*kept, text[at:]]).decode(), "removed": removed}


@F.arrow_udf(_CLEANED)
def _without(texts: pa.Array, repeats: pa.Array, copies: pa.Array) -> pa.Array:
    """Cuts units, given by number, where they make up a passage; where they stand is worked out anew.  Of copies all units count."""
    bodies, numbers, copied = texts.cast(pa.binary()).to_pylist(), repeats.to_pylist(), copies.to_pylist()
    text, _, *columns = units_of([body if found or copy else None for body, found, copy in zip(bodies, numbers, copied)])
    first = np.searchsorted(text, np.arange(len(bodies) + 1)).tolist()
    rows = []
    for body, found, copy, at, after in zip(bodies, numbers, copied, first, first[1:]):
        if copy:
            found = range(after - at)
        if found:
            units = [{"pos": p} | {name: int(c[at + p]) for name, c in zip(("start", "end", "words", "opens", "closes"), columns)} for p in found]
            rows.append(_cut(body, passages(units)))
        else:
            rows.append({"text": body.decode() if body is not None else None, "removed": []})
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.array(rows, pa.struct([("text", pa.string()), ("removed", pa.list_(span))]))


def repeated_units(units: DataFrame) -> DataFrame:
    """(row, units): per row hash the numbers of the units that occur earlier, in another document or the same.

    The earliest occurrence is the one with the smallest doc_id (null last),
    then row hash, then position.  Rows that repeat exactly share a hash and
    count as one document here.
    """
    each = units.select("row", "doc_id", F.posexplode("units").alias("pos", "hash"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "pos")
    first = saved(
        each.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("hash", "first"),
        "first-units",
    )
    later = each.select("row", "pos", "hash").join(first, "hash").where(~((F.col("row") == F.col("first.row")) & (F.col("pos") == F.col("first.pos"))))
    return saved(later.groupBy("row").agg(F.collect_set("pos").alias("units")), "repeats")


def _with_copies_marked(keyed: DataFrame, units: DataFrame) -> DataFrame:
    """``keyed`` with ``copy``: true for all but one of the rows that share a row hash.

    Only such rows are numbered, and joined by their numbers, so that a row
    that was written very often is spread over many tasks.
    """
    several = saved(units.groupBy("row").count().where("count > 1").select("row"), "repeated-rows")
    if several.isEmpty():
        return keyed.withColumn("copy", F.lit(False))
    numbered = saved(keyed.join(several, "row", "left_semi").withColumn("number", F.monotonically_increasing_id()), "numbered-rows")
    originals = numbered.groupBy("row").agg(F.min("number").alias("number")).select("number", F.lit(False).alias("copy"))
    marked = numbered.join(originals, "number", "left").select("row", "doc", F.coalesce("copy", F.lit(True)).alias("copy"))
    return keyed.join(several, "row", "left_anti").withColumn("copy", F.lit(False)).unionByName(marked)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from the text, and ``removed``.

    ``removed`` holds the cut passages as (start, end) in characters of the
    original text.  Null texts stay null; a text that is a copy of an earlier
    one ends up empty, also where whole rows repeat; an empty table gives an
    empty one.
    """
    units = saved(docs.select(row_key(docs).alias("row"), "doc_id", _unit_hashes(F.col("text")).alias("units")), "units")
    repeats = repeated_units(units)
    keyed = docs.select(row_key(docs).alias("row"), F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"))
    rows = _with_copies_marked(keyed, units).join(repeats, "row", "left")
    return rows.select("doc", _without(F.col("doc.text"), F.col("units"), F.col("copy")).alias("new"))


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` without the later occurrences of repeated passages, columns unchanged."""
    return without_repeats(docs).select(*[F.col("new.text").alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
