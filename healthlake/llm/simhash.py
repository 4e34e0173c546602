"""SimHash near-duplicates.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's word shingles.  Texts whose fingerprints differ in few bits are linked,
and linked texts form groups.

Two fingerprints that differ in at most three bits agree on at least two of
five parts of the 64 bits.  So each distinct fingerprint goes, under ten keys,
to those that share two parts with it, and only those are compared.  The
comparison is bit-sliced: bit i of 64 fingerprints lies in one machine word,
and the number of differing bits is counted for all 64 at once in carry-save
counters.  A block is abandoned once every distance in it exceeds the radius.
"""

from __future__ import annotations

from itertools import combinations, repeat
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthlake.llm.common import row_key, saved
from healthlake.llm.components import connected_components

SHINGLE_WORDS = 3
#: Carry-save counters of a distance: two hold up to three differing bits, and a carry out of them is too many.
COUNTERS = 2
MAX_BITS = (1 << COUNTERS) - 1
SEED = 42
#: First bit and width of the parts; with one part more per allowed bit plus one, two parts always agree.
PARTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Fingerprints under one key that are compared in one piece; larger groups are split.
SLICE = 4096
#: Pairs of (fingerprint, block of 64) compared at a time.
PAIRS_AT_ONCE = 1 << 18

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint_of(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 without words.

    Shingles are runs of words joined by single spaces; a text with fewer
    words is one shingle.  Only A-Z are lower-cased.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle_words + 1)
    stops = ends[-n:] - 1
    shingles = map(line.__getitem__, map(slice, starts[:n].tolist(), stops.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        octets = hashes[at:at + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of fingerprints as signed 64-bit numbers."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        values = [fingerprint_of(x, shingle_words) for x in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return compute(text)


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of a[i] and b[i] for every i; a parent is the smallest member."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (up := parent[parent] != parent).any():
            parent[up] = parent[parent[up]]


def near_in_groups(prints: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each fingerprint the index of the first one it is linked to within its group.

    ``groups`` is sorted.  Links go through other members of the group.
    """
    n = len(prints)
    parent = np.arange(n)
    if n < 2:
        return parent
    first = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    size = np.diff(np.append(first, n))
    own = np.repeat(np.arange(len(first)), size)
    place = np.arange(n) - first[own]
    blocks = -(-size // 64)
    first_block = np.concatenate(([0], np.cumsum(blocks)[:-1]))
    block = first_block[own] + place // 64
    lane = (place % 64).astype(np.uint64)
    start = np.searchsorted(block, np.arange(blocks.sum()))  # blocks follow one another
    planes = np.empty((64, len(start)), np.uint64)
    for i in range(64):
        bit = (prints >> np.uint64(i)) & np.uint64(1)
        planes[i] = np.bitwise_or.reduceat(bit << lane, start)
    filled = np.bitwise_or.reduceat(np.uint64(1) << lane, start)
    # every fingerprint against its own block and the later ones of its group
    count = first_block[own] + blocks[own] - block
    count[size[own] == 1] = 0
    ends = np.cumsum(count)
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        who = np.repeat(np.arange(at, to), count[at:to])
        base = ends[at - 1] if at else 0
        where = block[who] + np.arange(len(who)) - (ends[who] - count[who] - base)
        counters = [np.zeros(len(who), np.uint64) for _ in range(COUNTERS)]
        beyond = ~filled[where]
        for i in range(64):
            differ = planes[i][where] ^ (ones * ((prints[who] >> np.uint64(i)) & np.uint64(1)))
            for k in range(COUNTERS):
                counters[k], differ = counters[k] ^ differ, counters[k] & differ
            beyond |= differ
            if i % 8 == 7:  # abandon blocks in which every distance is too large
                alive = beyond != ones
                if not alive.all():
                    who, where, beyond = who[alive], where[alive], beyond[alive]
                    counters = [c[alive] for c in counters]
            if not len(who):
                break
        if len(who):
            near = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, bit = np.nonzero(near)
            _merge(parent, who[row], start[where[row]] + bit)
        at = to
    return parent


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares within groups of rows that come sorted by group; emits (fingerprint, linked to)."""
    held_p, held_g = np.empty(0, np.int64), np.empty(0, np.int64)

    def result(prints, groups):
        parent = near_in_groups(prints.view(np.uint64), groups)
        linked = np.flatnonzero(parent != np.arange(len(parent)))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[parent[linked]])], ["a", "b"])

    for batch in batches:
        held_p = np.concatenate((held_p, batch["print"].to_numpy(zero_copy_only=False)))
        held_g = np.concatenate((held_g, batch["group"].to_numpy(zero_copy_only=False)))
        whole = int(np.searchsorted(held_g, held_g[-1])) if len(held_g) else 0  # the last group may go on
        if whole:
            yield result(held_p[:whole], held_g[:whole])
            held_p, held_g = held_p[whole:], held_g[whole:]
    if len(held_p):
        yield result(held_p, held_g)


def _keyed(prints: DataFrame) -> DataFrame:
    """(print, key): every fingerprint under each pair of its parts."""
    part = lambda i: F.shiftrightunsigned("print", PARTS[i][0]).bitwiseAND((1 << PARTS[i][1]) - 1)
    keys = [F.lit(t << 26).bitwiseOR(F.shiftleft(part(i), 13)).bitwiseOR(part(j)) for t, (i, j) in enumerate(combinations(range(len(PARTS)), 2))]
    return prints.select("print", F.explode(F.array(*keys)).alias("key"))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within three bits of each other.

    Within a group that is compared in one piece each fingerprint is linked to
    one other at most, so a large group of near copies has as many edges as
    members.  Groups over ``SLICE`` members are cut into slices by hash, and
    every pair of slices is compared in its own piece: no task holds more than
    about two slices, and no pair is missed.
    """
    keyed = saved(_keyed(prints), "fingerprint-keys")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    slices = F.ceil(F.col("n") / SLICE).cast("int")
    mine = F.pmod(F.xxhash64("print"), F.col("slices")).cast("int")
    sliced = keyed.join(sizes, "key").withColumn("slices", slices).withColumn("mine", mine)
    other = F.explode(F.when(F.col("slices") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("slices") - 1)))
    pieces = sliced.withColumn("other", other).select(
        "print", F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("group")
    )
    return pieces.repartition("group").sortWithinPartitions("group").mapInArrow(_links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """row, doc_id, print and component_id of every document.

    ``row`` is the hash key of the whole row, ``component_id`` the smallest
    doc_id of the group that the document is linked to, directly or through
    others.  Null, empty and white-space texts have fingerprint 0 and are
    linked like any other; a group in which every doc_id is null has a null
    id; repeated rows have the same result.
    """
    prints = saved(docs.select(row_key(docs).alias("row"), "doc_id", fingerprint(F.col("text")).alias("print")), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("lowest"))
    roots = connected_components(fingerprint_links(distinct.select("print")))
    members = distinct.join(roots, distinct["print"] == roots["node"], "left").select("print", "lowest", F.coalesce("root", "print").alias("root"))
    lowest = members.groupBy("root").agg(F.min("lowest").alias("component_id"))
    return prints.join(members.join(lowest, "root").select("print", "component_id", "root"), "print")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest doc_id.

    Columns are those of ``docs``.  Where several rows have that id, the one
    with the smallest row hash stays; of rows that repeat exactly, one.
    """
    groups = near_duplicates(docs)
    kept = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row")
    keyed = docs.select(row_key(docs).alias("row"), F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"))
    return keyed.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(*[F.col(f"doc.`{c}`") for c in docs.columns])
