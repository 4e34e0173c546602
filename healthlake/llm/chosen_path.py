"""Finds all documents whose shingle sets are alike, by a chosen-path join.

Every distinct set gets 128 minwise tokens: two sets share a given token with a
probability equal to their Jaccard similarity.  Documents then branch down
several independent trees.  A node of a tree names a few of the tokens by
chance, and a document goes to one child for each of them, chosen by the token's
value, so similar documents keep meeting while others part.  Nodes with few
documents are compared exhaustively, on one byte of each token.

Documents that seem alike form families, which are settled on the full sets:
only links confirmed there count.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthlake.llm.common import join_on, saved
from healthlake.llm.components import connected_components
from healthlake.llm.simhash import _merge as merge_sets

SHINGLE_WORDS = 4
#: Sets are linked from this many hundredths of their union on.
SIMILARITY = 80
TOKENS = 128
#: Independent trees, and children that a document goes to from each node.  At the least similarity a pair
#: gets lost in one tree with a probability of 0.0625 however deep it is, and in all of them with 0.000015.
TREES = 4
BRANCHES = 2
#: Nodes up to this size are compared exhaustively.
NODE = 1024
#: A larger node branches on, unless a child keeps this share of it: then most of its members are alike,
#: and it becomes one family as it is, like any node at the last level.
DENSE = 0.8
LEVELS = 6
#: Tokens that must agree for a family: at the least similarity, five standard deviations below the mean.
AGREEING = 80
#: Bytes of full sets that one task compares; larger families are split, and every pair of parts is compared.
PART_BYTES = 1 << 25
#: Size of the bitmap that tells which texts may belong to a family: 16 MB, sent to every task.
BITMAP_BITS = 1 << 27

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_RANDOM = np.random.default_rng(42)
_FACTORS = _RANDOM.integers(1 << 31, size=(TOKENS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(1 << 32, size=(TOKENS, 1), dtype=np.uint32)
_PLACES = _RANDOM.integers(1 << 63, size=SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of a UTF-8 text's distinct word shingles.

    A text with fewer words is one shingle, one without any has none.  Only
    A-Z are lower-cased.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(len(words), SHINGLE_WORDS)
    shingles = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        shingles += hashes[i:len(hashes) - width + 1 + i] * _PLACES[i]
    shingles ^= shingles >> np.uint64(32)
    shingles *= _PLACES[0]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def minwise_tokens(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of ``TOKENS`` hash functions."""
    low = np.full(TOKENS, 0xFFFFFFFF, np.uint32)
    mixed = (hashes ^ (hashes >> np.uint64(32))).astype(np.uint32)
    for at in range(0, len(mixed), 512):
        np.minimum(low, (mixed[at:at + 512] * _FACTORS + _OFFSETS).min(axis=1), out=low)
    return low


def _described(texts: pa.Array) -> pa.Array:
    """Of every text's shingle set: its size, its identifier, the first node in each branch, and a byte of each token."""
    rows = []
    for text in texts.cast(pa.binary()):
        hashes = shingle_set(text.as_py())
        tokens = minwise_tokens(hashes)
        roots = [place << 32 | token for place, token in enumerate(tokens[:TREES * BRANCHES].tolist())]
        rows.append((len(hashes), xxhash.xxh3_64_intdigest(hashes) - (1 << 63), roots, tokens.astype(np.uint8).tobytes()))
    columns = zip(*rows) if rows else [()] * 4
    kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["size", "set", "roots", "marks"])


def connect(groups: np.ndarray, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each member of sorted groups, the first one that it is connected with.

    Each round compares one member of every group with all others.  A group is
    done once its members that are still to be compared all hang together, so
    a crowd of near copies takes a few rounds only, and no link is missed.
    """
    n = len(groups)
    parent, waiting, members = np.arange(n), np.ones(n, bool), np.arange(n)
    while True:
        start = np.flatnonzero(np.append(True, groups[members[1:]] != groups[members[:-1]]))
        size = np.diff(np.append(start, len(members)))
        # the part with the most members waiting need not be compared within itself
        crowd = np.bincount(parent[members], waiting[members], n).astype(np.int64)[parent[members]]
        largest = np.repeat(np.maximum.reduceat(crowd * (n + 1) + parent[members], start) % (n + 1), size)
        next_up = waiting[members] & (parent[members] != largest)
        pivot = np.repeat(np.minimum.reduceat(np.where(next_up, members, n), start), size)
        members, pivot = members[pivot < n], pivot[pivot < n]
        if not len(members):
            return parent
        waiting[pivot] = False
        near = alike(pivot, members)
        merge_sets(parent, pivot[near], members[near])


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole groups, from batches that come sorted by ``node``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        nodes = batch["node"].to_numpy()
        if not len(nodes):
            continue
        last = int(np.searchsorted(nodes, nodes[-1]))
        if held and nodes[0] != held[0]["node"][-1].as_py() or last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _edges(sets: np.ndarray, parent: np.ndarray) -> pa.RecordBatch:
    linked = np.flatnonzero(parent != np.arange(len(parent)))
    return pa.RecordBatch.from_arrays([pa.array(sets[linked]), pa.array(sets[parent[linked]])], ["a", "b"])


def _compare_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connects the sets of each node that agree in enough tokens."""
    for table in _by_group(batches):
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, TOKENS)
        alike = lambda a, b: (marks[a] == marks[b]).sum(axis=1) >= AGREEING
        yield _edges(table["set"].to_numpy(), connect(table["node"].to_numpy(), alike))


def _compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connects the sets of each family whose similarity is high enough, by their full shingles."""
    for table in _by_group(batches):
        nodes = table["node"].to_numpy()
        starts = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
        for at, to in zip(starts, np.append(starts[1:], len(nodes))):
            family = [np.frombuffer(h, np.uint64) for h in table["hashes"].slice(at, to - at).to_pylist()]
            size = np.array([len(h) for h in family])
            shingles, place = np.unique(np.concatenate(family), return_inverse=True)
            first = np.cumsum(size) - size

            def alike(pivot: np.ndarray, members: np.ndarray) -> np.ndarray:
                p = pivot[0]  # one family, one pivot
                found = np.zeros(len(shingles), np.int32)
                found[place[first[p]:first[p] + size[p]]] = 1
                common = np.add.reduceat(found[place], first)[members]
                return 100 * common >= SIMILARITY * (size[p] + size[members] - common)

            yield _edges(table["set"].slice(at, to - at).to_numpy(), connect(np.zeros(to - at, np.int64), alike))


def _children(node: Column, marks: Column) -> Column:
    """The nodes that a document goes to from ``node``, each by a byte of another token."""
    share = TOKENS // BRANCHES
    place = lambda i: F.pmod(F.xxhash64(node), F.lit(share)).cast("int") + i * share
    return F.array(*[F.xxhash64(node, place(i), F.substring(marks, place(i) + 1, F.lit(1))) for i in range(BRANCHES)])


def seeming_links(sets: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all sets (set, roots, marks) which seem alike."""
    rows = sets.select("set", F.explode("roots").alias("node"), F.lit(None).cast("long").alias("above"))
    small, families = [], []
    for level in range(1, LEVELS + 1):
        rows = saved(rows, "nodes")
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("set").alias("lowest"), F.first("above").alias("above")).where("n > 1")
        small.append(rows.select("set", "node").join(sizes.where(F.col("n") <= NODE).select("node"), "node"))
        large = saved(sizes.where(F.col("n") > NODE).withColumn("family", F.lit(level == LEVELS) | F.coalesce(F.col("n") >= DENSE * F.col("above"), F.lit(False))), "large-nodes")
        if large.isEmpty():
            break
        within = rows.select("set", "node").join(large.drop("above"), "node")
        families.append(within.where("family").select(F.col("set").alias("a"), F.col("lowest").alias("b")))
        rows = within.where("NOT family").join(sets, "set").select("set", F.explode(_children(F.col("node"), F.col("marks"))).alias("node"), F.col("n").alias("above"))
    members = reduce(DataFrame.unionAll, small).join(sets.select("set", "marks"), "set")
    found = members.repartition("node").sortWithinPartitions("node").mapInArrow(_compare_nodes, "a long, b long")
    return reduce(DataFrame.unionAll, [found, *families])


def _maybe_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key``, a hash, is not in ``wanted``.

    One bit stands for many hashes, so some rows stay for nothing; the more
    hashes are wanted, the more.  What it saves is sending all rows to a join.
    """
    bit = F.pmod(F.col(key), F.lit(BITMAP_BITS)) + 1
    bitmap = wanted.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    at = F.bitmap_bit_position(bit)
    octet = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(bit) == F.col("bucket"))
    return found.where(F.getbit(octet, F.pmod(at, F.lit(8)).cast("int")) == 1).drop("bucket", "bits")


def confirmed_links(families: DataFrame, docs: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all alike sets of each family, judged by their full shingles.

    ``families`` has set, family, size, and the text_hash and doc_id of a
    document that has the set.  A family whose shingles are too many for one
    task is dealt into parts, and every pair of parts is compared.
    """
    parts = families.groupBy("family").agg(F.ceil(F.sum("size") * 8 / PART_BYTES).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    dealt = families.join(parts, "family").withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pieces = dealt.groupBy("set", "text_hash", "doc_id").agg(F.collect_set(F.xxhash64("family", F.least("mine", "other"), F.greatest("mine", "other"))).alias("nodes"))
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "doc_id", "text")
    full = F.arrow_udf(lambda t: pa.array([shingle_set(x.as_py()).tobytes() for x in t.cast(pa.binary())], pa.binary()), "binary")
    rows = join_on(_maybe_in(texts, families, "text_hash"), pieces, ["text_hash", "doc_id"]).select("set", full("text").alias("hashes"), "nodes")
    rows = rows.select("set", "hashes", F.explode("nodes").alias("node"))
    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(_compare_sets, "a long, b long").where("a <> b").distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    ``component_id`` is the smallest doc_id that a document is linked to,
    directly or through others.  Null and blank texts have no shingles and are
    linked to nothing, not even to each other; repeated rows have the same
    result; a group in which every doc_id is null has a null id.
    """
    described = F.arrow_udf(_described, "struct<size: long, set: long, roots: array<long>, marks: binary>")
    rows = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), described("text").alias("d")).select("doc_id", "text_hash", "d.*"), "shingle-sets")
    known = rows.where("size > 0")
    sets = known.groupBy("set").agg(
        F.min("doc_id").alias("lowest"), F.min(F.struct("text_hash", "doc_id")).alias("sample"), F.first("size").alias("size"),
    )
    distinct = saved(known.select("set", "roots", "marks").dropDuplicates(["set"]), "distinct-sets")
    seeming = connected_components(seeming_links(distinct))
    families = seeming.join(sets, F.col("node") == F.col("set")).select("set", F.col("root").alias("family"), "size", "sample.*")
    roots = connected_components(confirmed_links(saved(families, "families"), docs)).withColumnRenamed("node", "set")
    members = sets.join(roots, "set")
    lowest = members.groupBy("root").agg(F.min("lowest").alias("group_id"))
    copies = sets.join(roots, "set", "left").join(lowest, "root", "left").select("set", F.coalesce("group_id", "lowest").alias("component_id"))
    return rows.join(copies, (rows["set"] == copies["set"]) & (F.col("size") > 0), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
