"""A Merkle manifest: one digest for a whole dataset, and a proof for every row.

The rows of each source are the leaves of a tree in which every three
neighbours are hashed into one node; the roots of these trees are in turn the
leaves of one more tree, whose root stands for the dataset.  Whoever holds that
root can check a single row with the digests beside its path.

Proofs are made for many rows at a time.  A block of neighbouring leaves works
out which nodes it can't derive itself, the fewest that complete all of its
proofs (an octopus multiproof), fetches them in one join, and then writes the
proof of each of its rows.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from healthlake.llm.common import join_on, saved

ARITY = 3
#: Levels hashed in one go; a task holds blocks of ARITY ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 6
BLOCK = ARITY ** BLOCK_LEVELS
#: The tree over the sources' roots.  Sources are trees 0, 1, 2 ... in their order.
TOP = -1
NODES = "tree long, size long, level int, place long, digest string"
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 over fields, in hex: each is its length in bytes, a colon and its value, or ``-`` if null."""
    written = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*map(written, fields)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The dataset's root as it follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _ranked(rows: DataFrame, group: list[str], order: list[str], name: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` sorted within their group over all partitions, and a table that gives each row its place.

    A row's 0-based place in its group is ``at`` less the ``shift`` of its
    ``part`` and group; ``size`` is the group's number of rows.  A group may be
    of any size, and so may the rows that are equal: their number in the input
    spreads them.
    """
    numbered = rows.withColumn("nth", F.monotonically_increasing_id())
    keys = [*group, *order, "nth"]
    ranged = numbered.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("nth")
    ranged = saved(ranged.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), name)
    parts = ranged.groupBy("part", *group).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*(group or [F.lit(0)]))
    earlier = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    return ranged, parts.select("part", *group, (F.col("first") - earlier).alias("shift"), F.sum("n").over(whole).alias("size"))


def _hash(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _families(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parents of sorted nodes, and where each parent's children start and end."""
    parents = places // ARITY
    first = np.flatnonzero(np.diff(parents, prepend=-1))
    return parents[first], first, np.append(first[1:], len(places))


def _hash_up(nodes: pa.Table) -> pa.Table:
    """All nodes above a block of nodes of one tree and level, up to the block's own top."""
    nodes = nodes.sort_by("place")
    tree, size, level = (nodes[c][0].as_py() for c in ("tree", "size", "level"))
    places, digests, found = nodes["place"].to_numpy(), nodes["digest"].to_pylist(), []
    for above in range(level + 1, level + BLOCK_LEVELS + 1):
        if size <= ARITY ** (above - 1):  # a single node remains
            break
        places, first, end = _families(places)
        digests = [_hash(digests[a:b]) for a, b in zip(first, end)]
        found.append(pa.table({
            "tree": np.full(len(places), tree), "size": np.full(len(places), size),
            "level": np.full(len(places), above, np.int32), "place": places, "digest": digests,
        }))
    return pa.concat_tables(found) if found else nodes.slice(0, 0)


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """Every node of every tree, leaves included, from ``leaves`` (tree, size, place, digest)."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    level, row = 0, leaves.select("tree", "size", F.lit(0).alias("level"), "place", "digest")
    nodes = row
    while ARITY ** level < largest:
        above = saved(row.groupBy("tree", F.floor(F.col("place") / BLOCK)).applyInArrow(_hash_up, NODES), "nodes")
        level += BLOCK_LEVELS
        nodes, row = nodes.unionByName(above), above.where(F.col("level") == level)
    return nodes


def missing_nodes(places: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Level by level, the fewest nodes that complete the proofs of the leaves at ``places``.

    Left out are nodes that follow from the leaves themselves or from a node
    that is fetched already.
    """
    while size > 1:
        parents = np.unique(places // ARITY)
        children = (parents[:, None] * ARITY + np.arange(ARITY)).ravel()
        yield np.setdiff1d(children[children < size], places)
        places, size = parents, -(-size // ARITY)


def _wanted_nodes(leaves: pa.Table) -> pa.Table:
    """Coordinates of all nodes that a block of leaves has to fetch."""
    tree, size, sources, block = (leaves[c][0].as_py() for c in ("tree", "size", "sources", "block"))
    wanted = [(tree, level, p) for level, places in enumerate(missing_nodes(leaves["place"].to_numpy(), size)) for p in places]
    wanted += [(TOP, level, p) for level, places in enumerate(missing_nodes(np.array([tree]), sources)) for p in places]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
    columns = zip(*[(tree, block, *node) for node in wanted]) if wanted else [()] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["asking", "block", "tree", "level", "place"])


def _prove_block(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Subroot, root and proof of every leaf of a block, from the leaves and the fetched nodes."""
    leaves = leaves.sort_by("place")
    tree, size, sources = (leaves[c][0].as_py() for c in ("tree", "size", "sources"))
    others: dict[tuple[int, int], list[tuple[int, str]]] = {}
    for t, level, place, digest in zip(*[fetched[c].to_pylist() for c in ("tree", "level", "place", "digest")]):
        others.setdefault((t, level), []).append((place, digest))
    mine, tops = leaves["place"].to_numpy(), []
    nodes = dict(zip(mine.tolist(), leaves["leaf"].to_pylist()))
    before, after, steps = [], [], []
    for t, count in ((tree, size), (TOP, sources)):
        level = 0
        while count > 1:
            nodes = dict(sorted((nodes | dict(others.get((t, level), []))).items()))
            places, digests = np.fromiter(nodes, np.int64, len(nodes)), list(nodes.values())
            parents, first, end = _families(places)
            steps.append(len(before) + np.searchsorted(places, mine))
            for a, b in zip(first, end):
                before += ["".join(digests[a:i]) for i in range(a, b)]
                after += ["".join(digests[i + 1:b]) for i in range(a, b)]
            nodes = {int(p): _hash(digests[a:b]) for p, a, b in zip(parents, first, end)}
            mine, count, level = mine // ARITY, -(-count // ARITY), level + 1
        (top,) = nodes.values()
        tops.append(top)
        mine, nodes = np.full(len(leaves), tree), {tree: top}
    taken = np.stack(steps, axis=1).ravel() if steps else np.empty(0, np.int64)
    pairs = pa.StructArray.from_arrays([pa.array(before, pa.string()).take(pa.array(taken)), pa.array(after, pa.string()).take(pa.array(taken))], ["before", "after"])
    proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(leaves) + 1, dtype=np.int32) * len(steps)), pairs)
    return pa.table({
        "row": leaves["row"], "leaf": leaves["leaf"], "subroot": [tops[0]] * len(leaves), "root": [tops[1]] * len(leaves), "proof": proofs,
    })


def prove(leaves: DataFrame) -> DataFrame:
    """row, leaf, subroot, root and proof of every leaf that asks for a proof.

    ``leaves`` has source and doc_id, which set the order, the digest ``leaf``,
    ``row``, a struct that is handed through, and ``asked``, a boolean: leaves
    without it are part of the trees only.  ``subroot`` is the root of the
    source, ``root`` that of the dataset.  ``proof`` holds, from the leaf up,
    the digests before and after the node in its family, joined; see
    :func:`folded`.

    Sources come in the order of their UTF-8 bytes, null first, and so do
    rows without a doc_id.  Rows that share a doc_id are ordered by their
    digest; repeated rows are leaves of their own.  An empty table has no
    proofs.
    """
    ranged, starts = _ranked(leaves, ["source"], ["doc_id", "leaf"], "leaves")
    names, first = _ranked(starts.select("source").distinct(), [], ["source"], "sources")
    sources = names.join(first, "part").select("source", (F.col("at") - F.col("shift")).alias("tree"), F.col("size").alias("sources"))
    placed = join_on(ranged, join_on(starts, sources, ["source"]), ["part", "source"]).select(
        "tree", "sources", "size", (F.col("at") - F.col("shift")).alias("place"), "leaf", "row", "asked",
    )
    placed = saved(placed.withColumn("block", F.floor(F.col("place") / BLOCK)), "placed-leaves")
    nodes = tree_nodes(placed.select("tree", "size", "place", F.col("leaf").alias("digest")))
    top = nodes.where((F.pow(F.lit(ARITY), "level") >= F.col("size")) & (F.pow(F.lit(ARITY), F.col("level") - 1) < F.col("size")))
    subroots = top.join(sources, "tree").select(F.lit(TOP).cast("long").alias("tree"), F.col("sources").alias("size"), F.col("tree").alias("place"), "digest")
    nodes = nodes.unionByName(tree_nodes(subroots))

    asking = placed.where("asked")
    wanted = asking.groupBy("tree", "block").applyInArrow(_wanted_nodes, "asking long, block long, tree long, level int, place long")
    fetched = wanted.join(nodes.drop("size"), ["tree", "level", "place"])
    proven = T.StructType([placed.schema["row"], *T.StructType.fromDDL(f"leaf string, subroot string, root string, proof {PROOF}")])
    return asking.groupBy("tree", "block").cogroup(fetched.groupBy("asking", "block")).applyInArrow(_prove_block, proven)
