"""A Merkle manifest of a dataset: one digest that vouches for every row, and for
each row the few digests that prove it belongs to it.

Every row is a leaf. The leaves of a language form a tree in the order of their
ids, two nodes to a parent; the roots of the languages form the last tree.

Trees are stored as aligned subtrees of up to 256 leaves ("blocks"). Inside a
block the nodes lie in van Emde Boas order: the upper half of the levels first,
then each subtree below it, every part laid out the same way. :func:`address`
computes a node's place, both to build a block and to read siblings from it, so
a way from leaf to root stays within few cache lines whatever their size. The
roots of blocks are the leaves of the next level of blocks, and so on. A task
holds one block at a time, so neither one large language nor the whole dataset
ever meets in one place.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrflow.llm.components import saved

#: The columns of a row that its digest covers, in order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

#: Levels of hashing inside a block, and its number of leaves.
HEIGHT = 8
BLOCK = 1 << HEIGHT

#: One step of a way to the root: whether the sibling is at the left, the right
#: or missing, then its digest.
ALONE, LEFT, RIGHT = 0, 1, 2
STEP = 33

_BLOCKS = "tree string, block long, size long, leaves long, nodes binary, root binary"
_WAYS = "tree string, position long, subroot binary, way binary"
_PROOFS = ("id long, leaf string, extra string, subroot string, "
           "path array<struct<left: string, right: string>>")


def row_digest(*columns: Column | str) -> Column:
    """The hexadecimal SHA-256 of values, each as its length in bytes, a colon
    and its text, or ``-`` if it is null; so no two rows share an input."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded_root(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf and its ``path`` of siblings lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, step: F.sha2(
        F.concat(step.left, node, step.right).cast("binary"), 256))


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where nodes of one depth (0: the root) lie in a tree of so many levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    lower, below = levels - upper, depth - upper
    if below < 0:
        return address(upper, depth, index)
    return ((1 << upper) - 1 + (index >> below) * ((1 << lower) - 1)
            + address(lower, below, index & ((1 << below) - 1)))


def _height(size: int) -> int:
    """Levels of hashing in a block, when its level of the tree has ``size`` nodes."""
    return HEIGHT if size > BLOCK else (size - 1).bit_length()


def _build(key: tuple, nodes: pa.Table) -> pa.Table:
    """The block over the nodes of a group; where a node has no partner, its
    parent is the digest of it alone."""
    nodes = nodes.sort_by("position")
    size, row = nodes["size"][0].as_py(), nodes["digest"].to_pylist()
    height, count = _height(size), len(row)
    store = np.zeros(((2 << height) - 1, 32), np.uint8)
    for depth in range(height, -1, -1):
        places = address(height + 1, depth, np.arange(len(row)))
        store[places] = np.frombuffer(b"".join(row), np.uint8).reshape(-1, 32)
        if depth:
            row = [hashlib.sha256(b"".join(row[i:i + 2]).hex().encode()).digest() for i in range(0, len(row), 2)]
    tree, block = (k.as_py() for k in key)
    return pa.table({"tree": [tree], "block": [block], "size": [size], "leaves": [count],
                     "nodes": [store.tobytes()], "root": row})


def _siblings(nodes: bytes, leaves: int, places: np.ndarray) -> np.ndarray:
    """The steps from leaves of a block up to its root, ``STEP`` bytes each."""
    store = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    height = (len(store) + 1).bit_length() - 2
    steps = np.zeros((len(places), height, STEP), np.uint8)
    for up in range(height):
        own = places >> up
        other = own ^ 1
        there = other < -(-leaves >> up)
        steps[there, up, 0] = np.where(own & 1, LEFT, RIGHT)[there]
        steps[there, up, 1:] = store[address(height + 1, height - up, other[there])]
    return steps


def _ways(batches):
    """From a block and its own way to the root, the ways of all its leaves."""
    for batch in batches:
        for b in batch.to_pylist():
            steps = _siblings(b["nodes"], b["leaves"], np.arange(b["leaves"]))
            yield pa.RecordBatch.from_pydict({
                "tree": [b["tree"]] * b["leaves"],
                "position": [b["block"] * BLOCK + i for i in range(b["leaves"])],
                "subroot": [b["subroot"]] * b["leaves"],
                "way": [s.tobytes() + b["way"] for s in steps]})


def _prove(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    if not len(leaves):
        leaves = leaves.slice(0, 0)
        blocks = blocks.slice(0, 0)
    paths, subroots = [], []
    for b in blocks.to_pylist():
        places = leaves["position"].to_numpy() - b["block"] * BLOCK
        subroots = [b["subroot"].hex()] * len(places)
        for own in _siblings(b["nodes"], b["leaves"], places):
            way = own.tobytes() + b["way"]
            path = []
            for at in range(0, len(way), STEP):
                side, digest = way[at], way[at + 1:at + STEP].hex()
                path.append({"left": digest if side == LEFT else "", "right": digest if side == RIGHT else ""})
            paths.append(path)
    step = pa.struct([("left", pa.string()), ("right", pa.string())])
    return pa.table({"id": leaves["id"], "leaf": [d.hex() for d in leaves["digest"].to_pylist()],
                     "extra": leaves["extra"], "subroot": pa.array(subroots, pa.string()),
                     "path": pa.array(paths, pa.list_(step))},
                    schema=pa.schema([("id", pa.int64()), ("leaf", pa.string()), ("extra", pa.string()),
                                      ("subroot", pa.string()), ("path", pa.list_(step))]))


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their ``position`` in their tree and its ``size``, counted over
    sorted partitions: only a number for each tree and partition is summed."""
    rows = saved(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                 .withColumn("at", F.monotonically_increasing_id()), "places")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    parts = (rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .withColumn("before", F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first"))
             .withColumn("size", F.sum("n").over(tree)).drop("first", "n"))
    return rows.join(parts, ["tree", "part"]).withColumn("position", F.col("at") + F.col("before")).drop(
        "part", "at", "before")


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The blocks over ``tree, position, size, digest``, from the leaves up."""
    levels = []
    while True:
        nodes = nodes.withColumn("block", F.shiftright("position", HEIGHT))
        blocks = saved(nodes.select("tree", "block", "position", "size", "digest")
                       .groupBy("tree", "block").applyInArrow(_build, _BLOCKS), "blocks")
        levels.append(blocks)
        open_trees = blocks.where(F.col("size") > BLOCK)
        if open_trees.isEmpty():
            return levels
        nodes = open_trees.select("tree", F.col("block").alias("position"),
                                  F.ceil(F.col("size") / BLOCK).alias("size"), F.col("root").alias("digest"))


def _finished(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``root`` of every tree."""
    roots = [blocks.where(F.col("size") <= BLOCK).select("tree", "root") for blocks in levels]
    every = roots[0]
    for more in roots[1:]:
        every = every.unionAll(more)
    return every


def _with_ways(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks, each with its way to the root of all. ``tops`` has the
    way from each tree's own root: ``tree, subroot, way``."""
    above = None
    for blocks in reversed(levels):
        at_top = blocks.where(F.col("size") <= BLOCK).join(tops, "tree")
        if above is None:
            known = at_top
        else:
            inner = above.mapInArrow(_ways, _WAYS).withColumnRenamed("position", "block")
            known = at_top.unionByName(blocks.where(F.col("size") > BLOCK).join(inner, ["tree", "block"]))
        above = known.select("tree", "block", "leaves", "nodes", "subroot", "way")
    return above


def proofs(docs: DataFrame, extra: Column | str | None = None, columns: tuple[str, ...] = COLUMNS,
           tree: str = "lang", order: str = "doc_id") -> DataFrame:
    """The proof of every row of ``docs`` that it belongs to the dataset.

    ``docs`` has the ``columns`` that a digest covers, the text ``tree`` that
    rows are grouped by (null is a group, the first) and the integer ``order``.
    Returns a row for each row: ``doc_id``, ``leaf`` (its digest), ``subroot``
    (of its tree), ``root`` (of the dataset), ``path`` (the siblings from leaf to
    root, as what stands ``left`` and ``right`` of the node) and ``extra``, a
    text that is carried along. :func:`folded_root` of a leaf and its path gives
    the root, unless the row, its place or a sibling changed.

    Null values have digests of their own. Rows with the same ``order`` follow by
    digest, null first; rows equal in all columns are leaves of their own.
    An empty dataset has no rows and no root.
    """
    extra = F.lit(None) if extra is None else F.col(extra) if isinstance(extra, str) else extra
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = saved(docs.select(name.alias("tree"), F.col(order).cast("long").alias("id"),
                               F.unhex(row_digest(*columns)).alias("digest"),
                               extra.cast("string").alias("extra")), "leaves")
    leaves = saved(_placed(leaves, "id", "digest"), "leaves")
    trees = _grow(leaves)
    subroots = _finished(trees).select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("digest"))
    subroots = saved(_placed(subroots, "id"), "subroots")
    whole = _grow(subroots)
    top = _finished(whole).first()
    root = F.lit(top.root.hex() if top else None).cast("string")

    start = _finished(whole).select("tree", F.col("root").alias("subroot"), F.lit(b"").alias("way"))
    ways = _with_ways(whole, start).mapInArrow(_ways, _WAYS).select("position", "way")
    tops = subroots.join(ways, "position").select(F.col("id").alias("tree"), F.col("digest").alias("subroot"), "way")
    blocks = _with_ways(trees, tops)
    found = (leaves.withColumn("block", F.shiftright("position", HEIGHT)).groupBy("tree", "block")
             .cogroup(blocks.groupBy("tree", "block")).applyInArrow(_prove, _PROOFS))
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", root.alias("root"), "path", "extra")


def verify(docs: DataFrame, found: Column | str) -> DataFrame:
    """Check the digests of rows as ``found`` later against the manifest of
    ``docs``: the columns of :func:`proofs` with a digest of the siblings in
    place of the path, the root that the found digest leads to, and whether it
    is the dataset's."""
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s.left, s.right)), "")
    return (proofs(docs, found)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    folded_root("extra", "path").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
