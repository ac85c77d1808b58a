"""A Merkle manifest of a dataset: one digest for the whole, and a proof for each document.

Each document is a leaf.  The leaves of a source, in order of id, are hashed in
runs of ``FANOUT`` until one node remains, and the sources' nodes, in order of
source, likewise until the root remains.  Digests are written as hexadecimal
text, and a node is the digest of its run's texts in a row.

The manifest is stored as aligned subtrees of ``HEIGHT`` levels below their
root, each one row.  A subtree is laid out after van Emde Boas: cut at half its
height, the upper part lies before all lower ones, and each part is laid out in
the same way.  So a node and its run lie together for every size of cache or
page, and :func:`addresses` says where.  The roots of subtrees are the leaves of
the subtrees above them, until each tree has one.  No task holds more than one
subtree and the leaves below it, however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from sdkpulse.llm.tables import keep

FANOUT = 16
HEIGHT = 3
#: Length of a digest in hexadecimal.
DIGEST = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: What leads from a node to the root: for each level the run's digests before and after the node, in a row.
PATH = "path array<string>, tops array<string>"
NODE = "tree string, position long, digest string"


@lru_cache
def addresses(height: int) -> list[np.ndarray]:
    """Where the nodes of a full subtree lie: for each depth, the root's first, the places of its nodes from left to right."""
    if not height:
        return [np.zeros(1, np.int64)]
    upper = addresses((height - 1) // 2)
    lower = addresses(height - len(upper))
    starts = sum(map(len, upper)) + sum(map(len, lower)) * np.arange(len(upper[-1]) * FANOUT)
    return upper + [(starts[:, None] + places).ravel() for places in lower]


def _combined(run: bytes) -> bytes:
    return sha256(run).hexdigest().encode()


class Subtree:
    """The nodes above up to ``FANOUT ** height`` leaves, as digests in van Emde Boas order."""

    def __init__(self, leaves: int, height: int, nodes: np.ndarray | None = None):
        self.places = addresses(height)
        self.widths = [-(-leaves // FANOUT ** (height - depth)) for depth in range(height + 1)]
        self.nodes = np.zeros(sum(map(len, self.places)), f"S{DIGEST}") if nodes is None else nodes

    @classmethod
    def build(cls, leaves: list[str], height: int) -> Subtree:
        tree = cls(len(leaves), height)
        tree.nodes[tree.places[-1][: len(leaves)]] = leaves
        for depth in range(height, 0, -1):
            above = tree.places[depth - 1]
            for i in range(tree.widths[depth - 1]):
                tree.nodes[above[i]] = _combined(tree.run(depth, i))
        return tree

    def run(self, depth: int, i: int) -> bytes:
        """The digests of the ``i``-th run at a depth, in a row."""
        return self.nodes[self.places[depth][FANOUT * i : min(FANOUT * (i + 1), self.widths[depth])]].tobytes()

    def path(self, leaf: int) -> list[bytes]:
        """For each level from a leaf to the root, its run's digests before and after it."""
        out = []
        for depth in range(len(self.places) - 1, 0, -1):
            run, at = self.run(depth, leaf // FANOUT), DIGEST * (leaf % FANOUT)
            out += [run[:at], run[at + DIGEST :]]
            leaf //= FANOUT
        return out


def fold(digest: bytes, path: list[bytes]) -> bytes:
    """The root that a digest and the path beside it lead to."""
    for before, after in zip(path[::2], path[1::2]):
        digest = _combined(before + digest + after)
    return digest


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``position``, counted from 0 within each ``tree`` in the given order.

    Rows are dealt out by range, so a large tree spans many tasks.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = keep(ordered.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "ordered")
    parts = ordered.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return ordered.join(parts, ["tree", "_part"]).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("position"))


def _block(height: int) -> Column:
    return F.floor(F.col("position") / FANOUT**height).cast("long").alias("block")


def build(leaves: DataFrame) -> list[DataFrame]:
    """The subtrees above ``leaves (tree, position, digest)``, lowest first.

    Each is ``(tree, block, leaves, height, nodes, root)``; in the last table
    each tree has one block, whose root is the tree's.
    """

    def subtree(key: tuple, table: pa.Table) -> pa.Table:
        digests = table.sort_by("position").column("digest").to_pylist()
        height = HEIGHT
        # A tree that fits into one subtree ends as soon as one node remains.
        while height and not key[1].as_py() and len(digests) <= FANOUT ** (height - 1):
            height -= 1
        tree = Subtree.build(digests, height)
        own = {"tree": key[0].as_py(), "block": key[1].as_py(), "leaves": len(digests), "height": height}
        return pa.Table.from_pylist([own | {"nodes": tree.nodes.tobytes(), "root": tree.nodes[0].decode()}], schema)

    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("leaves", pa.int64()), ("height", pa.int64()), ("nodes", pa.binary()), ("root", pa.string())])
    stored = []
    while not stored or not stored[-1].where("block > 0").isEmpty():
        blocks = leaves.groupBy("tree", _block(HEIGHT)).applyInArrow(subtree, "tree string, block long, leaves long, height long, nodes binary, root string")
        stored.append(keep(blocks, "subtrees"))
        leaves = stored[-1].select("tree", F.col("block").alias("position"), F.col("root").alias("digest"))
    return stored


def _subtree(row: dict) -> tuple[Subtree, list[bytes]]:
    """A stored subtree, and the path above it."""
    nodes = np.frombuffer(row["nodes"], f"S{DIGEST}")
    return Subtree(row["leaves"], row["height"], nodes), [p.encode() for p in row["path"]]


def descend(stored: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(tree, position, path, tops)`` for each leaf of ``stored`` subtrees; ``above`` has the same for the roots of whole trees."""

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tree, rest = _subtree(row)
                for start in range(0, row["leaves"], FANOUT**2):
                    places = range(start, min(start + FANOUT**2, row["leaves"]))
                    found = [[p.decode() for p in tree.path(i) + rest] for i in places]
                    yield pa.RecordBatch.from_pydict({
                        "tree": [row["tree"]] * len(places), "position": [row["block"] * FANOUT**HEIGHT + i for i in places],
                        "path": found, "tops": [row["tops"]] * len(places),
                    })

    for blocks in reversed(stored):
        above = blocks.join(above.withColumnRenamed("position", "block"), ["tree", "block"]).mapInArrow(paths, f"tree string, position long, {PATH}")
    return above


def prove(leaves: DataFrame, lowest: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of ``leaves (doc_id, tree, position, leaf, found)``.

    ``proof`` digests all that lies beside the way to the root, and ``folded``
    is the root that the digest ``found`` leads to.
    """

    def proofs(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = left.to_pydict()
        out = {name: rows[name] for name in ("doc_id", "leaf")} | {name: [] for name in ("subroot", "root", "proof", "folded")}
        for found, position in zip(rows["found"], rows["position"]):
            if not out["root"]:
                block = right.to_pylist()[0]
                tree, rest = _subtree(block)
            path = tree.path(position % FANOUT**HEIGHT) + rest
            out["proof"].append(sha256(b"".join(path)).hexdigest())
            out["folded"].append(fold(found.encode(), path).decode())
            out["subroot"].append(block["tops"][0])
            out["root"].append(block["tops"][1])
        return pa.table(out, schema)

    names = ("leaf", "subroot", "root", "proof", "folded")
    schema = pa.schema([("doc_id", pa.int64()), *[(name, pa.string()) for name in names]])
    blocks = lowest.join(above.withColumnRenamed("position", "block"), ["tree", "block"])
    columns = ", ".join(f"{name} string" for name in names)
    return leaves.withColumn("block", _block(HEIGHT)).groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(proofs, f"doc_id long, {columns}")


def manifest(documents: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof, folded)`` for every document.

    ``received`` replaces columns by what a reader got instead of the original;
    ``folded`` equals ``root`` only where nothing differs.  Documents without a
    source come first.  Rows that repeat an id follow each other in order of
    their digests; those without an id lead their source.  No rows give no root.
    """
    got = received or {}
    leaves = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        # Null sorts before every text, also the empty one.
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        leaf_digest(*[F.col(f) for f in FIELDS]).alias("leaf"),
        leaf_digest(*[got.get(f, F.col(f)) for f in FIELDS]).alias("found"),
    )
    leaves = keep(numbered(keep(leaves, "leaves"), "doc_id", "leaf"), "numbered-leaves")
    sources = build(leaves.select("tree", "position", F.col("leaf").alias("digest")))
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    subroots = keep(numbered(subroots, "source"), "subroots")
    whole = build(subroots.select("tree", "position", "digest"))
    root = whole[-1].select("tree", F.lit(0).cast("long").alias("position"), F.array().cast("array<string>").alias("path"), F.array("root").alias("tops"))
    above = subroots.join(descend(whole, root), ["tree", "position"])
    above = above.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.array("digest", F.col("tops")[0]).alias("tops"))
    return prove(leaves, sources[0], descend(sources[1:], above))
