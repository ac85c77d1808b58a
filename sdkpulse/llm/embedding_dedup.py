"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors of length one are projected onto random normal directions, and each
projection is cut into steps of ``STEP``.  A bucket of a table holds the vectors
that agree in all of the table's steps.  Close vectors share a bucket in some
table, so only they are compared, by their exact cosine.

The numbers of directions and tables follow from the number of vectors: enough
directions that a bucket stays small, then enough tables that a pair just at
the threshold is missed in at most one of ``1 / MISSED`` cases.

Equal vectors are compared once, whatever their number.  A large bucket is cut
into blocks, and pairs of blocks are compared in different tasks, which return
counts and a forest of links, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sdkpulse.llm.components import connected_components, least_linked
from sdkpulse.llm.tables import keep

THRESHOLD = 0.98
STEP = 1.6
MISSED = 1e-4
#: Unrelated vectors that may share a bucket, on average.
STRANGERS = 50
#: Vectors of a bucket that one task compares with as many others.
BLOCK = 4096
#: Rows of a block that are compared at a time.
SLICE = 256


def agreement(distance: float, step: float = STEP) -> float:
    """How likely two vectors at a distance fall into the same step of one direction."""
    r = step / distance
    return erf(r / sqrt(2)) - 2 / (sqrt(2 * pi) * r) * (1 - exp(-r * r / 2))


def table_sizes(vectors: int, threshold: float = THRESHOLD) -> tuple[int, int]:
    """Tables, and directions of each, for a number of vectors."""
    directions = max(4, ceil(log(max(vectors, 1) / STRANGERS) / -log(agreement(sqrt(2)))))
    met = agreement(sqrt(2 - 2 * threshold)) ** directions
    return ceil(log(MISSED) / log(1 - met)), directions


@lru_cache(4)
def _directions(length: int, tables: int, directions: int) -> tuple[np.ndarray, np.ndarray]:
    """The same random directions and offsets in every task."""
    rng = np.random.default_rng(length)
    return rng.standard_normal((length, tables * directions)), rng.uniform(0, STEP, tables * directions)


def bucket_keys(unit: np.ndarray, tables: int, directions: int) -> np.ndarray:
    """One key for each vector and table."""
    along, offsets = _directions(unit.shape[1], tables, directions)
    steps = np.floor((unit @ along + offsets) / STEP).astype(np.int64).view(np.uint64).reshape(len(unit), tables, directions)
    keys = np.full(steps.shape[:2], unit.shape[1], np.uint64)
    for i in range(directions):
        keys = (keys ^ steps[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, as squares of very small or large numbers leave the range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def comparable() -> Column:
    """Whether a row can have links: its label is known, its vector finite and not zero."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(F.col("label").isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def digested(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``digest``, the same for equal vectors of a label."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Adding zero makes -0.0 equal to 0.0.
            found = [blake2b((np.array(v.values) + 0.0).tobytes() + k.as_py().encode(), digest_size=16).digest() for k, v in zip(batch.column("label"), batch.column("vector"))]
            yield batch.append_column("digest", pa.array(found, pa.binary()))

    return vectors.mapInArrow(digests, "vec_id long, label string, vector array<double>, digest binary")


def with_keys(distinct: DataFrame, tables: int, directions: int) -> DataFrame:
    """``distinct`` with ``keys``, one bucket for each table; only vectors of the same label and length share buckets."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            lengths = np.array([len(v) for v in vectors])
            keys = np.zeros((len(vectors), tables), np.int64)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                keys[at] = bucket_keys(_unit(np.array([vectors[i].values for i in at])), tables, directions)
            yield batch.append_column("keys", pa.array(list(keys), pa.list_(pa.int64())))

    return distinct.mapInArrow(hashed, "node long, copies long, label string, vector array<double>, keys array<long>")


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of the same length as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _compare(rows: dict, left: np.ndarray, right: np.ndarray, table: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links found for each row between the places ``left`` and ``right``, and the first row that each is connected to.

    A pair counts in the first table in which it shares a bucket.
    """
    n = len(rows["node"])
    found, label = np.zeros(n, np.int64), np.arange(n)
    for start in range(0, len(left), SLICE):
        some = left[start : start + SLICE]
        close = rows["unit"][some] @ rows["unit"][right].T >= threshold
        if left is right:
            close &= right > some[:, None]
        a, b = np.nonzero(close)
        a, b = some[a], right[b]
        fresh = np.ones(len(a), bool)
        for earlier in range(table):
            fresh &= rows["keys"][a, earlier] != rows["keys"][b, earlier]
        a, b = a[fresh], b[fresh]
        found += np.bincount(a, rows["copies"][b], n).astype(np.int64) + np.bincount(b, rows["copies"][a], n).astype(np.int64)
        label = least_linked(n, np.r_[label, a], np.r_[np.arange(n), b])
    return found, label


def links(distinct: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(node, other, found)``: how many vectors each is linked to, by task, and one node that connects it to them."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        first, second = (table.column("block").to_numpy() == k.as_py() for k in key[-2:])
        rows = {name: table.column(name).to_numpy() for name in ("node", "copies")}
        rows |= {name: _matrix(table.column(name).combine_chunks()) for name in ("vector", "keys")}
        rows["unit"] = _unit(rows.pop("vector"))
        left = np.flatnonzero(first)
        right = left if key[-2] == key[-1] else np.flatnonzero(second)
        found, label = _compare(rows, left, right, key[0].as_py(), threshold)
        at = np.flatnonzero(found)
        return pa.table({"node": rows["node"][at], "other": rows["node"][label[at]], "found": found[at]})

    slim = distinct.select("node", "label", F.posexplode("keys").alias("table", "key"))
    bucket = ["table", "key", "label"]
    sizes = slim.groupBy(*bucket).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = slim.join(sizes, bucket).withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    met = met.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Each block meets itself and every other one once.
    met = met.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("node", *bucket, "block", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"))
    rows = met.join(distinct.select("node", "vector", "keys", "copies"), "node")
    return rows.groupBy(*bucket, "first", "second").applyInArrow(compare, "node long, other long, found long")


def near_duplicates(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every vector.

    Two vectors are linked if their labels are equal and their cosine, in
    double precision, is ``threshold`` or more.  ``component_id`` is the least
    ``vec_id`` that links lead to, and ``kept`` says whether it is the row's own.
    Vectors without a label, null, empty and zero ones, and those with a null or
    infinite component have no links.  Vectors of different lengths are never
    linked.  Rows that repeat an id are vectors of their own; a missing id names
    no component that has another.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"), comparable().alias("known"))
    vectors = keep(digested(rows.where("known").drop("known")), "vectors")
    groups = vectors.groupBy("digest").agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    groups = keep(groups.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    tables, directions = table_sizes(groups.count(), threshold)
    distinct = keep(with_keys(groups.select("node", "copies", "label", "vector"), tables, directions), "vector-buckets")
    found = keep(links(distinct, threshold), "vector-links")
    roots = connected_components(found.select("node", "other")).toDF("node", "root")
    counts = found.groupBy("node").agg(F.sum("found").alias("found"))
    named = groups.select("digest", "node", "least", "copies").join(counts, "node", "left").join(roots, "node", "left")
    named = keep(named.withColumn("root", F.coalesce("root", "node")), "vector-roots")
    first = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = named.join(first, "root").select("digest", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = vectors.select("vec_id", "digest").join(named, "digest").drop("digest")
    alone = rows.where("not known").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
