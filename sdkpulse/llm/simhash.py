"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints within ``distance`` bits of each other meet in the
middle: some value lies within half the distance of both.  So each fingerprint
emits every variant within half the distance, and those that share a variant
are linked.  Variants are dealt out by their leading bits only: a fingerprint
is sent once for each prefix that its variants have, and the variants with
that prefix are spelt out where they are compared.  Copies of a fingerprint
are collapsed first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from sdkpulse.llm.components import connected_components, least_linked
from sdkpulse.llm.tables import keep

SHINGLE = 4
DISTANCE = 4
#: Fingerprints for each prefix of the variants, on average.
PER_PREFIX = 50


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles: a bit is set if over half the shingles' hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle, len(words))
    starts = [0, *stops[: len(words) - size].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (stops[size - 1 :] - 1).tolist())], np.uint64)
    # Eight one-byte counters are added at a time; none passes 255.
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
    counts = np.add.reduceat(bits, np.arange(0, len(bits), 255)).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(documents: DataFrame, shingle: int = SHINGLE, **also: Column) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, and the long columns in ``also``; a text without words (or null) has fingerprint 0."""
    names = ["doc_id", *also, "fingerprint"]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, texts = batch.columns
            found = [fingerprint(t.as_py() or b"", shingle) for t in texts]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.int64())], names=names)

    texts = documents.select(F.col("doc_id").cast("long"), *[c.alias(name) for name, c in also.items()], F.col("text").cast("binary"))
    return texts.mapInArrow(of, ", ".join(f"{name} long" for name in names))


def _masks(bits: int, most: int) -> list[int]:
    """All values of ``bits`` bits with at most ``most`` of them set."""
    return [sum(1 << i for i in chosen) for k in range(most + 1) for chosen in combinations(range(bits), k)]


def close_fingerprints(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at ``distance`` or fewer bits.

    ``distance`` is even: then all that share a variant are close to each
    other, and linking each to the first of them loses no connection.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    half = distance // 2
    prefix = min(24, max(6, round(log2(distinct.count() / PER_PREFIX + 1))))
    rest = 64 - prefix
    tails = [np.array(_masks(rest, k), np.uint64) for k in range(half + 1)]

    def link(key: tuple, table: pa.Table) -> pa.Table:
        own = table.column("fingerprint").to_numpy().view(np.uint64)
        tail = own & np.uint64((1 << rest) - 1)
        used = np.bitwise_count((own >> np.uint64(rest)) ^ np.uint64(key[0].as_py()))
        variants, source = [], []
        for k in range(half + 1):
            at = np.flatnonzero(used == k)
            variants.append((tail[at, None] ^ tails[half - k]).ravel())
            source.append(np.repeat(at, len(tails[half - k])))
        variants, source = np.concatenate(variants), np.concatenate(source)
        order = np.argsort(variants, kind="stable")
        variants, source = variants[order], source[order]
        new = np.r_[True, variants[1:] != variants[:-1]]
        first = source[np.flatnonzero(new)[np.cumsum(new) - 1]]
        near = (first != source) & (np.bitwise_count(own[first] ^ own[source]) <= distance)
        label = least_linked(len(own), first[near], source[near])
        at = np.flatnonzero(label != np.arange(len(own)))
        return pa.table({"a": own[at].view(np.int64), "b": own[label[at]].view(np.int64)})

    flips = F.array(*[F.lit(m) for m in _masks(prefix, half)])
    return (
        distinct.select("fingerprint", F.explode(flips).alias("flip"))
        .select("fingerprint", F.shiftrightunsigned("fingerprint", rest).bitwiseXOR(F.col("flip")).cast("long").alias("prefix"))
        .groupBy("prefix")
        .applyInArrow(link, "a long, b long")
    )


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` that links lead to.
    Rows that repeat a ``doc_id`` each get a row; a null one never names a
    component that has another.
    """
    prints = keep(fingerprints(documents, shingle), "fingerprints")
    return _with_first(prints, F.col("doc_id"), distance).select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def _with_first(prints: DataFrame, name: Column, distance: int) -> DataFrame:
    """``prints`` with ``first``, the smallest ``name`` in the component of each row."""
    distinct = keep(prints.groupBy("fingerprint").agg(F.min(name).alias("least")), "distinct-fingerprints")
    roots = connected_components(close_fingerprints(distinct, distance)).toDF("fingerprint", "root")
    members = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    members = keep(members, "fingerprint-roots")
    named = members.groupBy("root").agg(F.min("least").alias("first"))
    named = keep(members.join(named, "root").select("fingerprint", "first"), "fingerprint-components")
    return prints.join(named, "fingerprint")


def keep_one_of_each(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents without near duplicates: of each component exactly one row stays, one with the smallest ``doc_id``.

    Ids may be missing or repeated, with the same text or another, so rows go
    by id and a hash of their text.  Rows that agree in both are copies.
    """
    digest = F.xxhash64(F.col("text").cast("binary"))
    prints = keep(fingerprints(documents, shingle, digest=digest), "fingerprints")
    # A missing id comes last.
    name = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "digest")
    found = _with_first(prints, name, distance).withColumn("stays", name.eqNullSafe(F.col("first")))
    rows = found.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_hash"), "stays")
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & digest.eqNullSafe(F.col("_hash"))
    left = documents.join(rows.where("not stays").distinct(), same, "left_anti")
    copied = keep(rows.where("stays").groupBy("_id", "_hash").count().where("count > 1").select("_id", "_hash"), "repeated-rows")
    if copied.isEmpty():
        return left
    once = left.join(copied, same, "left_anti")
    several = left.join(copied, same, "left_semi").withColumns({"_id": F.col("doc_id").cast("long"), "_hash": digest})
    return once.unionByName(several.dropDuplicates(["_id", "_hash"]).drop("_id", "_hash"))
