"""What each filter of a chain removes, for every order of the filters.

Documents are counted by source and by the set of filters that they fail.
These few cells answer for all orders: a walk through all sets of filters in
Gray code switches one filter at a time, and each cell keeps count of the
active filters that it fails.  Cells that reach one leave the survivors, cells
that return to none join them.  Every step of every order is then a difference
of two stored states.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

FILTERS = "ABCDE"
LEAST_WORDS = 200
#: Different words in percent of all, at least.
LEAST_DIFFERENT = 50
#: Capital letters in percent of all characters, at most.
MOST_CAPITALS = 2
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
#: Bytes that continue a character in UTF-8.
CONTINUED = bytes(range(0x80, 0xC0))

MEASURES = ("documents", "good", "toxic")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(text: bytes) -> int:
    """The filters that a text fails by itself, as bits: A (too short), B (repetitive), C (capitals), D (symbols)."""
    words = text.split()
    length = len(text.translate(None, CONTINUED))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DIFFERENT * len(words),
        100 * capitals > MOST_CAPITALS * length,
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(failed << i for i, failed in enumerate(fails))


def failed_alone(documents: DataFrame) -> DataFrame:
    """``(doc_id, part, fails, digest)``: the source, the filters that each text fails, and a digest of the text; null texts and sources are empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, texts = batch.columns
            fails, digests = [], []
            for text in texts:
                text = text.as_py()
                fails.append(failures(text))
                digests.append(blake2b(text, digest_size=16).digest())
            yield pa.RecordBatch.from_arrays([ids, parts, pa.array(fails, pa.int32()), pa.array(digests, pa.binary())], names=["doc_id", "part", "fails", "digest"])

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    return rows.mapInArrow(scan, "doc_id long, part string, fails int, digest binary")


def cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, fails, documents, good, toxic)``: documents by the exact set of filters that they fail.

    E fails for each row whose text an earlier row has, in any source.  Rows
    are ordered by id, missing ids last, and repeated ids by source.  So every
    text has one first row, and all others are its copies: they are counted
    without ever meeting.  A document with several labels has their highest.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic")
    )
    kind = ("part", "fails", "good", "toxic")
    rows = failed_alone(documents).join(marks, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    # One row for the copies of a text in each source before they are compared across sources.
    texts = rows.groupBy("digest", *kind).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id")).alias("id"))
    first = F.min(F.struct("id", *kind)).alias("first")
    firsts = texts.groupBy("digest").agg(first).select(*[F.col(f"first.{c}").alias(c) for c in kind], F.lit(1).cast("long").alias("first"), F.lit(0).cast("long").alias("n"))
    counted = texts.select(*kind, F.lit(0).cast("long").alias("first"), "n").unionByName(firsts).groupBy(*kind).agg(F.sum("first").alias("first"), F.sum("n").alias("n"))
    copied = F.lit(1 << FILTERS.index("E"))
    split = counted.select(*kind, F.explode(F.array(
        F.struct(F.col("fails").alias("mask"), F.col("first").alias("documents")),
        F.struct((F.col("fails") + copied).alias("mask"), (F.col("n") - F.col("first")).alias("documents")),
    )).alias("cell")).select("part", "cell.*", "good", "toxic")
    return split.groupBy("part", F.col("mask").alias("fails")).agg(
        F.sum("documents").alias("documents"), *[F.sum(F.when(F.col(c), F.col("documents")).otherwise(0)).alias(c) for c in ("good", "toxic")]
    )


def survivors(counts: np.ndarray) -> np.ndarray:
    """For each set of filters, as bits, the sum of the cells that fail none of them; ``counts`` has a row for each cell."""
    masks = np.arange(len(counts))
    active_failures = np.zeros(len(counts), np.int64)
    running, chosen = counts.sum(axis=0), 0
    states = np.empty_like(counts)
    states[0] = running
    for step in range(1, len(counts)):
        toggled = step & -step
        chosen ^= toggled
        hit = masks & toggled > 0
        if chosen & toggled:
            running = running - counts[hit & (active_failures == 0)].sum(axis=0)
            active_failures[hit] += 1
        else:
            active_failures[hit] -= 1
            running = running + counts[hit & (active_failures == 0)].sum(axis=0)
        states[chosen] = running
    return states


def steps(counts: np.ndarray, filters: str = FILTERS) -> list[tuple]:
    """``(filter_order, step, *COUNTS)`` for each step of each order of the filters."""
    states = survivors(counts)
    everything = len(states) - 1
    out, shapley = [], dict.fromkeys(filters, 0)
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << filters.index(name)
            kept, (removed, good, toxic) = states[before | own][0], states[before] - states[before | own]
            failing = states[0][0] - states[own][0]
            alone = states[everything ^ own][0] - states[everything][0]
            shapley[name] += removed
            out.append(("".join(order), step, kept, removed, failing - removed, alone, good, toxic))
            before |= own
    return [(*row, shapley[row[0][row[1] - 1]]) for row in out]


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, filter_order, step, *COUNTS)``: what each step of each order of the filters does to each source.

    ``kept`` remain after the step and ``removed`` go in it; ``redundant`` fail
    its filter too but went before, ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are labelled so among the removed.
    ``shapley`` sums what the filter removes over all orders.
    """
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    names = ["part", "filter_order", "step", *COUNTS]
    types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(COUNTS)]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.zeros((1 << len(FILTERS), len(MEASURES)), np.int64)
                for cell in row["cells"]:
                    counts[cell["fails"]] = [cell[m] for m in MEASURES]
                columns = zip(*[(row["part"], *step) for step in steps(counts)])
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)

    # A part has at most one cell for each set of filters.
    parts = cells(documents, labels).groupBy("part").agg(F.collect_list(F.struct("fails", *MEASURES)).alias("cells"))
    return parts.mapInArrow(walk, schema)
