"""Remove long passages that occur more than once, byte for byte.

A byte goes when it lies in a string of ``length`` bytes (200 by default) that
also starts anywhere else in the corpus, the same document included.  Sorting
every suffix of the corpus would find these strings; here only suffixes that
can have an equal partner are sorted:

1. Every window of ``length`` bytes is represented by its *anchor*, the
   ``ANCHOR`` bytes in it with the least hash.  Equal windows have equal
   anchors at the same place.  Consecutive windows with one anchor form a
   *run*, so one row stands for dozens of windows.
2. Runs whose anchor occurs once have no partner and are dropped.  Runs that
   occur as a whole more than once are repeated as a whole.
3. The few others, which share an anchor but not all the text around it, are
   cut out and their suffixes sorted: a merge sort whose comparisons find the
   common extension of two suffixes by binary search over prefix hashes.
   Neighbours that agree over the whole length are verified byte by byte.

Prefix hashes are polynomials over random byte values modulo 2**64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sdkpulse.llm.tables import keep, with_row_ids

LENGTH = 200
ANCHOR = 80
#: Bytes hashed at once; bounds a task's memory whatever the length of a text.
BLOCK = 1 << 20
#: Differing runs of one anchor that are sorted in one task; more are compared by window hashes.
SORTED_AT_MOST = 1000

RUN_SCHEMA = "anchor long, run long, doc_id long, start long, windows int, lead int"
CONTEXT_SCHEMA = "anchor long, doc_id long, start long, windows int, lead int, bytes binary"
SPAN_SCHEMA = "doc_id long, start long, stop long"

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240401).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, BLOCK + 4 * LENGTH)
_INVERSES = _powers(pow(_BASE, -1, 2**64), BLOCK + 4 * LENGTH)


class PrefixHashes:
    """Hashes of any substring of ``data`` in constant time."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.powers, self.inverses = (
            (_POWERS, _INVERSES) if n < len(_POWERS) else (_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 2**64), n + 1))
        )
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.powers[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, size) -> np.ndarray:
        """The hash of ``size`` bytes from each start; equal strings have equal hashes."""
        return (self.sums[start + size] - self.sums[start]) * self.inverses[start]

    def all(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return (self.sums[size:] - self.sums[:n]) * self.inverses[:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53) ^ (x >> np.uint64(29))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size, least = 1, values
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A binary column's bytes and offsets, nulls as empty."""
    column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), at


def _runs(data: np.ndarray, ends: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that start in ``data``; ``ends`` has for each start the end of its document.

    Returns the anchors' hashes, the runs' hashes, first windows, counts of
    windows, and the anchors' distances from the first windows.
    """
    hashes = PrefixHashes(data)
    at = np.arange(len(data) - anchor + 1, dtype=np.uint64)
    anchors = _mixed(hashes.all(anchor))
    low = np.uint64((1 << 22) - 1)
    least = _sliding_min((anchors & ~low) | at, length - anchor + 1) & low  # the leftmost of equal hashes
    start = np.flatnonzero(np.arange(len(least)) + length <= ends[: len(least)])
    if not len(start):
        return (start,) * 5
    chosen = least[start].astype(np.int64)
    first = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (start[1:] != start[:-1] + 1)])
    last = np.r_[first[1:], len(start)] - 1
    begin, windows, chosen = start[first], start[last] - start[first] + 1, chosen[first]
    lead = chosen - begin
    whole = _mixed(hashes.of(begin, windows + length - 1) + (lead * 1_000_003 + windows).astype(np.uint64))
    return anchors[chosen], whole, begin, windows, lead


def window_runs(documents: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """One row for each run of windows of every text (see ``RUN_SCHEMA``)."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _binary(batch.column(1))
            doc_ids = batch.column(0)
            for x in range(int(offsets[0]), int(offsets[-1]) - length + 1, BLOCK):
                y = min(x + BLOCK, int(offsets[-1]))
                first, last = np.searchsorted(offsets, [x, y - 1], "right") - 1
                size = np.minimum(offsets[first + 1 : last + 2], y) - np.maximum(offsets[first : last + 1], x)
                ends = np.repeat(offsets[first + 1 : last + 2], size) - x
                found = _runs(data[x : min(y + length - 1, int(offsets[-1]))], ends, length, anchor)
                if len(found[0]):
                    doc = np.searchsorted(offsets, found[2] + x, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(found[0].view(np.int64)),
                            pa.array(found[1].view(np.int64)),
                            doc_ids.take(pa.array(doc)),
                            pa.array(found[2] + x - offsets[doc]),
                            pa.array(found[3].astype(np.int32)),
                            pa.array(found[4].astype(np.int32)),
                        ],
                        names=["anchor", "run", "doc_id", "start", "windows", "lead"],
                    )

    texts = documents.where("doc_id is not null")
    return texts.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(runs, RUN_SCHEMA)


def _contexts(documents: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The text of each run, all its windows (``CONTEXT_SCHEMA``)."""
    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows", "lead")).alias("runs"))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return (
        texts.join(wanted, "doc_id")
        .select("doc_id", "text", F.explode("runs").alias("r"))
        .select(
            "r.anchor", "doc_id", "r.start", "r.windows", "r.lead",
            F.substring("text", (F.col("r.start") + 1).cast("int"), F.col("r.windows") + F.lit(length - 1)).alias("bytes"),
        )
    )


def _compare(data: np.ndarray, hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """-1, 0 or 1 for each pair of suffixes, by the byte after their common extension of at most ``length``."""
    out = np.zeros(len(a), np.int8)
    differ = np.flatnonzero(hashes.of(a, length) != hashes.of(b, length))
    x, y = a[differ], b[differ]
    same, other = np.zeros(len(x), np.int64), np.full(len(x), length)  # they agree on `same` bytes, not on `other`
    while len(x) and (other - same).max() > 1:
        middle = (same + other) >> 1
        equal = hashes.of(x, middle) == hashes.of(y, middle)
        same, other = np.where(equal, middle, same), np.where(equal, other, middle)
    out[differ] = np.sign(data[x + same].astype(np.int16) - data[y + same])
    return out


def sort_suffixes(data: np.ndarray, start: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """The order that sorts the suffixes from ``start`` within each group by their first ``length`` bytes.

    A merge sort, all groups and all pairs of runs at once: the place of a
    suffix in the merged run is its place in its own plus its rank in the
    other, found by binary search.
    """
    hashes = PrefixHashes(data)
    order = np.argsort(group, kind="stable")
    bounds = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0, True]) if len(order) else np.zeros(1, np.int64)
    sizes = np.diff(bounds)
    low, high = np.repeat(bounds[:-1], sizes), np.repeat(bounds[1:], sizes)
    width = 1
    while len(sizes) and width < sizes.max():
        at = np.flatnonzero(high - low > width)
        run = (at - low[at]) // width
        left = run % 2 == 0
        begin = np.minimum(low[at] + (run ^ 1) * width, high[at])
        under, over = begin.copy(), np.minimum(begin + width, high[at])
        while len(todo := np.flatnonzero(under < over)):
            middle = (under[todo] + over[todo]) >> 1
            sign = _compare(data, hashes, start[order[middle]], start[order[at[todo]]], length)
            before = (sign < 0) | ((sign == 0) & ~left[todo])
            under[todo], over[todo] = np.where(before, middle + 1, under[todo]), np.where(before, over[todo], middle)
        place = low[at] + run // 2 * 2 * width + (at - low[at]) % width + under - begin
        merged = order.copy()
        merged[place] = order[at]
        order, width = merged, width * 2
    return order


def _repeated(data: np.ndarray, start: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix agrees with another of its group on ``length`` bytes, which are compared."""
    order = sort_suffixes(data, start, group, length)
    hashes = PrefixHashes(data).of(start[order], length)
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (group[order[1:]] == group[order[:-1]]))
    rows = np.lib.stride_tricks.sliding_window_view(data, length)
    out = np.zeros(len(start), bool)
    for part in np.array_split(same, len(same) * length // (1 << 24) + 1):
        part = part[(rows[start[order[part]]] == rows[start[order[part + 1]]]).all(axis=1)]
        out[order[part]] = out[order[part + 1]] = True
    return out


def _windows(table: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """All windows of a table of contexts: the bytes, and for each window its place there, its context and its number in it."""
    data, offsets = _binary(table.column("bytes").combine_chunks())
    windows = np.diff(offsets) - length + 1
    context = np.repeat(np.arange(len(windows)), windows)
    number = np.arange(len(context)) - np.repeat(np.cumsum(windows) - windows, windows)
    return data[offsets[0] : offsets[-1]], offsets[context] - offsets[0] + number, context, number


def _spans(table: pa.Table, context: np.ndarray, number: np.ndarray, repeated: np.ndarray, length: int) -> pa.Table:
    """The bytes that the repeated windows cover, consecutive windows joined."""
    at = np.flatnonzero(repeated)
    cut = (np.diff(at) != 1) | (np.diff(context[at]) != 0)
    first, last = at[np.r_[True, cut]] if len(at) else at, at[np.r_[cut, True]] if len(at) else at
    doc, begin = table.column("doc_id").take(pa.array(context[first])), table.column("start").to_numpy()[context[first]]
    return pa.table({"doc_id": doc, "start": pa.array(begin + number[first]), "stop": pa.array(begin + number[last] + length)})


def _sorted_matches(contexts: DataFrame, tasks: int, length: int) -> DataFrame:
    """Spans of windows that occur in two runs of one anchor, by sorting each bucket's suffixes."""

    def match(table: pa.Table) -> pa.Table:
        data, start, context, number = _windows(table, length)
        anchor = np.unique(table.column("anchor").to_numpy(), return_inverse=True)[1]
        # Equal windows hold their common anchor at the same place.
        group = anchor[context] * length + table.column("lead").to_numpy()[context] - number
        return _spans(table, context, number, _repeated(data, start, group, length), length)

    return contexts.groupBy(F.pmod("anchor", F.lit(tasks)).alias("bucket")).applyInArrow(
        lambda _, table: match(table), SPAN_SCHEMA
    )


def _hashed_matches(contexts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many differing runs: each window is a row of its own.

    A row has two independent hashes of its window, so a common passage is
    counted before it is shuffled, and no task holds all runs of an anchor.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                table = pa.Table.from_batches([batch.slice(at, 500)])
                data, start, context, number = _windows(table, length)
                view = memoryview(np.ascontiguousarray(data))
                second = [int.from_bytes(hashlib.blake2b(view[s : s + length], digest_size=8).digest(), "little", signed=True) for s in start.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(PrefixHashes(data).of(start, length).view(np.int64)),
                        pa.array(second, pa.int64()),
                        table.column("doc_id").take(pa.array(context)).combine_chunks(),
                        pa.array(table.column("start").to_numpy()[context] + number),
                    ],
                    names=["first", "second", "doc_id", "start"],
                )

    rows = contexts.mapInArrow(windows, "first long, second long, doc_id long, start long")
    repeated = rows.groupBy("first", "second").count().where("count > 1").drop("count")
    return rows.join(repeated, ["first", "second"]).select("doc_id", "start", (F.col("start") + length).alias("stop"))


def repeated_spans(documents: DataFrame, length: int = LENGTH, sorted_at_most: int = SORTED_AT_MOST) -> DataFrame:
    """Spans ``(doc_id, start, stop)``, in bytes, that cover every repeated string of ``length`` bytes.

    Spans of one document may overlap.  Rows that repeat a document count as
    copies of it.  Texts that are null, empty or shorter than ``length`` have
    no spans, and rows without a ``doc_id`` take no part.
    """
    anchor = min(ANCHOR, length // 2)
    runs = window_runs(documents, length, anchor)
    shared = keep(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    runs = keep(runs.join(shared, "anchor"), "shared-runs")

    classes = keep(
        runs.groupBy("anchor", "run").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "windows", "lead")).alias("least")
        ),
        "run-classes",
    )
    whole = runs.join(classes.where("copies > 1").select("anchor", "run"), ["anchor", "run"]).select(
        "doc_id", "start", (F.col("start") + F.col("windows") + F.lit(length - 1)).alias("stop")
    )

    groups = classes.groupBy("anchor").agg(F.count(F.lit(1)).alias("differing")).where("differing > 1")
    contested = classes.join(groups, "anchor").select("anchor", "least.*", "differing")
    crowded = F.col("differing") > sorted_at_most
    contexts = keep(
        _contexts(documents, contested, length).join(groups.select("anchor", crowded.alias("crowded")), "anchor"), "contexts"
    )
    tasks = contexts.count() // sorted_at_most + 1
    matched = _sorted_matches(contexts.where("not crowded"), tasks, length)
    return whole.unionByName(matched).unionByName(_hashed_matches(contexts.where("crowded"), length))


def merge_spans(spans: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Disjoint, maximal spans in order, cut to ``size``."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        stop = min(stop, size)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        elif start < stop:
            out.append((start, stop))
    return out


def _cut(documents: DataFrame, length: int, sorted_at_most: int, kept: str, whole: Column) -> DataFrame:
    """The documents with ``_spans``, ``_kept`` (null where nothing is cut) and ``_size``; ``kept`` names the type of the remaining text."""
    rows = with_row_ids(documents)
    spans = repeated_spans(rows.select(F.col("_row").alias("doc_id"), "text"), length, sorted_at_most)
    by_row = spans.groupBy(F.col("doc_id").alias("_row")).agg(F.collect_set(F.struct("start", "stop")).alias("_found"))

    @F.udf(f"spans int, size long, kept {kept}", useArrow=False)
    def cut(text: bytes | None, found: list | None):
        if not found:
            return None
        spans = merge_spans([(s["start"], s["stop"]) for s in found], len(text))
        at = [0, *(x for span in spans for x in span), len(text)]
        left = b"".join(bytes(text[a:b]) for a, b in zip(at[::2], at[1::2]))
        return len(spans), len(left), left if kept == "binary" else left.decode("utf-8", "ignore")

    return rows.join(by_row, "_row", "left").withColumn("_cut", cut(whole, F.col("_found")))


def remove_repeats(documents: DataFrame, length: int = LENGTH, sorted_at_most: int = SORTED_AT_MOST) -> DataFrame:
    """All documents with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` beside their columns.

    Every copy of a repeated passage is removed, the first one too.  A null
    text has no bytes.  Rows that repeat an id, or have none, are documents of
    their own.  Columns of these names in ``documents`` are replaced.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    size = F.length(text).cast("long")
    added = {
        "n_bytes": size,
        "n_removed": size - F.coalesce("_cut.size", size),
        "n_spans": F.coalesce("_cut.spans", F.lit(0)).cast("long"),
        "kept": F.coalesce("_cut.kept", text),
    }
    out = _cut(documents, length, sorted_at_most, "binary", text)
    return out.select(*[F.col(f"`{c}`") for c in documents.columns if c not in added], *[c.alias(name) for name, c in added.items()])


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated passages cut from ``text``; ``n_chars``, if there, follows.

    A character of which a cut leaves only some bytes goes too.  A document
    may end up empty, but none is dropped.
    """
    out = _cut(documents, length, SORTED_AT_MOST, "string", F.col("text").cast("binary"))
    changed = F.col("_cut").isNotNull()
    new = {"text": F.when(changed, F.col("_cut.kept")).otherwise(F.col("text"))}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(changed, F.length("_cut.kept").cast("long")).otherwise(F.col("n_chars"))
    return out.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in documents.columns])
