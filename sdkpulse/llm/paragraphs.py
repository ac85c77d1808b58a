"""Repeated passages and nearly repeated paragraphs, by MinHash and exact comparison.

Only what runs to ``LONG`` words counts; shorter lines, such as headings and
standard phrases, repeat in texts that have nothing else in common.

Passages are copied into the middle of paragraphs or across several, so they are
looked for wherever they begin: each run of ``LONG`` words has a MinHash, the
least of those of its first shingles, and where that stands a passage of
``PASSAGE`` words begins.  A run that is repeated elsewhere gives the same
passage there, whatever surrounds it.

A paragraph is a line of text with at least ``LONG`` words.  Each one has a
hash for every band of ``ROWS`` MinHash values; with ``BANDS`` bands, 99.9 % of
the pairs at similarity 0.8 share a band.  Paragraphs that share one are
compared exactly, but not all with all: in each band a few *pivots* meet the
others, and those that no pivot resembles supply the next, more numerous
pivots.  So a large group of near copies costs a few comparisons for each copy.
Links lead to components; where a band still holds several, their members are
compared across, so none is split that a link would join.

Before two paragraphs meet, their sketches do: the parity, in each of 512 bins,
of how many shingles fall there.  Sketches differ in no more bins than the sets
differ in shingles, so a pair whose sketches are too far apart is not similar.

The first passage or paragraph of a component in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from sdkpulse.llm.components import connected_components
from sdkpulse.llm.tables import keep

SHINGLE = 5
LONG = 50
PASSAGE = 35
#: Words of a run at which its passage may begin; a power of two.
BEGINNINGS = LONG - PASSAGE + 1
SIMILAR = 0.8
BANDS, ROWS = 10, 3
PIVOTS = 8
#: By how much pivots grow more numerous each time.
MORE_PIVOTS = 16
SKETCH_BITS = 512
#: Texts hashed together.
AT_ONCE = 200

_RNG = np.random.default_rng(99)
_FACTORS = _RNG.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RNG.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)
_PLACES = _RNG.integers(1, 2**63, PASSAGE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)


def _shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for each run of ``SHINGLE`` words, from the words' hashes."""
    size = len(words) - SHINGLE + 1
    values = sum(words[i : i + size] * _FACTORS[i] for i in range(SHINGLE))
    return values ^ (values >> np.uint64(29))


def _shingles(paragraph: bytes) -> np.ndarray:
    """The distinct hashes of a paragraph's word shingles."""
    return np.unique(_shingle_hashes(_word_hashes(paragraph.split(b" "))))


def _band_hashes(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A row of ``BANDS`` hashes for each paragraph, given the hashes of all their words and how many each has."""
    if not len(lengths):
        return np.zeros((0, BANDS), np.uint64)
    ends = lengths.cumsum()
    shingles = _shingle_hashes(words)
    # Shingles that start in a paragraph's last words would run on into the next one.
    inside = np.ones(ends[-1], bool)
    for i in range(1, SHINGLE):
        inside[ends - i] = False
    shingles = shingles[inside[: len(shingles)]]
    starts = (lengths - SHINGLE + 1).cumsum() - (lengths - SHINGLE + 1)
    out = np.zeros((len(lengths), BANDS), np.uint64)
    for i in range(BANDS * ROWS):
        values = shingles * _FACTORS[i] + _OFFSETS[i]
        out[:, i // ROWS] += np.minimum.reduceat(values ^ (values >> np.uint64(32)), starts) * _FACTORS[i % ROWS]
    return out ^ (np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _passages(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where passages begin, and a hash of each, from the hashes of all words and the text that each word is in."""
    runs = len(words) - LONG + 1
    if runs < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    # The low bits tell where a hash stands, so the first of equal ones is the least.
    low = np.uint64((1 << len(words).bit_length()) - 1)
    size = runs + BEGINNINGS - 1
    least = _shingle_hashes(words)[:size] & ~low | np.arange(size, dtype=np.uint64)
    step = 1
    while step < BEGINNINGS:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    begins = np.zeros(size, bool)
    begins[(least[texts[:runs] == texts[LONG - 1 :]] & low).astype(np.int64)] = True
    starts = np.flatnonzero(begins)
    values = (np.lib.stride_tricks.sliding_window_view(words, PASSAGE)[starts] * _PLACES).sum(axis=1, dtype=np.uint64)
    return starts, values ^ (values >> np.uint64(32))


def _pieces(doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    """The rows of :func:`paragraphs` for some texts."""
    lines = [[line.split() for line in (text or "").lower().encode().split(b"\n")] for text in texts]
    in_text = np.array([sum(map(len, found)) for found in lines])
    lines = [words for found in lines for words in found]
    lengths = np.array([len(words) for words in lines])
    hashes = _word_hashes([word for words in lines for word in words])
    text_of = np.repeat(np.arange(len(in_text)), in_text)

    long = lengths >= LONG
    whole = [b" ".join(words) for words in lines if len(words) >= LONG]
    bands = _band_hashes(hashes[np.repeat(long, lengths)], lengths[long])
    starts, ids = _passages(hashes, text_of)
    ids = np.concatenate([np.array([xxhash.xxh64_intdigest(t) for t in whole], np.uint64), ids])
    sizes = np.concatenate([lengths[long], np.full(len(starts), PASSAGE)])
    starts = np.concatenate([(lengths.cumsum() - lengths)[long], starts])
    owner = text_of[starts]
    none = len(starts) - len(whole)
    ends = np.arange(0, len(whole) * BANDS + 1, BANDS, dtype=np.int32)
    bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64)))
    columns = {
        "doc_id": doc_ids.take(pa.array(owner)),
        "start": pa.array((starts - (in_text.cumsum() - in_text)[owner]).astype(np.int32)),
        "n_words": pa.array(sizes.astype(np.int32)),
        "id": pa.array(ids.view(np.int64)),
        "words": pa.array(whole + [None] * none, pa.binary()),
        "bands": pa.concat_arrays([bands, pa.nulls(none, bands.type)]),
    }
    return pa.RecordBatch.from_pydict(columns)


def paragraphs(documents: DataFrame) -> DataFrame:
    """``(doc_id, start, n_words, id, words, bands)``: each paragraph, lower case with single spaces, and its band hashes.

    Passages are rows too, without ``words`` and ``bands``.  ``start`` counts the
    words before it in its text.  Equal ones share an ``id``.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, AT_ONCE):
                some = batch.slice(i, AT_ONCE)
                yield _pieces(some.column("doc_id"), some.column("text").to_pylist())

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(found, "doc_id long, start int, n_words int, id long, words binary, bands array<long>")


def _sets(rows: DataFrame) -> DataFrame:
    """``(id, shingles, sketch)`` of each paragraph."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_shingles(words.as_py()) for words in batch.column(1)]
            parity = [np.packbits(np.bincount(s % np.uint64(SKETCH_BITS), minlength=SKETCH_BITS) & 1).view(np.int64) for s in found]
            lists = [pa.array([s.view(np.int64) for s in column], pa.list_(pa.int64())) for column in (found, parity)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=["id", "shingles", "sketch"])

    return rows.select("id", "words").mapInArrow(sets, "id long, shingles array<long>, sketch array<long>")


def _similar(a: Column, b: Column, least: float) -> Column:
    """Whether two arrays of distinct values have at least this Jaccard similarity."""
    both = F.size(F.array_intersect(a, b))
    return both >= least * (F.size(a) + F.size(b) - both)


def _may_be_similar(least: float) -> Column:
    """Whether the sketches of ``size, sketch`` and ``other_size, other_sketch`` leave this similarity possible."""
    bins = [F.bit_count(F.get("sketch", i).bitwiseXOR(F.get("other_sketch", i))) for i in range(SKETCH_BITS // 64)]
    return sum(bins[1:], bins[0]) * (1 + least) <= (F.col("size") + F.col("other_size")) * (1 - least) + 1e-6


def similar_components(rows: DataFrame, least: float = SIMILAR) -> DataFrame:
    """``(node, component)``: the ids of different paragraphs that links at ``least`` similarity or more connect.

    ``rows`` are stored paragraphs with their bands; they are read several times.
    """
    bands = rows.select("id", F.explode("bands").alias("band"))
    shared = keep(bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high").select("band"), "shared-bands")
    members = keep(bands.join(shared, "band").distinct(), "band-members")
    texts = rows.select("id", "words").join(members.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.first("words").alias("words"))
    texts = keep(_sets(texts), "shingles")
    members = keep(members.join(texts.select("id", F.size("shingles").alias("size"), "sketch"), "id"), "band-sketches")

    def links(some: DataFrame, others: DataFrame, condition: str) -> DataFrame:
        """Similar pairs ``(a, b)`` of paragraphs in the same band."""
        others = others.select("band", *[F.col(c).alias(f"other_{c}") for c in others.columns if c != "band"])
        pairs = some.join(others, "band").where(F.expr(condition) & _may_be_similar(least))
        pairs = pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
        sets = texts.select("id", "shingles")
        pairs = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
        return keep(pairs.where(_similar(F.col("of_a"), F.col("of_b"), least)).select("a", "b"), "similar-pairs")

    waiting, found, n = members, None, PIVOTS
    while found is None or not waiting.isEmpty():
        pivots = waiting.groupBy("band", F.pmod(F.xxhash64("id"), F.lit(n)).alias("_")).agg(F.min(F.struct("id", "size", "sketch")).alias("pivot"))
        pivots = keep(pivots.select("band", "pivot.*"), "pivots")
        new = links(members, pivots, "id != other_id")
        found = new if found is None else found.unionByName(new)
        linked = new.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        waiting = keep(waiting.join(pivots.select("band", "id"), ["band", "id"], "left_anti").join(linked, "id", "left_anti"), "waiting-paragraphs")
        n *= MORE_PIVOTS

    components = keep(connected_components(found), "paragraph-components")
    # Paragraphs without a link were pivots in all their bands, so only linked ones can have missed each other.
    members = members.join(components.withColumnRenamed("node", "id"), "id")
    sizes = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("n"))
    members = keep(members.join(largest.where("n > 1").drop("n"), "band"), "divided-bands")
    across = links(members.where("component != largest"), members, "component != other_component")
    for side in ("a", "b"):
        across = across.join(components.toDF(side, f"of_{side}"), side)
    merged = connected_components(across.select("of_a", "of_b")).toDF("component", "merged")
    return components.join(merged, "component", "left").select("node", F.coalesce("merged", "component").alias("component"))


def repeated_paragraphs(documents: DataFrame, least: float = SIMILAR) -> DataFrame:
    """``(doc_id, start, n_words, component, removed)`` for each passage with a copy and paragraph with a near copy anywhere.

    ``start`` is the number of its first word in its text, from 0; passages may
    overlap.  ``component`` is the same for all that links lead to.  All but the
    first, by ``doc_id`` and ``start``, are ``removed``.  Every run of ``LONG``
    words that is repeated word for word holds such a passage.  Shorter
    paragraphs and null texts take no part; rows that repeat a document are
    copies of it.
    """
    rows = keep(paragraphs(documents), "paragraphs")
    whole = rows.where("bands is not null")
    components = similar_components(whole, least).withColumnRenamed("node", "id")
    place = ["doc_id", "start", "n_words"]
    places = whole.select(*place, "id").join(components, "id", "left").select(*place, F.coalesce("component", "id").alias("component"))
    places = keep(places.unionByName(rows.where("bands is null").select(*place, F.col("id").alias("component"))), "paragraph-places")
    groups = places.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
    groups = keep(groups.where("n > 1").select("component", "first"), "paragraph-groups")
    return places.join(groups, "component").select(*place, "component", (~F.struct("doc_id", "start").eqNullSafe(F.col("first"))).alias("removed"))
