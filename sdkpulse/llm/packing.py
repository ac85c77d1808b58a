"""Pack documents into training sequences beside documents on the same subject.

Texts become token ids.  Each shard of documents gets an inverted index with
BM25 weights; the first unused document is the seed of a sequence, and the
index returns its nearest unused neighbours, which fill the window best first.
The document that reaches the window's end is cut there, and its rest starts
the next sequence.  So every sequence but a shard's last is full, and the last
is cut into lengths that are powers of two, which need no padding.

Shards are stretches of consecutive documents.  Files are not always read in the
order they were written in, so where the order matters, a column gives it:
then shards and the numbers of their sequences follow that column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from sdkpulse.llm.tables import keep
from sdkpulse.llm.tokens import word_end_tokens

WINDOW = 4096
END = 2
SHARD_TOKENS = 500_000
#: The seed's rarest words that are looked up.
QUERY_TERMS = 48
K1, B = 1.2, 0.75

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _lower(text: str) -> str:
    """Lower case, as the vocabulary has it: then fewer words differ.

    Left to the tokenizer are texts with a capital sigma, whose small form
    depends on its place, and with what might be a special token.
    """
    return text if "\u03a3" in text or "<|" in text else text.lower()


def tokenize(documents: DataFrame, vocabulary: str, end: int = END, position: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` with each text's ids and ``end``, little-endian 32-bit; null texts have ``end`` alone.

    The long column ``position``, if named, comes along under that name.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_end_tokens(vocabulary)
        last = np.array([end], "<u4")
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            ids = []
            for text in batch.column(1):
                found = _lower(text.as_py() or "").replace("\n", " ").split(" ")
                ids.append(np.concatenate([words.tokens(words.number(found)), last]).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), *batch.columns[2:]], names=["doc_id", "ids", *also])

    also = [position] if position else []
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *[F.col(c).cast("long") for c in also])
    return texts.mapInArrow(rows, ", ".join(["doc_id long, ids binary", *[f"`{c}` long" for c in also]]))


def document_frequencies(tokens: DataFrame) -> tuple[np.ndarray, int, float]:
    """In how many documents each id occurs, how many there are, and their mean length.

    Each task sends one row for each id of the vocabulary at most, and so does
    the whole corpus to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, length = np.zeros(0, np.int64), 0, 0
        for batch in batches:
            for ids in batch.column(0):
                ids = np.frombuffer(ids.as_py(), "<u4")
                seen = np.bincount(ids) > 0
                found = np.pad(found, (0, max(0, len(seen) - len(found))))
                found[: len(seen)] += seen
                documents, length = documents + 1, length + len(ids)
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-2, -1, terms]), pa.array(np.r_[length, documents, found[terms]])], names=["term", "n"])

    total = tokens.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(total.column("term").to_pylist(), total.column("n").to_pylist()))
    length, documents = counts.pop(-2, 0), counts.pop(-1, 0)
    found = np.zeros(max(counts, default=0) + 1, np.int64)
    found[list(counts)] = list(counts.values())
    return found, documents, length / max(documents, 1)


class Index:
    """An inverted index over one shard, with BM25 weights from corpus-wide frequencies."""

    def __init__(self, shard: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.size = len(shard)
        sizes = np.array([len(ids) for ids in shard])
        key = np.repeat(np.arange(self.size), sizes) * len(idf) + np.concatenate(shard)
        key, count = np.unique(key, return_counts=True)
        doc, self.terms = np.divmod(key, len(idf))
        self.bounds = np.searchsorted(doc, np.arange(self.size + 1))
        weight = idf[self.terms] * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[doc] / mean_length))
        order = np.argsort(self.terms, kind="stable")
        self.docs, self.weights, self.idf = doc[order], weight[order], idf
        self.postings = np.searchsorted(self.terms[order], np.arange(len(idf) + 1))

    def scores(self, doc: int) -> np.ndarray:
        """The relevance of every document of the shard to the rarest words of one."""
        terms = self.terms[self.bounds[doc] : self.bounds[doc + 1]]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-self.idf[terms], QUERY_TERMS)[:QUERY_TERMS]]
        spans = [slice(self.postings[t], self.postings[t + 1]) for t in terms]
        docs, weights = (np.concatenate([x[s] for s in spans]) for x in (self.docs, self.weights))
        return np.bincount(docs, weights, self.size)


def pack_shard(shard: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(document, start, length)`` that hold every id of the shard once."""
    index = Index(shard, idf, mean_length)
    sequences: list[list[tuple[int, int, int]]] = [[]]
    unused = np.ones(len(shard), bool)
    room = window
    for seed in range(len(shard)):
        if not unused[seed]:
            continue
        following = [seed]
        while following:
            doc = following.pop()
            unused[doc] = False
            at, size = 0, len(shard[doc])
            while at < size:
                if not room:
                    sequences.append([])
                    room = window
                    following = []
                take = min(room, size - at)
                sequences[-1].append((doc, at, take))
                at, room = at + take, room - take
            if room and not following:
                scores = np.where(unused, index.scores(doc), 0)
                best = np.argsort(-scores, kind="stable")[: window // 64]
                following = best[scores[best] > 0][::-1].tolist()
    if room:
        sequences[-1:] = _powers_of_two(sequences[-1], window - room)
    return sequences


def _powers_of_two(pieces: list[tuple[int, int, int]], size: int) -> list[list[tuple[int, int, int]]]:
    """The pieces cut into sequences whose lengths are powers of two."""
    out, rest = [], pieces[::-1]
    while size:
        room = 1 << (size.bit_length() - 1)
        size -= room
        out.append([])
        while room:
            doc, start, length = rest.pop()
            take = min(room, length)
            out[-1].append((doc, start, take))
            room -= take
            if take < length:
                rest.append((doc, start + take, length - take))
    return out


def pack(documents: DataFrame, vocabulary: str, end: int = END, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS, position: str | None = None) -> DataFrame:
    """The pieces of all documents (``PIECE_SCHEMA``), each id in exactly one.

    ``vocabulary`` is the JSON text of a ``tokenizers`` vocabulary.  A piece is
    ``length`` ids of its document from ``start`` on, at ``offset`` of
    sequence ``sequence_id``.  Rows that repeat a document are packed each.
    Documents are taken in the order of the column ``position``, if named, and
    sequences are numbered in that order.
    """
    tokens = keep(tokenize(documents, vocabulary, end, position), "token-ids")
    found, n, mean_length = document_frequencies(tokens)
    idf = np.log1p((n - found + 0.5) / (found + 0.5))

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for doc_ids, shard in _shards(batches, shard_tokens):
            packed = pack_shard(shard, idf, mean_length, window)
            for at in range(0, len(packed), 64):
                rows = []
                for pieces in packed[at : at + 64]:
                    offset = 0
                    for doc, start, length in pieces:
                        ids = shard[doc][start : start + length].tobytes()
                        rows.append((doc_ids[doc], start, length, len(shard[doc]), number, offset, ids))
                        offset += length
                    number += 1
                kinds = [pa.int64()] * 6 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    if position:
        tokens = tokens.repartitionByRange(position).sortWithinPartitions(position).drop(position)
    return tokens.mapInArrow(sequences, PIECE_SCHEMA)


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Consecutive documents with about ``most`` ids together."""
    doc_ids, shard, size = [], [], 0
    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
            doc_ids.append(doc_id)
            shard.append(np.frombuffer(ids.as_py(), "<u4"))
            size += len(shard[-1])
            if size >= most:
                yield doc_ids, shard
                doc_ids, shard, size = [], [], 0
    if shard:
        yield doc_ids, shard
