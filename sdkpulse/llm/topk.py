"""Exact top-k search by inner product over vectors of integer weights.

Queries and candidates meet in blocks.  A block holds its candidates as one
posting list for each term (dimension); the queries' weights are applied term
after term, each scattering its postings into the queries' dense score arrays.
Each block keeps its best ``k`` of every query, and these are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from sdkpulse.llm.tables import keep

CANDIDATES = 1024
QUERIES = 2048


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, weights)``: each component as ``floor(scale * x)``.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embeddings.where(usable & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.transform(vector, lambda x: F.floor(x * scale)).alias("weights")
    )


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending, and the weights with one column for each vector."""
    table = table.sort_by("vec_id")
    rows = table.column("weights").to_pylist()
    out = np.zeros((max(map(len, rows), default=0), len(rows)), np.int64)
    for i, row in enumerate(rows):
        out[: len(row), i] = row
    return table.column("vec_id").to_numpy(), out


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products, one row for each query."""
    scores = np.zeros((queries.shape[1], candidates.shape[1]), np.int64)
    for row, postings in zip(queries, candidates):
        used, found = np.flatnonzero(row), np.flatnonzero(postings)
        if len(used) == len(row) and len(found) == len(postings):
            scores += np.multiply.outer(row, postings)
        else:
            scores[np.ix_(used, found)] += np.multiply.outer(row[used], postings[found])
    return scores


def search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest scores of each query, ties to the smaller id.

    Both sides have ``vec_id`` and ``weights``.  A query never finds its own
    id.  Missing components of shorter vectors count as zero.
    """
    queries, candidates = keep(queries, "queries"), keep(candidates, "candidates")
    rows, columns = queries.count() // QUERIES + 1, candidates.count() // CANDIDATES + 1

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        (query, weights), (ids, postings) = _matrix(left), _matrix(right)
        out = {"query_id": [], "vec_id": [], "score": []}
        scores = _scores(weights, postings) if len(query) and len(ids) else np.zeros((0, 0), np.int64)
        for q, row in zip(query, scores):
            at = np.flatnonzero(ids != q)
            if len(at) > k:
                least = np.partition(row[at], len(at) - k)[len(at) - k]
                above = at[row[at] > least]
                at = np.r_[above, at[row[at] == least][: k - len(above)]]
            out["query_id"].append(np.full(len(at), q))
            out["vec_id"].append(ids[at])
            out["score"].append(row[at])
        return pa.table({name: pa.array(np.concatenate([np.zeros(0, np.int64), *parts])) for name, parts in out.items()})

    def spread(side: DataFrame, own: tuple[str, int], other: tuple[str, int]) -> DataFrame:
        """Each vector in its own block, once for every block of the other side.

        Both sides number blocks by the same type, as equal numbers of different types go to different tasks.
        """
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own[1])).cast("int").alias(own[0])
        return side.select(block, F.explode(F.sequence(F.lit(0), F.lit(other[1] - 1))).alias(other[0]), "vec_id", "weights")

    row, column = ("row", rows), ("column", columns)
    left, right = spread(queries, row, column), spread(candidates, column, row)
    found = left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInArrow(best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
