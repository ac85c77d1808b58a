"""Connected components: of a few nodes within a task, and of a graph that no task or driver holds whole."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from sdkpulse.llm.tables import keep


def least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest that the links ``a, b`` lead to."""
    label = np.arange(n)
    while True:
        new, least = label.copy(), np.minimum(label[a], label[b])
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _below(links: DataFrame) -> DataFrame:
    """The links as distinct rows ``node > other``."""
    return links.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``, the component being its smallest node.

    Alternates two steps until nothing moves: larger neighbours of a node are
    linked to its smallest neighbour, then smaller ones are.  Each step halves
    long chains, so the number of rounds grows with the logarithm of the
    longest one.  Links that are null or join a node to itself are ignored.
    """
    links = keep(_below(links.toDF("node", "other")), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = _below(large)
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = small.unionByName(least.withColumnRenamed("least", "other"))
        links = keep(_below(small), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select("node", F.col("other").alias("component")).unionByName(
                links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            )
        before = now
