"""Top-k search against sorting all scores."""

from __future__ import annotations

import math
import random

import pytest

from sdkpulse.llm import topk

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.mark.parametrize("block", [7, 1024])
def test_equals_sorting_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "CANDIDATES", block)
    monkeypatch.setattr(topk, "QUERIES", block)
    rng = random.Random(block)
    rows = [(i, [rng.choice([0.0, rng.uniform(-1, 1)]) for _ in range(6)]) for i in range(60)]
    rows += [(60 + i, rows[3][1]) for i in range(9)]  # ties
    odd = [(100, None), (101, [1.0, None, 2.0]), (102, [math.inf] * 6), (103, [math.nan] * 6), (104, []), (105, [0.5])]
    vectors = topk.integer_vectors(spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA))
    got = topk.search(vectors.where("vec_id % 5 = 0"), vectors, 4).collect()

    exact = {r["vec_id"]: r["weights"] for r in vectors.collect()}
    assert set(exact) == {r[0] for r in rows} | {104, 105}
    expected = set()
    for q in (v for v in exact if v % 5 == 0):
        scored = sorted((-sum(a * b for a, b in zip(exact[q], exact[v])), v) for v in exact if v != q)
        expected |= {(q, i + 1, v, -s) for i, (s, v) in enumerate(scored[:4])}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_fewer_candidates_and_no_rows(spark):
    vectors = topk.integer_vectors(spark.createDataFrame([(1, [1.0], ""), (2, [0.3], "")], SCHEMA))
    assert [tuple(r) for r in topk.search(vectors.where("vec_id = 1"), vectors, 5).collect()] == [(1, 1, 2, 256 * 76)]
    assert topk.search(vectors, vectors.where("false"), 5).count() == 0
    assert topk.search(vectors.where("false"), vectors, 5).count() == 0


def test_blocks_of_both_sides_meet_in_any_number_of_tasks(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 5)
    monkeypatch.setattr(topk, "QUERIES", 5)
    vectors = topk.integer_vectors(spark.createDataFrame([(i, [i / 256], "") for i in range(40)], SCHEMA))
    # Small shuffles would otherwise be read by one task, where all blocks meet.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = topk.search(vectors, vectors, 1).collect()
    finally:
        spark.conf.set(setting, before)
    assert {tuple(r) for r in got} == {(i, 1, 39, 39 * i) for i in range(1, 39)} | {(0, 1, 1, 0), (39, 1, 38, 39 * 38)}
